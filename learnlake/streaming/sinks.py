"""Sinks for ``foreachBatch`` that leave one current row per key.

Streaming aggregations in update mode emit the new total of every key that a
batch touched, so a batch puts its rows in place of the stored ones.  Results
live in keyed tables (``learnlake.sources.keyed``): a batch that is run again
after a failure changes nothing, and a failed one leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from learnlake.sources.keyed import KeyedTable

Sink = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]


def upsert_sink(path: str, keys: Sequence[str], checkpoint: str, transform: Transform | None = None, buckets: int = 16) -> Sink:
    """Put each batch's (optionally transformed) rows in place of the stored rows with their keys."""
    table = KeyedTable(path, keys, buckets, writer=checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(transform(batch) if transform else batch, batch_id)
    return sink


def replace_sink(path: str, checkpoint: str, transform: Transform | None = None) -> Sink:
    """Replace a small result table, such as a leaderboard or a funnel, after every batch."""
    table = KeyedTable(path, [], buckets=1, writer=checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.write(transform(batch) if transform else batch, batch_id, replace=True)
    return sink


def upsert_tables_sink(tables: Mapping[str, tuple[Sequence[str], Transform]], checkpoint: str, buckets: int = 16) -> Sink:
    """Derive several keyed tables, given as path: (keys, transform), from each batch.

    The tables become current one after another.  After a stop in between, the
    repeated batch writes only those that it had not reached.
    """
    targets = [(KeyedTable(path, keys, buckets, writer=checkpoint), transform) for path, (keys, transform) in tables.items()]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, transform in targets:
                table.write(transform(batch), batch_id)
        finally:
            batch.unpersist()
    return sink
