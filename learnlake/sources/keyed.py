"""Tables that hold the current rows of each key and are updated batch by batch.

Rows lie in hash buckets of their key.  A batch rewrites only the buckets that
it touches, into new folders, and then becomes current in one step: a single
small file names the folder of every bucket.  A stop at any moment leaves the
last complete version readable, and a batch that is run again changes nothing.

Layout: ``rows/<write>/_bucket=<n>/`` holds data, ``versions/version=<n>/`` the
file that names the folders of that version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlake.session import remove_own_folder

_VERSION = "writer string, batch long, bucket int, folder string, columns string, note string, version long"
NEW = "_new"


def _current(spark: SparkSession, path: str) -> list[Row]:
    """The newest version's rows, one per filled bucket and one for the table; empty before the first batch."""
    try:
        log = spark.read.schema(_VERSION).parquet(f"{path}/versions")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    newest = log.agg(F.max("version")).first()[0]
    return log.where(F.col("version") == newest).collect() if newest is not None else []


def _rows(spark: SparkSession, path: str, version: Sequence[Row], buckets: set[int] | None = None) -> DataFrame | None:
    if not version:
        return None
    schema = T.StructType.fromJson(json.loads(version[0]["columns"]))
    folders = [f"{path}/rows/{r['folder']}/_bucket={r['bucket']}" for r in version
               if r["folder"] and (buckets is None or r["bucket"] in buckets)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the keyed table at ``path``."""
    rows = _rows(spark, path, _current(spark, path))
    if rows is None:
        raise FileNotFoundError(f"no keyed table at {path}")
    return rows


def read_keyed_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    return _rows(spark, path, _current(spark, path))


def committed_note(spark: SparkSession, path: str) -> str | None:
    """What the newest batch noted beside its rows, such as the stream's progress."""
    version = _current(spark, path)
    return version[0]["note"] if version else None


class KeyedTable:
    """The writing side of a keyed table; one writer at a time.

    ``keys`` choose the bucket and, unless a batch brings its own ``combine``,
    tell rows apart (NULL is a key of its own).  ``buckets`` is fixed by the
    first batch in the sense that later ones must use the same number; choose
    it so that a bucket fits a task.  ``writer`` names the stream whose batch
    numbers are counted, best by its checkpoint folder.
    """

    KEPT = 2  # versions whose files stay for readers that have begun

    def __init__(self, path: str, keys: Sequence[str], buckets: int = 16, writer: str = ""):
        self.path, self.keys, self.buckets, self.writer = path, list(keys), buckets, writer
        self._own: list[tuple[str, set[str]]] = []  # versions written by this object and the folders they name
        self._made: set[str] = set()

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int") if self.keys else F.lit(0)

    def stored_beside(self, rows: DataFrame) -> DataFrame | None:
        """The stored rows of the buckets that keys in ``rows`` fall into; None before the first batch."""
        touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}
        return _rows(rows.sparkSession, self.path, _current(rows.sparkSession, self.path), touched)

    def write(self, rows: DataFrame, batch: int | None = None, combine: Callable[[DataFrame], DataFrame] | None = None,
              replace: bool = False, note: str | None = None) -> bool:
        """Put ``rows`` in place of stored rows with their keys; False if ``batch`` was written before.

        ``combine`` instead gets the new rows together with all stored rows of
        their buckets, told apart by the boolean column ``_new``, and returns
        what the buckets then hold.  ``replace`` drops all stored rows.
        ``note`` becomes readable in the same step as the rows.
        """
        spark = rows.sparkSession
        version = _current(spark, self.path)
        if version and batch is not None and version[0]["writer"] == self.writer and version[0]["batch"] is not None \
                and version[0]["batch"] >= batch:
            return False
        bucket = self._bucket()
        rows = rows.withColumn("_bucket", bucket).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = []
            if not replace:
                touched = {r[0] for r in rows.select("_bucket").distinct().collect()}  # at most one for each bucket
                kept = [r for r in version if r["folder"] and r["bucket"] not in touched]
            new = rows.drop("_bucket").withColumn(NEW, F.lit(True))
            stored = None if replace else _rows(spark, self.path, version, touched)
            both = new if stored is None else new.unionByName(stored.withColumn(NEW, F.lit(False)), allowMissingColumns=True)
            merged = (combine or self._newest)(both) if self.keys else new.drop(NEW)
            folder = uuid.uuid4().hex
            target = f"{self.path}/rows/{folder}"
            merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(target)
            files = spark.read.schema("_bucket int").parquet(target).inputFiles()
            filled = {int(f.rsplit("/_bucket=", 1)[1].split("/")[0]) for f in files if "/_bucket=" in f}
            columns = merged.schema.json()
        finally:
            rows.unpersist()
        number = (version[0]["version"] if version else 0) + 1
        current = [(r["bucket"], r["folder"]) for r in kept] + [(b, folder) for b in sorted(filled)]
        log = [(self.writer, batch, b, f, columns, note) for b, f in [*current, (None, None)]]
        # One file, so the new version appears whole or not at all.
        spark.createDataFrame(log, _VERSION.rsplit(",", 1)[0]).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/versions/version={number}")
        self._made |= {f"{target}/_bucket={b}" for b in filled}
        self._own.append((f"{self.path}/versions/version={number}", {f"{self.path}/rows/{f}/_bucket={b}" for b, f in current}))
        self._remove_replaced(spark)
        return True

    def _newest(self, both: DataFrame) -> DataFrame:
        values = [c for c in both.columns if c not in (*self.keys, NEW)]
        latest = both.groupBy(*self.keys).agg(F.max_by(F.struct(*values), NEW).alias("_v")) if values else both.select(*self.keys).distinct()
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def _remove_replaced(self, spark: SparkSession) -> None:
        """Remove files that this object wrote and that none of the last versions names."""
        while len(self._own) > self.KEPT:
            log, folders = self._own.pop(0)
            for gone in (folders & self._made) - set().union(*[f for _, f in self._own]):
                remove_own_folder(spark, gone)
                self._made.discard(gone)
            remove_own_folder(spark, log)
