"""Streaming runners for the live metrics.

Each runner takes a stream of raw records (see ``stream_topic``), applies the
metric's batch transformation and writes through a replay-safe sink; all
progress and aggregation state live in ``checkpoint``, so a stopped job
resumes where it left off without losing or double-counting records.
Results are keyed tables: ``read_keyed`` gives one current row per key.
Running keyed state (question sets, totals) uses the RocksDB state store,
since lifetime totals never expire.

``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
``{"processingTime": "3 seconds"}`` for a live job or
``{"availableNow": True}`` to drain what is there and stop.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlake.operators.joins import join_ip_range
from learnlake.functions import ipv4_to_long
from learnlake.plans import metrics
from learnlake.sources import topics
from learnlake.sources.keyed import NEW, KeyedTable, committed_note, read_keyed
from learnlake.streaming.sinks import replace_sink, upsert_sink, upsert_tables_sink

LIVE_TRIGGER = {"processingTime": "3 seconds"}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed incrementally)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _start(df: DataFrame, sink, checkpoint: str, trigger: Mapping, mode: str, name: str) -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger)).foreachBatch(sink).start())


def run_registrations_sliding(records: DataFrame, out: str, checkpoint: str, size: str = "60 seconds",
                              slide: str = "6 seconds", time_col: str = "ts", lateness: str | None = None,
                              trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    """Sliding registration counts per platform; with ``lateness`` old windows are finalised and dropped."""
    regs = topics.parse_registrations(records)
    if lateness:
        regs = regs.withWatermark(time_col, lateness)
    counts = metrics.registrations_sliding(regs, size, slide, time_col)
    return _start(counts, upsert_sink(out, ["window_start", "platform"], checkpoint), checkpoint, trigger, "update",
                  "registrations_sliding")


def run_registrations_total(records: DataFrame, out: str, checkpoint: str,
                            trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    counts = metrics.registrations_total(topics.parse_registrations(records))
    return _start(counts, upsert_sink(out, ["platform"], checkpoint, buckets=1), checkpoint, trigger, "update", "registrations_total")


def run_question_history(records: DataFrame, out: str, checkpoint: str,
                         trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    use_rocksdb_state(records.sparkSession)
    sets = metrics._question_sets(topics.parse_answers(records))
    return _start(sets, upsert_sink(out, metrics.KEY, checkpoint, metrics.question_history_from_sets), checkpoint, trigger,
                  "update", "question_history")


def run_knowledge_mastery(records: DataFrame, out: str, checkpoint: str, questions: int = 30,
                          trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    use_rocksdb_state(records.sparkSession)
    sets = metrics._question_sets(topics.parse_answers(records))
    return _start(sets, upsert_sink(out, metrics.KEY, checkpoint, lambda b: metrics.mastery_from_sets(b, questions)), checkpoint,
                  trigger, "update", "knowledge_mastery")


def mastery_transaction(out: str, checkpoint: str, questions: int = 30):
    """``foreachBatch`` step committing a batch's mastery rows and the stream's progress in one step.

    The running state is the result table itself: each row keeps its question
    ids, and only the buckets of touched keys are read and written.
    """
    table = KeyedTable(out, metrics.KEY, writer=checkpoint)

    def add(both: DataFrame) -> DataFrame:
        sets = both.groupBy(*metrics.KEY).agg(
            F.sum("qz_sum").alias("qz_sum"), F.array_distinct(F.flatten(F.collect_list("questions"))).alias("questions"),
            F.sum("qz_istrue").alias("qz_istrue"), F.min("createtime").alias("createtime"), F.max(NEW).alias("touched"),
            F.max("updatetime").alias("written"))
        rows = metrics.mastery_from_sets(sets, questions, keep=["questions", "touched", "written"])
        return rows.withColumn("updatetime", F.when(F.col("touched"), F.col("updatetime")).otherwise(F.col("written"))).drop("touched", "written")

    def run(batch: DataFrame, batch_id: int) -> None:
        progress = {f"{r['topic']}-{r['kafka_partition']}": r["at"] for r in batch.groupBy("topic", "kafka_partition").agg(
            F.max("kafka_offset").alias("at")).collect()}  # one row for each partition of the topic
        before = json.loads(committed_note(batch.sparkSession, out) or "{}")
        sets = metrics._question_sets(topics.parse_answers(batch)).withColumn("updatetime", F.lit(None).cast("timestamp_ntz"))
        table.write(sets, batch_id, combine=add, note=json.dumps(before | progress))
    return run


def committed_progress(spark: SparkSession, out: str) -> dict[str, int]:
    """Highest offset by ``topic-partition`` whose records the mastery table at ``out`` holds."""
    return json.loads(committed_note(spark, out) or "{}")


def run_knowledge_mastery_transactional(records: DataFrame, out: str, checkpoint: str, questions: int = 30,
                                        trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    answers = records.where(F.col("topic") == "qz_log")
    return _start(answers, mastery_transaction(out, checkpoint, questions), checkpoint, trigger, "append",
                  "knowledge_mastery_transactional")


def read_mastery(spark: SparkSession, out: str) -> DataFrame:
    """Current mastery rows from a transactional mastery table."""
    return read_keyed(spark, out).drop("questions")


def run_page_view_totals(records: DataFrame, out: str, checkpoint: str,
                         trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    totals = metrics.page_view_totals(topics.parse_page_views(records))
    return _start(totals, upsert_sink(out, ["last_page_id", "page_id", "next_page_id"], checkpoint), checkpoint, trigger, "update",
                  "page_view_totals")


def run_page_funnel(records: DataFrame, out: str, checkpoint: str, pages: Sequence[int] = (1, 2, 3),
                    trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    """Per-page counts in complete mode (one row per page) and the funnel rebuilt every batch."""
    views = topics.parse_page_views(records).where(F.col("page_id").isin(list(pages)))
    counts = views.groupBy("page_id").agg(F.count(F.lit(1)).alias("num"))
    return _start(counts, replace_sink(out, checkpoint, lambda b: metrics.page_funnel_from_counts(b, pages)),
                  checkpoint, trigger, "complete", "page_funnel")


def run_province_totals(records: DataFrame, blocks: DataFrame, out: str, top_out: str, checkpoint: str,
                        k: int = 3, trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    """Views per province (stream-static range join) and the top-``k`` leaderboard, replaced every batch."""
    views = topics.parse_page_views(records).select("ip")
    located = join_ip_range(views, ipv4_to_long("ip"), blocks, carry=["province"])
    totals = located.groupBy("province").agg(F.count(F.lit(1)).alias("num"))

    every, best = replace_sink(out, checkpoint), replace_sink(top_out, checkpoint, lambda b: metrics.top_provinces(b, k))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        every(batch, batch_id)
        best(batch, batch_id)
        batch.unpersist()
    return _start(totals, sink, checkpoint, trigger, "complete", "province_totals")


def run_video_watch_time(records: DataFrame, times_out: str, intervals_out: str, checkpoint: str,
                         trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    """Watch times and watched parts per (user, courseware, video).

    Effective time depends on the order of all of a key's plays, so the
    stream's state holds them.  A batch gives the plays of the keys it touches,
    late ones included, and only those keys are computed and written.
    """
    use_rocksdb_state(records.sparkSession)
    plays = topics.parse_plays(records).groupBy(*metrics.PLAY_KEY).agg(
        F.collect_list(F.struct("ps", "pe", "ts", "te", "wall")).alias("plays"))
    each = lambda batch: batch.select(*metrics.PLAY_KEY, F.inline("plays"))
    return _start(plays, upsert_tables_sink({
        times_out: (metrics.PLAY_KEY, lambda b: metrics.video_watch_time(each(b))),
        intervals_out: (metrics.PLAY_KEY, lambda b: metrics.watched_intervals(each(b))),
    }, checkpoint), checkpoint, trigger, "update", "video_watch_time")


def run_watch_time_by_dimension(records: DataFrame, out: str, checkpoint: str,
                                trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    """Five keyed tables of watch time totals, one under ``out`` for each dimension."""
    totals = metrics.watch_time_by_dimension(topics.parse_plays(records))

    def of(dimension: str):
        return lambda batch: batch.where(F.col("dimension") == dimension).select("value", "totaltime")
    return _start(totals, upsert_tables_sink({f"{out}/{d}": (["value"], of(d)) for d in metrics.WATCH_DIMENSIONS}, checkpoint),
                  checkpoint, trigger, "update", "watch_time_by_dimension")


def run_topic_landing(records: DataFrame, out: str, checkpoint: str,
                      trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    """Land every record once: the file sink's commit log makes the output exactly-once."""
    return (records.select("topic", "kafka_partition", "kafka_offset", "ts", "value")
            .writeStream.queryName("topic_landing").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).partitionBy("topic").trigger(**dict(trigger)).start())


def run_error_lines(records: DataFrame, out: str, checkpoint: str,
                    trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    return (metrics.error_lines(records).writeStream.queryName("stream_error_lines").format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint).trigger(**dict(trigger)).start())


def run_word_count(records: DataFrame, out: str, checkpoint: str, slice_: str = "3 seconds",
                   trigger: Mapping = LIVE_TRIGGER) -> StreamingQuery:
    counts = metrics.word_count_by_slice(records, slice_)
    return _start(counts, upsert_sink(out, ["window_start", "word"], checkpoint), checkpoint, trigger, "update", "stream_word_count")


def publish(df: DataFrame, topic: str, options: Mapping[str, str], columns: Sequence[str] | None = None,
            fmt: str = "json") -> None:
    """Send each row as one unkeyed message to ``topic`` (needs the Kafka connector on the cluster)."""
    (metrics.publish_frame(df, topic, columns, fmt).write.format("kafka").options(**dict(options))
     .option("topic", topic).save())
