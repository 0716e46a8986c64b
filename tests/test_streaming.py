"""Streams converge to their batch forms across a stop and restart.

Records are the sample queue records, split into files that arrive in two
rounds; the second round resumes from the first round's checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlake.plans import metrics
from learnlake.sources import topics
from learnlake.sources.keyed import read_keyed
from learnlake.streaming import jobs
from learnlake.streaming.sources import stream_topic
from tests.conftest import rows_of

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def streamed(spark, tables):
    base = tempfile.mkdtemp(prefix="learnlake-stream-")
    src = os.path.join(base, "src")
    records = spark.read.parquet(f"{tables}/topic_records.parquet")
    order = Window.orderBy("ts", "topic", "kafka_partition", "kafka_offset")
    parts = records.withColumn("part", F.ntile(4).over(order)).persist()

    def arrive(numbers):
        for n in numbers:
            parts.where(F.col("part") == n).drop("part").coalesce(1).write.parquet(os.path.join(src, f"p{n}"))

    def stream():
        return stream_topic(spark, "parquet", path=os.path.join(src, "*"), max_per_trigger=1)

    def out(name):
        return os.path.join(base, "out", name)

    def ck(name):
        return os.path.join(base, "ck", name)
    blocks = spark.read.parquet(f"{tables}/ip_blocks.parquet")
    runners = [
        lambda: jobs.run_registrations_total(stream(), out("rt"), ck("rt"), trigger=ONCE),
        lambda: jobs.run_knowledge_mastery(stream(), out("km"), ck("km"), trigger=ONCE),
        lambda: jobs.run_knowledge_mastery_transactional(stream(), out("kmt"), ck("kmt"), trigger=ONCE),
        lambda: jobs.run_page_funnel(stream(), out("pf"), ck("pf"), trigger=ONCE),
        lambda: jobs.run_province_totals(stream(), blocks, out("pt"), out("top"), ck("pt"), trigger=ONCE),
        lambda: jobs.run_video_watch_time(stream(), out("vw"), out("wi"), ck("vw"), trigger=ONCE),
        lambda: jobs.run_registrations_sliding(stream(), out("rs"), ck("rs"), trigger=ONCE),
        lambda: jobs.run_question_history(stream(), out("qh"), ck("qh"), trigger=ONCE),
        lambda: jobs.run_page_view_totals(stream(), out("pv"), ck("pv"), trigger=ONCE),
        lambda: jobs.run_watch_time_by_dimension(stream(), out("wd"), ck("wd"), trigger=ONCE),
        lambda: jobs.run_error_lines(stream(), out("el"), ck("el"), trigger=ONCE),
        lambda: jobs.run_word_count(stream(), out("wc"), ck("wc"), trigger=ONCE),
        lambda: jobs.run_topic_landing(stream(), out("tl"), ck("tl"), trigger=ONCE),
    ]
    arrive([1, 2])
    for run in runners:
        run().awaitTermination()
    arrive([3, 4])
    for run in runners:
        run().awaitTermination()
    parts.unpersist()
    return out, records


def test_running_totals(spark, streamed):
    out, records = streamed
    want = metrics.registrations_total(topics.parse_registrations(records))
    assert rows_of(read_keyed(spark, out("rt"))) == rows_of(want)


def test_mastery_state_and_transactional_sink(spark, streamed):
    out, records = streamed
    want = rows_of(metrics.knowledge_mastery(topics.parse_answers(records)), drop=["updatetime"])
    assert rows_of(read_keyed(spark, out("km")), drop=["updatetime"]) == want
    got = jobs.read_mastery(spark, out("kmt")).select(*metrics.knowledge_mastery(
        topics.parse_answers(records)).columns)
    assert rows_of(got, drop=["updatetime"]) == want


def test_progress_is_committed_with_the_results(spark, streamed):
    out, records = streamed
    want = {f"qz_log-{r.kafka_partition}": r[1] for r in records.where("topic = 'qz_log'").groupBy("kafka_partition")
            .agg(F.max("kafka_offset")).collect()}
    assert jobs.committed_progress(spark, out("kmt")) == want


def test_replayed_batches_change_nothing(spark, tables):
    """Every batch is run again after it and after the next one, as after a stop before its progress was saved."""
    out = os.path.join(tempfile.mkdtemp(prefix="learnlake-replay-"), "mastery")
    answers = spark.read.parquet(f"{tables}/topic_records.parquet").where("topic = 'qz_log'")
    parts = [answers.where(F.col("kafka_offset") % 3 == n) for n in range(3)]
    for n, part in enumerate(parts):
        jobs.mastery_transaction(out, "checkpoint")(part, n)
        before = rows_of(jobs.read_mastery(spark, out))
        jobs.mastery_transaction(out, "checkpoint")(part, n)
        jobs.mastery_transaction(out, "checkpoint")(parts[0], 0)
        assert rows_of(jobs.read_mastery(spark, out)) == before
    want = metrics.knowledge_mastery(topics.parse_answers(answers))
    assert rows_of(jobs.read_mastery(spark, out).select(*want.columns), drop=["updatetime"]) == rows_of(want, drop=["updatetime"])


def test_funnel_provinces_and_landing(spark, streamed):
    out, records = streamed
    views = topics.parse_page_views(records)
    blocks = spark.read.parquet(records.inputFiles()[0].rsplit("/", 1)[0] + "/ip_blocks.parquet")
    assert rows_of(read_keyed(spark, out("pf"))) == rows_of(metrics.page_funnel(views))
    totals = metrics.province_totals(views, blocks)
    assert rows_of(read_keyed(spark, out("pt"))) == rows_of(totals)
    assert rows_of(read_keyed(spark, out("top"))) == rows_of(metrics.top_provinces(totals))
    landed = spark.read.parquet(out("tl")).select("topic", "kafka_partition", "kafka_offset", "ts", "value")
    assert rows_of(landed) == rows_of(records)


def test_video_keys_recomputed_in_order(spark, streamed):
    out, records = streamed
    plays = topics.parse_plays(records)
    assert rows_of(read_keyed(spark, out("vw"))) == rows_of(metrics.video_watch_time(plays))
    assert rows_of(read_keyed(spark, out("wi"))) == rows_of(metrics.watched_intervals(plays))


def test_windows_histories_and_raw_lines(spark, streamed):
    out, records = streamed
    answers = topics.parse_answers(records)
    same = lambda name, want, drop=(): rows_of(read_keyed(spark, out(name)).select(*want.columns), drop) == rows_of(want, drop)
    assert same("rs", metrics.registrations_sliding(topics.parse_registrations(records)))
    assert same("qh", metrics.question_history(answers), ["updatetime"])
    assert same("pv", metrics.page_view_totals(topics.parse_page_views(records)))
    assert same("wc", metrics.word_count_by_slice(records))
    totals = metrics.watch_time_by_dimension(topics.parse_plays(records))
    for dimension in metrics.WATCH_DIMENSIONS:
        assert same(f"wd/{dimension}", totals.where(F.col("dimension") == dimension).drop("dimension"))
    assert rows_of(spark.read.parquet(out("el"))) == rows_of(metrics.error_lines(records))
