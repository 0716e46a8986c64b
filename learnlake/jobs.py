"""Command-line entry points: one job per warehouse load, daily build or stream.

Run with ``spark-submit -m``-style invocation, e.g.::

    spark-submit --py-files learnlake.zip -m learnlake.jobs member_detail_load \\
        --tables s3://landing/2026-03-02 --warehouse s3://lake

    python -m learnlake.jobs exam_reports_daily --tables /data/landing --warehouse /data/lake --dt 20260302

Batch jobs read the landing tables from ``--tables`` and write under
``--warehouse``; every write replaces only the partitions it holds, so a job
can be rerun for the same day.  Stream jobs read a Kafka topic (or a folder
of record files with ``--source parquet``) and keep their progress and state
in ``--checkpoint``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from learnlake.plans import exams, loading, members, sales, warehouse
from learnlake.plans.activation import run_learner_activation
from learnlake.session import get_session
from learnlake.sources import feeds as fd
from learnlake.streaming import jobs as stream_jobs
from learnlake.streaming.sources import stream_topic
from learnlake.tables import read_table


def _landing(spark: SparkSession, tables: str, names):
    return {n: read_table(spark, tables, n) for n in names}


def _day(args, df) -> str:
    if args.dt:
        return args.dt
    return df.where(members.is_day("dt")).agg(F.max("dt")).first()[0]


def run_batch(spark: SparkSession, args) -> None:
    job, tables, root = args.job, args.tables, args.warehouse
    if job == "member_detail_load":
        out = loading.load_feeds(spark, fd.MEMBER_FEEDS, _landing(spark, tables, ["member_feed", "dim_feed"]), root, source=tables)
    elif job == "exam_detail_load":
        out = loading.load_feeds(spark, fd.EXAM_FEEDS, _landing(spark, tables, ["dim_feed", "answer_feed"]), root, source=tables)
    elif job == "sales_detail_load":
        out = loading.load_feeds(spark, fd.SALE_FEEDS, _landing(spark, tables, ["dim_feed", "sale_feed"]), root, source=tables)
    elif job in ("member_profile", "member_payment_history"):
        feed, dims = read_table(spark, tables, "member_feed"), read_table(spark, tables, "dim_feed")
        inputs = {"members": members.ingest_member(feed), "registrations": members.ingest_registration(feed),
                  "payments": members.ingest_member_payment(feed), "ads": members.ingest_ad(dims),
                  "websites": members.ingest_website(dims), "vip_levels": members.ingest_vip_level(dims)}
        if job == "member_profile":
            out = warehouse.build_member_day(spark, inputs, _day(args, inputs["members"]), root)
        else:
            day = _day(args, inputs["payments"])
            out = warehouse.update_payment_history_table(spark, inputs["payments"], inputs["vip_levels"], day, root)
            out = out.groupBy().count()
    elif job in ("exam_wide_load", "exam_reports_daily"):
        t = exams.ingest_exam_feeds(read_table(spark, tables, "dim_feed"), read_table(spark, tables, "answer_feed"))
        day = _day(args, t["answer"])
        build = warehouse.build_exam_wide if job == "exam_wide_load" else warehouse.run_exam_reports
        out = build(spark, t, day, root)
    elif job == "sales_detail":
        sale_feed = read_table(spark, tables, "sale_feed")
        if args.strategy == "bucketed":  # as sales_detail_load stored them in this warehouse
            carts, payments = (loading.read_bucketed(spark, root, n) for n in ("cart", "course_payment"))
        else:
            carts, payments = sales.ingest_cart(sale_feed), sales.ingest_course_payment(sale_feed)
        detail = warehouse.build_sales_day(spark, sales.ingest_sale_course(read_table(spark, tables, "dim_feed")),
                                           carts, payments, _day(args, carts), root,
                                           args.strategy)
        out = detail.groupBy("dt").count()
    else:
        raise SystemExit(f"unknown job {job}")
    for row in out.collect():
        print(json.dumps(row.asDict(), default=str))


STREAMS = {
    "registrations_sliding": lambda r, a: stream_jobs.run_registrations_sliding(
        r, a.out, a.checkpoint, lateness=a.lateness, trigger=a.trigger),
    "registrations_total": lambda r, a: stream_jobs.run_registrations_total(r, a.out, a.checkpoint, a.trigger),
    "question_history": lambda r, a: stream_jobs.run_question_history(r, a.out, a.checkpoint, a.trigger),
    "knowledge_mastery": lambda r, a: stream_jobs.run_knowledge_mastery(r, a.out, a.checkpoint, trigger=a.trigger),
    "knowledge_mastery_transactional": lambda r, a: stream_jobs.run_knowledge_mastery_transactional(
        r, a.out, a.checkpoint, trigger=a.trigger),
    "page_view_totals": lambda r, a: stream_jobs.run_page_view_totals(r, a.out, a.checkpoint, a.trigger),
    "page_funnel": lambda r, a: stream_jobs.run_page_funnel(r, a.out, a.checkpoint, trigger=a.trigger),
    "province_totals": lambda r, a: stream_jobs.run_province_totals(
        r, r.sparkSession.read.parquet(a.ip_blocks), a.out, a.out + "_top", a.checkpoint, trigger=a.trigger),
    "video_watch_time": lambda r, a: stream_jobs.run_video_watch_time(
        r, a.out + "/watch_time", a.out + "/intervals", a.checkpoint, a.trigger),
    "watch_time_by_dimension": lambda r, a: stream_jobs.run_watch_time_by_dimension(
        r, a.out, a.checkpoint, a.trigger),
    "learner_activation": lambda r, a: run_learner_activation(r, a.out + "/learners", a.out + "/activation", a.checkpoint, a.trigger),
    "topic_landing": lambda r, a: stream_jobs.run_topic_landing(r, a.out, a.checkpoint, a.trigger),
    "stream_error_lines": lambda r, a: stream_jobs.run_error_lines(r, a.out, a.checkpoint, a.trigger),
    "stream_word_count": lambda r, a: stream_jobs.run_word_count(r, a.out, a.checkpoint, trigger=a.trigger),
}
STREAM_TOPICS = {
    "registrations_sliding": ["register"], "registrations_total": ["register"], "question_history": ["qz_log"],
    "knowledge_mastery": ["qz_log"], "knowledge_mastery_transactional": ["qz_log"],
    "learner_activation": ["register", "qz_log", "course_learn"], "page_view_totals": ["page_view"], "page_funnel": ["page_view"], "province_totals": ["page_view"],
    "video_watch_time": ["course_learn"], "watch_time_by_dimension": ["course_learn"],
}
BATCH_JOBS = ("member_detail_load", "exam_detail_load", "sales_detail_load", "member_profile",
              "member_payment_history", "exam_wide_load", "exam_reports_daily", "sales_detail")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="learnlake.jobs", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(BATCH_JOBS + tuple(STREAMS)))
    p.add_argument("--tables", help="folder of landing tables")
    p.add_argument("--warehouse", help="warehouse root")
    p.add_argument("--dt", help="business day yyyyMMdd (default: the latest in the data)")
    p.add_argument("--strategy", default="auto", choices=sales.STRATEGIES)
    p.add_argument("--source", default="kafka", help="kafka, or a file format such as parquet")
    p.add_argument("--path", help="record files folder when --source is a file format")
    p.add_argument("--option", action="append", default=[], help="source option key=value")
    p.add_argument("--max-per-trigger", type=int)
    p.add_argument("--out", help="result table folder of a stream job")
    p.add_argument("--checkpoint", help="checkpoint folder of a stream job")
    p.add_argument("--ip-blocks", help="IP range table (province_totals)")
    p.add_argument("--lateness", help="watermark delay for windowed counts, e.g. '10 minutes'")
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = p.parse_args(argv)
    spark = get_session(f"learnlake-{args.job}")
    if args.job in BATCH_JOBS:
        run_batch(spark, args)
        return
    args.trigger = {"availableNow": True} if args.once else stream_jobs.LIVE_TRIGGER
    options = dict(o.split("=", 1) for o in args.option)
    records = stream_topic(spark, args.source, path=args.path, topics=STREAM_TOPICS.get(args.job, ()),
                           max_per_trigger=args.max_per_trigger, options=options)
    STREAMS[args.job](records, args).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
