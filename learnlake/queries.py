"""Named queries over a folder of landing tables.

Each function takes ``(spark, tables_dir)``, reads the landing tables it
needs from ``tables_dir`` and returns the result DataFrame without running
it.  Parameters take their documented defaults; the underlying plan
functions accept every parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlake.operators.udaf import mean_by_key, register_user_mean
from learnlake.plans import activation, attribution, calibration, clickstream, exams, forecast, loading, members, metrics, sales, warehouse
from learnlake.session import scratch_path, warehouse_dir
from learnlake.sources import files
from learnlake.sources import feeds as fd
from learnlake.sources import topics
from learnlake.sources.logs import parse_action_log, parse_ad_clicks
from learnlake.tables import read_table


def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_action_log(read_table(spark, tables_dir, "action_log"))


# --- clickstream -----------------------------------------------------------

def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.top_categories(_actions(spark, tables_dir), k=10)


def category_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.category_action_counts(_actions(spark, tables_dir))


def top_sessions_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.top_sessions_per_category(_actions(spark, tables_dir), k=10)


def page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.page_conversion(_actions(spark, tables_dir))


def page_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.page_dwell_time(_actions(spark, tables_dir))


def top_ads_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.top_ads_per_province(parse_ad_clicks(read_table(spark, tables_dir, "ad_click_log")))


def top_products_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.top_products_per_area(_actions(spark, tables_dir),
                                             read_table(spark, tables_dir, "product_dim"),
                                             read_table(spark, tables_dir, "city_dim"), k=2)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.word_count(_actions(spark, tables_dir))


def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clickstream.keyword_search(_actions(spark, tables_dir), "spark")


def sample_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "action_log").select("line")
    return clickstream.sample_rows(lines, 0.1, seed=42)


def oversample_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "action_log").select("line")
    return clickstream.sample_with_replacement(lines, 1.5, seed=42)


def repartition_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    actions = parse_action_log(read_table(spark, tables_dir, "action_log"))
    return clickstream.redistribute(actions.select("session_id", "line"), n=8, keys=["session_id"])


def ad_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.ad_attribution(parse_ad_clicks(read_table(spark, tables_dir, "ad_click_log")), _actions(spark, tables_dir))


# --- member warehouse ------------------------------------------------------

def _latest_dt(df: DataFrame) -> str:
    """The latest business day present in ``df`` (one aggregate row)."""
    return df.where(members.is_day("dt")).agg(F.max("dt")).first()[0]


def _member_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    member_feed = read_table(spark, tables_dir, "member_feed")
    dim_feed = read_table(spark, tables_dir, "dim_feed")
    return {
        "members": members.ingest_member(member_feed),
        "registrations": members.ingest_registration(member_feed),
        "payments": members.ingest_member_payment(member_feed),
        "ads": members.ingest_ad(dim_feed),
        "websites": members.ingest_website(dim_feed),
        "vip_levels": members.ingest_vip_level(dim_feed),
    }


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _member_inputs(spark, tables_dir)
    return members.member_profile(dt=_latest_dt(t["members"]), **t)


def ingest_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.ingest_member(read_table(spark, tables_dir, "member_feed"))


def ingest_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.ingest_registration(read_table(spark, tables_dir, "member_feed"))


def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir)


def member_count_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.member_count_reports(_profile(spark, tables_dir))


def top_paying_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.top_paying_members(_profile(spark, tables_dir), n=3)


def member_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _member_inputs(spark, tables_dir)
    history = members.payment_history(t["payments"], t["vip_levels"], _latest_dt(t["payments"]))
    return history.drop("day_paymoney")


def member_payment_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "member_feed")
    return members.member_payment_cogroup(members.ingest_member_payment(feed), members.ingest_registration(feed))


def distinct_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.distinct_feed_lines(read_table(spark, tables_dir, "member_feed"))


def sum_of_daily_max_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "member_feed")
    return members.sum_of_daily_max_payment(members.ingest_member_payment(feed))


def payment_totals_for_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    payments = members.ingest_member_payment(read_table(spark, tables_dir, "member_feed"))
    days = [r[0] for r in payments.where(members.is_day("dt")).select("dt").distinct().orderBy(F.col("dt").desc()).limit(3).collect()]
    return members.payment_totals_for_days(payments, days)


def registration_source_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members.registration_source_map(members.ingest_registration(read_table(spark, tables_dir, "member_feed")))


def member_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "member_feed")
    return members.member_cohort_revenue(members.ingest_registration(feed), members.ingest_member_payment(feed))


def payer_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_table(spark, tables_dir, "member_feed")
    return forecast.payer_forecast(members.ingest_registration(feed), members.ingest_member_payment(feed))


# --- exam warehouse --------------------------------------------------------

def _exam_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return exams.ingest_exam_feeds(read_table(spark, tables_dir, "dim_feed"),
                                   read_table(spark, tables_dir, "answer_feed"))


def ingest_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.ingest(read_table(spark, tables_dir, "answer_feed"), fd.ANSWER)


def ingest_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.ingest(read_table(spark, tables_dir, "dim_feed"), fd.QUESTION)


def _dim_query(base: str, build):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = _exam_tables(spark, tables_dir)
        return build(t, _latest_dt(t[base]))
    return run


def chapter_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_query("chapter", exams.chapter_dim)(spark, tables_dir)


def course_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_query("site_course", exams.course_dim)(spark, tables_dir)


def major_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_query("major", exams.major_dim)(spark, tables_dir)


def paper_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_query("paper_view", exams.paper_dim)(spark, tables_dir)


def question_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_query("question", exams.question_dim)(spark, tables_dir)


def questions_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = fd.ingest(read_table(spark, tables_dir, "dim_feed"), fd.POINT_QUESTION)
    return exams.questions_per_point(links, _latest_dt(links))


def _report(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        t = _exam_tables(spark, tables_dir)
        dt = _latest_dt(t["answer"])
        return exams.exam_report(name, t["answer"], exams.exam_dims(t, dt), dt)
    return run


def paper_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("paper_averages")(spark, tables_dir)


def paper_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("paper_score_range")(spark, tables_dir)


def paper_top_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("paper_top_scorers")(spark, tables_dir)


def paper_bottom_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("paper_bottom_scorers")(spark, tables_dir)


def paper_score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("paper_score_bands")(spark, tables_dir)


def paper_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("paper_pass_rate")(spark, tables_dir)


def question_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report("question_error_rate")(spark, tables_dir)


def user_defined_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_user_mean(spark)
    answers = fd.ingest(read_table(spark, tables_dir, "answer_feed"), fd.ANSWER)
    return mean_by_key(answers, "paperviewid", "spendtime", "mean_spendtime")


def question_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.question_calibration(ingest_answer(spark, tables_dir))


# --- course sales ----------------------------------------------------------

def sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    sale_feed = read_table(spark, tables_dir, "sale_feed")
    carts = sales.ingest_cart(sale_feed)
    return sales.sales_detail(sales.ingest_sale_course(read_table(spark, tables_dir, "dim_feed")), carts,
                              sales.ingest_course_payment(sale_feed), _latest_dt(carts))


def order_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    sale_feed = read_table(spark, tables_dir, "sale_feed")
    carts, payments = sales.store_orders(sales.ingest_cart(sale_feed), sales.ingest_course_payment(sale_feed), scratch_path(spark, "orders"))
    return sales.order_settlement(carts, payments)


def course_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    sale_feed = read_table(spark, tables_dir, "sale_feed")
    return sales.course_sales_report(sales.ingest_sale_course(read_table(spark, tables_dir, "dim_feed")), sales.ingest_cart(sale_feed),
                                     sales.ingest_course_payment(sale_feed))


# --- live metrics (batch form over stored records) --------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def registrations_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.registrations_sliding(topics.parse_registrations(_records(spark, tables_dir)))


def registrations_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.registrations_total(topics.parse_registrations(_records(spark, tables_dir)))


def question_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.question_history(topics.parse_answers(_records(spark, tables_dir)))


def knowledge_mastery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.knowledge_mastery(topics.parse_answers(_records(spark, tables_dir)), questions=30)


def knowledge_mastery_transactional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.knowledge_mastery(topics.parse_answers(_records(spark, tables_dir)), questions=30)


def page_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.page_view_totals(topics.parse_page_views(_records(spark, tables_dir)))


def page_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.page_funnel(topics.parse_page_views(_records(spark, tables_dir)), pages=(1, 2, 3))


def province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.province_totals(topics.parse_page_views(_records(spark, tables_dir)),
                                   read_table(spark, tables_dir, "ip_blocks"))


def top_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_provinces(province_totals(spark, tables_dir), k=3)


def page_view_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.page_view_provinces(topics.parse_page_views(_records(spark, tables_dir)),
                                       read_table(spark, tables_dir, "ip_blocks"))


def video_watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.video_watch_time(topics.parse_plays(_records(spark, tables_dir)))


def watched_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.watched_intervals(topics.parse_plays(_records(spark, tables_dir)))


def watch_time_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.watch_time_by_dimension(topics.parse_plays(_records(spark, tables_dir)))


def learner_activation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activation.learner_activation(_records(spark, tables_dir))


def topic_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir).select("topic", "kafka_partition", "kafka_offset", "ts", "value")


def stream_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.error_lines(_records(spark, tables_dir))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.word_count_by_slice(_records(spark, tables_dir), "3 seconds")


def publish_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _records(spark, tables_dir)
    return records.select("topic", "value")


# --- load jobs -------------------------------------------------------------

def _landing(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def member_detail_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir, ["member_feed", "dim_feed"])
    return loading.load_feeds(spark, fd.MEMBER_FEEDS, landing, warehouse_dir(spark), source=tables_dir)


def exam_detail_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir, ["dim_feed", "answer_feed"])
    return loading.load_feeds(spark, fd.EXAM_FEEDS, landing, warehouse_dir(spark), source=tables_dir)


def sales_detail_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir, ["dim_feed", "sale_feed"])
    return loading.load_feeds(spark, fd.SALE_FEEDS, landing, warehouse_dir(spark), source=tables_dir)


def exam_wide_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _exam_tables(spark, tables_dir)
    return warehouse.build_exam_wide(spark, t, _latest_dt(t["answer"]), warehouse_dir(spark))


def exam_reports_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _exam_tables(spark, tables_dir)
    return warehouse.run_exam_reports(spark, t, _latest_dt(t["answer"]), warehouse_dir(spark))


# --- files and tables --------------------------------------------------------

def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "cities-csv")
    files.write_csv(read_table(spark, tables_dir, "city_dim"), path, sep=",", header=True)
    return files.scan_csv(spark, path, sep=",", header=True)


def merged_schema_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "products-merged")
    products = read_table(spark, tables_dir, "product_dim")
    products.where(F.col("product_id") % 2 == 1).select("product_id", "product_name") \
        .write.parquet(f"{path}/key=1")
    products.where(F.col("product_id") % 2 == 0).select("product_id", "extend_info") \
        .write.parquet(f"{path}/key=2")
    return files.scan_merged_schema(spark, path).select("product_id", "product_name", "extend_info", "key")


def orc_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "products-orc")
    files.write_orc(read_table(spark, tables_dir, "product_dim"), path, bloom_columns=["product_id"])
    return spark.read.orc(path)


def text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "ad-clicks-text")
    files.write_text(read_table(spark, tables_dir, "ad_click_log"), path, column="line")
    return files.scan_text(spark, path)


def compacted_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "answers-compacted")
    answers = fd.ingest(read_table(spark, tables_dir, "answer_feed"), fd.ANSWER).select(
        "userid", "paperviewid", "questionid", "score", "spendtime", "dt", "dn")
    files.write_compacted(answers, path, ["dt"], files_per_partition=4, codec="zstd")
    return spark.read.schema(answers.schema).parquet(path).select(*answers.columns)


def catalog_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = read_table(spark, tables_dir, "product_dim")
    path = scratch_path(spark, "products-external")
    scanned = files.managed_table_roundtrip(products, files.table_at("product_managed", path))
    products.write.parquet(path)
    table = files.table_at("product_external", path)
    external = files.external_table(spark, table, path)
    if scanned != external.count():
        raise RuntimeError("managed and external scans disagree")
    return external


def json_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "member-feed-json")
    files.write_text(read_table(spark, tables_dir, "member_feed"), path, column="line")
    return files.scan_json(spark, path)


# --- the same results in DuckDB SQL for the round trips ---------------------

CSV_ROUNDTRIP_SQL = "SELECT city_id, city_name, area FROM city_dim"
MERGED_SCHEMA_READ_SQL = """
SELECT product_id,
  CASE WHEN product_id % 2 = 1 THEN product_name END AS product_name,
  CASE WHEN product_id % 2 = 0 THEN extend_info END AS extend_info,
  CAST(CASE WHEN product_id % 2 = 1 THEN 1 ELSE 2 END AS INTEGER) AS key
FROM product_dim
"""
ORC_EXPORT_SQL = "SELECT product_id, product_name, extend_info FROM product_dim"
CATALOG_TABLE_LOAD_SQL = ORC_EXPORT_SQL
TEXT_EXPORT_SQL = "SELECT line AS value FROM ad_click_log"
COMPACTED_WRITE_SQL = (f"SELECT userid, paperviewid, questionid, score, spendtime, dt, dn "
                       f"FROM ({fd.feed_accepted_sql(fd.ANSWER)})")
PUBLISH_TOPIC_SQL = "SELECT topic, value FROM topic_records"
