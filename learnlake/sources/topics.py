"""Parsing of message-queue records (topic, partition, offset, arrival time, value).

The same functions parse a batch DataFrame of stored records or a streaming
DataFrame from the queue, so every metric has one definition for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlake.functions import decode_platform, floor_div, is_integer_text, strip_trailing
from learnlake.sources.feeds import one_json_object, parse_once

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _topic(records: DataFrame, name: str) -> DataFrame:
    return records.where(F.col("topic") == name)


def _fields(value: Column, n: int) -> tuple[Column, Column]:
    parts = F.split(strip_trailing(value, "\t"), "\t", -1)
    return parts, F.size(parts) == n


def parse_registrations(records: DataFrame) -> DataFrame:
    """Registrations: ``uid \\t platform \\t createtime`` after trailing tabs are removed."""
    parts, ok = _fields(F.col("value"), 3)
    return (_topic(records, "register").where(ok)
            .select("kafka_partition", "kafka_offset", "ts", F.get(parts, 0).alias("uid"),
                    decode_platform(F.get(parts, 1)).alias("platform"), F.get(parts, 2).alias("createtime")))


def parse_answers(records: DataFrame) -> DataFrame:
    """Quiz answers: ``uid, courseid, pointid, questionid, istrue, createtime`` (tab-separated)."""
    parts, ok = _fields(F.col("value"), 6)
    ints = [F.get(parts, i) for i in range(4)]
    created = F.try_to_timestamp(F.get(parts, 5), F.lit(TIME_FORMAT)).cast("timestamp_ntz")
    for c in ints:
        ok = ok & F.coalesce(is_integer_text(c), F.lit(False))
    ok = ok & created.isNotNull()
    return (_topic(records, "qz_log").where(ok)
            .select("kafka_partition", "kafka_offset", "ts",
                    ints[0].try_cast("bigint").alias("userid"), ints[1].try_cast("bigint").alias("courseid"),
                    ints[2].try_cast("bigint").alias("pointid"), ints[3].try_cast("bigint").alias("questionid"),
                    F.get(parts, 4).alias("istrue"), created.alias("createtime")))


_VIEW_KEYS = ("app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id", "uid", "server_time")
_PLAY_INTS = ("uid", "cwareid", "videoid", "chapterid", "edutypeid", "subjectid", "speed", "ts", "te", "ps", "pe")


def _json_strings(keys) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys]
                        + [T.StructField("_corrupt_record", T.StringType())])


def _json_object(value: Column, keys) -> Column:
    return F.from_json(value, _json_strings(keys),
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt_record"})


def _int_or_null(c: Column) -> Column:
    return F.when(F.coalesce(is_integer_text(c), F.lit(False)), c.try_cast("bigint"))


def parse_page_views(records: DataFrame) -> DataFrame:
    """Page views whose JSON object has an integer ``page_id``; other records are dropped one by one."""
    j = _json_object(F.col("value"), _VIEW_KEYS)
    staged = parse_once(_topic(records, "page_view").select("kafka_partition", "kafka_offset", "ts", "value"),
                        j, "j")
    ok = (F.col("j").isNotNull() & F.col("j._corrupt_record").isNull() & F.expr(one_json_object("value"))
          & F.coalesce(is_integer_text(F.col("j.page_id")), F.lit(False)))
    return staged.where(ok).select(
        "kafka_partition", "kafka_offset", "ts",
        F.col("j.uid").alias("uid"), F.col("j.app_id").alias("app_id"), F.col("j.device_id").alias("device_id"),
        F.col("j.ip").alias("ip"), _int_or_null(F.col("j.last_page_id")).alias("last_page_id"),
        F.col("j.page_id").try_cast("bigint").alias("page_id"),
        _int_or_null(F.col("j.next_page_id")).alias("next_page_id"))


def parse_plays(records: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Video plays: every integer field present (bare or quoted) and ``ps <= pe``.

    ``wall`` is the play's wall-clock length in whole seconds, truncated
    toward zero.  With ``keep_rejected`` the rows carry ``accepted`` instead
    of being filtered.
    """
    j = _json_object(F.col("value"), _PLAY_INTS + ("sourceType",))
    staged = parse_once(_topic(records, "course_learn").select("topic", "kafka_partition", "kafka_offset",
                                                               F.col("ts").alias("arrival"), "value"), j, "j")
    ok = F.col("j").isNotNull() & F.col("j._corrupt_record").isNull() & F.expr(one_json_object("value"))
    cols = []
    for k in _PLAY_INTS:
        raw = F.col(f"j.{k}")
        ok = ok & F.coalesce(is_integer_text(raw), F.lit(False))
        cols.append(raw.try_cast("bigint").alias(k))
    typed = staged.select("kafka_partition", "kafka_offset", "arrival", "value", *cols,
                          F.col("j.sourceType").alias("sourcetype"), ok.alias("_ok"))
    accepted = F.coalesce(F.col("_ok") & (F.col("ps") <= F.col("pe")) & F.try_subtract(F.col("te"), F.col("ts")).isNotNull(), F.lit(False))
    d = F.try_subtract(F.col("te"), F.col("ts"))  # NULL, so rejected, when out of range
    wall = F.when(d >= 0, floor_div(d, 1000)).otherwise(-floor_div(-d, 1000))
    out = typed.withColumn("accepted", accepted).withColumn("wall", wall).drop("_ok")
    return out if keep_rejected else out.where("accepted").drop("accepted")
