"""Delimited log parsing: the shop action log and the ad click log.

Lines are split with Spark's ``split`` (which keeps empty trailing fields),
typed with ``try_cast`` and validated in the same projection, so a log is
parsed once, in generated code, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlake.functions import is_integer_text

# Fields of one action line, in order, split by "_".
ACTION_FIELDS = (
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids",
    "order_product_ids", "pay_category_ids", "pay_product_ids", "city_id",
)
ACTION_INTEGER_FIELDS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")
ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _absent_number(c: Column) -> Column:
    return F.when(c == -1, F.lit(None).cast("bigint")).otherwise(c)


def _absent_text(c: Column) -> Column:
    return F.when(c == "null", F.lit(None).cast("string")).otherwise(c)


def parse_action_log(lines: DataFrame, line_col: str = "line", keep_invalid: bool = False) -> DataFrame:
    """Typed shop actions from raw ``_``-separated lines.

    A line is valid when it has exactly 13 fields, its user, page, click and
    city ids are integers and its time is ``yyyy-MM-dd HH:mm:ss``; invalid
    lines are dropped unless ``keep_invalid``.  ``-1`` and ``null`` become
    SQL NULL.  The raw ``line`` is kept as a stable tie-breaker for ordering.
    ``action`` is ``click``, ``order`` or ``pay`` (first match wins) and
    ``category_ids`` holds the categories the action counts for, one entry
    per list item, repeats kept.
    """
    lines = lines.select(F.col(line_col).alias("_line"),
                         F.explode(F.array(F.split(F.col(line_col), "_", -1))).alias("_parts"))
    line_col = "_line"
    parts = F.col("_parts")
    fields = {name: F.get(parts, i) for i, name in enumerate(ACTION_FIELDS)}
    time = F.try_to_timestamp(fields["action_time"], F.lit(ACTION_TIME_FORMAT))
    valid = (F.size(parts) == len(ACTION_FIELDS)) & time.isNotNull()
    for name in ACTION_INTEGER_FIELDS:
        valid = valid & F.coalesce(is_integer_text(fields[name]), F.lit(False))
    parsed = lines.select(
        F.col(line_col).alias("line"),
        valid.alias("valid"),
        fields["date"].alias("date"),
        fields["user_id"].try_cast("bigint").alias("user_id"),
        fields["session_id"].alias("session_id"),
        fields["page_id"].try_cast("bigint").alias("page_id"),
        time.cast("timestamp_ntz").alias("action_time"),
        _absent_text(fields["search_keyword"]).alias("search_keyword"),
        _absent_number(fields["click_category_id"].try_cast("bigint")).alias("click_category_id"),
        _absent_number(fields["click_product_id"].try_cast("bigint")).alias("click_product_id"),
        _absent_text(fields["order_category_ids"]).alias("order_category_ids"),
        _absent_text(fields["order_product_ids"]).alias("order_product_ids"),
        _absent_text(fields["pay_category_ids"]).alias("pay_category_ids"),
        _absent_text(fields["pay_product_ids"]).alias("pay_product_ids"),
        _absent_number(fields["city_id"].try_cast("bigint")).alias("city_id"),
    )
    if not keep_invalid:
        parsed = parsed.where("valid").drop("valid")
    action = (F.when(F.col("click_category_id").isNotNull(), "click")
              .when(F.col("order_category_ids").isNotNull(), "order")
              .when(F.col("pay_category_ids").isNotNull(), "pay"))
    items = (F.when(F.col("click_category_id").isNotNull(), F.array(F.col("click_category_id")))
             .when(F.col("order_category_ids").isNotNull(),
                   F.transform(F.split("order_category_ids", ",", -1), lambda x: x.try_cast("bigint")))
             .when(F.col("pay_category_ids").isNotNull(),
                   F.transform(F.split("pay_category_ids", ",", -1), lambda x: x.try_cast("bigint"))))
    return parsed.withColumns({"action": action, "category_ids": items})


def parse_ad_clicks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ad clicks from ``epoch_ms province city_id user_id ad_id`` lines.

    A line is valid when it splits on single spaces into exactly five fields
    and the ad is an integer.  Province text is kept exactly as given.
    """
    parts = F.split(F.col(line_col), " ", -1)
    ad = F.get(parts, 4)
    valid = (F.size(parts) == 5) & F.coalesce(is_integer_text(ad), F.lit(False))
    return (lines.where(valid)
            .select(F.get(parts, 0).try_cast("bigint").alias("epoch_ms"),
                    F.get(parts, 1).alias("province"),
                    F.get(parts, 2).try_cast("bigint").alias("city_id"),
                    F.get(parts, 3).try_cast("bigint").alias("user_id"),
                    ad.try_cast("bigint").alias("ad")))
