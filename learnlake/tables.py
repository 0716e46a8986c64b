"""Access to the landing tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landing tables: raw feeds, logs, message-queue records and typed lookups.
LANDING_TABLES = (
    "member_feed", "dim_feed", "answer_feed", "sale_feed",
    "action_log", "ad_click_log", "topic_records",
    "product_dim", "city_dim", "ip_blocks",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
