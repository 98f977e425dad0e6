"""Input tables with explicit schemas.

All readers take the folder holding the tables as an argument. Explicit
schemas keep 18-digit ids as ``bigint`` (never through a double) and let the
parquet scan prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBSCRIBERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("sent", T.LongType()),
    T.StructField("opens_count", T.LongType()),
    T.StructField("clicks_count", T.LongType()),
    T.StructField("open_rate", T.DoubleType()),
    T.StructField("click_rate", T.DoubleType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("subscribed_at", T.StringType()),
    T.StructField("unsubscribed_at", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("fields", T.StringType()),
    T.StructField("groups", T.StringType()),
    T.StructField("opted_in_at", T.StringType()),
    T.StructField("optin_ip", T.StringType()),
])

ACTIVITY_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("log_name", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("subject_type", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("subscriber_id", T.LongType()),
])

SUBSCRIBER_PAGES_SCHEMA = T.StructType([
    T.StructField("request_cursor", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

ACTIVITY_PAGES_SCHEMA = T.StructType([
    T.StructField("subscriber_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "subscribers": SUBSCRIBERS_SCHEMA,
    "activity_log": ACTIVITY_LOG_SCHEMA,
    "subscriber_pages": SUBSCRIBER_PAGES_SCHEMA,
    "activity_pages": ACTIVITY_PAGES_SCHEMA,
}


# Columns whose hash spreads a table's rows evenly (no hot key among them).
SPREAD_KEYS = {
    "subscribers": ("id",),
    "activity_log": ("id",),
    "subscriber_pages": ("request_cursor", "fetched_at"),
    "activity_pages": ("subscriber_id", "page", "fetched_at"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, keys) -> DataFrame:
    """Hash-spread a scan that yields fewer tasks than the cluster has cores.

    A table stored as one large row group scans in one task, leaving the
    payload parsing single-threaded. Large tables split into many tasks on
    their own, so this never adds a shuffle to them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_table(spark: SparkSession, base_dir: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read one of the input tables from ``base_dir`` with its explicit schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return spread(df, SPREAD_KEYS[name]) if spread_small else df


def read_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscribers")


def read_activity_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_log")


def read_subscriber_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriber_pages")


def read_activity_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activity_pages")
