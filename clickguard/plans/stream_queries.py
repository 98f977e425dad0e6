"""Streaming jobs as queries: each runs in its own folder under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.session import work_dir
from clickguard.streaming import jobs


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the activity log continuously as it arrives (stopped and restarted once)."""
    return jobs.stream_clean_events(spark, data_dir, work_dir(spark, "stream_clean_events"))


def stream_subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled subscriber features kept current while the log streams in."""
    return jobs.stream_subscriber_features(spark, data_dir, work_dir(spark, "stream_features"))


def stream_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based scanner flags kept current while the log streams in."""
    return jobs.stream_rule_flags(spark, data_dir, work_dir(spark, "stream_rule_flags"))


def stream_activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved activity pages ingested as a stream into the event log (stopped and restarted once)."""
    return jobs.stream_activity_pages(spark, data_dir, work_dir(spark, "stream_activity_pages"))
