"""Ingest saved API pages: the subscriber table, the event log, snapshot upserts and merges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import subscribers
from clickguard.plans import pipeline
from clickguard.sources import files, pages, tables
from clickguard.session import work_dir

log = logging.getLogger(__name__)


def ingest_subscriber_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved list pages to the active subscriber table, written (replacing the previous one)."""
    out_dir = out_dir or work_dir(spark, "active_subscribers")
    subs = pages.subscribers_from_pages(tables.read_subscriber_pages(spark, data_dir))
    files.write_parquet(subs, out_dir)
    return spark.read.parquet(out_dir)


def activity_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber, how the saved activity fetch went: pages, events, end status, retries."""
    return pages.activity_fetch_summary(tables.read_activity_pages(spark, data_dir))


def ingest_activity_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved activity pages to the raw event log, written, plus the list of fetches that stopped on an error."""
    out_dir = out_dir or work_dir(spark, "ingested_activity")
    raw = tables.read_activity_pages(spark, data_dir)
    summary = pages.activity_fetch_summary(raw)
    failed = summary.where(F.col("end_status").isNotNull() & (F.col("end_status") != 200)).select("subscriber_id", "end_status")
    files.write_parquet(failed, f"{out_dir}/failed_fetches")
    files.write_parquet(pages.events_from_pages(raw), f"{out_dir}/events")
    return spark.read.parquet(f"{out_dir}/events")


def refresh_subscriber_snapshot(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the latest subscriber pages into the stored subscriber table by id.

    The store holds numbered versions; each refresh writes the next version
    from the newest one, so a reader always sees a complete table. An empty store
    starts with the subscriber export. Applying the same pages twice gives the
    same table.
    """
    store = store or work_dir(spark, "subscriber_store")
    version = files.latest_version(spark, store)
    if version is None:
        version = 0
        files.write_parquet(pipeline.subscriber_table(spark, data_dir).select(*pages.SNAPSHOT_COLUMNS), f"{store}/v0")
    current = spark.read.parquet(f"{store}/v{version}")
    updated = pages.upsert_snapshot(current, tables.read_subscriber_pages(spark, data_dir))
    files.write_parquet(updated, f"{store}/v{version + 1}")
    return spark.read.parquet(f"{store}/v{version + 1}")


def plan_activity_fetch(spark: SparkSession, data_dir: str, store: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The subscribers whose activity the next fetch has to collect, and why; written as a table.

    The subscriber list in ``store`` is refreshed first. Of its eligible
    subscribers, those whose last fetch broke off ('failed'), who were never
    fetched ('missing') or whose counters moved after it ('changed') are listed
    with the first reason that holds. The mail service no longer knows
    subscribers whose fetch ended with status 404, so they are left out.
    """
    out_dir = out_dir or work_dir(spark, "activity_fetch_plan")
    counters = ("sent", "opens_count", "clicks_count")
    listed = subscribers.eligible(refresh_subscriber_snapshot(spark, data_dir, store)).select("id", *counters)
    fetched = tables.read_activity_pages(spark, data_dir)
    outcomes = pages.activity_fetch_summary(fetched).select(F.col("subscriber_id").alias("id"), "complete", "end_status")
    fetch_times = fetched.where("page = 1").groupBy(F.col("subscriber_id").alias("id")).agg(F.max("fetched_at").alias("fetched_at"))
    list_times = pages.subscriber_records(tables.read_subscriber_pages(spark, data_dir)) \
        .groupBy("id").agg(F.max("fetched_at").alias("listed_at"))
    logged = pipeline.activity_log(spark, data_dir).select(F.col("subscriber_id").alias("id"), F.lit(True).alias("logged")).distinct()
    before = pipeline.subscriber_table(spark, data_dir).select("id", F.struct(*counters).alias("before"))
    known = listed
    for part in (outcomes, fetch_times, list_times, logged, before):
        known = known.join(part, "id", "left")
    changed = F.col("listed_at").isNotNull() & ~F.struct(*counters).eqNullSafe(F.col("before")) \
        & (F.col("fetched_at").isNull() | (F.col("fetched_at") <= F.col("listed_at")))
    reason = F.when(~F.col("complete"), "failed").when(F.col("complete").isNull() & F.col("logged").isNull(), "missing") \
        .when(changed, "changed")
    plan = known.where("end_status is null or end_status <> 404").select("id", reason.alias("reason")).where("reason is not null")
    files.write_parquet(plan, out_dir)
    return spark.read.parquet(out_dir)


def append_activity_pages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge page events into the stored event log by event id; a rerun adds nothing.

    An empty store starts as the activity log; events whose id it lacks are
    appended as new files, and the number added is logged.
    """
    store = store or work_dir(spark, "event_store")
    if files.stored_table(spark, store) is None:
        files.write_parquet(pipeline.activity_log(spark, data_dir).select(*pages.EVENT_COLUMNS), store)
    new_events = pages.events_from_pages(tables.read_activity_pages(spark, data_dir))
    added = append_events(spark, store, new_events)
    log.info("appended %d new events to %s", added, store)
    return spark.read.parquet(store)


def append_events(spark: SparkSession, store: str, new_events: DataFrame) -> int:
    """Append to the parquet event log at ``store`` the events whose id it does not hold yet."""
    stored = spark.read.parquet(store)
    added, _ = pages.append_new_events(stored, new_events)
    staged = files.materialize(spark, added, "event_append")
    count = staged.count()
    if count:
        staged.write.mode("append").parquet(store)
    return count
