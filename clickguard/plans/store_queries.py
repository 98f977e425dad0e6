"""Jobs that keep the stored event log, subscriber list and scanner flags up to date.

A store is a folder that belongs to one job. Where a run can break off, the next one
finds either the old state or the new one, never a part of it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.literals import payload_json
from clickguard.operators import features, rules
from clickguard.plans import page_queries, pipeline
from clickguard.session import work_dir
from clickguard.sources import files, tables

log = logging.getLogger(__name__)


def payloads_to_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The event log with every payload as JSON text, written to ``out_dir`` with its quarantine.

    One pass writes a table with both. Rows whose payload is neither JSON nor a
    Python literal have 0 as ``readable`` and null ``properties`` there and keep
    their text as ``original``; ``unreadable_payloads`` lists them. The table has
    no partitions: for these, every task would first sort all its payloads.
    """
    out_dir = out_dir or work_dir(spark, "json_events")
    raw = pipeline.activity_log(spark, data_dir)
    read = raw.withColumnRenamed("properties", "original").withColumn("properties", payload_json("original"))
    readable = F.col("properties").isNotNull()
    out = read.select(*tables.ACTIVITY_LOG_SCHEMA.names, F.when(~readable, F.col("original")).alias("original"),
                      readable.cast("int").alias("readable"))
    files.write_parquet(out, out_dir)
    return _json_events(spark, out_dir).select(*tables.ACTIVITY_LOG_SCHEMA.names)


def unreadable_payloads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows whose payload ``payloads_to_json`` could not read: ``id`` and the ``original`` text."""
    return _json_events(spark, out_dir).where("readable = 0").select("id", "original")


def _json_events(spark: SparkSession, out_dir: str) -> DataFrame:
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in tables.ACTIVITY_LOG_SCHEMA]
    return spark.read.schema(", ".join([*columns, "original string", "readable int"])).parquet(out_dir)


def deleted_subscribers(pages: DataFrame) -> DataFrame:
    """Ids that the mail service no longer knows: the latest saved response has status 404."""
    # Of several responses at the same time, one 404 is enough.
    latest = pages.groupBy("subscriber_id").agg(F.max(F.struct("fetched_at", (F.col("status") == 404).alias("gone"))).alias("last"))
    return latest.where("last.gone").select("subscriber_id")


def purge_deleted_subscribers(spark: SparkSession, data_dir: str, store: str | None = None,
                              report_dir: str | None = None) -> DataFrame:
    """Remove the stored activity of deleted subscribers; returns the event log that is left.

    ``store`` holds numbered versions, of which readers take the newest. An empty
    one starts as the activity log without the deleted subscribers. Where the newest
    version holds some of their rows, the next is written without them, and only
    then are the older versions emptied. A run that breaks off loses nothing, and
    the next one finishes its work. ``report_dir`` gets the number of removed
    rows of each deleted id, without their content.
    """
    store = store or work_dir(spark, "purged_events")
    report_dir = report_dir or work_dir(spark, "purge_report")
    gone = files.materialize(spark, deleted_subscribers(tables.read_activity_pages(spark, data_dir)), "deleted_subscribers")
    version = files.latest_version(spark, store)
    events = pipeline.activity_log(spark, data_dir) if version is None else spark.read.parquet(f"{store}/v{version}")
    removed = events.join(gone, "subscriber_id", "left_semi").groupBy("subscriber_id").agg(F.count("*").alias("removed_rows"))
    files.write_parquet(removed, report_dir)
    total = spark.read.parquet(report_dir).agg(F.count("*").alias("ids"), F.sum("removed_rows").alias("rows")).first()
    if version is None or total["ids"]:
        version = 0 if version is None else version + 1
        left = events.join(gone, "subscriber_id", "left_anti").select(*tables.ACTIVITY_LOG_SCHEMA.names)
        files.write_parquet(left, f"{store}/v{version}")
    older = version - 1
    while older >= 0 and not spark.read.parquet(f"{store}/v{older}").isEmpty():
        files.write_parquet(spark.createDataFrame([], tables.ACTIVITY_LOG_SCHEMA), f"{store}/v{older}")
        older -= 1
    log.info("removed %d rows of %d deleted subscribers from %s", total["rows"] or 0, total["ids"], store)
    return spark.read.parquet(f"{store}/v{version}")


def _flags(spark: SparkSession, events: DataFrame) -> DataFrame:
    raw = files.materialize(spark, pipeline.raw_features_from_log(events), "raw_features")
    return rules.rule_label(features.fill_features(raw)).select("subscriber_id", "rule_bot")


def refresh_scanner_flags(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring list and event log up to date from saved pages and show whose scanner flag is new or changed.

    ``store`` holds the subscriber list, the event log, numbered versions of
    everyone's flags and the table of changes. The flags before are the newest
    version; without one they are computed from the stored log, and written,
    before new events arrive. So a run that broke off can be repeated, and a
    run without new pages finds every flag the same.
    """
    store = store or work_dir(spark, "flag_store")
    version = files.latest_version(spark, f"{store}/flags")
    if version is None:
        events = files.stored_table(spark, f"{store}/events")
        events = pipeline.activity_log(spark, data_dir) if events is None else events
        version = 0
        files.write_parquet(_flags(spark, events), f"{store}/flags/v0")
    subscribers = page_queries.refresh_subscriber_snapshot(spark, data_dir, f"{store}/subscribers")
    events = page_queries.append_activity_pages(spark, data_dir, f"{store}/events")
    files.write_parquet(_flags(spark, events), f"{store}/flags/v{version + 1}")
    before, after = (spark.read.parquet(f"{store}/flags/v{v}") for v in (version, version + 1))
    was, now = F.col("rule_before"), F.col("rule_bot")
    changes = subscribers.select("id", "email").join(after.withColumnRenamed("subscriber_id", "id"), "id") \
        .join(before.toDF("id", "rule_before"), "id", "left") \
        .withColumn("change", F.when(was.isNull(), "new").when(was < now, "raised").when(was > now, "cleared").otherwise("same"))
    files.write_parquet(changes.select("id", "email", "rule_before", "rule_bot", "change"), f"{store}/changes")
    return spark.read.parquet(f"{store}/changes")
