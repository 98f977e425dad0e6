"""Audit and cleaning queries over the raw activity log.

Each query takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected except a few scalars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.columns import parse_time, parse_time_strict
from clickguard.functions.payload import with_payload_ids
from clickguard.operators import clean, profile, sessions
from clickguard.plans import pipeline
from clickguard.sources import files, tables
from clickguard.session import work_dir


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per (event category, event name), most frequent first."""
    log = pipeline.activity_log(spark, data_dir)
    return profile.value_counts(log, ["subject_type", "log_name"])


def distinct_event_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct event names seen under each event category."""
    log = pipeline.activity_log(spark, data_dir)
    return profile.distinct_values_sorted(log, "subject_type", "log_name", "log_names")


def _stage_rows(log: DataFrame) -> DataFrame:
    """Every log row tagged with the cleaning stages it survives (only open/click payloads are parsed)."""
    is_oc = F.col("subject_type").isin(*clean.OPEN_CLICK_TYPES)
    parsed = with_payload_ids(log.select("subscriber_id", "subject_type",
                                         F.when(is_oc, F.col("properties")).alias("properties")))
    campaign = is_oc & F.coalesce(F.col("parse_ok") & F.col("campaign_id").isNotNull(), F.lit(False))
    return parsed.select("subscriber_id", is_oc.alias("_oc"), campaign.alias("_cmp"))


def _stage_table(agg: DataFrame) -> DataFrame:
    """One row per stage from the single row with rows and subscribers of all stages."""
    stages = F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("rows"), F.col("raw_subs").alias("subscribers")),
        F.struct(F.lit("opens_clicks").alias("stage"), F.col("oc_rows").alias("rows"), F.col("oc_subs").alias("subscribers")),
        F.struct(F.lit("campaign").alias("stage"), F.col("cmp_rows").alias("rows"), F.col("cmp_subs").alias("subscribers")),
    )
    return agg.select(F.inline(stages)).select("stage", F.col("rows").cast("long"), F.col("subscribers").cast("long"))


def distinct_subscriber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct subscribers after each cleaning stage (raw, opens/clicks, campaign).

    The log becomes one row per subscriber first, so counting moves no more than those rows.
    """
    per_subscriber = _stage_rows(pipeline.activity_log(spark, data_dir)).groupBy("subscriber_id").agg(
        F.count("*").alias("raw"), F.count_if("_oc").alias("oc"), F.count_if("_cmp").alias("cmp"))
    known = F.col("subscriber_id").isNotNull()
    return _stage_table(per_subscriber.agg(*[c for stage in ("raw", "oc", "cmp") for c in (
        F.coalesce(F.sum(stage), F.lit(0)).alias(f"{stage}_rows"), F.count_if(known & (F.col(stage) > 0)).alias(f"{stage}_subs"))]))


def approx_distinct_subscribers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """As ``distinct_subscriber_counts`` with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    staged, sid = _stage_rows(pipeline.activity_log(spark, data_dir)), F.col("subscriber_id")
    return _stage_table(staged.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.approx_count_distinct(sid, rsd).alias("raw_subs"),
        F.count_if("_oc").alias("oc_rows"), F.approx_count_distinct(F.when(F.col("_oc"), sid), rsd).alias("oc_subs"),
        F.count_if("_cmp").alias("cmp_rows"), F.approx_count_distinct(F.when(F.col("_cmp"), sid), rsd).alias("cmp_subs")))


def _open_click_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.open_click_payloads(pipeline.activity_log(spark, data_dir))


def automation_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers engaging with automated mail, and how many of them also with campaigns.

    One aggregate per subscriber (partial aggregation before the shuffle)
    replaces the semi join: a subscriber is in the overlap when it has both
    kinds of open/click row.
    """
    oc = _open_click_ids(spark, data_dir)
    per_sub = oc.groupBy("subscriber_id").agg(
        F.max(F.col("automation_id").isNotNull().cast("int")).alias("_auto"),
        F.max(F.col("campaign_id").isNotNull().cast("int")).alias("_cmp"),
    )
    subs = per_sub.agg(
        F.sum("_auto").alias("automation_subscribers"),
        F.count_if((F.col("_auto") == 1) & (F.col("_cmp") == 1)).alias("also_campaign"),
    )
    rows = oc.agg(
        F.count_distinct("automation_id").alias("automation_ids"),
        F.count_if(F.col("campaign_id") == F.col("automation_id")).alias("same_id_rows"),
    )
    # Two one-row aggregates, stacked and folded into one row.
    null = F.lit(None).cast("long")
    stacked = rows.select("automation_ids", "same_id_rows", null.alias("automation_subscribers"), null.alias("also_campaign")) \
        .unionByName(subs.select(null.alias("automation_ids"), null.alias("same_id_rows"), "automation_subscribers", "also_campaign"))
    joined = stacked.agg(*[F.max(c).alias(c) for c in ("automation_ids", "same_id_rows", "automation_subscribers", "also_campaign")])
    return joined.select(
        F.col("automation_ids").cast("long"),
        F.coalesce(F.col("automation_subscribers"), F.lit(0)).cast("long").alias("automation_subscribers"),
        F.col("also_campaign").cast("long"),
        F.col("same_id_rows").cast("long"),
    )


def automation_events_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and click rows per (subscriber, automation); rows without an automation id left out."""
    oc = _open_click_ids(spark, data_dir).where(F.col("automation_id").isNotNull())
    return oc.groupBy("subscriber_id", "automation_id").agg(F.count(F.lit(1)).alias("rows"))


def repeated_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often supposed keys repeat: event ids, subject ids and subscriber emails."""
    log = pipeline.activity_log(spark, data_dir)
    subs = pipeline.subscriber_table(spark, data_dir)
    parts = [
        profile.repeat_counts(log, "activity_log", "id"),
        profile.repeat_counts(log, "activity_log", "subject_id"),
        profile.repeat_counts(subs, "subscribers", "email"),
    ]
    return reduce(DataFrame.unionByName, parts)


def created_updated_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every event's updated time equals its created time (as parsed times)."""
    log = pipeline.activity_log(spark, data_dir)
    return profile.column_agreement(log, parse_time(F.col("created_at")), parse_time(F.col("updated_at")))


def event_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts for each cleaning condition, to check the filters against their predicates."""
    log = pipeline.activity_log(spark, data_dir)
    parsed = with_payload_ids(log.select("subject_type", "properties"))
    is_oc = F.col("subject_type").isin(*clean.OPEN_CLICK_TYPES)
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_oc).alias("open_click_rows"),
        F.count_if(is_oc & F.col("campaign_id").isNotNull()).alias("campaign_rows"),
        F.count_if(is_oc & F.col("automation_id").isNotNull()).alias("automation_rows"),
        F.count_if(~F.col("parse_ok")).alias("unparsable_rows"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column by column shape and completeness of the subscriber export and the activity log."""
    return profile.table_profile(pipeline.subscriber_table(spark, data_dir), "subscribers").unionByName(
        profile.table_profile(pipeline.activity_log(spark, data_dir), "activity_log"))


def event_log_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in time order (top-n: each task keeps only its own first n)."""
    log = pipeline.activity_log(spark, data_dir)
    return log.orderBy("created_at", "id", "properties").limit(n)


def subscriber_activity_lookup(spark: SparkSession, data_dir: str, subscriber_id: int | None = None) -> DataFrame:
    """All raw rows of one subscriber, newest first; the filter reaches the parquet scan.

    Without an id, the subscriber with the most rows is looked up.
    """
    log = pipeline.activity_log(spark, data_dir)
    if subscriber_id is None:
        top = log.groupBy("subscriber_id").count().orderBy(F.desc("count"), "subscriber_id").first()
        subscriber_id = top["subscriber_id"] if top else -1
    return log.where(F.col("subscriber_id") == F.lit(int(subscriber_id)).cast("long")).orderBy(
        F.desc("created_at"), F.asc("id"))


def extract_payload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """campaign_id and automation_id read from every raw payload, with a parse flag."""
    log = pipeline.activity_log(spark, data_dir)
    return with_payload_ids(log.select("id", "subject_type", "properties")).select(
        "id", "subject_type", "campaign_id", "automation_id", "parse_ok")


def opens_clicks_filter(spark: SparkSession, data_dir: str, types=clean.OPEN_CLICK_TYPES) -> DataFrame:
    """Raw rows of the given event categories only (default opens and clicks), unchanged."""
    return clean.keep_event_types(pipeline.activity_log(spark, data_dir), types)


def clean_activity_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean campaign opens and clicks, written with a quarantine of unparsable payloads.

    One pass over the log writes a table partitioned by outcome under
    ``out_dir`` (default: a fresh work folder): ``outcome=clean`` is the event
    table, ``outcome=quarantine`` the rows whose payload does not parse, with
    their id. Returns the clean events read back.
    """
    out_dir = out_dir or work_dir(spark, "clean_activity_log")
    outcomes = clean.cleaning_outcomes(pipeline.activity_log(spark, data_dir))
    # Static overwrite: a run without quarantined rows also replaces an earlier quarantine.
    outcomes.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(out_dir)
    return _outcome(spark, out_dir, "clean").select(*clean.CLEAN_EVENT_COLUMNS)


def _outcome(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    """Rows of one outcome; none where no row had it."""
    return spark.read.schema(clean.OUTCOME_SCHEMA).parquet(out_dir).where(F.col("outcome") == outcome)


def clean_activity_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows written by ``clean_activity_log`` into ``out_dir``."""
    return _outcome(spark, out_dir, "quarantine").select("id", "subscriber_id", "subject_type", "properties")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times parsed from text; an invalid time fails the query naming its row id."""
    log = pipeline.activity_log(spark, data_dir)
    return log.select(
        "id",
        parse_time_strict(F.col("created_at"), F.col("id"), "created_at").alias("created_at"),
        parse_time_strict(F.col("updated_at"), F.col("id"), "updated_at").alias("updated_at"),
    )


def sorted_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events in (subscriber, email, time) order, nulls last (a range-partitioned sort)."""
    events = pipeline.clean_events(spark, data_dir)
    return events.orderBy(F.asc_nulls_last("subscriber_id"), F.asc_nulls_last("email_id"), F.asc_nulls_last("event_time"))


def activity_without_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers in the activity log with no subscriber row: raw rows and clean events each.

    The log is reduced to one row per subscriber before the anti join, so the
    join shuffles subscribers, not events.
    """
    staged = _stage_rows(pipeline.activity_log(spark, data_dir))
    per_sub = staged.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_if("_cmp").alias("clean_events"))
    subs = pipeline.subscriber_table(spark, data_dir).select(F.col("id").alias("subscriber_id"))
    return per_sub.join(subs, "subscriber_id", "left_anti").select(
        "subscriber_id", F.col("log_rows").cast("long"), F.col("clean_events").cast("long"))


def eligible_without_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible subscribers the scoring run cannot score: no clean campaign open or click."""
    staged = _stage_rows(pipeline.activity_log(spark, data_dir))
    per_sub = staged.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_if("_cmp").alias("_clean"))
    elig = pipeline.eligible_subscribers(spark, data_dir).select("id", "ctor")
    joined = elig.join(per_sub, elig["id"] == per_sub["subscriber_id"], "left")
    return joined.where(F.coalesce(F.col("_clean"), F.lit(0)) == 0).select(
        "id", "ctor", F.coalesce(F.col("log_rows"), F.lit(0)).cast("long").alias("log_rows"))


def activity_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw log as a headered CSV folder and read it back with the log's schema."""
    out_dir = out_dir or work_dir(spark, "activity_csv")
    files.write_csv(pipeline.activity_log(spark, data_dir), out_dir)
    return files.read_csv(spark, out_dir, tables.ACTIVITY_LOG_SCHEMA)


def click_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the previous click in the same email session, for every clean click."""
    return sessions.click_gaps(pipeline.clean_events(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per email session with first times and the four session measures, written as a table."""
    out_dir = out_dir or work_dir(spark, "sessions")
    files.write_parquet(sessions.session_measures(pipeline.clean_events(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)



# Expected-result SQL (DuckDB dialect, tables as views by name) for the queries whose
# result SQL states exactly; the tests compare each query with its statement.

EVENT_TYPE_COUNTS_SQL = """
SELECT subject_type, log_name, count(*) AS rows
FROM activity_log
GROUP BY subject_type, log_name
ORDER BY rows DESC, subject_type, log_name
"""

DISTINCT_EVENT_CATEGORIES_SQL = """
SELECT subject_type,
       coalesce(list_sort(list_distinct(list(log_name) FILTER (WHERE log_name IS NOT NULL))), []) AS log_names
FROM activity_log
GROUP BY subject_type
"""

REPEATED_KEY_COUNTS_SQL = """
SELECT 'activity_log' AS "table", 'id' AS "column", count(*) AS rows,
       count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS repeats
FROM activity_log
UNION ALL
SELECT 'activity_log', 'subject_id', count(*),
       count(DISTINCT subject_id) + max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT subject_id) - max(CASE WHEN subject_id IS NULL THEN 1 ELSE 0 END)
FROM activity_log
UNION ALL
SELECT 'subscribers', 'email', count(*),
       count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT email) - max(CASE WHEN email IS NULL THEN 1 ELSE 0 END)
FROM subscribers
"""

CREATED_UPDATED_AGREEMENT_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
                              = try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')) AS equal_rows,
       count(*) = count(*) FILTER (WHERE try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
                                         = try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')) AS all_equal
FROM activity_log
"""

EVENT_LOG_PREVIEW_SQL = """
SELECT * FROM activity_log ORDER BY created_at, id, properties LIMIT 5
"""

OPENS_CLICKS_FILTER_SQL = """
SELECT * FROM activity_log WHERE subject_type IN ('opens', 'clicks')
"""

PARSE_EVENT_TIMES_SQL = """
SELECT id, strptime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM activity_log
"""
