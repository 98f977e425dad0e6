"""Queries over the subscriber export: rates, tiers, dedupe, profiles and the tier sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.columns import DEFAULT_TIER_CUTOFF
from clickguard.operators import profile, sampling, stats, subscribers
from clickguard.plans import pipeline
from clickguard.sources import files
from clickguard.session import work_dir

# Column order of the prepared tier sample.
SAMPLE_OUTPUT = ("id", "email", "source", "sent", "opens_count", "clicks_count", "open_rate", "click_rate",
                 "subscribed_at", "ctor", "tier")


def subscriber_ctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-to-open rate of every subscriber row (emails not merged)."""
    subs = subscribers.with_ctor(pipeline.subscriber_table(spark, data_dir))
    return subs.select("id", "opens_count", "clicks_count", "ctor")


def ctor_tiers(spark: SparkSession, data_dir: str, cutoff: float = DEFAULT_TIER_CUTOFF) -> DataFrame:
    """Suspicion tier of every subscriber by click-to-open rate."""
    subs = subscribers.with_tier(subscribers.with_ctor(pipeline.subscriber_table(spark, data_dir)), cutoff)
    return subs.select("id", "ctor", "tier")


def dedupe_subscribers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subscriber per exact email value (nulls one group), the smallest id."""
    subs = pipeline.subscriber_table(spark, data_dir)
    return subscribers.dedupe_first(subs, ("email",), ("id",)).select(*subs.columns)


def eligible_subscriber_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Subscribers whose activity is to be collected, written as the id list for the fetch."""
    elig = pipeline.eligible_subscribers(spark, data_dir).select("id", "sent", "opens_count", "clicks_count", "ctor")
    out_dir = out_dir or work_dir(spark, "eligible_ids")
    files.write_csv(elig.select("id"), out_dir)
    return elig


def subscriber_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters and rates of eligible subscribers in long form (nulls and infinity kept)."""
    elig = pipeline.eligible_subscribers(spark, data_dir)
    return stats.to_long(elig, subscribers.METRIC_COLUMNS, ["id"], "variable", "value")


def subscriber_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe counters and rates of eligible subscribers, overall and per tier (finite values)."""
    return describe_metrics(pipeline.eligible_with_tier(spark, data_dir))


def describe_metrics(elig: DataFrame) -> DataFrame:
    """Describe the counters and rates of subscribers with a ``tier``, overall and per tier (finite values)."""
    long_df = stats.to_long(elig, subscribers.METRIC_COLUMNS, ["tier"], "variable", "value")
    both = long_df.unionByName(long_df.withColumn("tier", F.lit("all")))
    return profile.describe(both.where(F.col("tier").isNotNull()), ["tier", "variable"], finite_only=True)


def ctor_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Eligible subscribers in equal-width click-to-open-rate bins (finite rates)."""
    return profile.histogram(pipeline.eligible_subscribers(spark, data_dir), "ctor", bins)


def sent_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Eligible subscribers in equal-width bins of campaigns sent."""
    return profile.histogram(pipeline.eligible_subscribers(spark, data_dir), "sent", bins)


def metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures for the counters and rates of eligible subscribers."""
    elig = pipeline.eligible_subscribers(spark, data_dir)
    return profile.box_stats(stats.to_long(elig, subscribers.METRIC_COLUMNS, [], "variable", "value"))


def prepare_subscriber_sample(spark: SparkSession, data_dir: str, quotas: dict | None = None, seed: int = 42,
                              on_short: str = "error", out_dir: str | None = None) -> DataFrame:
    """Clean the export (dedupe emails, eligible rows, parsed date, tiers) and draw the tier sample.

    The sample is written to ``out_dir`` (default: a fresh work folder) and
    read back. A tier shorter than its quota fails the job unless
    ``on_short='take_all'``.
    """
    quotas = quotas or sampling.DEFAULT_QUOTAS
    cleaned = files.materialize(spark, subscribers.clean_export(pipeline.subscriber_table(spark, data_dir)), "clean_export")
    sample = sampling.stratified_sample(cleaned, "tier", quotas, "id", seed, on_short).select(*SAMPLE_OUTPUT)
    out_dir = out_dir or work_dir(spark, "subscriber_sample")
    files.write_parquet(sample, out_dir)
    return spark.read.parquet(out_dir)


def stratified_tier_sample(spark: SparkSession, data_dir: str, quotas: dict | None = None, seed: int = 42,
                           on_short: str = "error") -> DataFrame:
    """Exact-size tier sample of filled features with ctor, as the scoring run draws it."""
    quotas = quotas or sampling.DEFAULT_QUOTAS
    feats = files.materialize(spark, subscribers.with_tier(pipeline.features_with_ctor(spark, data_dir)), "features_ctor")
    return sampling.stratified_sample(feats, "tier", quotas, "subscriber_id", seed, on_short)


def sample_tier_ranges(spark: SparkSession, data_dir: str, sample: DataFrame | None = None) -> DataFrame:
    """Size and click-to-open range of each tier of ``sample`` (default: the prepared one, which fails on short tiers)."""
    if sample is None:
        sample = prepare_subscriber_sample(spark, data_dir)
    out = sample.where(F.col("tier").isin("low", "mid", "high")).groupBy("tier").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ctor").alias("min_ctor"), F.max("ctor").alias("max_ctor"))
    return out.select("tier", F.col("rows").cast("long"), "min_ctor", "max_ctor")


# Expected-result SQL (DuckDB dialect, tables as views by name) for the queries whose
# result SQL states exactly; the tests compare each query with its statement.

_CTOR_SQL = """CASE WHEN opens_count = 0 AND clicks_count = 0 THEN NULL
            WHEN opens_count = 0 THEN 'Infinity'::DOUBLE
            ELSE clicks_count::DOUBLE / opens_count * 100 END"""

SUBSCRIBER_CTOR_SQL = f"""
SELECT id, opens_count, clicks_count, {_CTOR_SQL} AS ctor FROM subscribers
"""

CTOR_TIERS_SQL = f"""
WITH r AS (SELECT id, {_CTOR_SQL} AS ctor FROM subscribers)
SELECT id, ctor,
       CASE WHEN ctor = 0 THEN 'low' WHEN ctor > 0 AND ctor < 65 THEN 'mid' WHEN ctor >= 65 THEN 'high' END AS tier
FROM r
"""

DEDUPE_SUBSCRIBERS_BY_EMAIL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY id) AS rn FROM subscribers
) WHERE rn = 1
"""

ELIGIBLE_SUBSCRIBER_LIST_SQL = f"""
SELECT id, sent, opens_count, clicks_count, ctor FROM (
  SELECT *, {_CTOR_SQL} AS ctor FROM subscribers
) WHERE sent > 0 AND ctor IS NOT NULL
"""

SUBSCRIBER_METRICS_LONG_SQL = f"""
WITH e AS (
  SELECT *, {_CTOR_SQL} AS ctor FROM subscribers
), k AS (SELECT * FROM e WHERE sent > 0 AND ctor IS NOT NULL)
SELECT id, 'sent' AS variable, sent::DOUBLE AS value FROM k
UNION ALL SELECT id, 'opens_count', opens_count::DOUBLE FROM k
UNION ALL SELECT id, 'clicks_count', clicks_count::DOUBLE FROM k
UNION ALL SELECT id, 'open_rate', open_rate FROM k
UNION ALL SELECT id, 'click_rate', click_rate FROM k
UNION ALL SELECT id, 'ctor', ctor FROM k
"""

SAMPLE_TIER_COUNTS_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY id) AS rn FROM subscribers),
e AS (SELECT *, {_CTOR_SQL} AS ctor FROM d WHERE rn = 1)
SELECT CASE WHEN ctor = 0 THEN 'low' WHEN ctor < 65 THEN 'mid' ELSE 'high' END AS tier, count(*) AS rows
FROM e WHERE sent > 0 AND ctor IS NOT NULL GROUP BY 1
"""
