"""Feature, fill, rule and summary queries.

The raw subscriber feature table is computed once per query and written to
the work folder; fills, rules and summaries read that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.functions.columns import ctor
from clickguard.operators import features, profile, rules, sessions, stats
from clickguard.plans import pipeline
from clickguard.sources import files
from clickguard.session import work_dir

FEATURE_QS = (0.5, 0.97, 0.99)


def subscriber_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw log to four filled timing features per subscriber, written as the feature table."""
    out_dir = out_dir or work_dir(spark, "subscriber_features")
    files.write_parquet(pipeline.feature_table(spark, data_dir), out_dir)
    return spark.read.parquet(out_dir)


def approx_subscriber_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled features whose quantile fills come from ``percentile_approx`` (for very large lists)."""
    return pipeline.feature_table(spark, data_dir, approximate=True)


def _quantile_rows(spark, values: dict, qs) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("q", T.DoubleType()),
                           T.StructField("value", T.DoubleType())])
    rows = [(f, float(q), values[f][float(q)]) for f in sessions.FEATURES for q in qs]
    return spark.createDataFrame(rows, schema)


def feature_quantiles(spark: SparkSession, data_dir: str, qs=FEATURE_QS) -> DataFrame:
    """Exact median, 97th and 99th percentiles of each raw feature (the figures behind the fills)."""
    raw = pipeline.raw_feature_table(spark, data_dir)
    return _quantile_rows(spark, stats.column_quantiles(raw, sessions.FEATURES, qs), qs)


def approx_feature_quantiles(spark: SparkSession, data_dir: str, qs=FEATURE_QS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each raw feature, rank error about 1/``accuracy``."""
    raw = pipeline.raw_feature_table(spark, data_dir, materialize=False)
    return _quantile_rows(spark, stats.approx_column_quantiles(raw, sessions.FEATURES, qs, accuracy), qs)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the four features before and after filling."""
    raw = pipeline.raw_feature_table(spark, data_dir)
    filled = features.fill_features(raw)
    staged = stats.to_long(raw, sessions.FEATURES, [], "feature", "value").withColumn("stage", F.lit("raw")).unionByName(
        stats.to_long(filled, sessions.FEATURES, [], "feature", "value").withColumn("stage", F.lit("filled")))
    return profile.describe(staged, ["stage", "feature"])


def feature_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features are missing together before filling, with a count and mean before-open share."""
    raw = pipeline.raw_feature_table(spark, data_dir, materialize=False)
    return raw.groupBy(
        F.col("opn_to_first_clk_gap_avg").isNull().alias("gap_null"),
        F.col("min_clk_sec_gap_avg").isNull().alias("min_gap_null"),
        F.col("click_counts_avg").isNull().alias("clicks_null"),
    ).agg(F.count(F.lit(1)).alias("subscribers"), F.avg("clks_b4_opn_prop").alias("mean_b4_open"))


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Subscribers in ``bins`` equal-width bins of each filled feature, empty bins included."""
    filled = pipeline.feature_table(spark, data_dir)
    long_df = stats.to_long(filled, sessions.FEATURES, [], "feature", "value")
    return profile.histogram(long_df, "value", bins, group="feature")


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's four rule flags, ``rule_bot`` and its copy ``ver_b_bot``."""
    return pipeline.rule_labels(spark, data_dir)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers caught by each threshold rule and by any rule, with their share."""
    return rules.rule_hits(pipeline.rule_labels(spark, data_dir))


def scanner_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers that behave like mail scanners, their features and the rules that caught them."""
    labelled = pipeline.rule_labels(spark, data_dir, keep_features=True).where(F.col("rule_bot") == 1)
    subs = pipeline.subscriber_table(spark, data_dir).select(
        F.col("id").alias("_sid"), "email", ctor(F.col("clicks_count"), F.col("opens_count")).alias("ctor"))
    joined = labelled.join(subs, labelled["subscriber_id"] == subs["_sid"], "left")
    return joined.select("subscriber_id", "email", "ctor", *sessions.FEATURES, rules.rules_met().alias("rules"))


def clean_ctor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list's click-to-open rate before and after removing rule-flagged subscribers."""
    labels = pipeline.rule_labels(spark, data_dir).select(F.col("subscriber_id").alias("id"), "rule_bot")
    elig = pipeline.subscriber_table(spark, data_dir).where(
        (F.col("sent") > 0) & ~((F.col("opens_count") == 0) & (F.col("clicks_count") == 0)))
    joined = elig.select("id", "opens_count", "clicks_count").join(labels, "id", "left")
    flagged = F.coalesce(F.col("rule_bot"), F.lit(0)) == 1
    agg = joined.agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(flagged).alias("flagged"),
        F.sum("clicks_count").alias("_c"), F.sum("opens_count").alias("_o"),
        F.sum(F.when(~flagged, F.col("clicks_count"))).alias("_cc"),
        F.sum(F.when(~flagged, F.col("opens_count"))).alias("_co"),
    )
    def rate(clicks, opens):
        return F.when(F.col(opens) > 0, F.lit(100.0) * F.col(clicks).cast("double") / F.col(opens).cast("double"))

    return agg.select(F.col("eligible").cast("long"), F.col("flagged").cast("long"),
                      rate("_c", "_o").alias("reported_ctor"), rate("_cc", "_co").alias("clean_ctor"))


def rule_flags_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rule-flagged subscribers per sign-up source (null source for unknown subscribers)."""
    labels = pipeline.rule_labels(spark, data_dir)
    subs = pipeline.subscriber_table(spark, data_dir).select(F.col("id").alias("_sid"), "source")
    joined = labels.join(subs, labels["subscriber_id"] == subs["_sid"], "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("rule_bot").cast("long").alias("flagged")
    ).withColumn("share", F.col("flagged") / F.col("subscribers"))


def features_with_ctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled features with each subscriber's click-to-open rate (null when unknown)."""
    return pipeline.features_with_ctor(spark, data_dir)


def _rule_label_metrics_input(spark, data_dir):
    labels = pipeline.rule_labels(spark, data_dir)
    return labels.select("subscriber_id", F.lit("all").alias("split"), F.col("rule_bot").alias("label"),
                         F.col("r_fast_click_gap").alias("prediction"))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 for class 1; fixed input: rule_bot against the click-gap rule."""
    from clickguard.operators.evaluate import binary_metrics as metrics
    return metrics(_rule_label_metrics_input(spark, data_dir), "label", "prediction", "split")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two counts of actual against predicted; fixed input as in ``binary_metrics``."""
    from clickguard.operators.evaluate import confusion_matrix as matrix
    return matrix(_rule_label_metrics_input(spark, data_dir), "label", "prediction")


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged and unflagged counts and the share flagged; fixed input: rule_bot as the score."""
    from clickguard.operators.evaluate import score_summary as summary
    return summary(pipeline.rule_labels(spark, data_dir).withColumnRenamed("rule_bot", "bot_score"))


def sample_subscriber_features(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Features of a subscriber sample only, with fill values taken from that sample.

    ``ids`` holds an ``id`` column (default: the prepared tier sample, which
    fails on short tiers). The
    log is restricted to those subscribers with a semi join before any
    feature work.
    """
    if ids is None:
        from clickguard.plans.subscriber_queries import prepare_subscriber_sample
        ids = prepare_subscriber_sample(spark, data_dir)
    log = pipeline.activity_log(spark, data_dir)
    sampled = log.join(ids.select(F.col("id").alias("subscriber_id")).distinct(), "subscriber_id", "left_semi")
    raw = files.materialize(spark, pipeline.raw_features_from_log(sampled), "sample_raw_features")
    out_dir = out_dir or work_dir(spark, "sample_features")
    files.write_parquet(features.fill_features(raw), out_dir)
    return spark.read.parquet(out_dir)

