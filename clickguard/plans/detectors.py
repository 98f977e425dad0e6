"""Labelling, training and scoring jobs.

``train_detectors`` labels a tier sample two ways (threshold rules, and
k-means clusters agreeing with the rules), then splits, trains and evaluates
one balanced random forest per label version. ``score_population`` builds the
features of every subscriber with campaign activity, draws the tier sample,
trains the rule-label forest and scores everyone.

Training happens on the sample, whose size the quotas bound; the feature
table and the scores are full-size DataFrames that never leave the cluster.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import cluster, evaluate, forest, rules, sampling, subscribers
from clickguard.operators.sessions import CLUSTER_FEATURES, FEATURES
from clickguard.plans import pipeline
from clickguard.sources import files

log = logging.getLogger(__name__)

SCALED_FEATURES = tuple("s_" + c for c in CLUSTER_FEATURES)
SCORE_COLUMNS = ("subscriber_id", *FEATURES, "ctor", "bot_probability", "bot_score")


def feature_input(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Filled features of every subscriber with a clean open or click, written once.

    ``ids`` (a DataFrame with ``subscriber_id``) restricts the rows, e.g. to a
    sample for the quadratic silhouette; fills still come from all subscribers.
    """
    feats = pipeline.feature_table(spark, data_dir)
    if ids is not None:
        feats = feats.join(ids.select("subscriber_id").distinct(), "subscriber_id", "left_semi")
    return files.materialize(spark, feats, "features")


def kmeans_clusters(features: DataFrame, k: int = 2, seeds=cluster.DEFAULT_SEEDS) -> tuple[DataFrame, dict]:
    """Robust-scaled k-means on the three clustering features: rows with ``cluster`` and the fit."""
    scaled = cluster.robust_scale(features)
    fit = cluster.best_kmeans(scaled, SCALED_FEATURES, [k], seeds)[k]
    assigned = cluster.assign(scaled, SCALED_FEATURES, fit["centers"])
    return assigned, fit


def kmeans_labels(features: DataFrame, k: int = 2, seeds=cluster.DEFAULT_SEEDS) -> DataFrame:
    """Feature rows with ``cluster`` and ``kmeans_bot`` (the automated-looking cluster is 1)."""
    assigned, _ = kmeans_clusters(features, k, seeds)
    with_cluster = features.join(assigned.select("subscriber_id", "cluster"), "subscriber_id")
    return cluster.cluster_to_label(with_cluster)


def label_sample(sample: DataFrame, k: int = 2, seeds=cluster.DEFAULT_SEEDS) -> DataFrame:
    """Tier sample with ``kmeans_bot``, the four rule flags, ``rule_bot``, ``ver_a_bot`` and ``ver_b_bot``."""
    clustered = kmeans_labels(sample, k, seeds)
    ruled = rules.rule_label(clustered, keep_features=True)
    return rules.consensus_label(ruled, "kmeans_bot", "rule_bot")


def split_and_weight(labelled: DataFrame, label: str, seed: int = 42) -> DataFrame:
    """Drop null labels, split 80/20 by class and weight the training rows to balance classes."""
    split = sampling.stratified_split(labelled, label, "subscriber_id", 0.2, seed)
    train = sampling.balanced_weights(split.where(F.col("split") == "train"), label)
    test = split.where(F.col("split") == "test").withColumn("weight", F.lit(None).cast("double"))
    return train.unionByName(test)


def train_version(labelled: DataFrame, label: str, seed: int = 42, model_path: str | None = None):
    """Split, train and evaluate one label version. Returns ``(model, metrics)``.

    Raises ``forest.SingleClassError`` when the remaining labels have one class.
    """
    data = files.materialize(labelled.sparkSession, split_and_weight(labelled, label, seed), "labelled_split")
    train = data.where(F.col("split") == "train")
    model = forest.train_forest(train, label, FEATURES, "weight", seed)
    if model_path:
        forest.save_model(model, model_path)
    scored = forest.score(model, data)
    metrics = evaluate.binary_metrics(scored.withColumn("_y", F.col(label)), "_y", "bot_score", "split")
    return model, metrics


def train_detectors(spark: SparkSession, sample: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Label the sample, train and evaluate forests for versions A (consensus) and B (rules).

    Writes the labelled sample, one forest per trained version and the
    metrics table under ``out_dir``. A version whose labels hold one class is
    reported and skipped.
    """
    labelled = files.materialize(spark, label_sample(sample), "labelled_sample")
    files.write_parquet(labelled, f"{out_dir}/labelled_sample")
    parts = []
    for version, label in (("A", "ver_a_bot"), ("B", "ver_b_bot")):
        try:
            _, metrics = train_version(labelled, label, seed, f"{out_dir}/forest_{version}")
        except forest.SingleClassError as err:
            log.warning("version %s not trained: %s", version, err)
            continue
        parts.append(metrics.withColumn("version", F.lit(version)))
    if not parts:
        schema = "version string, split string, rows bigint, tp bigint, fp bigint, fn bigint, precision double, recall double, f1 double"
        return spark.createDataFrame([], schema)
    metrics = reduce(DataFrame.unionByName, parts).select(
        "version", "split", "rows", "tp", "fp", "fn", "precision", "recall", "f1")
    files.write_parquet(metrics, f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def tier_sample(features_ctor: DataFrame, quotas=None, seed: int = 42, on_short: str = "take_all") -> DataFrame:
    """The rows that detectors are trained on, written once; at most ``quotas`` rows of each tier."""
    sample = sampling.stratified_sample(subscribers.with_tier(features_ctor), "tier", quotas or sampling.DEFAULT_QUOTAS,
                                        "subscriber_id", seed, on_short)
    return files.materialize(features_ctor.sparkSession, sample, "tier_sample")


def score_population(spark: SparkSession, data_dir: str, out_dir: str, quotas=None, seed: int = 42,
                     on_short: str = "take_all") -> DataFrame:
    """Full run: features for everyone, tier sample, labels, rule-label forest, scores for all.

    Retrains on every run, writes the scores as a headered CSV folder and a
    one-row summary, and logs the class counts and the share flagged.
    """
    feats = files.materialize(spark, pipeline.features_with_ctor(spark, data_dir), "features_ctor")
    sample = tier_sample(feats, quotas, seed, on_short)
    labelled = rules.rule_label(sample, keep_features=True)
    model, _ = train_version(labelled, "ver_b_bot", seed, f"{out_dir}/forest_B")
    files.write_parquet(forest.score(model, feats).select(*SCORE_COLUMNS), f"{out_dir}/scores")
    result = spark.read.parquet(f"{out_dir}/scores")
    files.write_csv(result, f"{out_dir}/scores_csv")
    summary = evaluate.score_summary(result)
    files.write_parquet(summary, f"{out_dir}/summary")
    row = spark.read.parquet(f"{out_dir}/summary").first()
    log.info("scored %s subscribers: %s flagged, %s not flagged, share flagged %.4f",
             row["scored"], row["flagged"], row["not_flagged"], row["share_flagged"] or 0.0)
    return result

