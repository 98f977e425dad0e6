"""Clustering, labelling, splitting, training and scoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import cluster, forest, rules, sampling
from clickguard.operators.sessions import FEATURES
from clickguard.plans import detectors, pipeline
from clickguard.sources import files
from clickguard.session import work_dir

KS = tuple(range(2, 11))


def robust_scaled_features(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Median/IQR-scaled clustering features of every subscriber with features (or of ``ids``)."""
    return cluster.robust_scale(detectors.feature_input(spark, data_dir, ids))


def kmeans_labels(spark: SparkSession, data_dir: str, k: int = 2, ids: DataFrame | None = None) -> DataFrame:
    """k-means cluster of every subscriber (or of ``ids``; best of ten starts) with that clustering's WCSS."""
    assigned, fit = detectors.kmeans_clusters(detectors.feature_input(spark, data_dir, ids), k)
    return assigned.select("subscriber_id", F.col("cluster").cast("int"), F.lit(float(fit["wcss"])).alias("wcss"))


def _sweep(spark, data_dir, with_silhouette, ids=None):
    scaled = cluster.robust_scale(detectors.feature_input(spark, data_dir, ids))
    return cluster.sweep_kmeans(scaled, detectors.SCALED_FEATURES, KS, with_silhouette=with_silhouette)


def elbow_curve(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Within-cluster sum of squares of the best clustering for k = 2..10."""
    fits = _sweep(spark, data_dir, False, ids)
    return spark.createDataFrame([(f["k"], float(f["wcss"])) for f in fits], "k int, wcss double")


def silhouette_by_k(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Exact mean Euclidean silhouette of the best clustering for k = 2..10."""
    fits = _sweep(spark, data_dir, True, ids)
    return spark.createDataFrame([(f["k"], float(f["silhouette"])) for f in fits], "k int, silhouette double")


def choose_cluster_count(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The k with the highest mean silhouette (ties to the smaller k), with the elbow figures."""
    fits = _sweep(spark, data_dir, True, ids)
    best = max(fits, key=lambda f: (f["silhouette"], -f["k"]))["k"]
    rows = [(f["k"], float(f["wcss"]), float(f["silhouette"]), f["k"] == best) for f in fits]
    return spark.createDataFrame(rows, "k int, wcss double, silhouette double, chosen boolean")


def cluster_to_bot_label(spark: SparkSession, data_dir: str, k: int = 2, ids: DataFrame | None = None) -> DataFrame:
    """Cluster numbers turned into ``kmeans_bot`` by marking the automated-looking cluster."""
    labelled = detectors.kmeans_labels(detectors.feature_input(spark, data_dir, ids), k)
    return labelled.select("subscriber_id", F.col("cluster").cast("int"), F.col("kmeans_bot").cast("int"))


def cluster_profile(spark: SparkSession, data_dir: str, k: int = 2, ids: DataFrame | None = None) -> DataFrame:
    """Mean unscaled features of the automated and human clusters."""
    labelled = detectors.kmeans_labels(detectors.feature_input(spark, data_dir, ids), k)
    return cluster.cluster_profile(labelled, "kmeans_bot", FEATURES).select(
        F.col("kmeans_bot").cast("int"), F.col("subscribers").cast("long"), *FEATURES)


def consensus_labels(spark: SparkSession, data_dir: str, k: int = 2, ids: DataFrame | None = None) -> DataFrame:
    """Both training label versions: ``ver_a_bot`` where clusters and rules agree, ``ver_b_bot`` = rules."""
    labelled = detectors.label_sample(detectors.feature_input(spark, data_dir, ids), k)
    return labelled.select("subscriber_id", "kmeans_bot", "rule_bot", "ver_a_bot", "ver_b_bot")


def _sample_rule_labels(spark, data_dir):
    feats = files.materialize(spark, pipeline.features_with_ctor(spark, data_dir), "features_ctor")
    return rules.rule_label(detectors.tier_sample(feats), keep_features=True)


def stratified_train_test_split(spark: SparkSession, data_dir: str, label: str = "ver_b_bot") -> DataFrame:
    """80/20 split of the labelled tier sample keeping each class's share."""
    split = sampling.stratified_split(_sample_rule_labels(spark, data_dir), label, "subscriber_id", 0.2, 42)
    return split.select("subscriber_id", F.col(label).cast("int").alias("label"), "split")


def balanced_class_weights(spark: SparkSession, data_dir: str, label: str = "ver_b_bot") -> DataFrame:
    """Training-row weights n / (classes * n_c) on the training split of the labelled sample."""
    split = sampling.stratified_split(_sample_rule_labels(spark, data_dir), label, "subscriber_id", 0.2, 42)
    train = split.where(F.col("split") == "train").select("subscriber_id", F.col(label).cast("int").alias("label"))
    return sampling.balanced_weights(train, "label")


def train_forest_version_b(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balanced 100-tree forest on rule labels of the tier sample: metrics on both splits."""
    out_dir = out_dir or work_dir(spark, "forest_b")
    _, metrics = detectors.train_version(_sample_rule_labels(spark, data_dir), "ver_b_bot", 42, f"{out_dir}/model")
    return metrics


def train_forest_version_a(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balanced 100-tree forest on consensus labels of the tier sample: metrics on both splits.

    A single-class label set is reported (logged) and gives no rows.
    """
    out_dir = out_dir or work_dir(spark, "forest_a")
    feats = files.materialize(spark, pipeline.features_with_ctor(spark, data_dir), "features_ctor")
    labelled = detectors.label_sample(detectors.tier_sample(feats))
    try:
        _, metrics = detectors.train_version(labelled, "ver_a_bot", 42, f"{out_dir}/model")
    except forest.SingleClassError as err:
        detectors.log.warning("version A not trained: %s", err)
        return spark.createDataFrame([], "split string, rows bigint, tp bigint, fp bigint, fn bigint, "
                                         "precision double, recall double, f1 double")
    return metrics


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with a rule-label forest: probability of automation and 0/1 flag."""
    feats = files.materialize(spark, pipeline.features_with_ctor(spark, data_dir), "features_ctor")
    labelled = rules.rule_label(detectors.tier_sample(feats), keep_features=True)
    model, _ = detectors.train_version(labelled, "ver_b_bot", 42)
    return forest.score(model, feats).select("subscriber_id", "bot_probability", "bot_score")


def train_bot_detectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label the tier sample two ways, then split, train, evaluate and save one forest per version."""
    out_dir = out_dir or work_dir(spark, "detectors")
    feats = files.materialize(spark, pipeline.features_with_ctor(spark, data_dir), "features_ctor")
    return detectors.train_detectors(spark, detectors.tier_sample(feats), out_dir)


def score_subscriber_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full scoring run: retrain the rule-label forest and score every subscriber with campaign activity."""
    out_dir = out_dir or work_dir(spark, "scores")
    return detectors.score_population(spark, data_dir, out_dir)


def forest_model_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save a trained forest, load it back and compare its scores with the original's on every row."""
    out_dir = out_dir or work_dir(spark, "forest_round_trip")
    feats = files.materialize(spark, pipeline.features_with_ctor(spark, data_dir), "features_ctor")
    labelled = rules.rule_label(detectors.tier_sample(feats), keep_features=True)
    model, _ = detectors.train_version(labelled, "ver_b_bot", 42)
    forest.save_model(model, f"{out_dir}/model")
    loaded = forest.load_model(f"{out_dir}/model")
    before = forest.score(model, feats).select("subscriber_id", F.col("bot_probability").alias("_p0"),
                                               F.col("bot_score").alias("_s0"))
    after = forest.score(loaded, feats).select("subscriber_id", "bot_probability", "bot_score")
    joined = after.join(before, "subscriber_id", "full")
    same = F.coalesce((F.col("bot_probability") == F.col("_p0")) & (F.col("bot_score") == F.col("_s0")), F.lit(False))
    return joined.select("subscriber_id", "bot_probability", "bot_score", same.alias("same"))

