"""Scoring of newly listed subscribers with a stored detector, without training.

A detector is a folder with a fitted forest and the fill values of the features
it learned from. Scoring needs nothing else, so a subscriber's score doesn't depend on
who is scored with them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import clean, drift, features, forest, rules, sessions, subscribers
from clickguard.operators.sessions import FEATURES
from clickguard.plans import detectors, pipeline
from clickguard.session import work_dir
from clickguard.sources import files, pages, tables


def save_detector(spark: SparkSession, data_dir: str, path: str, seed: int = 42) -> None:
    """Train the rule-label forest on the tier sample of the list and store it with its fill values at ``path``."""
    raw = pipeline.raw_feature_table(spark, data_dir)
    fills = features.fill_values(raw)
    filled = subscribers.attach_ctor(features.fill_features(raw, fills), pipeline.subscriber_table(spark, data_dir))
    labelled = rules.rule_label(detectors.tier_sample(files.materialize(spark, filled, "features_ctor")), keep_features=True)
    detectors.train_version(labelled, "ver_b_bot", seed, f"{path}/forest")
    # The fill values come last: where they are, the detector is complete.
    files.write_parquet(spark.createDataFrame(list(fills.items()), "feature string, fill double").coalesce(1), f"{path}/fills")


def load_detector(spark: SparkSession, path: str) -> tuple[PipelineModel, dict] | None:
    """The forest and fill values stored at ``path``, or None where no complete detector is."""
    fills = files.stored_table(spark, f"{path}/fills")
    return None if fills is None else (forest.load_model(f"{path}/forest"), {r["feature"]: r["fill"] for r in fills.collect()})


def score_events(model: PipelineModel, fills: dict, events: DataFrame) -> DataFrame:
    """Features and scores of every subscriber with a clean event in ``events``."""
    filled = features.fill_features(sessions.raw_features(clean.clean_events(events)), fills)
    return forest.score(model, filled).select("subscriber_id", *FEATURES, "bot_probability", "bot_score")


def new_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved activity of subscribers that the activity log doesn't have yet."""
    known = pipeline.activity_log(spark, data_dir).select("subscriber_id").distinct()
    return pages.events_from_pages(tables.read_activity_pages(spark, data_dir)).join(known, "subscriber_id", "left_anti")


def score_new_subscribers(spark: SparkSession, data_dir: str, detector: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the subscribers of the saved activity pages that the activity log doesn't have yet; written as a table.

    ``detector`` is a folder of ``save_detector``. Where it holds none yet, one is trained and stored first.
    """
    detector = detector or work_dir(spark, "detector")
    out_dir = out_dir or work_dir(spark, "new_subscriber_scores")
    if load_detector(spark, detector) is None:
        save_detector(spark, data_dir, detector)
    model, fills = load_detector(spark, detector)
    files.write_parquet(score_events(model, fills, new_subscriber_events(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def scoring_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far new subscribers' features are from those a detector learned from, before either is filled.

    One row per feature: the size of both groups, the share without a value,
    and the distance of the two distributions, 0 for equal and 1 for separate
    ones. A large distance says that a new detector is due.
    """
    known = pipeline.raw_feature_table(spark, data_dir)
    new = files.materialize(spark, sessions.raw_features(clean.clean_events(new_subscriber_events(spark, data_dir))), "new_features")
    return drift.compare_columns(known, new, FEATURES).toDF(
        "feature", "known_subscribers", "new_subscribers", "known_missing", "new_missing", "distance")
