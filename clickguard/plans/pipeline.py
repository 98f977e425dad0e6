"""Shared steps of the jobs: reading, cleaning, features, labels.

Each function takes the session and the folder holding the input tables and
returns a DataFrame. Steps that later steps reuse several times (the raw
feature table that both the fill quantiles and the filled table read) are
written to the shared work folder once instead of being recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import clean, features, rules, sessions, subscribers
from clickguard.sources import files, tables


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_activity_log(spark, data_dir)


def subscriber_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_subscribers(spark, data_dir)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_events(activity_log(spark, data_dir))


def raw_features_from_log(log: DataFrame) -> DataFrame:
    return sessions.raw_features(clean.clean_events(log))


def raw_feature_table(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """Unfilled subscriber features, written once to the work folder."""
    raw = raw_features_from_log(activity_log(spark, data_dir))
    return files.materialize(spark, raw, "raw_features") if materialize else raw


def filled_features(raw: DataFrame, approximate: bool = False) -> DataFrame:
    return features.fill_features(raw, approximate=approximate)


def feature_table(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Filled subscriber features for every subscriber with a clean open or click."""
    return filled_features(raw_feature_table(spark, data_dir), approximate)


def rule_labels(spark: SparkSession, data_dir: str, keep_features: bool = False) -> DataFrame:
    return rules.rule_label(feature_table(spark, data_dir), keep_features=keep_features)


def features_with_ctor(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.attach_ctor(feature_table(spark, data_dir), subscriber_table(spark, data_dir))


def eligible_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.eligible(subscribers.with_ctor(subscriber_table(spark, data_dir)))


def eligible_with_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribers.with_tier(eligible_subscribers(spark, data_dir))

