"""Forest training, scoring and storage; the rule-label forest relearns the rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickguard.plans import feature_queries as fq
from clickguard.plans import model_queries as mq


def test_scores_are_probabilities_and_follow_rules(spark, sf001):
    scores = mq.score_with_forest(spark, sf001)
    rows = scores.collect()
    assert all(0.0 <= r["bot_probability"] <= 1.0 for r in rows)
    assert all(r["bot_score"] == int(r["bot_probability"] > 0.5) for r in rows)
    labels = fq.rule_labels(spark, sf001)
    joined = scores.join(labels, "subscriber_id")
    agree = joined.agg(F.avg((F.col("bot_score") == F.col("rule_bot")).cast("double"))).first()[0]
    assert joined.count() == len(rows) and agree >= 0.95


def test_round_trip_scores_identically(spark, sf001):
    out = mq.forest_model_round_trip(spark, sf001)
    assert out.count() == fq.features_with_ctor(spark, sf001).count()
    assert out.where(~F.col("same")).count() == 0


def test_detector_metrics_are_consistent(spark, sf001):
    m = mq.train_bot_detectors(spark, sf001).collect()
    assert {(r["version"], r["split"]) for r in m} <= {("A", "train"), ("A", "test"), ("B", "train"), ("B", "test")}
    for r in m:
        p = r["tp"] / (r["tp"] + r["fp"]) if r["tp"] + r["fp"] else 0.0
        rc = r["tp"] / (r["tp"] + r["fn"]) if r["tp"] + r["fn"] else 0.0
        assert abs(r["precision"] - p) < 1e-12 and abs(r["recall"] - rc) < 1e-12
    sizes = {(r["version"], r["split"]): r["rows"] for r in m}
    b_total = sizes[("B", "train")] + sizes[("B", "test")]
    assert sizes[("B", "test")] == -(-b_total // 5)


def test_clustering_on_a_sample_of_ids(spark, sf001):
    ids = fq.rule_labels(spark, sf001).orderBy("subscriber_id").limit(40).select("subscriber_id")
    out = mq.kmeans_labels(spark, sf001, 2, ids)
    assert out.count() == 40 and out.select("cluster").distinct().count() == 2
    assert out.join(ids, "subscriber_id", "left_anti").count() == 0
