"""Precision, recall, F1, confusion matrix and score summary."""

from __future__ import annotations

import pytest

from clickguard.operators import evaluate


def test_metrics_example(spark):
    rows = [(1, 1)] * 8 + [(0, 1)] * 2 + [(1, 0)] * 8 + [(0, 0)] * 5
    df = spark.createDataFrame([("test", y, p) for y, p in rows], "split string, label int, prediction int")
    r = evaluate.binary_metrics(df).first()
    assert (r["rows"], r["tp"], r["fp"], r["fn"]) == (23, 8, 2, 8)
    assert r["precision"] == pytest.approx(0.8) and r["recall"] == pytest.approx(0.5) and r["f1"] == pytest.approx(8 / 13)
    cells = {(c["actual"], c["predicted"]): c["rows"] for c in evaluate.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 5, (0, 1): 2, (1, 0): 8, (1, 1): 8}


def test_zero_denominators(spark):
    df = spark.createDataFrame([("test", 0, 0)], "split string, label int, prediction int")
    r = evaluate.binary_metrics(df).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)
    cells = evaluate.confusion_matrix(df).collect()
    assert len(cells) == 4 and sum(c["rows"] for c in cells) == 1


def test_score_summary(spark):
    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(10)], "subscriber_id long, bot_score int")
    r = evaluate.score_summary(df).first()
    assert (r["scored"], r["flagged"], r["not_flagged"]) == (10, 3, 7) and r["share_flagged"] == pytest.approx(0.3)
