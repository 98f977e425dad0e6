"""Distributed exact quantiles against numpy, including ties, nulls and tiny groups."""

from __future__ import annotations

import numpy as np
import pytest

from clickguard.operators.stats import approx_column_quantiles, column_quantiles, exact_quantiles

QS = (0.0, 0.25, 0.5, 0.75, 0.97, 0.99, 1.0)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        "wide": rng.normal(50, 20, 5000),
        "ties": rng.integers(0, 5, 3000).astype(float),
        "one": np.array([3.5]),
        "two": np.array([1.0, 4.0]),
        "skewed": np.concatenate([np.zeros(4000), rng.exponential(3, 100)]),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("wide", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = exact_quantiles(df, ["g"], "v", QS)
    for g, vals in groups.items():
        for q in QS:
            assert got[(g,)][q] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12), (g, q)
    assert all(v is None for v in got[("empty",)].values())


def test_interpolation_example(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 2.0, 4.0, 10.0, 100.0)], "x double")
    assert column_quantiles(df, ["x"], [0.99])["x"][0.99] == pytest.approx(96.4)


def test_approximate_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = np.sort(rng.normal(0, 1, 20000))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = approx_column_quantiles(df, ["x"], [0.5, 0.97, 0.99], 10000)["x"]
    n = len(vals)
    for q, v in got.items():
        rank = int(np.searchsorted(vals, v, side="right"))
        lo, hi = max(1, int(np.floor((q - 0.001) * n))), min(n, int(np.ceil((q + 0.001) * n)))
        assert lo <= rank <= hi


def test_narrowing_rounds_stay_exact(spark, monkeypatch):
    from clickguard.operators import stats
    # A tiny bracket limit forces the narrowing rounds that very large groups take.
    monkeypatch.setattr(stats, "MAX_BRACKET_VALUES", 20)
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(0, 1, 30000), np.full(5000, 0.25)])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double").repartition(5)
    got = exact_quantiles(df, ["g"], "v", (0.01, 0.5, 0.97, 0.99))
    for q in (0.01, 0.5, 0.97, 0.99):
        assert got[("g",)][q] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_ties_take_three_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vals = np.concatenate([np.zeros(60_000), np.ones(55_000), rng.exponential(3, 10_000)])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, v double").repartition(4).cache()
    df.count()
    passes = []
    frame = type(df)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: passes.append(1) or collect(self))
    got = exact_quantiles(df, ["g"], "v", (0.25, 0.48, 0.5, 0.99))
    df.unpersist()
    assert len(passes) <= 3
    for q, v in got[("g",)].items():
        assert v == pytest.approx(float(np.quantile(vals, q)), rel=1e-12)
