"""Profile queries against numpy/pandas computations of their definitions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickguard.plans import feature_queries as fq
from clickguard.plans import subscriber_queries as sq

METRICS = ["sent", "opens_count", "clicks_count", "open_rate", "click_rate", "ctor"]


def eligible(folder):
    s = pq.read_table(f"{folder}/subscribers.parquet").to_pandas()
    o, c = s["opens_count"].astype(float), s["clicks_count"].astype(float)
    s["ctor"] = np.where((o == 0) & (c == 0), np.nan, np.where(o == 0, np.inf, c / o * 100))
    s = s[(s["sent"] > 0) & s["ctor"].notna()].copy()
    s["tier"] = np.where(s["ctor"] == 0, "low", np.where(s["ctor"] < 65, "mid", "high"))
    return s


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_metric_summary(spark, sf001):
    e = eligible(sf001)
    got = {(r["tier"], r["variable"]): r for r in sq.subscriber_metric_summary(spark, sf001).collect()}
    for tier, part in [("all", e)] + [(t, g) for t, g in e.groupby("tier")]:
        for v in METRICS:
            x = part[v].astype(float)
            x = x[np.isfinite(x)].to_numpy()
            r = got[(tier, v)]
            assert r["n"] == len(x)
            assert _close(r["mean"], x.mean() if len(x) else None)
            assert _close(r["std"], x.std(ddof=1) if len(x) > 1 else None)
            for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
                assert _close(r[name], float(np.quantile(x, q)) if len(x) else None)


def test_box_stats(spark, sf001):
    e = eligible(sf001)
    got = {r["variable"]: r for r in sq.metric_box_stats(spark, sf001).collect()}
    for v in METRICS:
        x = e[v].astype(float).to_numpy()
        x = x[np.isfinite(x)]
        q1, med, q3 = (float(np.quantile(x, q)) for q in (0.25, 0.5, 0.75))
        iqr = q3 - q1
        lo = x[x >= q1 - 1.5 * iqr].min()
        hi = x[x <= q3 + 1.5 * iqr].max()
        r = got[v]
        assert [r["q1"], r["median"], r["q3"], r["iqr"], r["lower_whisker"], r["upper_whisker"]] == pytest.approx(
            [q1, med, q3, iqr, lo, hi])
        assert r["outliers"] == int(((x < lo) | (x > hi)).sum())


@pytest.mark.parametrize("query,column,bins", [(sq.ctor_histogram, "ctor", 60), (sq.sent_histogram, "sent", 100)])
def test_histograms(spark, sf001, query, column, bins):
    x = eligible(sf001)[column].astype(float).to_numpy()
    x = x[np.isfinite(x)]
    lo, hi = x.min(), x.max()
    w = (hi - lo) / bins
    counts = [0] * bins
    for v in x:
        i = next(i for i in range(bins) if v < lo + (i + 1) * w or i == bins - 1)
        counts[i] += 1
    got = query(spark, sf001).orderBy("bin").collect()
    assert [r["bin"] for r in got] == list(range(1, bins + 1))
    assert [r["rows"] for r in got] == counts
    assert got[0]["lower"] == pytest.approx(lo) and got[-1]["upper"] == pytest.approx(hi)


def test_feature_quantiles_and_summary(spark, sf001):
    from test_features_bruteforce import pandas_features
    f = pandas_features(sf001)
    raw = fq.feature_quantiles(spark, sf001).collect()
    names = {"clks_b4_opn_prop": "b4", "opn_to_first_clk_gap_avg": "og", "min_clk_sec_gap_avg": "mg", "click_counts_avg": "cc"}
    raw_pd = pandas_features(sf001, fill=False)
    for r in raw:
        x = raw_pd[names[r["feature"]]].dropna().to_numpy()
        assert r["value"] == pytest.approx(float(np.quantile(x, r["q"])))
    summary = {(r["stage"], r["feature"]): r for r in fq.feature_summary(spark, sf001).collect()}
    for feat, col in names.items():
        filled = f[col].to_numpy()
        r = summary[("filled", feat)]
        assert r["n"] == len(filled) and r["mean"] == pytest.approx(filled.mean())
        assert r["q50"] == pytest.approx(float(np.median(filled)))

