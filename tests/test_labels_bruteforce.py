"""Labels, reports by subscriber and samples against pandas over whole tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickguard.operators import cluster, rules
from clickguard.operators.sampling import ShortStratumError
from clickguard.operators.sessions import FEATURES
from clickguard.plans import activity_queries as aq
from clickguard.plans import feature_queries as fq
from clickguard.plans import subscriber_queries as sq

from test_features_bruteforce import pandas_features

RULES = {"click_before_open": lambda f: f["b4"] > 0, "fast_first_click": lambda f: f["og"] < 2,
         "fast_click_gap": lambda f: f["mg"] < 5, "many_clicks": lambda f: f["cc"] > 4}


def close(a, b) -> bool:
    return (pd.isna(a) and pd.isna(b)) or a == b or a == pytest.approx(b, rel=1e-9)


@pytest.fixture(scope="module")
def features(sf001):
    return pandas_features(sf001)


@pytest.fixture(scope="module")
def subscribers(sf001):
    subs = pq.read_table(f"{sf001}/subscribers.parquet").to_pandas().set_index("id")
    with np.errstate(all="ignore"):
        subs["ctor"] = subs["clicks_count"].to_numpy(float) / subs["opens_count"].to_numpy(float) * 100
    return subs


def test_scanner_rule_breakdown(spark, sf001, features, subscribers):
    met = {i: [name for name, rule in RULES.items() if rule(f)] for i, f in features.iterrows()}
    got = {r["subscriber_id"]: r for r in fq.scanner_rule_breakdown(spark, sf001).collect()}
    assert {i: r["rules"] for i, r in got.items()} == {i: names for i, names in met.items() if names}
    for i, r in got.items():
        assert all(close(r[mine], features.at[i, theirs]) for mine, theirs in zip(FEATURES, ("b4", "og", "mg", "cc")))
        known = i in subscribers.index
        assert r["email"] == (subscribers.at[i, "email"] if known else None)
        assert close(r["ctor"], subscribers.at[i, "ctor"] if known else None)


def test_flags_by_source(spark, sf001, features, subscribers):
    flagged = pd.concat([rule(features) for rule in RULES.values()], axis=1).any(axis=1)
    source = features.index.to_series().map(subscribers["source"])
    want = {s: (len(g), int(g.sum())) for s, g in flagged.groupby(source.fillna("none"))}
    got = {r["source"] or "none": r for r in fq.rule_flags_by_source(spark, sf001).collect()}
    assert {s: (r["subscribers"], r["flagged"]) for s, r in got.items()} == want
    assert all(r["share"] == pytest.approx(r["flagged"] / r["subscribers"]) for r in got.values())


def test_feature_null_patterns(spark, sf001):
    raw = pandas_features(sf001, fill=False)
    want = {k: (len(g), g["b4"].mean()) for k, g in raw.groupby([raw["og"].isna(), raw["mg"].isna(), raw["cc"].isna()])}
    got = {(r["gap_null"], r["min_gap_null"], r["clicks_null"]): r for r in fq.feature_null_patterns(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (n, mean) in want.items():
        assert got[k]["subscribers"] == n and got[k]["mean_b4_open"] == pytest.approx(mean)


def test_consensus_and_cluster_profile(spark):
    df = spark.createDataFrame([(1, 1, 1, 2.0), (2, 1, 0, 4.0), (3, 0, 0, 6.0), (4, 0, 1, 8.0)],
                               "subscriber_id long, kmeans_bot int, rule_bot int, x double")
    labels = {r["subscriber_id"]: (r["ver_a_bot"], r["ver_b_bot"]) for r in rules.consensus_label(df).collect()}
    assert labels == {1: (1, 1), 2: (None, 0), 3: (0, 0), 4: (None, 1)}
    profile = {r["kmeans_bot"]: (r["subscribers"], r["x"]) for r in cluster.cluster_profile(df, "kmeans_bot", ["x"]).collect()}
    assert profile == {1: (2, 3.0), 0: (2, 7.0)}


def test_prepared_sample_has_its_quotas_or_fails(spark, sf001, subscribers):
    quotas = {"low": 20, "mid": 30, "high": 10}
    sample = sq.prepare_subscriber_sample(spark, sf001, quotas)
    ranges = {r["tier"]: r for r in sq.sample_tier_ranges(spark, sf001, sample).collect()}
    assert {t: r["rows"] for t, r in ranges.items()} == quotas
    assert ranges["low"]["max_ctor"] == 0 and 0 < ranges["mid"]["min_ctor"] <= ranges["mid"]["max_ctor"] < 65 <= ranges["high"]["min_ctor"]
    assert all(close(r["ctor"], subscribers.at[r["id"], "ctor"]) and r["sent"] > 0 for r in sample.collect())
    for short in (sq.sample_tier_ranges, fq.sample_subscriber_features):
        with pytest.raises(ShortStratumError):
            short(spark, sf001)


def test_sample_features_take_their_fills_from_the_sample(spark, sf001):
    raw = pandas_features(sf001, fill=False)
    chosen = [int(i) for i in raw.index[::3]]
    want = raw.loc[chosen].copy()
    want = want.fillna({"cc": 0.0, "og": want["og"].quantile(0.5), "mg": want["mg"].quantile(0.99)})
    got = fq.sample_subscriber_features(spark, sf001, spark.createDataFrame([(i,) for i in chosen], "id long")).collect()
    assert len(got) == len(chosen)
    assert all(close(r[mine], want.at[r["subscriber_id"], theirs]) for r in got for mine, theirs in zip(FEATURES, ("b4", "og", "mg", "cc")))


def test_order_of_events(spark, odd):
    events = [(r["subscriber_id"], r["email_id"], r["event_time"]) for r in aq.sorted_clean_events(spark, odd).collect()]
    assert events and events == sorted(events, key=lambda e: [(v is None, v) for v in e])
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    who = int(log["subscriber_id"].dropna().iloc[0])
    rows = aq.subscriber_activity_lookup(spark, odd, who).collect()
    assert sorted(r["id"] for r in rows) == sorted(log.loc[log["subscriber_id"] == who, "id"])
    times = [r["created_at"] for r in rows]
    assert times == sorted(times, reverse=True)
