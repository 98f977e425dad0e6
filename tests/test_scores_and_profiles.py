"""Scores of the whole list, choice of k, column profiles and histograms against pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickguard.operators import cluster, subscribers
from clickguard.plans import activity_queries, feature_queries, model_queries
from clickguard.sources import files

from test_features_bruteforce import pandas_features
from test_labels_bruteforce import RULES


def test_the_whole_list_is_scored(spark, sf001, tmp_path):
    features = pandas_features(sf001)
    flagged = pd.concat([rule(features) for rule in RULES.values()], axis=1).any(axis=1)
    got = model_queries.score_subscriber_list(spark, sf001, str(tmp_path)).toPandas().set_index("subscriber_id")
    assert sorted(got.index) == sorted(features.index) and got["bot_probability"].between(0, 1).all()
    assert (got["bot_score"] == (got["bot_probability"] > 0.5)).all()
    # The forest learns the rules from a sample of the list, so it agrees with them nearly everywhere.
    assert (got["bot_score"] == flagged[got.index]).mean() > 0.95
    summary = spark.read.parquet(f"{tmp_path}/summary").first()
    assert (summary["scored"], summary["flagged"]) == (len(got), got["bot_score"].sum())
    assert files.read_csv(spark, f"{tmp_path}/scores_csv").count() == len(got)


def test_three_groups_are_found_as_three(spark):
    draw = np.random.RandomState(5)
    middles = np.repeat([[0.0, 0.0], [9.0, 1.0], [4.0, 8.0]], 25, axis=0)
    points = middles + draw.standard_normal(middles.shape) * 0.4
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    fits = {f["k"]: f for f in cluster.sweep_kmeans(df, ("x", "y"), range(2, 6))}
    assert max(fits, key=lambda k: fits[k]["silhouette"]) == 3
    assert fits[3]["wcss"] == pytest.approx(sum(((g - g.mean(0)) ** 2).sum() for g in np.split(points, 3)))
    wcss = [fits[k]["wcss"] for k in sorted(fits)]
    assert wcss == sorted(wcss, reverse=True)


def test_ctor_of_unknown_subscribers_is_null(spark):
    features = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5), (9, 0.5)], "subscriber_id long, x double")
    listed = spark.createDataFrame([(1, 10, 4), (2, 0, 3), (3, 0, 0), (4, 1, 1)], "id long, opens_count long, clicks_count long")
    got = [tuple(r) for r in subscribers.attach_ctor(features, listed).orderBy("subscriber_id").collect()]
    assert got == [(1, 0.5, 40.0), (2, 0.5, float("inf")), (3, 0.5, None), (9, 0.5, None)]


def test_column_profile(spark, odd):
    got = {(r["table"], r["column"]): (r["position"], r["non_null"], r["rows"]) for r in activity_queries.column_profile(spark, odd).collect()}
    for table in ("subscribers", "activity_log"):
        data = pq.read_table(f"{odd}/{table}.parquet")
        for name, column in zip(data.column_names, data.columns):
            assert got[table, name][1:] == (len(column) - column.null_count, len(column))
        assert sorted(v[0] for (t, _), v in got.items() if t == table) == list(range(1, len(data.column_names) + 1))


def test_approximate_subscriber_counts(spark, sf001):
    exact = {r["stage"]: r for r in activity_queries.distinct_subscriber_counts(spark, sf001).collect()}
    near = {r["stage"]: r for r in activity_queries.approx_distinct_subscribers(spark, sf001).collect()}
    assert set(near) == set(exact)
    for stage, r in near.items():
        assert r["rows"] == exact[stage]["rows"] and r["subscribers"] == pytest.approx(exact[stage]["subscribers"], rel=0.05)


def test_feature_histograms(spark, sf001):
    features = pandas_features(sf001)
    got = feature_queries.feature_histograms(spark, sf001).toPandas()
    for mine, theirs in (("clks_b4_opn_prop", "b4"), ("opn_to_first_clk_gap_avg", "og"), ("min_clk_sec_gap_avg", "mg"), ("click_counts_avg", "cc")):
        bins = got[got["feature"] == mine].sort_values("bin")
        values = features[theirs].to_numpy(float)
        assert list(bins["bin"]) == list(range(1, 51)) and bins["rows"].sum() == len(values)
        assert bins["lower"].iloc[0] == pytest.approx(values.min()) and bins["upper"].iloc[-1] == pytest.approx(values.max())
        # Up to the edge of any bin, all values below it are counted; values on an edge may round to either side.
        total, edges = bins["rows"].cumsum().to_numpy()[:-1], bins["upper"].to_numpy()[:-1]
        slack = 1e-9 * max(1.0, values.max())
        assert all((values < e - slack).sum() <= n <= (values <= e + slack).sum() for n, e in zip(total, edges))
