"""Exact-size seeded sampling and stratified splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickguard.operators import sampling


@pytest.fixture(scope="module")
def tiered(spark):
    rows = [(i, "low" if i % 3 == 0 else "mid" if i % 3 == 1 else "high") for i in range(1, 901)]
    rows += [(1000 + i, None) for i in range(20)]
    return spark.createDataFrame(rows, "id long, tier string")


def test_quota_counts_and_determinism(tiered):
    quotas = {"low": 30, "mid": 40, "high": 50}
    a = sampling.stratified_sample(tiered, "tier", quotas, "id", 42)
    b = sampling.stratified_sample(tiered.repartition(11), "tier", quotas, "id", 42)
    counts = {r["tier"]: r["count"] for r in a.groupBy("tier").count().collect()}
    assert counts == quotas
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    assert a.select("id").distinct().count() == 120
    c = sampling.stratified_sample(tiered, "tier", quotas, "id", 7)
    assert sorted(r["id"] for r in a.collect()) != sorted(r["id"] for r in c.collect())


def test_short_tier_fails_or_takes_all(tiered):
    with pytest.raises(sampling.ShortStratumError, match="high"):
        sampling.stratified_sample(tiered, "tier", {"low": 10, "high": 400}, "id")
    taken = sampling.stratified_sample(tiered, "tier", {"low": 10, "high": 400}, "id", on_short="take_all")
    assert {r["tier"]: r["count"] for r in taken.groupBy("tier").count().collect()} == {"low": 10, "high": 300}


def test_split_quotas_largest_remainder():
    assert sampling.split_quotas({0: 70, 1: 30}) == {0: 14, 1: 6}
    q = sampling.split_quotas({0: 7, 1: 4})
    assert sum(q.values()) == 3 and q == {0: 2, 1: 1}
    q = sampling.split_quotas({0: 5, 1: 5, 2: 1})
    assert sum(q.values()) == 3


def test_stratified_split_and_weights(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1, 101)] + [(500, None)]
    df = spark.createDataFrame(rows, "subscriber_id long, label int")
    split = sampling.stratified_split(df, "label", "subscriber_id")
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts == {(0, "test"): 15, (0, "train"): 60, (1, "test"): 5, (1, "train"): 20}
    again = sampling.stratified_split(df.repartition(5), "label", "subscriber_id")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    train = split.where(F.col("split") == "train")
    weighted = sampling.balanced_weights(train, "label")
    sums = {r["label"]: r["w"] for r in weighted.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    assert sums[0] == pytest.approx(40.0) and sums[1] == pytest.approx(40.0)
