"""Event times are zone-less: results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickguard.functions.columns import parse_time, parse_time_strict
from clickguard.plans import activity_queries as aq
from clickguard.plans import feature_queries as fq


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_survives_daylight_saving_gaps(new_york):
    df = new_york.createDataFrame([(1, "2024-03-10 02:30:00"), (2, "2024-11-03 01:30:00"), (3, "2024-02-30 00:00:00")],
                                  "id long, t string")
    got = {r["id"]: r["p"] for r in df.select("id", parse_time(F.col("t")).alias("p")).collect()}
    assert got == {1: dt.datetime(2024, 3, 10, 2, 30), 2: dt.datetime(2024, 11, 3, 1, 30), 3: None}
    with pytest.raises(Exception, match="row id 3"):
        df.select(parse_time_strict(F.col("t"), F.col("id"))).collect()


def test_features_and_gaps_do_not_depend_on_the_zone(spark, sf001):
    utc = {q.__name__: Counter(map(tuple, q(spark, sf001).collect())) for q in (fq.rule_labels, aq.click_gaps)}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {q.__name__: Counter(map(tuple, q(spark, sf001).collect())) for q in (fq.rule_labels, aq.click_gaps)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
