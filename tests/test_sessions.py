"""Session measures, features, fills and rules on hand-made sessions with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickguard.operators import features, rules, sessions

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)

# Subscriber -> {email: [(kind, seconds from T0)]}; 'o' an open, 'c' a click.
SESSIONS = {
    1: {"A": [("o", 0), ("c", 30), ("c", 90)], "B": [("o", 0)]},
    2: {"A": [("c", 0), ("c", 1), ("o", 5)], "B": [("c", 0)]},
    3: {"A": [("o", 0)]},
    4: {"A": [("o", 0), ("c", 0)]},
    5: {"A": [("o", 0), ("c", 10), ("c", 20), ("c", 30), ("c", 40), ("c", 50)], "B": [("o", 0)]},
    6: {"A": [("o", 0), ("c", 2), ("c", 7), ("c", 12), ("c", 17)]},
    7: {"A": [("o", 0), ("c", 60), ("c", 60)]},
}

# Subscriber -> (before-open share, open-to-click, click gap, clicks) after filling, and rule_bot.
EXPECTED = {
    1: ((0.0, 30.0, 60.0, 2.0), 0),
    2: ((1.0, 10.0, 1.0, 1.5), 1),
    3: ((0.0, 10.0, 58.0, 0.0), 0),
    4: ((0.0, 0.0, 58.0, 1.0), 1),
    5: ((0.0, 10.0, 10.0, 5.0), 1),
    6: ((0.0, 2.0, 5.0, 4.0), 0),
    7: ((0.0, 60.0, 0.0, 2.0), 1),
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (sub, email, "opens" if kind == "o" else "clicks", T0 + dt.timedelta(seconds=s))
        for sub, emails in SESSIONS.items() for email, evs in emails.items() for kind, s in evs
    ]
    # Shuffled row order: results must not depend on it.
    rows = rows[::-1]
    return spark.createDataFrame(rows, "subscriber_id long, email_id string, subject_type string, event_time timestamp_ntz")


def test_session_measures(events):
    got = {(r["subscriber_id"], r["email_id"]): r for r in sessions.session_measures(events).collect()}
    assert len(got) == 10
    s2a = got[(2, "A")]
    assert s2a["clks_b4_opn"] == 1 and s2a["opn_to_first_clk_gap"] is None and s2a["min_clk_time_gap"] == 1.0
    s2b = got[(2, "B")]
    assert s2b["clks_b4_opn"] == 1 and s2b["first_opn_time"] is None and s2b["click_counts"] == 1
    s1b = got[(1, "B")]
    assert s1b["click_counts"] is None and s1b["clks_b4_opn"] == 0 and s1b["min_clk_time_gap"] is None
    s4a = got[(4, "A")]
    assert s4a["clks_b4_opn"] == 0 and s4a["opn_to_first_clk_gap"] == 0.0
    s7a = got[(7, "A")]
    assert s7a["min_clk_time_gap"] == 0.0 and s7a["click_counts"] == 2


def test_fill_values(events):
    raw = sessions.raw_features(events)
    fills = features.fill_values(raw)
    assert fills["opn_to_first_clk_gap_avg"] == pytest.approx(10.0)
    assert fills["min_clk_sec_gap_avg"] == pytest.approx(58.0)


def test_filled_features_and_rules(events):
    filled = features.fill_features(sessions.raw_features(events))
    labelled = rules.rule_label(filled, keep_features=True)
    got = {r["subscriber_id"]: r for r in labelled.collect()}
    assert set(got) == set(EXPECTED)
    for sub, (feats, bot) in EXPECTED.items():
        r = got[sub]
        assert [r[c] for c in sessions.FEATURES] == pytest.approx(list(feats)), sub
        assert r["rule_bot"] == bot and r["ver_b_bot"] == bot, sub


def test_click_gaps_keep_ties(events):
    gaps = sessions.click_gaps(events).where(F.col("subscriber_id") == 7).orderBy(F.asc_nulls_first("gap_seconds"))
    assert [g["gap_seconds"] for g in gaps.collect()] == [None, 0.0]


def test_all_null_column_stays_null(spark):
    raw = spark.createDataFrame([(1, 0.0, None, None, None)], "subscriber_id long, clks_b4_opn_prop double, "
                                "opn_to_first_clk_gap_avg double, min_clk_sec_gap_avg double, click_counts_avg double")
    r = features.fill_features(raw).first()
    assert r["opn_to_first_clk_gap_avg"] is None and r["min_clk_sec_gap_avg"] is None and r["click_counts_avg"] == 0.0


def test_slicing_never_changes_results(events):
    whole = sorted(map(tuple, sessions.session_measures(events, slice_seconds=10 ** 7).collect()))
    for width in (1, 7, 3600):
        assert sorted(map(tuple, sessions.session_measures(events, slice_seconds=width).collect())) == whole


def test_smallest_gap_across_a_slice_boundary(spark):
    base = dt.datetime(2024, 5, 1, 10, 0, 0)
    times = [("o", 0), ("c", 3598), ("c", 3601), ("c", 7300), ("c", 7310)]
    rows = [(9, "A", "opens" if k == "o" else "clicks", base + dt.timedelta(seconds=s)) for k, s in times]
    df = spark.createDataFrame(rows, "subscriber_id long, email_id string, subject_type string, event_time timestamp_ntz")
    r = sessions.session_measures(df).first()
    assert r["min_clk_time_gap"] == 3.0 and r["click_counts"] == 4 and r["opn_to_first_clk_gap"] == 3598.0


def test_click_gaps_across_slices(spark):
    base = dt.datetime(2024, 5, 1, 10, 0, 0)
    secs = [0, 3598, 3601, 3601, 7300]
    rows = [(9, "A", "clicks", base + dt.timedelta(seconds=s)) for s in secs]
    df = spark.createDataFrame(rows, "subscriber_id long, email_id string, subject_type string, event_time timestamp_ntz")
    got = sorted(((r["event_time"] - base).total_seconds(), r["gap_seconds"]) for r in sessions.click_gaps(df).collect())
    assert got == [(0.0, None), (3598.0, 3598.0), (3601.0, 0.0), (3601.0, 3.0), (7300.0, 3699.0)]


def test_burst_within_an_hour_is_counted_per_second(spark):
    start = F.lit("2024-05-01 10:00:00").cast("timestamp_ntz")
    burst = spark.range(40_000).select(
        F.lit(9).cast("long").alias("subscriber_id"), F.lit("A").alias("email_id"), F.lit("clicks").alias("subject_type"),
        (start + F.make_dt_interval(secs=(F.col("id") % 3600))).alias("event_time"))
    rows = sessions.session_slices(burst, 3600).collect()
    assert [(len(r["_times"]), r["_clicks"]) for r in rows] == [(3600, 40_000)]
    assert sessions.session_measures(burst).first()["min_clk_time_gap"] == 0.0
    gaps = {r["gap_seconds"]: r["count"] for r in sessions.click_gaps(burst).groupBy("gap_seconds").count().collect()}
    assert gaps == {None: 1, 1.0: 3599, 0.0: 40_000 - 3600}
