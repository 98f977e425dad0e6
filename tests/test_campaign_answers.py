"""Unanswered campaigns, link clicks, fetch plans, shared logs and drift against pandas over whole tables."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickguard.functions.payload import with_payload_ids
from clickguard.operators import drift, sessions
from clickguard.operators.sessions import FEATURES
from clickguard.plans import new_subscriber_queries, page_queries, sharing_queries

from test_features_bruteforce import pandas_events, pandas_features, pandas_sessions
from test_labels_bruteforce import close
from test_log_store_jobs import python_value
from test_pages_bruteforce import pandas_page_outcomes, pandas_subscriber_pages


@pytest.fixture
def log(odd):
    return pq.read_table(f"{odd}/activity_log.parquet").to_pandas()


def judged_sessions(log):
    s = pandas_sessions(pandas_events(log))
    return ((s["b4"] > 0) | (s["og"] < 2) | (s["mg"] < 5) | (s["cc"] > 4)).to_dict()


def test_only_text_is_a_url(spark):
    payloads = ["{'url': 'a\\x41\\'b'}", "{'url': 12}", '{"url": "12"}', "{'url': None}", "{'url': ['x']}", "{'u': 1}", "[1]", "{", "{'url': 'a' 'b'}"]
    df = spark.createDataFrame(list(enumerate(payloads)), "i int, properties string")
    got = {r["i"]: r["url"] for r in with_payload_ids(df, text_keys=("url",)).collect()}
    assert [got[i] for i in range(9)] == ["aA'b", None, "12", None, None, None, None, None, "ab"]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_fetch_plan(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    outcomes = pandas_page_outcomes(folder)[0]
    saved = pq.read_table(f"{folder}/activity_pages.parquet").to_pandas()
    fetched = saved[saved["page"] == 1].groupby("subscriber_id")["fetched_at"].max().to_dict()
    logged = set(pq.read_table(f"{folder}/activity_log.parquet")["subscriber_id"].to_pylist())
    before = {r["id"]: r for r in pq.read_table(f"{folder}/subscribers.parquet").to_pylist()}
    list_pages = pq.read_table(f"{folder}/subscriber_pages.parquet").to_pandas()
    ok = list_pages[list_pages["http_status"] == 200].sort_values("fetched_at").groupby("request_cursor", dropna=False).tail(1)
    records = pandas_subscriber_pages(folder, status=None)
    listed_at = {}
    for time, body in zip(ok["fetched_at"], ok["body"]):
        for r in python_value(body)[0].get("data") or []:
            listed_at[int(r["id"])] = max(time, listed_at.get(int(r["id"]), time))
    counters = ("sent", "opens_count", "clicks_count")
    current = {i: tuple(r[c] for c in counters) for i, r in before.items()}
    for i, r in records.items():
        current[i] = tuple(None if r[c] is None else int(float(r[c])) for c in counters)
        if r["status"] != "active":
            del current[i]
    want = {}
    for i, now in current.items():
        taken = outcomes.get(i)
        if None in now or now[0] <= 0 or now[1:] == (0, 0) or (taken and taken[2] == 404):
            continue
        moved = i in records and (i not in before or now != tuple(before[i][c] for c in counters))
        if taken and not taken[3]:
            want[i] = "failed"
        elif not taken and i not in logged:
            want[i] = "missing"
        elif moved and (i not in fetched or fetched[i] <= listed_at[i]):
            want[i] = "changed"
    rows = page_queries.plan_activity_fetch(spark, folder, f"{tmp_path}/list", f"{tmp_path}/plan").collect()
    assert len(rows) == len(want) and dict(map(tuple, rows)) == want and want


def test_shared_log_is_the_clean_log_under_other_names(spark, odd, log, tmp_path):
    key = b"made up for this test"
    name = lambda i: hmac.new(key, str(i).encode(), hashlib.sha256).hexdigest()
    events = sharing_queries.shareable_event_log(spark, odd, key, str(tmp_path))
    clean = pandas_events(log)
    want = Counter(zip(clean["subscriber_id"].map(name), clean["email_id"], clean["subject_type"], clean["t"]))
    assert Counter(map(tuple, events.collect())) == want
    listed = pq.read_table(f"{odd}/subscribers.parquet").to_pylist()
    shared = spark.read.parquet(f"{tmp_path}/subscribers")
    assert Counter(map(tuple, shared.collect())) == Counter(
        (name(r["id"]), r["source"], r["sent"], r["opens_count"], r["clicks_count"]) for r in listed)
    # The sessions of the pseudonyms are those of the subscribers.
    measures = sessions.session_measures(events.withColumnRenamed("person", "subscriber_id"))
    assert {(r["subscriber_id"], r["email_id"]) for r in measures.collect()} == {(name(i), e) for i, e in pandas_sessions(clean).index}
    other = sharing_queries.shareable_event_log(spark, odd)
    assert not {r[0] for r in other.select("person").collect()} & {k[0] for k in want}
    with pytest.raises(ValueError):
        sharing_queries.shareable_event_log(spark, odd, b"short")


def largest_gap(a, b):
    a, b = np.sort(a[~np.isnan(a)]), np.sort(b[~np.isnan(b)])
    points = np.concatenate([a, b])
    share = lambda x: np.searchsorted(x, points, side="right") / len(x)
    return np.abs(share(a) - share(b)).max() if len(a) and len(b) else None


def test_drift_of_new_subscribers(spark, sf001):
    known = pandas_features(sf001, fill=False)
    logged = set(pq.read_table(f"{sf001}/activity_log.parquet")["subscriber_id"].to_pylist())
    events = pd.DataFrame([(e[3], e[4], e[5], e[7]) for e, n in pandas_page_outcomes(sf001)[1].items() for _ in range(n)],
                          columns=["subject_type", "properties", "created_at", "subscriber_id"])
    new = pandas_sessions(pandas_events(events[~events["subscriber_id"].isin(logged)])).groupby(level=0).mean(numeric_only=True)
    got = {r["feature"]: tuple(r)[1:] for r in new_subscriber_queries.scoring_drift_check(spark, sf001).collect()}
    assert set(got) == set(FEATURES) and len(new)
    for mine, theirs in zip(FEATURES, ("b4", "og", "mg", "cc")):
        a, b = known[theirs].to_numpy(float), new[theirs].to_numpy(float)
        assert got[mine][:2] == (len(a), len(b))
        assert all(close(x, y) for x, y in zip(got[mine][2:], (np.isnan(a).mean(), np.isnan(b).mean(), largest_gap(a, b))))


def test_distances_over_many_ranges(spark):
    draw = np.random.RandomState(3)
    a, b = draw.randint(0, 400, 3000) / 4, np.concatenate([draw.randint(100, 500, 2000) / 4, [np.nan] * 5])
    frames = [spark.createDataFrame([(None if np.isnan(v) else float(v), 1.0, None) for v in x], "x double, same double, none double") for x in (a, b)]
    got = {r["column"]: r for r in drift.compare_columns(*frames, ("x", "same", "none")).collect()}
    assert got["x"]["distance"] == pytest.approx(largest_gap(a, b)) and got["same"]["distance"] == 0
    assert got["none"]["distance"] is None and got["none"]["first_missing"] == 1
    empty = drift.compare_columns(frames[0], frames[1].limit(0), ("x",)).first()
    assert tuple(empty) == ("x", 3000, 0, 0.0, None, None)
