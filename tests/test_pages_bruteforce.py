"""Saved-page ingestion on whole tables against a plain pandas reading of the same rules."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickguard.plans import page_queries as pgq


def pandas_page_outcomes(folder):
    pages = pq.read_table(f"{folder}/activity_pages.parquet").to_pandas()
    out, events = {}, []
    for sub, g in pages.groupby("subscriber_id"):
        latest = g.sort_values("fetched_at").groupby("page").tail(1).set_index("page")
        retried = (g["status"] == 429).sum()
        p, taken, n_events, end, complete = 1, 0, 0, None, False
        while True:
            if p not in latest.index:
                end = None
                break
            row = latest.loc[p]
            if row["status"] != 200:
                end = int(row["status"])
                break
            data = json.loads(row["body"]).get("data") or []
            taken += 1
            n_events += len(data)
            for e in data:
                events.append((int(e["id"]), e["log_name"], int(e["subject_id"]), e["subject_type"],
                               json.dumps(e.get("properties"), sort_keys=True), e["created_at"], e["updated_at"], sub, p))
            if len(data) < 100:
                end, complete = 200, True
                break
            p += 1
        out[sub] = (taken, n_events, end, complete, retried)
    return out, Counter(events)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_page_outcomes_and_events(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    want_outcomes, want_events = pandas_page_outcomes(folder)
    got = {r["subscriber_id"]: (r["pages_taken"], r["events"], r["end_status"], r["complete"], r["retried"])
           for r in pgq.activity_page_outcomes(spark, folder).collect()}
    assert got == want_outcomes
    rows = pgq.ingest_activity_pages(spark, folder, str(tmp_path / "ingest")).collect()
    got_events = Counter((r["id"], r["log_name"], r["subject_id"], r["subject_type"],
                          json.dumps(json.loads(r["properties"]), sort_keys=True) if r["properties"] is not None else "null",
                          r["created_at"], r["updated_at"], r["subscriber_id"], r["page"]) for r in rows)
    assert got_events == want_events


def pandas_subscriber_pages(folder, status="active"):
    pages = pq.read_table(f"{folder}/subscriber_pages.parquet").to_pandas()
    ok = pages[pages["http_status"] == 200].sort_values("fetched_at").groupby("request_cursor", dropna=False).tail(1)
    recs = []
    for _, row in ok.iterrows():
        for pos, r in enumerate(json.loads(row["body"]).get("data") or []):
            recs.append((row["fetched_at"], pos, r))
    best = {}
    for fetched, pos, r in sorted(recs, key=lambda t: (t[0], t[1])):
        if status is None or r.get("status") == status:
            best[int(r["id"])] = r
    return best


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_subscriber_pages(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    want = pandas_subscriber_pages(folder)
    got = {r["id"]: r for r in pgq.ingest_subscriber_pages(spark, folder, str(tmp_path / "subs")).collect()}
    assert set(got) == set(want)
    for i, r in want.items():
        g = got[i]
        assert g["email"] == r.get("email") and g["status"] == r.get("status") and g["sent"] == int(float(r["sent"]))
        assert g["group_names"] == [x["name"] for x in (r.get("groups") or [])]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_refresh_snapshot(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    latest = pandas_subscriber_pages(folder, status=None)
    subs = pq.read_table(f"{folder}/subscribers.parquet").to_pandas()
    want = {int(r.id): r.status for r in subs.itertuples()}
    for i, r in latest.items():
        if r.get("status") == "active":
            want[i] = "active"
        else:
            want.pop(i, None)
    got = pgq.refresh_subscriber_snapshot(spark, folder, str(tmp_path / "store"))
    assert {r["id"]: r["status"] for r in got.collect()} == want
    assert got.count() == len(want)
