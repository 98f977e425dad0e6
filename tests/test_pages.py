"""Saved API pages: fetch outcomes, event ingest, subscriber pages, snapshot upsert and merges."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickguard.plans import activity_queries as aq
from clickguard.plans import page_queries as pgq
from clickguard.sources import pages, tables

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def _body(sub, page, n):
    # Made-up events for the test.
    return json.dumps({"data": [
        {"id": str(10 ** 17 * 9 + sub * 10000 + page * 100 + i), "log_name": "email_open",
         "subject_id": str(10 ** 17 * 9 + i), "subject_type": "opens",
         "properties": {"campaign_id": "150000000000000001"}, "created_at": "2025-01-01 00:00:00",
         "updated_at": "2025-01-01 00:00:00"} for i in range(n)]})


def _pages(spark, attempts):
    rows = []
    for k, (sub, page, status, n) in enumerate(attempts):
        body = _body(sub, page, n) if status == 200 else json.dumps({"message": "error"})
        rows.append((sub, page, status, T0 + dt.timedelta(seconds=k), body))
    return spark.createDataFrame(rows, tables.ACTIVITY_PAGES_SCHEMA)


@pytest.fixture(scope="module")
def attempts(spark):
    return _pages(spark, [
        (1, 1, 200, 100), (1, 2, 200, 100), (1, 3, 200, 0),          # 200 events, complete
        (2, 1, 200, 100), (2, 2, 200, 40), (2, 3, 200, 100),         # 140 events, stops at the short page
        (3, 1, 200, 100), (3, 2, 404, 0),                            # 100 events, stopped by 404
        (4, 1, 429, 0), (4, 1, 200, 30),                             # throttled then fine
        (5, 1, 500, 0),                                              # first page fails: no rows
        (6, 1, 200, 100), (6, 3, 200, 10),                           # page 2 missing
        (7, 1, 200, 100), (7, 1, 200, 100), (7, 2, 200, 5),          # a page saved twice
    ])


def test_fetch_outcomes(attempts):
    got = {r["subscriber_id"]: tuple(r)[1:] for r in pages.activity_fetch_summary(attempts).collect()}
    assert got[1] == (3, 200, 200, True, 0)
    assert got[2] == (2, 140, 200, True, 0)
    assert got[3] == (1, 100, 404, False, 0)
    assert got[4] == (1, 30, 200, True, 1)
    assert got[5] == (0, 0, 500, False, 0)
    assert got[6] == (1, 100, None, False, 0)
    assert got[7] == (2, 105, 200, True, 0)


def test_events_from_pages(attempts):
    events = pages.events_from_pages(attempts)
    per_sub = {r["subscriber_id"]: r["count"] for r in events.groupBy("subscriber_id").count().collect()}
    assert per_sub == {1: 200, 2: 140, 3: 100, 4: 30, 6: 100, 7: 105}
    row = events.where(F.col("subscriber_id") == 1).orderBy("id").first()
    assert row["id"] == 10 ** 17 * 9 + 10000 + 100 and json.loads(row["properties"]) == {"campaign_id": "150000000000000001"}


def test_append_is_idempotent(spark, tmp_path, attempts):
    store = str(tmp_path / "store")
    base = pages.events_from_pages(attempts).where(F.col("subscriber_id") == 1).drop("page")
    base.write.parquet(store)
    new = pages.events_from_pages(attempts)
    first = pgq.append_events(spark, store, new)
    second = pgq.append_events(spark, store, new)
    assert first == 475 and second == 0
    assert spark.read.parquet(store).count() == 675


def _subscriber_page(records, cursor, status=200, k=0):
    return (cursor, status, T0 + dt.timedelta(seconds=k), json.dumps({"data": records, "meta": {"next_cursor": None}}))


def _record(i, status="active", sent=5):
    # Made-up subscriber record for the test.
    return {"id": str(160000000000000000 + i), "email": f"user{i}@example.org", "status": status, "source": "api",
            "sent": sent, "opens_count": 2, "clicks_count": 1, "open_rate": 40.0, "click_rate": 20.0,
            "subscribed_at": None, "created_at": "2025-01-01 00:00:00", "updated_at": "2025-01-02 00:00:00",
            "groups": [{"id": "1", "name": "News"}, {"id": "2", "name": "Staff"}]}


def test_subscriber_pages_and_upsert(spark):
    rows = [
        _subscriber_page([_record(1), _record(2, sent="7"), _record(3, status="unsubscribed")], None, k=0),
        _subscriber_page([_record(1), _record(2, sent="7"), _record(3, status="unsubscribed")], None, k=1),
        _subscriber_page([_record(4, sent=9)], "c2", k=2),
        _subscriber_page([], "c3", status=429, k=3),
    ]
    raw = spark.createDataFrame(rows, tables.SUBSCRIBER_PAGES_SCHEMA)
    subs = {r["id"]: r for r in pages.subscribers_from_pages(raw).collect()}
    assert sorted(subs) == [160000000000000001, 160000000000000002, 160000000000000004]
    assert subs[160000000000000002]["sent"] == 7 and subs[160000000000000001]["group_names"] == ["News", "Staff"]
    current = spark.createDataFrame(
        [(160000000000000003 + 0, "old@example.org", "active", "api", 1, 1, 1, 1.0, 1.0, None, "x", "y"),
         (160000000000000009, "keep@example.org", "active", "api", 1, 1, 1, 1.0, 1.0, None, "x", "y")],
        "id long, email string, status string, source string, sent long, opens_count long, clicks_count long, "
        "open_rate double, click_rate double, subscribed_at string, created_at string, updated_at string")
    once = pages.upsert_snapshot(current, raw)
    twice = pages.upsert_snapshot(once, raw)
    ids = sorted(r["id"] for r in once.collect())
    assert ids == [160000000000000001, 160000000000000002, 160000000000000004, 160000000000000009]
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_csv_round_trip(spark, odd):
    back = aq.activity_csv_round_trip(spark, odd)
    original = tables.read_activity_log(spark, odd)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, original.collect()))


def test_csv_round_trip_hard_values(spark, tmp_path):
    from clickguard.sources import files
    # Made-up payloads with commas, both quotes, backslashes, newlines and long non-ASCII text.
    rows = [(1, "a, \"b\" 'c'\\d\nsecond line", "y"), (2, None, "x"), (3, "ü" * 5000, None)]
    df = spark.createDataFrame(rows, "id long, p string, q string")
    files.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    from clickguard.sources import files
    df = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('a, b', 250) AS p")
    files.write_csv(df, str(tmp_path / "csv"), file_bytes=300_000)
    sizes = [f.stat().st_size for f in (tmp_path / "csv").glob("*.csv")]
    assert sum(sizes) > 3_000_000 and max(sizes) < 400_000
    back = files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_empty_string_reads_as_null(spark, tmp_path):
    from clickguard.sources import files
    # CSV hand-over cannot tell an empty string from a missing value; both read back as null.
    df = spark.createDataFrame([(1, ""), (2, None)], "id long, p string")
    files.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect())) == [(1, None), (2, None)]
