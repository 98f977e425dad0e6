"""Converted payloads, purged logs, refreshed flags and scores of new subscribers against plain Python and pandas."""

from __future__ import annotations

import ast
import json
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickguard.operators.sessions import FEATURES
from clickguard.plans import feature_queries, new_subscriber_queries, page_queries, store_queries
from clickguard.sources import files, tables

from test_features_bruteforce import pandas_events, pandas_features, pandas_sessions
from test_labels_bruteforce import RULES, close
from test_pages_bruteforce import pandas_page_outcomes

LOG = tables.ACTIVITY_LOG_SCHEMA.names


def python_value(text):
    """The value of a payload and whether it has one."""
    for read in (json.loads, ast.literal_eval):
        try:
            return read(text), True
        except (ValueError, SyntaxError):
            pass
    return None, False


def canonical(value, readable=True):
    return json.dumps(value, sort_keys=True) if readable else None


def test_payloads_to_json(spark, odd, tmp_path):
    raw = pq.read_table(f"{odd}/activity_log.parquet").to_pylist()
    want = Counter((*(r[c] for c in LOG if c != "properties"), canonical(*python_value(r["properties"]))) for r in raw)
    for _ in range(2):
        rows = store_queries.payloads_to_json(spark, odd, str(tmp_path)).collect()
        assert Counter((*(r[c] for c in LOG if c != "properties"), canonical(*(
            (None, False) if r["properties"] is None else (json.loads(r["properties"]), True)))) for r in rows) == want
    lost = Counter((r["id"], r["properties"]) for r in raw if not python_value(r["properties"])[1])
    assert lost and Counter(map(tuple, store_queries.unreadable_payloads(spark, str(tmp_path)).collect())) == lost


def test_payloads_are_written_without_a_sort(spark, tmp_path):
    """Partitions of the written table would need one, which holds all payloads of a task in memory."""
    rows = [(i, "email_open", i, "opens", text, "", "", 1) for i, text in enumerate(("{'a': None}", "no literal"))]
    spark.createDataFrame(rows, tables.ACTIVITY_LOG_SCHEMA).write.parquet(f"{tmp_path}/in/activity_log.parquet")
    out = tmp_path / "out"
    got = store_queries.payloads_to_json(spark, f"{tmp_path}/in", str(out)).collect()
    assert {r["id"]: r["properties"] for r in got} == {0: '{"a": null}', 1: None}
    assert [tuple(r) for r in store_queries.unreadable_payloads(spark, str(out)).collect()] == [(1, "no literal")]
    assert list(out.glob("*.parquet")) and not [f for f in out.iterdir() if f.is_dir()]


def gone(folder) -> set:
    pages = pq.read_table(f"{folder}/activity_pages.parquet").to_pandas()
    latest = pages[pages["fetched_at"] == pages.groupby("subscriber_id")["fetched_at"].transform("max")]
    return set(latest.loc[latest["status"] == 404, "subscriber_id"])


def test_purge(spark, odd, tmp_path):
    store, report = f"{tmp_path}/events", f"{tmp_path}/report"
    raw, deleted = pq.read_table(f"{odd}/activity_log.parquet").to_pylist(), gone(odd)
    want = Counter(tuple(r[c] for c in LOG) for r in raw if r["subscriber_id"] not in deleted)
    assert len(want) < len({tuple(r.values()) for r in raw})
    for removed in (Counter(r["subscriber_id"] for r in raw if r["subscriber_id"] in deleted), {}):
        left = store_queries.purge_deleted_subscribers(spark, odd, store, report)
        assert Counter(map(tuple, left.collect())) == want
        assert dict(map(tuple, spark.read.parquet(report).collect())) == removed
    # New rows of a deleted subscriber leave the store too, and no older version keeps them.
    one = spark.createDataFrame([(1, "email_open", 1, "opens", "{}", "", "", deleted.pop())], tables.ACTIVITY_LOG_SCHEMA)
    one.write.mode("append").parquet(f"{store}/v0")
    assert Counter(map(tuple, store_queries.purge_deleted_subscribers(spark, odd, store, report).collect())) == want
    assert spark.read.parquet(f"{store}/v0").isEmpty() and files.latest_version(spark, store) == 1


def test_status_of_the_latest_response_decides(spark):
    pages = spark.createDataFrame([(1, 404, "2025-01-01"), (1, 200, "2025-01-02"), (2, 200, "2025-01-01"), (2, 404, "2025-01-02"),
                                   (3, 500, "2025-01-01"), (3, 404, "2025-01-01"), (4, 403, "2025-01-01")],
                                  "subscriber_id long, status int, fetched_at string")
    assert {r[0] for r in store_queries.deleted_subscribers(pages).collect()} == {2, 3}


def flags_of(log: pd.DataFrame) -> dict:
    f = pandas_sessions(pandas_events(log)).groupby(level=0).agg(b4=("b4", "mean"), og=("og", "mean"), mg=("mg", "mean"), cc=("cc", "mean"))
    f = f.fillna({"cc": 0.0, "og": f["og"].quantile(0.5), "mg": f["mg"].quantile(0.99)})
    return {i: int(any(rule(row) for rule in RULES.values())) for i, row in f.iterrows()}


def test_refreshed_flags(spark, odd, tmp_path):
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    merged = page_queries.append_activity_pages(spark, odd, f"{tmp_path}/merged").toPandas()
    emails = {r["id"]: r["email"] for r in page_queries.refresh_subscriber_snapshot(spark, odd, f"{tmp_path}/list").collect()}
    before, after = flags_of(log), flags_of(merged)
    kind = {(None, 0): "new", (None, 1): "new", (0, 1): "raised", (1, 0): "cleared"}
    want = {i: (emails[i], before.get(i), after[i], kind.get((before.get(i), after[i]), "same")) for i in after if i in emails}
    got = store_queries.refresh_scanner_flags(spark, odd, f"{tmp_path}/store").collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
    assert "new" in {r["change"] for r in got}
    again = store_queries.refresh_scanner_flags(spark, odd, f"{tmp_path}/store").collect()
    assert {r[0]: tuple(r)[1:] for r in again} == {i: (e, f, f, "same") for i, (e, _, f, _) in want.items()}


def test_new_subscribers_are_scored_with_the_stored_detector(spark, sf001, tmp_path):
    detector = f"{tmp_path}/detector"
    got = {r["subscriber_id"]: r for r in new_subscriber_queries.score_new_subscribers(spark, sf001, detector).collect()}
    raw = pandas_features(sf001, fill=False)
    known = set(pq.read_table(f"{sf001}/activity_log.parquet")["subscriber_id"].to_pylist())
    events = pd.DataFrame([(e[3], e[4], e[5], e[7]) for e, n in pandas_page_outcomes(sf001)[1].items() for _ in range(n)],
                          columns=["subject_type", "properties", "created_at", "subscriber_id"])
    f = pandas_sessions(pandas_events(events[~events["subscriber_id"].isin(known)])).groupby(level=0).mean(numeric_only=True)
    f = f.fillna({"cc": 0.0, "og": raw["og"].quantile(0.5), "mg": raw["mg"].quantile(0.99)})
    assert set(got) == set(f.index) and got
    for i, r in got.items():
        assert all(close(r[mine], f.at[i, theirs]) for mine, theirs in zip(FEATURES, ("b4", "og", "mg", "cc")))
        assert 0 <= r["bot_probability"] <= 1 and r["bot_score"] == int(r["bot_probability"] > 0.5)
    # Alone, a subscriber gets the same row, and nothing is trained again.
    model, fills = new_subscriber_queries.load_detector(spark, detector)
    one = page_queries.ingest_activity_pages(spark, sf001).where(f"subscriber_id = {min(got)}")
    assert new_subscriber_queries.score_events(model, fills, one).collect() == [got[min(got)]]
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(new_subscriber_queries, "save_detector")
        assert new_subscriber_queries.score_new_subscribers(spark, sf001, detector).count() == len(got)


def test_rule_labels_agree(spark, odd):
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    assert {r["subscriber_id"]: r["rule_bot"] for r in feature_queries.rule_labels(spark, odd).collect()} == flags_of(log)
