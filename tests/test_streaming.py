"""Streaming jobs end, after a stop and restart, exactly where the batch jobs do."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from clickguard.operators import clean
from clickguard.plans import feature_queries as fq
from clickguard.plans import page_queries as pgq
from clickguard.sources import tables
from clickguard.streaming import delivery, jobs


def _bag(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_stream_clean_events_equals_batch(spark, odd, tmp_path):
    root = str(tmp_path / "clean")
    streamed = jobs.stream_clean_events(spark, odd, root)
    batch = clean.clean_events(tables.read_activity_log(spark, odd))
    assert _bag(streamed, list(clean.CLEAN_EVENT_COLUMNS)) == _bag(batch)
    # Two runs over the same checkpoint: the second started where the first stopped.
    commits = os.listdir(f"{root}/checkpoint/commits")
    assert len([c for c in commits if not c.startswith(".")]) >= 2
    quarantined = spark.read.parquet(f"{root}/cleaned").where("outcome = 'quarantine'").count()
    assert quarantined == clean.open_click_payloads(tables.read_activity_log(spark, odd)).where("not parse_ok").count()


def test_stream_features_and_flags_equal_batch(spark, sf001, tmp_path):
    flags = jobs.stream_rule_flags(spark, sf001, str(tmp_path / "flags"))
    assert _bag(flags) == _bag(fq.rule_labels(spark, sf001))
    feats = jobs.current_features(spark, str(tmp_path / "flags"))
    from clickguard.plans import pipeline
    raw = pipeline.raw_feature_table(spark, sf001, materialize=False)
    assert _bag(feats, ["subscriber_id", *fq.sessions.FEATURES]) == _bag(raw, ["subscriber_id", *fq.sessions.FEATURES])


def test_stream_pages_equals_batch(spark, odd, tmp_path):
    streamed = jobs.stream_activity_pages(spark, odd, str(tmp_path / "pages"))
    batch = pgq.ingest_activity_pages(spark, odd, str(tmp_path / "batch"))
    assert _bag(streamed) == _bag(batch)


@pytest.mark.parametrize("chunks", [1, 3])
def test_stream_features_any_chunking(spark, tiny, tmp_path, chunks):
    feats = jobs.stream_subscriber_features(spark, tiny, str(tmp_path / f"f{chunks}"), chunks=chunks)
    from clickguard.plans import pipeline
    raw = pipeline.raw_feature_table(spark, tiny, materialize=False)
    assert _bag(feats) == _bag(raw, list(feats.columns))


def test_chunks_land_in_file_order_as_several_files(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery.deliver, "__defaults__", (200,))
    seen = []

    def process(batch, batch_id):
        seen.append({r["id"] for r in batch.select("id").collect()})

    log, order = jobs._log_in_file_order(spark, tiny)
    jobs._stream_in_chunks(spark, log, order, str(tmp_path / "order"), 2, process, "order")
    ids = [r["id"] for r in log.select("id", order.alias("o")).orderBy("o").collect()]
    assert len(seen) == 2 and seen[0] | seen[1] == set(ids)
    first = [i in seen[0] for i in ids]
    # A row that appears twice in a row may lie on both sides of the cut.
    cut = first.index(False)
    assert 0.4 < cut / len(ids) < 0.6 and not any(first[cut:])
    assert len([f for f in os.listdir(tmp_path / "order" / "landing") if f.endswith(".parquet")]) > 4


def test_changed_sessions_replace_their_part_of_the_features(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    root = str(tmp_path / "features")
    # Clicks by (subscriber, campaign); a null count is a session without clicks. The third batch is replayed.
    batches = [{(1, "a"): 1, (2, "a"): 1, (2, "b"): None}, {(2, "a"): 2, (1, "b"): 4}, {(3, "a"): 3, (2, "b"): 8}, {(1, "a"): 9}]
    for batch_id, rows in [*enumerate(batches[:3]), (2, batches[2]), (3, batches[3])]:
        df = spark.createDataFrame([(i, e, 0, 1.0, None, n) for (i, e), n in rows.items()],
                                   "subscriber_id long, email_id string, clks_b4_opn int, opn_to_first_clk_gap double, "
                                   "min_clk_time_gap double, click_counts long")
        jobs.update_features(df, root, batch_id)
    got = {r["subscriber_id"]: tuple(r)[1:] for r in jobs.current_features(spark, root).collect()}
    assert got == {1: (0.0, 1.0, None, 6.5), 2: (0.0, 1.0, None, 5.0), 3: (0.0, 1.0, None, 3.0)}
    assert {r["subscriber_id"] for r in spark.read.parquet(f"{root}/sums").where("whole = 1").collect()} == {1, 2, 3}


def test_late_events_change_only_their_sessions(spark, tiny, tmp_path):
    changed = []
    with pytest.MonkeyPatch.context() as patch:
        update = jobs.update_features
        patch.setattr(jobs, "update_features", lambda df, root, batch_id: (update(df, root, batch_id), changed.append(
            spark.read.parquet(f"{root}/sessions").where(f"batch_id = {batch_id}").count())))
        jobs.stream_subscriber_features(spark, tiny, str(tmp_path), chunks=3)
    sessions = fq.pipeline.clean_events(spark, tiny).select("subscriber_id", "email_id").distinct().count()
    assert len(changed) == 3 and sessions <= sum(changed) < 1.5 * sessions
