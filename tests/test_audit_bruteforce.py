"""Audit queries on whole tables against pandas with the plain-Python payload reading."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickguard.plans import activity_queries as aq
from clickguard.plans import feature_queries as fq

from test_payload import python_ids


@pytest.fixture(scope="module")
def frames(odd):
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    ids = log["properties"].map(python_ids)
    log["cid"] = ids.map(lambda t: t[0])
    log["aid"] = ids.map(lambda t: t[1])
    log["ok"] = ids.map(lambda t: t[2])
    log["oc"] = log["subject_type"].isin(["opens", "clicks"])
    subs = pq.read_table(f"{odd}/subscribers.parquet").to_pandas()
    return log, subs


def test_filter_and_stage_counts(spark, odd, frames):
    log, _ = frames
    r = aq.event_filter_counts(spark, odd).first()
    assert (r["rows"], r["open_click_rows"], r["campaign_rows"], r["automation_rows"], r["unparsable_rows"]) == (
        len(log), int(log["oc"].sum()), int((log["oc"] & log["cid"].notna()).sum()),
        int((log["oc"] & log["aid"].notna()).sum()), int((~log["ok"]).sum()))
    stages = {s["stage"]: (s["rows"], s["subscribers"]) for s in aq.distinct_subscriber_counts(spark, odd).collect()}
    clean = log[log["oc"] & log["cid"].notna()]
    assert stages == {
        "raw": (len(log), log["subscriber_id"].nunique()),
        "opens_clicks": (int(log["oc"].sum()), log.loc[log["oc"], "subscriber_id"].nunique()),
        "campaign": (len(clean), clean["subscriber_id"].nunique()),
    }


def test_automation_overlap_and_events(spark, odd, frames):
    log, _ = frames
    oc = log[log["oc"]]
    auto_subs = set(oc.loc[oc["aid"].notna(), "subscriber_id"])
    cmp_subs = set(oc.loc[oc["cid"].notna(), "subscriber_id"])
    r = aq.automation_campaign_overlap(spark, odd).first()
    assert (r["automation_ids"], r["automation_subscribers"], r["also_campaign"], r["same_id_rows"]) == (
        oc["aid"].dropna().nunique(), len(auto_subs), len(auto_subs & cmp_subs), int((oc["cid"] == oc["aid"]).sum()))
    want = oc[oc["aid"].notna()].groupby(["subscriber_id", "aid"]).size().to_dict()
    got = {(x["subscriber_id"], x["automation_id"]): x["rows"] for x in aq.automation_events_per_subscriber(spark, odd).collect()}
    assert got == want


def test_subscribers_missing_and_unscorable(spark, odd, frames):
    log, subs = frames
    clean = log[log["oc"] & log["cid"].notna()]
    missing = set(log["subscriber_id"]) - set(subs["id"])
    got = {r["subscriber_id"]: (r["log_rows"], r["clean_events"]) for r in aq.activity_without_subscriber(spark, odd).collect()}
    assert got == {s: (int((log["subscriber_id"] == s).sum()), int((clean["subscriber_id"] == s).sum())) for s in missing}
    o, c = subs["opens_count"].astype(float), subs["clicks_count"].astype(float)
    elig = subs[(subs["sent"] > 0) & ~((o == 0) & (c == 0))]
    unscored = set(elig["id"]) - set(clean["subscriber_id"])
    got = {r["id"]: r["log_rows"] for r in aq.eligible_without_sessions(spark, odd).collect()}
    assert got == {i: int((log["subscriber_id"] == i).sum()) for i in unscored}


def test_rule_hits_and_ctor_baseline(spark, odd, frames):
    _, subs = frames
    labels = fq.rule_labels(spark, odd).toPandas()
    hits = {r["rule"]: r["subscribers"] for r in fq.rule_hit_counts(spark, odd).collect()}
    for name in ("click_before_open", "fast_first_click", "fast_click_gap", "many_clicks"):
        assert hits[name] == int(labels[f"r_{name}"].sum())
    assert hits["any"] == int(labels["rule_bot"].sum())
    flagged = set(labels.loc[labels["rule_bot"] == 1, "subscriber_id"])
    elig = subs[(subs["sent"] > 0) & ~((subs["opens_count"] == 0) & (subs["clicks_count"] == 0))]
    keep = elig[~elig["id"].isin(flagged)]
    r = fq.clean_ctor_baseline(spark, odd).first()
    assert r["eligible"] == len(elig) and r["flagged"] == int(elig["id"].isin(flagged).sum())
    assert r["reported_ctor"] == pytest.approx(100 * elig["clicks_count"].sum() / elig["opens_count"].sum())
    assert r["clean_ctor"] == pytest.approx(100 * keep["clicks_count"].sum() / keep["opens_count"].sum())
    assert np.isfinite(r["clean_ctor"])
