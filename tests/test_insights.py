"""Campaign scanner shares and per-domain flag shares against plain pandas."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickguard.plans import feature_queries as fq
from clickguard.plans import insight_queries as iq

from test_payload import python_ids


def test_campaign_scanner_share_matches_pandas(spark, odd):
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    log = log[log["subject_type"].isin(["opens", "clicks"])].copy()
    log["email_id"] = log["properties"].map(lambda p: (lambda t: t[0] if t[2] else None)(python_ids(p)))
    log = log[log["email_id"].notna()]
    labels = fq.rule_labels(spark, odd).toPandas()[["subscriber_id", "rule_bot"]]
    merged = log.merge(labels, on="subscriber_id", how="left")
    merged["flag"] = merged["rule_bot"].fillna(0) == 1
    want = merged.groupby("email_id").apply(lambda g: pd.Series({
        "subscribers": g["subscriber_id"].nunique(),
        "flagged_subscribers": g.loc[g["flag"], "subscriber_id"].nunique(),
        "clicks": (g["subject_type"] == "clicks").sum(),
        "flagged_clicks": ((g["subject_type"] == "clicks") & g["flag"]).sum(),
        "opens": (g["subject_type"] == "opens").sum(),
    }), include_groups=False)
    got = iq.campaign_scanner_share(spark, odd).toPandas().set_index("email_id").sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    for c in ("subscribers", "flagged_subscribers", "clicks", "flagged_clicks", "opens"):
        assert got[c].tolist() == want[c].astype(int).tolist(), c
    share = got["flagged_click_share"].fillna(-1).tolist()
    expect = [(f / c if c else -1) for f, c in zip(want["flagged_clicks"], want["clicks"])]
    assert share == pytest.approx(expect)


def test_rule_flags_by_domain(spark, odd):
    got = {r["domain"]: (r["subscribers"], r["flagged"]) for r in iq.rule_flags_by_domain(spark, odd).collect()}
    labels = fq.rule_labels(spark, odd).toPandas()
    subs = pq.read_table(f"{odd}/subscribers.parquet", columns=["id", "email"]).to_pandas()
    subs["domain"] = subs["email"].map(lambda e: e.strip().lower().rsplit("@", 1)[1] if isinstance(e, str) and "@" in e else None)
    m = labels.merge(subs, left_on="subscriber_id", right_on="id", how="left")
    none = "<no domain>"
    want = {(None if d == none else d): (len(g), int(g["rule_bot"].sum()))
            for d, g in m.groupby(m["domain"].fillna(none))}
    assert got == want


def pandas_monthly_labels(folder):
    import numpy as np
    log = pq.read_table(f"{folder}/activity_log.parquet").to_pandas()
    log = log[log["subject_type"].isin(["opens", "clicks"])].copy()
    log["email_id"] = log["properties"].map(lambda p: (lambda t: t[0] if t[2] else None)(python_ids(p)))
    log = log[log["email_id"].notna()].copy()
    log["t"] = pd.to_datetime(log["created_at"], format="%Y-%m-%d %H:%M:%S")
    key = ["subscriber_id", "email_id"]
    clicks = log[log["subject_type"] == "clicks"].sort_values(key + ["t"])
    opens = log[log["subject_type"] == "opens"]
    clicks = clicks.assign(gap=clicks.groupby(key)["t"].diff().dt.total_seconds())
    s = pd.concat([clicks.groupby(key)["t"].min().rename("fc"), opens.groupby(key)["t"].min().rename("fo"),
                   clicks.groupby(key)["gap"].min().rename("mg"), clicks.groupby(key).size().rename("cc").astype(float)], axis=1)
    s["b4"] = ((s["fc"].notna()) & (s["fo"].isna() | (s["fc"] < s["fo"]))).astype(float)
    gap = (s["fc"] - s["fo"]).dt.total_seconds()
    s["og"] = gap.where(gap >= 0)
    s["month"] = s[["fc", "fo"]].min(axis=1).dt.strftime("%Y-%m")
    s = s.reset_index()
    f = s.groupby(["subscriber_id", "month"]).agg(b4=("b4", "mean"), og=("og", "mean"), mg=("mg", "mean"), cc=("cc", "mean")).reset_index()
    parts = []
    for month, g in f.groupby("month"):
        g = g.copy()
        if g["og"].notna().any():
            g["og"] = g["og"].fillna(g["og"].dropna().quantile(0.5))
        if g["mg"].notna().any():
            g["mg"] = g["mg"].fillna(g["mg"].dropna().quantile(0.99))
        g["cc"] = g["cc"].fillna(0.0)
        g["r1"], g["r2"], g["r3"], g["r4"] = (g["b4"] > 0), (g["og"] < 2), (g["mg"] < 5), (g["cc"] > 4)
        g["bot"] = np.logical_or.reduce([g["r1"], g["r2"], g["r3"], g["r4"]])
        parts.append(g)
    return pd.concat(parts)


def test_monthly_rule_shares_match_pandas(spark, odd):
    m = pandas_monthly_labels(odd)
    rows = [(month, len(g), int(g["r1"].sum()), int(g["r2"].sum()), int(g["r3"].sum()), int(g["r4"].sum()), int(g["bot"].sum()))
            for month, g in m.groupby("month")]
    got = [(r["month"], r["subscribers"], r["click_before_open"], r["fast_first_click"], r["fast_click_gap"],
            r["many_clicks"], r["flagged"]) for r in iq.monthly_rule_shares(spark, odd).collect()]
    assert got == rows


def test_flagged_timeline_matches_pandas(spark, odd):
    m = pandas_monthly_labels(odd)
    want = {}
    for sub, g in m.groupby("subscriber_id"):
        flagged = g[g["bot"]]
        if len(flagged):
            want[sub] = (g["month"].min(), flagged["month"].min(), flagged["month"].max(), len(g), len(flagged))
    got = {r["subscriber_id"]: tuple(r)[1:] for r in iq.flagged_subscriber_timeline(spark, odd).collect()}
    assert got == want


def _payload_value(text, key):
    import ast
    import json
    for parse in (ast.literal_eval, json.loads):
        try:
            v = parse(text)
            break
        except Exception:
            v = None
    if not isinstance(v, dict) or v.get("campaign_id") is None:
        return "<drop>"
    return v.get(key)


def _block(ip):
    import re
    if isinstance(ip, str) and re.fullmatch(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", ip):
        return ip.rsplit(".", 1)[0] + ".0/24"
    return None


@pytest.mark.parametrize("query,key,derive,col", [
    (iq.scanner_user_agents, "user_agent", lambda v: v, "user_agent"),
    (iq.scanner_ip_ranges, "ip", _block, "ip_block"),
])
def test_flagged_click_shares_match_pandas(spark, odd, query, key, derive, col):
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    clicks = log[log["subject_type"] == "clicks"].copy()
    raw = clicks["properties"].map(lambda t: _payload_value(t, key))
    clicks = clicks[raw != "<drop>"].copy()
    clicks["ua"] = raw[raw != "<drop>"].map(derive)
    labels = fq.rule_labels(spark, odd).toPandas()[["subscriber_id", "rule_bot"]]
    m = clicks.merge(labels, on="subscriber_id", how="left")
    m["flag"] = m["rule_bot"].fillna(0) == 1
    m["ua"] = m["ua"].fillna("<none>")
    want = {}
    for ua, g in m.groupby("ua"):
        want[None if ua == "<none>" else ua] = (int(g["flag"].sum()), g.loc[g["flag"], "subscriber_id"].nunique(),
                                                int((~g["flag"]).sum()), g.loc[~g["flag"], "subscriber_id"].nunique())
    got = {r[col]: (r["flagged_clicks"], r["flagged_subscribers"], r["other_clicks"], r["other_subscribers"])
           for r in query(spark, odd).collect()}
    assert got == want
