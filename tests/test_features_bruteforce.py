"""Whole-table features against a plain pandas computation of the same definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickguard.plans import feature_queries as fq

from test_payload import python_ids


def pandas_events(log: pd.DataFrame) -> pd.DataFrame:
    """Clean opens and clicks with ``email_id`` and time ``t``."""
    log = log[log["subject_type"].isin(["opens", "clicks"])].copy()
    parsed = log["properties"].map(python_ids)
    log["email_id"] = parsed.map(lambda t: t[0] if t[2] else None)
    log = log[log["email_id"].notna()].copy()
    log["t"] = pd.to_datetime(log["created_at"], format="%Y-%m-%d %H:%M:%S")
    return log


def pandas_sessions(log: pd.DataFrame) -> pd.DataFrame:
    """First click and open, smallest click gap, clicks, click before open and open-to-click gap of each session."""
    key = ["subscriber_id", "email_id"]
    clicks = log[log["subject_type"] == "clicks"].sort_values(key + ["t"])
    opens = log[log["subject_type"] == "opens"]
    clicks = clicks.assign(gap=clicks.groupby(key)["t"].diff().dt.total_seconds())
    s = pd.concat([
        clicks.groupby(key)["t"].min().rename("fc"), opens.groupby(key)["t"].min().rename("fo"),
        clicks.groupby(key)["gap"].min().rename("mg"), clicks.groupby(key).size().rename("cc").astype(float),
    ], axis=1)
    s["b4"] = ((s["fc"].notna()) & (s["fo"].isna() | (s["fc"] < s["fo"]))).astype(float)
    gap = (s["fc"] - s["fo"]).dt.total_seconds()
    s["og"] = gap.where(gap >= 0)
    return s


def pandas_features(folder: str, fill: bool = True) -> pd.DataFrame:
    s = pandas_sessions(pandas_events(pq.read_table(f"{folder}/activity_log.parquet").to_pandas()))
    f = s.groupby(level=0).agg(b4=("b4", "mean"), og=("og", "mean"), mg=("mg", "mean"), cc=("cc", "mean"))
    if not fill:
        return f
    f["cc"] = f["cc"].fillna(0.0)
    f["og"] = f["og"].fillna(f["og"].dropna().quantile(0.5))
    f["mg"] = f["mg"].fillna(f["mg"].dropna().quantile(0.99))
    return f


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_features_match_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    want = pandas_features(folder)
    got = fq.subscriber_features(spark, folder).toPandas().set_index("subscriber_id").sort_index()
    assert sorted(got.index) == sorted(want.index)
    want = want.loc[got.index]
    for mine, theirs in [("clks_b4_opn_prop", "b4"), ("opn_to_first_clk_gap_avg", "og"),
                         ("min_clk_sec_gap_avg", "mg"), ("click_counts_avg", "cc")]:
        np.testing.assert_allclose(got[mine].to_numpy(dtype=float), want[theirs].to_numpy(dtype=float), rtol=1e-9, atol=1e-9)


def test_click_gaps_match_pandas(spark, odd):
    from collections import Counter
    from clickguard.plans import activity_queries as aq
    log = pq.read_table(f"{odd}/activity_log.parquet").to_pandas()
    log = log[log["subject_type"] == "clicks"].copy()
    log["email_id"] = log["properties"].map(lambda p: (lambda t: t[0] if t[2] else None)(python_ids(p)))
    log = log[log["email_id"].notna()].copy()
    log["t"] = pd.to_datetime(log["created_at"], format="%Y-%m-%d %H:%M:%S")
    log = log.sort_values(["subscriber_id", "email_id", "t"])
    log["gap"] = log.groupby(["subscriber_id", "email_id"])["t"].diff().dt.total_seconds()
    want = Counter((r.subscriber_id, r.email_id, r.t.to_pydatetime(), None if pd.isna(r.gap) else r.gap)
                   for r in log.itertuples())
    got = Counter((r["subscriber_id"], r["email_id"], r["event_time"], r["gap_seconds"])
                  for r in aq.click_gaps(spark, odd).collect())
    assert got == want
