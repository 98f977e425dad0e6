"""The profile of the subscriber export against pandas."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickguard.plans import reports


def test_profile_describes_the_cleaned_export(spark, odd):
    raw = pq.read_table(f"{odd}/subscribers.parquet").to_pandas()
    first = raw.sort_values("id").drop_duplicates("email")
    with np.errstate(divide="ignore", invalid="ignore"):
        first = first.assign(ctor=100 * first["clicks_count"] / first["opens_count"])
    kept = first[(first["sent"] > 0) & first["ctor"].notna()]
    assert len(kept) < len(first) <= len(raw)
    got = {(r["section"], r["item"], r["statistic"]): r["value"] for r in reports.subscriber_profile_report(spark, odd).collect()}
    assert (got["shape", "export", "rows"], got["shape", "cleaned", "rows"]) == (len(raw), len(kept))
    assert got["shape", "cleaned", "distinct_emails"] == kept["email"].nunique()
    for column in ("sent", "opens_count", "open_rate", "ctor"):
        values = kept[column][np.isfinite(kept[column])]
        assert got["summary", f"all/{column}", "n"] == len(values)
        assert got["summary", f"all/{column}", "mean"] == pytest.approx(values.mean())
        assert got["summary", f"all/{column}", "q50"] == pytest.approx(values.median())
        assert got["box", column, "q3"] == pytest.approx(values.quantile(0.75))
    tier = np.where(kept["ctor"] == 0, "low", np.where(kept["ctor"] < 65, "mid", "high"))
    for name in ("low", "mid", "high"):
        assert got.get(("tiers", name, "rows"), 0) == (tier == name).sum()
        assert got["tiers", name, "max_ctor"] == kept["ctor"][tier == name].max()
    for column in ("sent", "ctor"):
        rows = sum(v for (section, _, statistic), v in got.items() if section == f"{column}_histogram" and statistic == "rows")
        assert rows == np.isfinite(kept[column]).sum()
