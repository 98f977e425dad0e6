"""Filling missing subscriber features.

A subscriber with opens and no clicks has no click count, and one with a
single click per session has no click gap. The fills follow the scoring run:
a missing click count becomes 0, a missing open-to-click gap the median and a
missing click gap the 99th percentile of the column's non-null values over
the subscribers being filled. The fill values are a few scalars, computed
with distributed exact quantiles and then used as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.operators.sessions import FEATURES, FILL_CONSTANTS, FILL_QUANTILES
from clickguard.operators.stats import approx_column_quantiles, column_quantiles


def fill_values(raw: DataFrame, quantiles=FILL_QUANTILES, approximate: bool = False, accuracy: int = 10000) -> dict:
    """``{column: fill value}`` for the quantile fills (None when a column is all null).

    All quantile fills come from one pass over the feature table.
    """
    cols = list(quantiles)
    qs = sorted({float(q) for q in quantiles.values()})
    stats = approx_column_quantiles(raw, cols, qs, accuracy) if approximate else column_quantiles(raw, cols, qs)
    return {c: stats[c][float(quantiles[c])] for c in cols}


def fill_features(raw: DataFrame, fills: dict | None = None, constants=FILL_CONSTANTS,
                  quantiles=FILL_QUANTILES, approximate: bool = False) -> DataFrame:
    """Apply constant and quantile fills; a column with no non-null value stays null."""
    if fills is None:
        fills = fill_values(raw, quantiles, approximate)
    all_fills = {**{c: v for c, v in fills.items() if v is not None}, **constants}
    return raw.select(
        "subscriber_id",
        *[(F.coalesce(F.col(c), F.lit(float(all_fills[c]))) if c in all_fills else F.col(c)).alias(c) for c in FEATURES],
    )
