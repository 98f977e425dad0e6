"""Scalar column expressions shared by the jobs: times, rates, tiers, gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of every timestamp the mail service writes.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Default click-to-open-rate cutoff between the 'mid' and 'high' tiers.
DEFAULT_TIER_CUTOFF = 65.0


def parse_time(text: Column) -> Column:
    """Zone-less timestamp from 'YYYY-MM-DD HH:MM:SS'; null for null or invalid text.

    The exact form is checked first; the cast to ``timestamp_ntz`` then reads
    the wall-clock time without any time zone, so no session zone (or its
    daylight-saving gaps) can shift it. Impossible dates give null.
    """
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_strict(text: Column, row_id: Column, what: str = "time") -> Column:
    """As ``parse_time`` but the query fails, naming the row id, on invalid non-null text."""
    parsed = parse_time(text)
    message = F.concat(F.lit(f"invalid {what} text for row id "), row_id.cast("string"),
                       F.lit(": '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message).cast("timestamp_ntz")).otherwise(parsed)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, keeping fractions of a second."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def ctor(clicks: Column, opens: Column) -> Column:
    """Click-to-open rate in percent: clicks / opens * 100.

    Null when both counters are 0 (or either is null), +Infinity when only
    opens is 0. Never NaN, and never raises under ANSI mode.
    """
    clicks_d = clicks.cast("double")
    opens_d = opens.cast("double")
    return (
        F.when(opens_d.isNull() | clicks_d.isNull(), F.lit(None).cast("double"))
        .when(opens_d == 0, F.when(clicks_d > 0, F.lit(float("inf"))))
        .otherwise(clicks_d / opens_d * F.lit(100.0))
    )


def tier(rate: Column, cutoff: float = DEFAULT_TIER_CUTOFF) -> Column:
    """'low' at 0, 'mid' strictly between 0 and ``cutoff``, 'high' from ``cutoff`` up (infinity included)."""
    return (
        F.when(rate == 0, F.lit("low"))
        .when((rate > 0) & (rate < F.lit(float(cutoff))), F.lit("mid"))
        .when(rate >= F.lit(float(cutoff)), F.lit("high"))
    )


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)
