"""Email sessions and per-subscriber timing features.

A session is one subscriber's engagement with one campaign: the key
``(subscriber_id, email_id)``, with no inactivity timeout. Per session the job
derives the first open and first click, whether a click came before any open,
the open-to-first-click gap, the smallest gap between consecutive clicks and
the number of click rows. Per subscriber the four session measures are
averaged over the sessions where they are defined.

Plan shape: events shuffle once, keyed by the session and the hour of the
event, after each task has combined its own events of that hour. Keying by the
session rather than by ``subscriber_id`` spreads a very active subscriber (a
shared front-desk address can hold a tenth of all rows) over as many tasks as
it has campaigns; adding the hour also splits a single session that runs for
hours. The per-hour rows (a few per session) then meet in a small window that
adds the gaps across hour boundaries and folds them into one row per session,
and the subscriber roll-up shuffles only session rows, after a map-side
partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.columns import seconds_between

SESSION_KEY = ("subscriber_id", "email_id")
FEATURES = ("clks_b4_opn_prop", "opn_to_first_clk_gap_avg", "min_clk_sec_gap_avg", "click_counts_avg")
CLUSTER_FEATURES = ("clks_b4_opn_prop", "min_clk_sec_gap_avg", "click_counts_avg")

# Fill rules applied to the raw subscriber features: a constant, or a quantile
# of the column's non-null values over the subscribers being filled.
FILL_CONSTANTS = {"click_counts_avg": 0.0}
FILL_QUANTILES = {"opn_to_first_clk_gap_avg": 0.5, "min_clk_sec_gap_avg": 0.99}


def _is_click():
    return F.col("subject_type") == "clicks"


def _is_open():
    return F.col("subject_type") == "opens"


# Width of the time slices a session is split into for the click-gap work.
SLICE_SECONDS = 3600


def _slice(seconds: int):
    """Index of the ``seconds``-wide slice holding the zone-less event time (no time-zone shift)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("event_time"))
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("long")


def session_slices(events: DataFrame, slice_seconds: int | None = SLICE_SECONDS) -> DataFrame:
    """One row per (session, slice): distinct click times in order, click counts and the first open.

    Tasks combine their events before the shuffle. Event times have whole
    seconds, so an hour leaves at most 3,600 click times however many clicks it saw.
    Without ``slice_seconds`` a session is one slice.
    """
    click_time = F.when(_is_click(), F.col("event_time"))
    index = F.lit(0).cast("long") if slice_seconds is None else _slice(slice_seconds)
    return events.withColumn("_slice", index).groupBy(*SESSION_KEY, "_slice").agg(
        F.array_sort(F.collect_set(click_time)).alias("_times"),
        F.count(click_time).alias("_timed_clicks"),
        F.count_if(_is_click()).alias("_clicks"),
        F.min(F.when(_is_open(), F.col("event_time"))).alias("_first_opn"),
    )


# Repeats of one click are written out this many at a time.
_REPEATS = 10_000


def click_gaps(events: DataFrame) -> DataFrame:
    """Every clean click with ``gap_seconds`` to the previous click in its session.

    Clicks of a session at the same time are counted first, partly before the
    shuffle; one of them has the gap to the time before, the others have 0.
    """
    counted = events.where(_is_click()).groupBy(*SESSION_KEY, "event_time").agg(F.count(F.lit(1)).alias("_n"))
    before = F.lag("event_time").over(Window.partitionBy(*SESSION_KEY).orderBy("event_time"))
    timed = counted.withColumn("_gap", seconds_between(before, F.col("event_time")))
    runs = timed.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(_REPEATS))))
    each = runs.withColumn("_i", F.explode(F.sequence("_from", F.least(F.col("_from") + _REPEATS, F.col("_n")) - 1)))
    repeat = (F.col("_i") > 0) & F.col("event_time").isNotNull()
    return each.select(*SESSION_KEY, "event_time", F.when(repeat, F.lit(0.0)).otherwise(F.col("_gap")).alias("gap_seconds"))


def session_measures(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per session with first times and the four session measures."""
    return measures_of_slices(session_slices(events, slice_seconds))


def measures_of_slices(slices: DataFrame) -> DataFrame:
    """The session measures from all slices of the sessions.

    Across slices, the gap from a slice's first click to the last click of the
    session's earlier slices completes the consecutive-click gaps, so the
    smallest gap is exact.
    """
    earlier = Window.partitionBy(*SESSION_KEY).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last_click = F.try_element_at("_times", F.lit(-1))
    slices = slices.withColumn("_prev_last", F.last(last_click, ignorenulls=True).over(earlier))
    times = F.col("_times")
    gaps = F.transform(times, lambda t, i: seconds_between(F.get(times, i - 1), t))
    within = F.when(F.col("_timed_clicks") > F.size(times), F.lit(0.0)).otherwise(F.array_min(gaps))
    first_click = F.get(times, F.lit(0))
    sessions = slices.groupBy(*SESSION_KEY).agg(
        F.min(first_click).alias("first_clk_time"),
        F.min("_first_opn").alias("first_opn_time"),
        F.least(F.min(within), F.min(seconds_between(F.col("_prev_last"), first_click))).alias("min_clk_time_gap"),
        F.nullif(F.sum("_clicks"), F.lit(0)).alias("click_counts"),
    )
    first_clk, first_opn = F.col("first_clk_time"), F.col("first_opn_time")
    b4 = F.when(first_clk.isNotNull() & (first_opn.isNull() | (first_clk < first_opn)), 1).otherwise(0)
    gap = seconds_between(first_opn, first_clk)
    return sessions.select(
        *SESSION_KEY,
        "first_clk_time",
        "first_opn_time",
        b4.cast("int").alias("clks_b4_opn"),
        F.when(gap >= 0, gap).alias("opn_to_first_clk_gap"),
        "min_clk_time_gap",
        F.col("click_counts").cast("long").alias("click_counts"),
    )


def rollup_subscribers(sessions: DataFrame) -> DataFrame:
    """Null-skipping means of the session measures per subscriber (unfilled features)."""
    return sessions.groupBy("subscriber_id").agg(
        F.avg(F.col("clks_b4_opn").cast("double")).alias("clks_b4_opn_prop"),
        F.avg("opn_to_first_clk_gap").alias("opn_to_first_clk_gap_avg"),
        F.avg("min_clk_time_gap").alias("min_clk_sec_gap_avg"),
        F.avg(F.col("click_counts").cast("double")).alias("click_counts_avg"),
    )


def raw_features(events: DataFrame) -> DataFrame:
    """Clean events to unfilled subscriber features."""
    return rollup_subscribers(session_measures(events))
