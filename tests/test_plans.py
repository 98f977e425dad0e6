"""Plan shape: the event pipeline shuffles events once, stays in the JVM and prunes columns."""

from __future__ import annotations

from clickguard.operators import clean, sessions
from clickguard.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _events(spark, folder):
    # A large table scans in many tasks, so it is read without the small-table spread.
    return clean.clean_events(tables.read_table(spark, folder, "activity_log", spread_small=False))


def test_events_shuffle_once(spark, sf001):
    plan = _plan(sessions.raw_features(_events(spark, sf001)))
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    # Events move once, keyed by session and time slice; per-slice rows then go to their session,
    # and session rows to the subscriber roll-up.
    assert len(exchanges) == 3
    assert sum("_slice" in e for e in exchanges) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_the_type_filter(spark, sf001):
    plan = _plan(_events(spark, sf001))
    assert "In(subject_type" in plan
    assert "log_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_spread_only_when_the_scan_is_narrow(spark, sf001):
    raw = tables.read_table(spark, sf001, "activity_log", spread_small=False)
    wide = raw.repartition(spark.sparkContext.defaultParallelism * 2)
    assert tables.spread(wide, ("id",)) is wide
    if raw.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        spread = tables.spread(raw, ("id",))
        assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        assert "In(subject_type" in _plan(clean.keep_event_types(spread))
