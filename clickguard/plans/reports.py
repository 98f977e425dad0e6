"""Audit and profile reports: many small checks stacked into one long table.

Each report row is ``(section, item, statistic, value)``: the section names
the check, the item what it is about (an event category, a key column, a
feature), the statistic what was measured and ``value`` the number. Every
part is one of the audit or profile queries; the report only reshapes them,
so it scales like they do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.columns import parse_time, parse_time_strict
from clickguard.functions.payload import with_payload_ids
from clickguard.operators import clean, profile, sessions, stats, subscribers
from clickguard.plans import pipeline
from clickguard.plans import subscriber_queries as sq
from clickguard.sources import files

REPORT_COLUMNS = ("section", "item", "statistic", "value")


def _rows(df: DataFrame, section: str, item: Column, stats: dict) -> DataFrame:
    """One report row per input row and named statistic, in one pass over ``df``."""
    cells = F.array(*[F.struct(F.lit(name).alias("statistic"), expr.cast("double").alias("value"))
                      for name, expr in stats.items()])
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), F.inline(cells))


def _stack(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


def _parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with payload ids and parse flag, without payload text, written once for all sections."""
    log = pipeline.activity_log(spark, data_dir)
    parsed = with_payload_ids(log).drop("properties")
    return files.materialize(spark, parsed, "audit_parsed_log")


def _gap_checks(events: DataFrame) -> DataFrame:
    """Session-level checks: no negative gap survives, and a click gap exists exactly with two clicks."""
    ses = sessions.session_measures(events)
    agg = ses.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("first_opn_time").isNull()).alias("no_open"),
        F.count_if(F.col("click_counts").isNull()).alias("no_click"),
        F.count_if(F.col("first_clk_time") < F.col("first_opn_time")).alias("click_before_open"),
        F.count_if(F.col("opn_to_first_clk_gap") < 0).alias("negative_gaps"),
        F.count_if(F.col("min_clk_time_gap").isNull() != (F.coalesce(F.col("click_counts"), F.lit(0)) < 2)).alias("gap_count_mismatch"),
    )
    return _rows(agg, "session_checks", F.lit("sessions"), {c: F.col(c) for c in agg.columns})


def activity_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the raw log before feature building, as one long table.

    The log is parsed once into a compact table (ids, flags and times, no
    payload text); every section is an aggregate over that table.
    """
    parsed = _parsed_log(spark, data_dir)
    is_oc = F.col("subject_type").isin(*clean.OPEN_CLICK_TYPES)
    campaign = is_oc & F.col("campaign_id").isNotNull()
    events = parsed.where(campaign).select(
        "subscriber_id", F.col("campaign_id").alias("email_id"), "subject_type",
        parse_time_strict(F.col("created_at"), F.col("id"), "created_at").alias("event_time"))
    payload = parsed.groupBy("subject_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("campaign_id").isNotNull()).alias("with_campaign_id"),
        F.count_if(F.col("automation_id").isNotNull()).alias("with_automation_id"),
        F.count_if(~F.col("parse_ok")).alias("unparsable"),
    )
    filters = parsed.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_oc).alias("open_click_rows"),
        F.count_if(campaign).alias("campaign_rows"),
        F.count_if(is_oc & F.col("automation_id").isNotNull()).alias("automation_rows"),
        F.count_if(~F.col("parse_ok")).alias("unparsable_rows"),
    )
    sid = F.col("subscriber_id")
    stages = parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(sid).alias("raw_subs"),
        F.count_if(is_oc).alias("oc_rows"), F.count_distinct(F.when(is_oc, sid)).alias("oc_subs"),
        F.count_if(campaign).alias("cmp_rows"), F.count_distinct(F.when(campaign, sid)).alias("cmp_subs"),
    )
    oc = parsed.where(is_oc)
    overlap_subs = oc.groupBy("subscriber_id").agg(
        F.max(F.col("automation_id").isNotNull().cast("int")).alias("_a"),
        F.max(F.col("campaign_id").isNotNull().cast("int")).alias("_c"),
    ).agg(F.sum("_a").alias("automation_subscribers"),
          F.count_if((F.col("_a") == 1) & (F.col("_c") == 1)).alias("also_campaign"))
    overlap_rows = oc.agg(F.count_distinct("automation_id").alias("automation_ids"),
                          F.count_if(F.col("campaign_id") == F.col("automation_id")).alias("same_id_rows"))
    raw = sessions.rollup_subscribers(sessions.session_measures(events))
    nulls = raw.groupBy(
        F.col("opn_to_first_clk_gap_avg").isNull().alias("gap_null"),
        F.col("min_clk_sec_gap_avg").isNull().alias("min_gap_null"),
        F.col("click_counts_avg").isNull().alias("clicks_null"),
    ).agg(F.count(F.lit(1)).alias("subscribers"), F.avg("clks_b4_opn_prop").alias("mean_b4_open"))
    log = pipeline.activity_log(spark, data_dir)
    parts = [
        _rows(profile.value_counts(parsed, ["subject_type", "log_name"]), "event_types",
              F.concat_ws("/", F.coalesce("subject_type", F.lit("null")), F.coalesce("log_name", F.lit("null"))),
              {"rows": F.col("rows")}),
        _rows(reduce(DataFrame.unionByName, [
            profile.repeat_counts(parsed, "activity_log", "id"),
            profile.repeat_counts(parsed, "activity_log", "subject_id"),
            profile.repeat_counts(pipeline.subscriber_table(spark, data_dir), "subscribers", "email")]),
            "repeated_keys", F.concat_ws(".", "table", "column"),
            {"rows": F.col("rows"), "distinct_values": F.col("distinct_values"), "repeats": F.col("repeats")}),
        _rows(profile.column_agreement(log, parse_time(F.col("created_at")), parse_time(F.col("updated_at"))),
              "created_updated", F.lit("activity_log"),
              {"rows": F.col("rows"), "equal_rows": F.col("equal_rows"), "all_equal": F.col("all_equal").cast("int")}),
        _rows(payload, "payload_ids", F.coalesce("subject_type", F.lit("null")),
              {c: F.col(c) for c in ("rows", "with_campaign_id", "with_automation_id", "unparsable")}),
        _rows(filters, "filters", F.lit("activity_log"), {c: F.col(c) for c in filters.columns}),
        _rows(stages, "stages", F.lit("activity_log"), {c: F.col(c) for c in stages.columns}),
        _rows(overlap_rows, "automation_overlap", F.lit("opens_clicks"), {c: F.col(c) for c in overlap_rows.columns}),
        _rows(overlap_subs, "automation_overlap", F.lit("opens_clicks"), {c: F.col(c) for c in overlap_subs.columns}),
        _gap_checks(events),
        _rows(nulls, "null_patterns",
              F.concat_ws(",", *[F.when(F.col(c), F.lit(c)).otherwise(F.lit("-")) for c in ("gap_null", "min_gap_null", "clicks_null")]),
              {"subscribers": F.col("subscribers"), "mean_b4_open": F.col("mean_b4_open")}),
    ]
    return _stack(parts)


def subscriber_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the cleaned export: shape, summaries, box figures, histograms and tier ranges.

    Cleaning keeps one subscriber per email and then the eligible ones. The
    shape section shows the export before and after it.
    """
    raw = pipeline.subscriber_table(spark, data_dir)
    cleaned = files.materialize(spark, subscribers.clean_export(raw), "clean_export")
    shapes = [("export", raw), ("cleaned", cleaned)]
    tiers = cleaned.groupBy("tier").agg(F.count(F.lit(1)).alias("rows"), F.min("ctor").alias("min_ctor"),
                                        F.max("ctor").alias("max_ctor"))
    box = profile.box_stats(stats.to_long(cleaned, subscribers.METRIC_COLUMNS, [], "variable", "value"))
    parts = [_rows(df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("email").alias("distinct_emails"),
                          F.count_if(F.col("email").isNull()).alias("null_emails"),
                          F.count_if(F.col("subscribed_at").isNull()).alias("null_subscribed_at")),
                   "shape", F.lit(name), {c: F.col(c) for c in ("rows", "distinct_emails", "null_emails", "null_subscribed_at")})
             for name, df in shapes]
    parts += [
        _rows(sq.describe_metrics(cleaned), "summary", F.concat_ws("/", "tier", "variable"),
              {c: F.col(c) for c in ("n", "mean", "std", "min", "q25", "q50", "q75", "max")}),
        _rows(box, "box", F.col("variable"),
              {c: F.col(c) for c in ("q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")}),
        *[_rows(profile.histogram(cleaned, column, bins), f"{column}_histogram", F.col("bin"),
                {"lower": F.col("lower"), "upper": F.col("upper"), "rows": F.col("rows")}) for column, bins in (("ctor", 60), ("sent", 100))],
        _rows(tiers, "tiers", F.coalesce("tier", F.lit("none")),
              {"rows": F.col("rows"), "min_ctor": F.col("min_ctor"), "max_ctor": F.col("max_ctor")}),
    ]
    return _stack(parts)
