"""What the scanner flags mean for campaign figures and for the list's organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.functions.payload import with_payload_ids
from clickguard.operators import clean, rules, sessions, stats
from clickguard.plans import pipeline
from clickguard.sources import files


def campaign_scanner_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: clean opens and clicks, how many come from rule-flagged subscribers, and their share.

    Shows how much of each campaign's engagement a scanner produced. Events
    are first reduced to one row per (campaign, subscriber) with map-side
    partial aggregation, so the join with the subscriber labels moves session
    rows, not events, and a very active subscriber adds one row per campaign.
    """
    events = pipeline.clean_events(spark, data_dir)
    per_session = events.groupBy("email_id", "subscriber_id").agg(
        F.count_if(F.col("subject_type") == "opens").alias("opens"),
        F.count_if(F.col("subject_type") == "clicks").alias("clicks"),
    )
    labels = pipeline.rule_labels(spark, data_dir).select("subscriber_id", "rule_bot")
    joined = per_session.join(labels, "subscriber_id", "left")
    flagged = F.coalesce(F.col("rule_bot"), F.lit(0)) == 1
    per_campaign = joined.groupBy("email_id").agg(
        # One row per (campaign, subscriber) here, so counting rows counts subscribers.
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(flagged).alias("flagged_subscribers"),
        F.sum("opens").alias("opens"), F.sum(F.when(flagged, F.col("opens")).otherwise(0)).alias("flagged_opens"),
        F.sum("clicks").alias("clicks"), F.sum(F.when(flagged, F.col("clicks")).otherwise(0)).alias("flagged_clicks"),
    )
    return per_campaign.select(
        "email_id", F.col("subscribers").cast("long"), F.col("flagged_subscribers").cast("long"),
        F.col("opens").cast("long"), F.col("flagged_opens").cast("long"),
        F.col("clicks").cast("long"), F.col("flagged_clicks").cast("long"),
        F.when(F.col("clicks") > 0, F.col("flagged_clicks") / F.col("clicks")).alias("flagged_click_share"),
    )


def email_domain(email):
    """Lower-cased text after the last '@' of a trimmed address; null without one."""
    trimmed = F.lower(F.trim(email))
    return F.when(trimmed.contains("@"), F.substring_index(trimmed, "@", -1))


def rule_flags_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rule-flagged subscribers per email domain (gateways scan whole organisations).

    The domain comes from the subscriber's address; subscribers with
    features but no subscriber row have a null domain.
    """
    labels = pipeline.rule_labels(spark, data_dir)
    subs = pipeline.subscriber_table(spark, data_dir).select(F.col("id").alias("_sid"), email_domain(F.col("email")).alias("domain"))
    joined = labels.join(subs, labels["subscriber_id"] == subs["_sid"], "left")
    return joined.groupBy("domain").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("rule_bot").cast("long").alias("flagged"),
    ).withColumn("share", F.col("flagged") / F.col("subscribers"))


def monthly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule flags per (subscriber, calendar month), judged on that month's sessions.

    A session belongs to the month of its first open or click. Features are
    rolled up per (subscriber, month) and filled with that month's median and
    99th percentile; the fill values are a few scalars per month, joined back
    as a broadcast table whose size is the number of months.
    """
    ses = sessions.session_measures(pipeline.clean_events(spark, data_dir))
    first = F.least(F.col("first_clk_time"), F.col("first_opn_time"))
    ses = ses.withColumn("month", F.date_format(first, "yyyy-MM"))
    raw = ses.groupBy("subscriber_id", "month").agg(
        F.avg(F.col("clks_b4_opn").cast("double")).alias("clks_b4_opn_prop"),
        F.avg("opn_to_first_clk_gap").alias("opn_to_first_clk_gap_avg"),
        F.avg("min_clk_time_gap").alias("min_clk_sec_gap_avg"),
        F.avg(F.col("click_counts").cast("double")).alias("click_counts_avg"),
    )
    raw = files.materialize(spark, raw, "monthly_features")
    fill_q = sessions.FILL_QUANTILES
    long_df = stats.to_long(raw, list(fill_q), ["month"], "variable", "value")
    quant = stats.exact_quantiles(long_df, ["month", "variable"], "value", sorted(set(fill_q.values())))
    fills = spark.createDataFrame(
        [(m, v, quant[(m, v)][float(fill_q[v])]) for (m, v) in quant], "month string, variable string, fill double")
    wide = fills.groupBy("month").pivot("variable", list(fill_q)).agg(F.first("fill"))
    filled = raw.join(F.broadcast(wide.select("month", *[F.col(c).alias(f"_f_{c}") for c in fill_q])), "month", "left")
    filled = filled.select(
        "subscriber_id", "month", "clks_b4_opn_prop",
        *[F.coalesce(F.col(c), F.col(f"_f_{c}")).alias(c) for c in fill_q],
        F.coalesce(F.col("click_counts_avg"), F.lit(0.0)).alias("click_counts_avg"),
    )
    names = [name for name, *_ in rules.DEFAULT_RULES]
    return filled.select("subscriber_id", "month", *rules.rule_flag_columns()).withColumn(
        "rule_bot", F.greatest(*[F.col(f"r_{n}") for n in names]))


def monthly_rule_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, subscribers with campaign activity and how many each rule flags.

    Each month is judged on its own behaviour (see ``monthly_labels``); the
    share flagged shows whether scanner traffic grows or fades over time.
    """
    names = [name for name, *_ in rules.DEFAULT_RULES]
    out = monthly_labels(spark, data_dir).groupBy("month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        *[F.sum(f"r_{n}").cast("long").alias(n) for n in names],
        F.sum("rule_bot").cast("long").alias("flagged"),
    )
    return out.withColumn("share", F.col("flagged") / F.col("subscribers")).orderBy("month")


def flagged_subscriber_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber flagged in some month: first active month, first flagged month, months flagged.

    Dates when a gateway started scanning an address, and whether it kept
    doing so.
    """
    monthly = monthly_labels(spark, data_dir)
    per_sub = monthly.groupBy("subscriber_id").agg(
        F.min("month").alias("first_month"),
        F.min(F.when(F.col("rule_bot") == 1, F.col("month"))).alias("first_flagged_month"),
        F.max(F.when(F.col("rule_bot") == 1, F.col("month"))).alias("last_flagged_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("rule_bot").cast("long").alias("flagged_months"),
    )
    return per_sub.where(F.col("flagged_months") > 0).select(
        "subscriber_id", "first_month", "first_flagged_month", "last_flagged_month",
        F.col("active_months").cast("long"), "flagged_months")


def _flagged_click_shares(spark: SparkSession, data_dir: str, payload_key: str, value, name: str) -> DataFrame:
    """Per value derived from a click-payload key: clicks and subscribers from flagged and other subscribers.

    Clicks are reduced to one row per (subscriber, value) with map-side
    partial aggregation before the join with the labels, so a very active
    subscriber adds one row per value.
    """
    log = clean.keep_event_types(pipeline.activity_log(spark, data_dir), ("clicks",))
    parsed = with_payload_ids(log.select("subscriber_id", "properties"), keys=("campaign_id", payload_key))
    per_sub = parsed.where(F.col("campaign_id").isNotNull()).select("subscriber_id", value(F.col(payload_key)).alias(name)) \
        .groupBy("subscriber_id", name).agg(F.count(F.lit(1)).alias("clicks"))
    labels = pipeline.rule_labels(spark, data_dir).select("subscriber_id", "rule_bot")
    joined = per_sub.join(labels, "subscriber_id", "left")
    flagged = F.coalesce(F.col("rule_bot"), F.lit(0)) == 1
    out = joined.groupBy(name).agg(
        F.sum(F.when(flagged, F.col("clicks")).otherwise(0)).cast("long").alias("flagged_clicks"),
        F.count_if(flagged).cast("long").alias("flagged_subscribers"),
        F.sum(F.when(~flagged, F.col("clicks")).otherwise(0)).cast("long").alias("other_clicks"),
        F.count_if(~flagged).cast("long").alias("other_subscribers"),
    )
    return out.withColumn(
        "flagged_click_share", F.col("flagged_clicks") / (F.col("flagged_clicks") + F.col("other_clicks"))
    ).orderBy(F.desc("flagged_clicks"), F.asc_nulls_last(name))


def scanner_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user agent of clean clicks: clicks and subscribers from rule-flagged and from other subscribers.

    Names the software behind scanner clicks.
    """
    return _flagged_click_shares(spark, data_dir, "user_agent", lambda c: c, "user_agent")


def ipv4_block(ip):
    """The /24 block of a dotted IPv4 address ('a.b.c.0/24'); null for anything else."""
    valid = ip.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
    return F.when(valid, F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24")))


def scanner_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per /24 address block of clean clicks: clicks and subscribers from flagged and from other subscribers.

    Finds the address blocks gateways click from.
    """
    return _flagged_click_shares(spark, data_dir, "ip", ipv4_block, "ip_block")
