"""Subscriber export: click-to-open rate, eligibility, tiers, email dedupe, joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.columns import DEFAULT_TIER_CUTOFF, ctor, parse_time, tier

# Columns the cleaned export keeps (identity, source, counters, rates, sign-up time).
SAMPLE_COLUMNS = ("id", "email", "source", "sent", "opens_count", "clicks_count",
                  "open_rate", "click_rate", "subscribed_at")
METRIC_COLUMNS = ("sent", "opens_count", "clicks_count", "open_rate", "click_rate", "ctor")


def with_ctor(subs: DataFrame) -> DataFrame:
    """Add ``ctor`` = clicks / opens * 100 (null for 0/0, +Infinity for n/0)."""
    return subs.withColumn("ctor", ctor(F.col("clicks_count"), F.col("opens_count")))


def with_tier(df: DataFrame, cutoff: float = DEFAULT_TIER_CUTOFF, rate: str = "ctor") -> DataFrame:
    return df.withColumn("tier", tier(F.col(rate), cutoff))


def eligible(subs: DataFrame) -> DataFrame:
    """Subscribers whose activity is collected: something sent and a defined ctor."""
    with_rate = subs if "ctor" in subs.columns else with_ctor(subs)
    return with_rate.where((F.col("sent") > 0) & F.col("ctor").isNotNull())


def dedupe_first(df: DataFrame, keys=("email",), order_by=("id",)) -> DataFrame:
    """Keep the first row per key by ``order_by``; null keys form one group.

    Implemented as a ``min_by``-style aggregate on the key (partial
    aggregation before the shuffle), so a key repeated across many rows
    never gathers them in one task.
    """
    keys, order_by = list(keys), list(order_by)
    ordering = F.struct(*[F.col(c) for c in order_by], F.struct(*df.columns).alias("_row"))
    first = df.groupBy(*keys).agg(F.min(ordering).alias("_first"))
    return first.select("_first._row.*")


def attach_ctor(features: DataFrame, subs: DataFrame) -> DataFrame:
    """Left join of feature rows to the subscriber's ctor; unmatched rows keep their id and get null.

    Only ``id`` and the two counters cross the shuffle; the subscriber side is
    one row per id, so the join never multiplies feature rows.
    """
    rates = subs.select(F.col("id").alias("_sid"), ctor(F.col("clicks_count"), F.col("opens_count")).alias("ctor"))
    joined = features.join(rates, features["subscriber_id"] == rates["_sid"], "left")
    return joined.drop("_sid")


def clean_export(subs: DataFrame) -> DataFrame:
    """The export as the sample is drawn from it: deduped emails, eligible rows, parsed date, ctor, tier."""
    kept = dedupe_first(subs.select(*SAMPLE_COLUMNS), ("email",), ("id",))
    kept = kept.withColumn("subscribed_at", parse_time(F.col("subscribed_at")))
    return with_tier(eligible(with_ctor(kept)))
