"""Threshold rules that flag scanner-like subscribers, and label versions.

A mail-security gateway opens and clicks every link seconds after delivery,
often clicking before the open is recorded. Four strict thresholds on the
filled features capture that; a subscriber meeting any of them is
``rule_bot = 1``. The consensus label (version A) keeps a subscriber only
where the k-means label agrees with the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four rules: name, feature, comparison and threshold (all strict).
DEFAULT_RULES = (
    ("click_before_open", "clks_b4_opn_prop", ">", 0.0),
    ("fast_first_click", "opn_to_first_clk_gap_avg", "<", 2.0),
    ("fast_click_gap", "min_clk_sec_gap_avg", "<", 5.0),
    ("many_clicks", "click_counts_avg", ">", 4.0),
)


def rule_condition(feature: str, op: str, threshold: float):
    col = F.col(feature)
    cond = col > F.lit(threshold) if op == ">" else col < F.lit(threshold)
    return F.coalesce(cond, F.lit(False))


def rule_flag_columns(rules=DEFAULT_RULES) -> list:
    """One 0/1 column ``r_<name>`` per rule; a null feature fails its rule."""
    return [rule_condition(f, op, t).cast("int").alias(f"r_{name}") for name, f, op, t in rules]


def rule_label(features: DataFrame, rules=DEFAULT_RULES, keep_features: bool = False) -> DataFrame:
    """Per subscriber: one flag per rule, ``rule_bot`` (any rule) and its copy ``ver_b_bot``."""
    any_rule = F.greatest(*[F.col(f"r_{name}") for name, *_ in rules])
    keep = list(features.columns) if keep_features else ["subscriber_id"]
    flagged = features.select(*keep, *rule_flag_columns(rules))
    return flagged.withColumn("rule_bot", any_rule.cast("int")).withColumn("ver_b_bot", F.col("rule_bot"))


def rules_met(rules=DEFAULT_RULES):
    """Array of the names of the rules a row meets, in rule order."""
    return F.filter(
        F.array(*[F.when(F.col(f"r_{name}") == 1, F.lit(name)) for name, *_ in rules]),
        lambda x: x.isNotNull(),
    )


def consensus_label(df: DataFrame, a: str = "kmeans_bot", b: str = "rule_bot") -> DataFrame:
    """``ver_a_bot``: the shared label where ``a`` and ``b`` agree, null where they differ."""
    return df.withColumn("ver_a_bot", F.when(F.col(a) == F.col(b), F.col(a)).cast("int")).withColumn(
        "ver_b_bot", F.col(b).cast("int"))


def rule_hits(labelled: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Subscribers meeting each rule (rules overlap) and 'any', with their share."""
    total = F.count(F.lit(1))
    aggs = [F.sum(F.col(f"r_{name}")).alias(name) for name, *_ in rules] + [F.sum("rule_bot").alias("any"), total.alias("_n")]
    wide = labelled.agg(*aggs)
    names = [name for name, *_ in rules] + ["any"]
    long = wide.unpivot(["_n"], names, "rule", "subscribers")
    return long.select(
        "rule",
        F.coalesce(F.col("subscribers"), F.lit(0)).cast("long").alias("subscribers"),
        F.when(F.col("_n") > 0, F.coalesce(F.col("subscribers"), F.lit(0)) / F.col("_n")).cast("double").alias("share"),
    )
