"""Conversations rebuilt from replies that quote earlier messages.

Quoted lines start with one ``>`` per level. Lines quoted once come from the
message that is answered. They are normalised, hashed and linked to the latest
earlier message of the conversation that wrote them, or else, if they are long,
to the first message of an earlier conversation. The links give each message its
place in a reply tree, and the quotations that found their author are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.sources.files import materialize

QUOTE = r"^\s*(?:>\s?)+"
#: The line above a quotation: "On Monday, Ann wrote:" in the languages of the mail programs that write it.
ATTRIBUTION = r"^(?:On|Am|Le|El)\b.*\b(?:wrote|schrieb.*|a écrit|escribió)\s*:\s*$"


#: Characters that a quotation from another conversation needs; shorter lines are written again and again.
FAR_CHARS = 40


def quote_level(line: Column) -> Column:
    return F.char_length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def _key(line: Column) -> Column:
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " ")))


def _lines(text: Column) -> Column:
    """Quote level, key and weight of each line that has text."""
    lines = F.filter(F.split(text, "\n"), lambda x: ~x.rlike(ATTRIBUTION))
    lines = F.transform(lines, lambda x: F.struct(quote_level(x).alias("level"), _key(x).alias("key"), F.lit(1).alias("weight")))
    return F.filter(lines, lambda x: x["key"] != "")


def _whole_levels(lines: Column) -> Column:
    """All lines of each level as one, with the weight of all.

    So a message that is quoted in full is found even where later ones repeat some of its lines.
    """
    def together(level):
        keys = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["key"])
        return F.struct(level.alias("level"), F.array_join(keys, "\n").alias("key"), F.size(keys).alias("weight"))

    levels = F.array_distinct(F.transform(lines, lambda x: x["level"]))
    return F.filter(F.transform(levels, together), lambda x: x["weight"] > 1)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (``conv_id``, ``turn``, ``text`` and others) by replies and drop what they quote.

    A message answers the earlier one that wrote most of the lines it quotes once
    (ties: the latest). If none wrote them, lines quoted twice count, and so on
    with deeper levels. Quoted lines that no earlier message wrote, such as code
    with prompts, stay in the text. So does a text without any other quotation,
    as it is. Returns the columns of ``messages`` with the message's own
    text, plus ``parent_conv_id``, ``parent_turn``, ``root_conv_id``,
    ``root_turn`` and ``depth`` (0 for a message that answers none), sorted by
    root, depth and turn. Rows that repeat a conversation and turn are linked as
    one message. A null text quotes nothing and stays null; a message without
    conversation or turn is not linked.
    """
    spark = messages.sparkSession
    added = ["parent_conv_id", "parent_turn", "root_conv_id", "root_turn", "depth"]
    messages = messages.drop(*added)
    lines = messages.filter("conv_id is not null and turn is not null") \
        .select(F.struct("conv_id", "turn").alias("id"), _lines(F.col("text")).alias("lines")) \
        .select("id", F.explode(F.concat("lines", _whole_levels(F.col("lines")))).alias("line")).select("id", "line.*") \
        .select("id", "level", "weight", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                (F.char_length("key") >= FAR_CHARS).alias("long"))
    # Of one turn, quoted lines come first: a message does not answer itself.
    before = Window.partitionBy("id.conv_id", "h1", "h2").orderBy("id.turn", F.desc("level")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.when(F.col("level") == 0, F.col("id"))
    quoted = lines.withColumn("near", F.last(own, ignorenulls=True).over(before)).filter("level > 0")
    far = lines.filter("level = 0 and long").groupBy("h1", "h2").agg(F.min("id").alias("far"))
    traced = quoted.join(materialize(spark, far, "own_lines"), ["h1", "h2"], "left") \
        .withColumn("parent", F.coalesce("near", F.when(F.col("far") < F.col("id"), F.col("far")))).filter("parent is not null")
    traced = materialize(spark, traced.select("id", "level", "weight", "h1", "parent"), "traced_lines")
    parents = traced.groupBy("id", "level", "parent").agg(F.sum("weight").alias("weight")) \
        .groupBy("id").agg(F.max(F.struct(-F.col("level"), "weight", "parent")).alias("best")) \
        .select("id", F.col("best.parent").alias("parent"))
    parents = materialize(spark, parents, "parents")

    # Each step doubles the distance to the ancestor known so far. Parents are earlier, so there are no cycles.
    # Messages that have reached their root leave the loop; the others still look them up.
    climbing = known = parents.select("id", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"))
    above = None
    while above is None or not climbing.isEmpty():
        higher = known.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        step = materialize(spark, climbing.join(higher, "top", "left").select(
            "id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")), "ancestors")
        at_root, climbing = step.filter("not moved").drop("moved"), step.filter("moved").drop("moved")
        above = at_root if above is None else above.unionByName(at_root)
        known = above.unionByName(climbing)

    found = traced.groupBy("id").agg(F.collect_set("h1").alias("found"))
    links = parents.join(above, "id").join(found, "id").select("id", "parent", "top", "depth", "found")
    rows = messages.withColumn("id", F.struct("conv_id", "turn")).join(links, "id", "left")
    blank = F.xxhash64(F.lit(""))
    gone = lambda x: x.rlike(ATTRIBUTION) | x.rlike(QUOTE) & ((F.xxhash64(_key(x)) == blank) | F.array_contains("found", F.xxhash64(_key(x))))
    own = F.btrim(F.array_join(F.filter(F.split("text", "\n"), lambda x: ~gone(x)), "\n"), F.lit("\n"))
    own = F.when(F.col("found").isNull(), F.col("text")).otherwise(own)
    root = F.coalesce("top", "id")
    return rows.select(
        *[own.alias(c) if c == "text" else F.col(f"`{c}`") for c in messages.columns],
        F.col("parent.conv_id").alias("parent_conv_id"), F.col("parent.turn").alias("parent_turn"),
        root["conv_id"].alias("root_conv_id"), root["turn"].alias("root_turn"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth")).orderBy("root_conv_id", "root_turn", "depth", "turn")
