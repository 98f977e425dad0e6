"""Removal of lines that many documents share.

Lines are exploded with their positions and hashed; the distinct documents of
each hash are counted, and lines over the threshold go from all documents but
one. Only hashes and positions are shuffled. Each text moves once, together
with the positions to drop, and is put together again from the runs of lines
between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.sources.files import materialize

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    line = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines whose key has ``min_chars`` or more and is in ``min_docs`` or more documents.

    The document with the largest id keeps its lines. Returns the columns of
    ``docs`` with the new text, plus ``n_lines`` and ``n_dropped``. A null or
    empty text is one empty line and becomes an empty text. Rows with one id
    count as one document; rows without an id count together as one document
    that never is the largest. Added columns replace those of the same name.
    """
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("version", F.xxhash64("text"))
    lines = plain.select("id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line")) \
        .filter(F.char_length("line") >= min_chars) \
        .withColumn("key", line_key(F.col("line"))).filter(F.char_length("key") >= min_chars) \
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    shared = lines.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one")) \
        .groupBy("h1", "h2").agg(F.count("one").alias("docs"), F.max("id").alias("keeper")) \
        .filter(F.col("docs") >= min_docs).select("h1", "h2", "keeper")
    # As a written table it has its own exchange in the join, so a very common line can be split over tasks.
    shared = materialize(docs.sparkSession, shared, "shared_lines")
    dropped = lines.join(shared, ["h1", "h2"]).filter(~F.col("id").eqNullSafe(F.col("keeper"))) \
        .groupBy("id", "version").agg(F.array_sort(F.collect_set("pos")).alias("gone")) \
        .withColumnsRenamed({"id": "drop_id", "version": "drop_version"})
    joined = plain.join(dropped, F.col("id").eqNullSafe(F.col("drop_id"))
                        & (F.col("version") == F.col("drop_version")), "left")
    # Runs of kept lines lie between neighbours of the dropped positions.
    split = joined.select("row", "text", "gone", F.split("text", "\n").alias("lines")) \
        .withColumn("n_lines", F.size("lines").cast("long")) \
        .withColumn("bounds", F.concat(F.array(F.lit(-1)), "gone", F.array(F.col("n_lines").cast("int"))))
    runs = F.transform(
        F.arrays_zip(F.slice("bounds", 1, F.size("gone") + 1).alias("a"), F.slice("bounds", 2, F.size("gone") + 1).alias("b")),
        lambda r: F.slice(F.col("lines"), r["a"] + 2, r["b"] - r["a"] - 1))
    kept = F.array_join(F.flatten(runs), "\n")
    result = split.select("row", "n_lines", F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
                          F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept"))
    others = [F.col(f"row.`{c}`") if c != text else F.col("kept").alias(text)
              for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*others, "n_lines", "n_dropped")
