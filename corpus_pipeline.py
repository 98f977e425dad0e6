"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents. ``data_dir`` holds the
``documents`` table and the ``benchmark`` table whose passages must not be
trained on. Stages keep the columns of the documents; the last returns the
packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontamination, language, line_dedup, near_duplicates, packing
from clickguard.llm.membership import without_ids
from clickguard.llm.queries import documents, tokenizer_file
from clickguard.sources.files import materialize
from clickguard.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those where no language has two fifths of the letters.

    If no document names its language, none can be learned, and only documents without letters go.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return language.identify(docs, model, keep=(row,)).filter(F.col("score") >= 0.4).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line that three or more documents share in one of them only."""
    kept = line_dedup.drop_shared_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    return without_ids(docs, groups.filter("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = materialize(spark, decontamination.find_passages(docs, benchmark), "benchmark_leaks")
    return without_ids(docs, leaks.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
