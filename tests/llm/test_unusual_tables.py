"""Corpus operators and pipeline stages on empty tables and on columns named like their own; all texts are made up for the tests."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from clickguard.llm import decontamination, embedding_duplicates, hard_negatives, html_content, language
from clickguard.llm import lexical_search, line_dedup, near_duplicates, packing, quotations
from clickguard.llm import secret_scan, surrogates, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SAME_NAMES = ("score", "spans", "lang_pred", "kept", "component_id", "n_lines", "n_dropped", "id", "row", "key", "a", "b",
              "start", "end", "kind", "version", "secrets", "size", "n", "entity", "surrogate", "attempt", "depth")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passages(spark, rows=()):
    return spark.createDataFrame(list(rows), "item_id long, text string")


OPERATORS = {
    "languages": lambda spark, d: language.identify(d, language.fit(d)),
    "shared lines": lambda spark, d: line_dedup.drop_shared_lines(d),
    "near duplicates": lambda spark, d: near_duplicates.near_duplicates(d),
    "passages": lambda spark, d: decontamination.find_passages(d, passages(spark, [(1, "a passage of some words")])),
    "no passages": lambda spark, d: decontamination.find_passages(d, passages(spark)),
    "packing": lambda spark, d: packing.pack_documents(d, tokenizer("byte_bpe_50k.json")),
    "secrets": lambda spark, d: secret_scan.scan_secrets(d),
    "surrogates": lambda spark, d: surrogates.replace_personal_data(d, "key"),
    "token counts": lambda spark, d: token_counts.count_tokens(d, tokenizer("word_bpe_49k.json")),
    "quotations": lambda spark, d: quotations.link_quotations(
        d.withColumnRenamed("doc_id", "conv_id").withColumn("turn", F.lit(0).cast("long"))),
    "embeddings": lambda spark, d: embedding_duplicates.embedding_duplicates(
        d.select("*", F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"), F.lit(1).alias("label"))),
    "page texts": lambda spark, d: html_content.extract_text(d, "text", ("doc_id", "source")),
    "search without hits in passages": lambda spark, d: lexical_search.search(d, passages(spark, [(1, "unseen"), (2, None)])),
    "search for no passages": lambda spark, d: lexical_search.search(d, passages(spark)),
    "negatives, no passages": lambda spark, d: hard_negatives.mine_hard_negatives(
        d.select("*", F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"), F.lit(1).alias("label")), F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_columns_named_like_those_of_the_operator(spark, name):
    rows = [(1, "one short text by Mr. Stone", "en", "web", 27), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).select("*", *[F.lit("other").alias(c) for c in SAME_NAMES])
    found = OPERATORS[name](spark, docs).collect()
    assert len(found) == (0 if "passages" in name else 2)


@pytest.mark.parametrize("rows", [[], [(1, "a text without a label", None, None, 22), (2, None, None, None, None)]])
def test_pipeline_without_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("other")).write.parquet(f"{tmp_path}/documents.parquet")
    passages(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r[0] for r in rows if r[1]}


def test_pipeline_with_labels(spark, tmp_path):
    english, german = "the other thing with that weather ", "und nicht schlecht gemacht zwischen "
    rows = [(i, f"{(english if i % 2 else german) * 5} number {i} of these texts is {i * i}", "en" if i % 2 else "de", "web", 0) for i in range(20)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    passages(spark, [(1, "an unseen passage of quite a few words")]).write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed and packed <= set(range(20))
