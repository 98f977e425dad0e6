"""The corpus jobs over a folder of tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontamination, embedding_duplicates, html_content, language, lexical_search, line_dedup
from clickguard.llm import near_duplicates, packing, secret_scan, surrogates, token_counts
from clickguard.sources.tables import table_path


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = F.coalesce(remainder == 0, F.lit(True)).alias("held_out")
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs, model, keep=("doc_id", held_out))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occurrence of a benchmark passage in a document."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.find_passages(documents(spark, data_dir), benchmark)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs, one of each kept."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), words=2)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text that stays, per document."""
    kept = line_dedup.drop_shared_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens, with a checksum of each piece's ids."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def near_equal_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of 0.98 or more."""
    return embedding_duplicates.embedding_duplicates(spark.read.parquet(table_path(data_dir, "embeddings")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of secrets of the known shapes per document, and the places of all secrets."""
    found = secret_scan.scan_secrets(documents(spark, data_dir))

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(places(base).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data. Pass a secret ``key`` where the texts leave the house."""
    return surrogates.replace_personal_data(documents(spark, data_dir), key)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return lexical_search.search(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_content.extract_text(spark.read.parquet(table_path(data_dir, "pages")))
