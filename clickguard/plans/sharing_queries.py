"""Event data for analysts outside the company, without anything that names a person."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickguard.plans import pipeline
from clickguard.session import work_dir
from clickguard.sources import files


def pseudonym(subscriber_id: Column, key: bytes) -> Column:
    """A keyed hash (HMAC-SHA-256) of an id: without ``key``, trying all ids finds none.

    Python computes it, since a key among Spark's own expressions would show in query plans and event logs.
    """
    def keyed_hash(value: int) -> str:
        return hmac.new(key, str(value).encode(), hashlib.sha256).hexdigest()

    @F.pandas_udf(T.StringType())
    def person(ids: pd.Series) -> pd.Series:
        return ids.map({i: keyed_hash(i) for i in ids.dropna().unique()}).astype(object)

    return F.when(subscriber_id.isNotNull(), person(subscriber_id.cast("string")))


def shareable_event_log(spark: SparkSession, data_dir: str, key: bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """The clean events with a pseudonym in place of each subscriber; written as ``events`` in ``out_dir``.

    ``subscribers`` beside it has the counters and the source of every listed
    subscriber under the same pseudonyms. One ``key`` gives the same pseudonyms
    in every run. Without one a random key is drawn and forgotten, so the tables
    can't be linked to any others. Rows are mixed, as their order could tell the ids.
    """
    out_dir = out_dir or work_dir(spark, "shareable_log")
    key = secrets.token_bytes(32) if key is None else key
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes, or it could be guessed")
    person = pseudonym(F.col("subscriber_id"), key).alias("person")
    events = pipeline.clean_events(spark, data_dir).select(person, "email_id", "subject_type", "event_time")
    files.write_parquet(events.repartition(*events.columns).sortWithinPartitions("event_time", "person"), f"{out_dir}/events")
    listed = pipeline.subscriber_table(spark, data_dir).withColumnRenamed("id", "subscriber_id") \
        .select(person, "source", "sent", "opens_count", "clicks_count")
    files.write_parquet(listed.repartition("person").sortWithinPartitions("person"), f"{out_dir}/subscribers")
    return spark.read.parquet(f"{out_dir}/events")
