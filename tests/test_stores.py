"""Stored tables keep what earlier runs put into them."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickguard.plans import page_queries


def test_event_store_keeps_earlier_events(spark, tiny, tmp_path):
    store = str(tmp_path / "events")
    first = page_queries.append_activity_pages(spark, tiny, store)
    count = first.count()
    first.limit(1).withColumn("id", F.lit(-1).cast("long")).write.mode("append").parquet(store)
    again = page_queries.append_activity_pages(spark, tiny, store)
    assert again.count() == count + 1 and again.filter("id = -1").count() == 1


def test_subscriber_store_keeps_earlier_subscribers(spark, tiny, tmp_path):
    store = str(tmp_path / "subscribers")
    first = page_queries.refresh_subscriber_snapshot(spark, tiny, store)
    count = first.count()
    first.limit(1).withColumn("id", F.lit(-1).cast("long")).write.mode("append").parquet(f"{store}/v1")
    again = page_queries.refresh_subscriber_snapshot(spark, tiny, store)
    assert again.count() == count + 1 and again.filter("id = -1").count() == 1
