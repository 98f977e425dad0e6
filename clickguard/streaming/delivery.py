"""Arrival of rows for the streaming jobs, and the stream runner.

A stream reads files as they land in a folder. A table is cut into consecutive
chunks by an order column (file position, fetch time), and ``deliver`` writes
one chunk into the landing folder as its own files, so the stream sees the
chunks in that order. ``run_until_caught_up`` starts a query with
the ``availableNow`` trigger and waits for it: it processes what has landed
and stops. Calling it again later with the same checkpoint resumes from the
recorded offsets; nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 50_000


def chunk_bounds(df: DataFrame, order: Column, chunks: int) -> list:
    """Approximate order-statistics splitting ``order`` into ``chunks`` consecutive ranges."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    row = df.agg(F.percentile_approx(order.cast("double"), probs, 10000).alias("b")).first()
    return sorted(set(row["b"] or []))


def with_chunk(df: DataFrame, order: Column, bounds: list) -> DataFrame:
    """Add ``_chunk``: the index of the range of ``order`` a row falls in."""
    chunk = F.lit(0)
    for b in bounds:
        chunk = chunk + F.when(order.cast("double") > F.lit(float(b)), 1).otherwise(0)
    return df.withColumn("_chunk", chunk)


def deliver(chunked: DataFrame, landing: str, chunk: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append one chunk to ``landing``, as at least one file per task that holds rows of it."""
    part = chunked.where(F.col("_chunk") == F.lit(chunk)).drop("_chunk")
    part.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(landing)


def run_until_caught_up(spark, landing: str, schema: T.StructType, process_batch, checkpoint: str,
                        max_files_per_trigger: int = 1000, name: str | None = None, aggregate=None) -> None:
    """Stream everything that has landed through ``process_batch(df, batch_id)``, then stop.

    ``aggregate`` groups the stream first. Its groups are kept as state, and a
    batch holds the groups that its rows changed.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    stream = aggregate(stream) if aggregate else stream
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions=()) -> None:
    """Idempotent batch write: the batch's own partition(s) are replaced on a replay."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*extra_partitions, "batch_id").parquet(path))
