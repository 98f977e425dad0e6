"""Streaming versions of cleaning, feature upkeep, rule flags and page ingest.

Every job reads its input as a file stream and processes micro-batches with
``foreachBatch``. Writes are keyed by the batch id, so a batch that is
replayed after a failure replaces its own output instead of adding to it, and
the checkpoint makes a restart resume where the last run stopped.

Events can arrive late and out of order, and no row is ever dropped as late.
So each email session is kept as streaming state: its distinct click times,
its click count and its first open. A batch reads and changes the state of the
sessions it has events of, and no event is read twice. Changed sessions are
written as measures. A subscriber's features are means over sessions, so a batch
writes what it adds to the sums behind them: the new measures less the old
ones. The features are the sums over all batches. Every ``COMPACT_EVERY``
batches the totals are written as well, and readers start from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.operators import clean, features, rules, sessions
from clickguard.sources import files, pages, tables
from clickguard.streaming.delivery import chunk_bounds, deliver, run_until_caught_up, with_chunk, write_batch

BUCKETS = 64
COMPACT_EVERY = 10


def subscriber_bucket(col: str = "subscriber_id", buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


MEASURES = ("clks_b4_opn", "opn_to_first_clk_gap", "min_clk_time_gap", "click_counts")
SUMS = tuple(f"{kind}_{m}" for m in MEASURES for kind in ("sum", "n"))


def _parts(sessions_changed: DataFrame, sign: int) -> DataFrame:
    """What sessions add to (1) or take from (-1) their subscriber's sums and counts."""
    parts = [c for m in MEASURES for c in (F.coalesce(F.col(m).cast("double"), F.lit(0.0)) * sign, F.col(m).isNotNull().cast("long") * sign)]
    return sessions_changed.select("subscriber_id", *[p.alias(name) for p, name in zip(parts, SUMS)])


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("subscriber_id").agg(*[F.sum(c).alias(c) for c in SUMS])


def _before(spark: SparkSession, store: str, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches wrote; a replayed batch must not read its own output, which it replaces."""
    stored = files.stored_table(spark, store)
    return None if stored is None else stored.where(F.col("batch_id") < batch_id)


def _since_totals(stored: DataFrame) -> DataFrame:
    """The parts to add up: the latest totals, and what later batches added."""
    start = stored.where("whole = 1").agg(F.max("batch_id")).first()[0]
    return stored.where("whole = 0") if start is None else stored.where(
        (F.col("batch_id") > start) | ((F.col("batch_id") == start) & (F.col("whole") == 1)))


def update_features(changed: DataFrame, root: str, batch_id: int) -> None:
    """Store the measures of a batch's changed sessions and what they add to their subscribers' sums."""
    spark = changed.sparkSession
    # Written first, so that the stream's state is updated once however often the rows are read.
    changed = files.materialize(spark, changed.select(*sessions.SESSION_KEY, *MEASURES).withColumn("bucket", subscriber_bucket()), "changed_sessions")
    parts = _parts(changed, 1)
    earlier = _before(spark, f"{root}/sessions", batch_id)
    if earlier is not None:
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        old = earlier.where(F.col("bucket").isin(touched)).join(changed.select(*sessions.SESSION_KEY), list(sessions.SESSION_KEY), "left_semi")
        last = old.groupBy(*sessions.SESSION_KEY).agg(F.max_by(F.struct(*MEASURES), "batch_id").alias("m"))
        parts = parts.unionByName(_parts(last.select("subscriber_id", "m.*"), -1))
    write_batch(_totals(parts).withColumn("whole", F.lit(0)), f"{root}/sums", batch_id, ("whole",))
    write_batch(changed, f"{root}/sessions", batch_id, ("bucket",))
    if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
        so_far = spark.read.parquet(f"{root}/sums").where((F.col("batch_id") < batch_id) | (F.col("whole") == 0))
        totals = files.materialize(spark, _totals(_since_totals(so_far)), "feature_totals")
        write_batch(totals.withColumn("whole", F.lit(1)), f"{root}/sums", batch_id, ("whole",))


def current_features(spark: SparkSession, root: str) -> DataFrame:
    """The unfilled features of each subscriber after the latest batch."""
    totals = _totals(_since_totals(spark.read.parquet(f"{root}/sums")))
    means = [F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f) for m, f in zip(MEASURES, sessions.FEATURES)]
    return totals.select("subscriber_id", *means)


def _stream_in_chunks(spark: SparkSession, source: DataFrame, order: Column, root: str, chunks: int, process_batch, name: str,
                      aggregate=None) -> None:
    """Let ``source`` arrive in ``chunks`` consecutive parts; after each, a new query resumes from the checkpoint."""
    ordered = source.withColumn("_order", order)
    chunked = with_chunk(ordered, F.col("_order"), chunk_bounds(ordered, F.col("_order"), chunks)).drop("_order")
    for chunk in range(chunks):
        deliver(chunked, f"{root}/landing", chunk)
        run_until_caught_up(spark, f"{root}/landing", source.schema, process_batch, f"{root}/checkpoint", name=name, aggregate=aggregate)


def _log_in_file_order(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    return tables.read_table(spark, data_dir, "activity_log", spread_small=False), F.monotonically_increasing_id()


def stream_clean_events(spark: SparkSession, data_dir: str, root: str, chunks: int = 2) -> DataFrame:
    """Clean the activity log as it arrives; returns the clean event table after the last batch.

    Each batch is parsed once and written partitioned by outcome:
    ``cleaned/outcome=clean`` holds the events, ``cleaned/outcome=quarantine``
    the rows whose payload does not parse.
    """
    log, order = _log_in_file_order(spark, data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean.cleaning_outcomes(batch), f"{root}/cleaned", batch_id, ("outcome",))

    _stream_in_chunks(spark, log, order, root, chunks, process, "clean_events")
    return spark.read.parquet(f"{root}/cleaned").where(F.col("outcome") == "clean").select(*clean.CLEAN_EVENT_COLUMNS)


def _feature_stream(spark: SparkSession, data_dir: str, root: str, chunks: int, after_batch=None) -> None:
    log, order = _log_in_file_order(spark, data_dir)

    def process(changed: DataFrame, batch_id: int) -> None:
        update_features(sessions.measures_of_slices(changed), root, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    _stream_in_chunks(spark, log, order, root, chunks, process, "subscriber_features",
                      aggregate=lambda stream: sessions.session_slices(clean.clean_events(stream), None))


def stream_subscriber_features(spark: SparkSession, data_dir: str, root: str, chunks: int = 2) -> DataFrame:
    """Unfilled per-subscriber features kept current while the log streams in."""
    _feature_stream(spark, data_dir, root, chunks)
    return current_features(spark, root)


def stream_rule_flags(spark: SparkSession, data_dir: str, root: str, chunks: int = 2) -> DataFrame:
    """Rule flags kept current while the log streams in; fills use all subscribers seen so far.

    After each batch the flag table is rewritten from the current features
    (a fill value moves with every new subscriber, so any flag may change);
    the latest version is the table.
    """
    flag_store = f"{root}/flags"

    def refresh_flags(batch_id: int) -> None:
        labelled = rules.rule_label(features.fill_features(current_features(spark, root)))
        write_batch(labelled, flag_store, batch_id)

    _feature_stream(spark, data_dir, root, chunks, after_batch=refresh_flags)
    flags = spark.read.parquet(flag_store)
    last = flags.agg(F.max("batch_id")).first()[0]
    return flags.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def stream_activity_pages(spark: SparkSession, data_dir: str, root: str, chunks: int = 2) -> DataFrame:
    """Ingest saved activity pages as they arrive (in fetch order) into the event log.

    Each batch stores its page rows, then rebuilds the event rows of the
    subscribers it touched from all their stored attempts; the event log is
    the latest rebuild per subscriber. A restart resumes from the checkpoint
    and a replayed batch replaces its own output.
    """
    raw = tables.read_table(spark, data_dir, "activity_pages", spread_small=False)
    order = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    page_store = f"{root}/pages"
    event_store = f"{root}/events"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", subscriber_bucket())
        write_batch(rows, page_store, batch_id, ("bucket",))
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        subs = rows.select("subscriber_id").distinct()
        history = spark.read.parquet(page_store).where(F.col("bucket").isin(touched))
        history = history.join(subs, "subscriber_id", "left_semi").drop("bucket", "batch_id")
        rebuilt = pages.events_from_pages(history)
        # Subscribers touched in this batch with no events left still get a marker row.
        marker = subs.join(rebuilt.select("subscriber_id").distinct(), "subscriber_id", "left_anti")
        out = rebuilt.withColumn("_marker", F.lit(False)).unionByName(
            marker.withColumn("_marker", F.lit(True)), allowMissingColumns=True)
        write_batch(out, event_store, batch_id)

    _stream_in_chunks(spark, raw, order, root, chunks, process, "activity_pages")
    stored = spark.read.parquet(event_store)
    last = stored.groupBy("subscriber_id").agg(F.max("batch_id").alias("batch_id"))
    current = stored.join(last, ["subscriber_id", "batch_id"], "left_semi").where(~F.col("_marker"))
    return current.select("id", "log_name", "subject_id", "subject_type", "properties", "created_at", "updated_at",
                          "subscriber_id", "page")
