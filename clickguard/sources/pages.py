"""Saved responses of the mail service's API, turned into tables.

Two kinds of saved pages exist:

- cursor-paged pages of the active subscriber list (``subscriber_pages``);
- per-subscriber pages of the activity log (``activity_pages``), 100 events
  per full page.

Bodies are parsed with explicit nested schemas by ``from_json``. Numbers the
service sometimes sends as text are read as text and converted, so 18-digit
ids never pass through a double. Fetch logic that the live download applied
(stop at the first short page, stop at a failure, retry throttled requests)
is re-expressed as aggregates over all saved attempts: no per-subscriber loop,
no window over a subscriber's pages, so a subscriber with a huge log is just
more rows in the same aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SIZE = 100

_GROUP = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])

SUBSCRIBER_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("sent", T.StringType()),
    T.StructField("opens_count", T.StringType()),
    T.StructField("clicks_count", T.StringType()),
    T.StructField("open_rate", T.StringType()),
    T.StructField("click_rate", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("subscribed_at", T.StringType()),
    T.StructField("unsubscribed_at", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("groups", T.ArrayType(_GROUP)),
])

SUBSCRIBER_PAGE_BODY = T.StructType([
    T.StructField("data", T.ArrayType(SUBSCRIBER_RECORD)),
    T.StructField("meta", T.StructType([T.StructField("next_cursor", T.StringType()),
                                        T.StructField("prev_cursor", T.StringType())])),
    T.StructField("message", T.StringType()),
])

ACTIVITY_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("log_name", T.StringType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("subject_type", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

ACTIVITY_PAGE_BODY = T.StructType([
    T.StructField("data", T.ArrayType(ACTIVITY_EVENT)),
    T.StructField("message", T.StringType()),
])

SNAPSHOT_COLUMNS = ("id", "email", "status", "source", "sent", "opens_count", "clicks_count", "open_rate",
                    "click_rate", "subscribed_at", "created_at", "updated_at")

EVENT_COLUMNS = ("id", "log_name", "subject_id", "subject_type", "properties", "created_at", "updated_at",
                 "subscriber_id")


def _to_long(text: Column) -> Column:
    """Integer from decimal text, exactly; numeric text with a fraction is truncated toward zero."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,6)").try_cast("bigint"))


def subscriber_records(pages: DataFrame) -> DataFrame:
    """Every subscriber record of the successful pages, each page counted once per cursor.

    A page saved more than once under one cursor (null cursor included)
    counts once: its latest successful save. Adds ``fetched_at`` and the
    record's position for tie-breaking.
    """
    ok = pages.where(F.col("http_status") == 200)
    latest = ok.groupBy("request_cursor").agg(F.max_by(F.struct("fetched_at", "body"), "fetched_at").alias("_p"))
    parsed = latest.select(F.col("_p.fetched_at").alias("fetched_at"),
                           F.from_json(F.col("_p.body"), SUBSCRIBER_PAGE_BODY).alias("_b"))
    recs = parsed.select("fetched_at", F.posexplode("_b.data").alias("_pos", "r"))
    return recs.select(
        "fetched_at", "_pos",
        _to_long(F.col("r.id")).alias("id"),
        F.col("r.email"), F.col("r.status"), F.col("r.source"),
        _to_long(F.col("r.sent")).alias("sent"),
        _to_long(F.col("r.opens_count")).alias("opens_count"),
        _to_long(F.col("r.clicks_count")).alias("clicks_count"),
        F.col("r.open_rate").try_cast("double").alias("open_rate"),
        F.col("r.click_rate").try_cast("double").alias("click_rate"),
        F.col("r.subscribed_at"), F.col("r.created_at"), F.col("r.updated_at"),
        F.coalesce(F.transform(F.col("r.groups"), lambda g: g["name"]), F.array().cast("array<string>")).alias("group_names"),
    )


def latest_per_id(records: DataFrame) -> DataFrame:
    """One record per id: the one from the latest fetch (then the later position on the page)."""
    order = F.struct("fetched_at", "_pos")
    cols = [c for c in records.columns if c not in ("id",)]
    best = records.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols if c not in ("fetched_at", "_pos")])


def subscribers_from_pages(pages: DataFrame, status: str = "active") -> DataFrame:
    """The subscriber table from saved list pages: records with ``status``, latest per id."""
    recs = subscriber_records(pages).where(F.col("status") == F.lit(status))
    return latest_per_id(recs).select("id", *SNAPSHOT_COLUMNS[1:], "group_names")


def upsert_snapshot(current: DataFrame, pages: DataFrame, status: str = "active") -> DataFrame:
    """Apply the latest page records to a subscriber table by id.

    An id in both is replaced by its page record, or removed when that record
    is not ``status``; ids only in the pages are added when ``status``; the
    rest stay. Applying the same pages again changes nothing.
    """
    latest = latest_per_id(subscriber_records(pages)).select(*SNAPSHOT_COLUMNS)
    incoming = latest.select(*[F.col(c).alias(f"_n_{c}") for c in SNAPSHOT_COLUMNS])
    base = current.select(*SNAPSHOT_COLUMNS)
    joined = base.join(incoming, base["id"] == incoming["_n_id"], "full")
    has_new = F.col("_n_id").isNotNull()
    keep = F.when(has_new, F.col("_n_status") == F.lit(status)).otherwise(F.lit(True))
    return joined.where(keep).select(*[
        F.when(has_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS])


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Latest attempt per (subscriber, page) with its status and event count."""
    latest = pages.groupBy("subscriber_id", "page").agg(
        F.max_by(F.struct("status", "body"), "fetched_at").alias("_o"),
        F.count_if(F.col("status") == 429).alias("_throttled"),
    )
    parsed = F.from_json(F.col("_o.body"), ACTIVITY_PAGE_BODY)
    return latest.select(
        "subscriber_id", "page", F.col("_o.status").alias("status"), F.col("_o.body").alias("body"),
        F.when(F.col("_o.status") == 200, F.coalesce(F.size(parsed["data"]), F.lit(0))).alias("n_events"),
        "_throttled",
    )


def fetch_ends(outcomes: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per subscriber, the last page taken and why the fetch ended.

    Pages are taken from 1 while the outcome is 200; the fetch ends after the
    first 200 page shorter than ``page_size``, or before the first missing or
    non-200 page. A missing page is found as a page whose successor has no
    outcome (an anti join on ``page + 1``), so no subscriber's pages are ever
    gathered in one place.
    """
    present = outcomes.select("subscriber_id", "page")
    successors = present.select("subscriber_id", (F.col("page") + 1).alias("page"))
    gaps = successors.join(present, ["subscriber_id", "page"], "left_anti")
    first_gap = gaps.groupBy("subscriber_id").agg(F.min("page").alias("_gap"))
    marks = outcomes.groupBy("subscriber_id").agg(
        F.min(F.when(F.col("status") != 200, F.col("page"))).alias("_bad"),
        F.min(F.when((F.col("status") == 200) & (F.col("n_events") < page_size), F.col("page"))).alias("_short"),
        F.min("page").alias("_first"),
        F.sum("_throttled").alias("retried"),
    )
    ends = marks.join(first_gap, "subscriber_id", "left")
    big = F.lit(1_000_000_000)  # beyond any page number
    # The gap before page 1 when page 1 itself is missing.
    gap = F.when(F.col("_first") > 1, F.lit(1)).otherwise(F.coalesce(F.col("_gap"), big))
    bad = F.coalesce(F.col("_bad"), big)
    short = F.coalesce(F.col("_short"), big)
    stop = F.least(gap, bad, short + 1)
    last = (stop - 1).cast("int")
    ended_short = (short + 1 == stop) & (short < gap) & (short < bad)
    return ends.select(
        "subscriber_id", last.alias("last_page"),
        F.when(ended_short, F.lit("short")).when(bad == stop, F.lit("error")).otherwise(F.lit("missing")).alias("_end"),
        F.when(bad == stop, bad).alias("_stop_page"),
        F.coalesce(F.col("retried"), F.lit(0)).cast("long").alias("retried"),
    )


def activity_fetch_summary(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per subscriber: pages taken, events in them, end status, whether complete, throttled attempts."""
    outcomes = page_outcomes(pages)
    ends = fetch_ends(outcomes, page_size)
    taken = outcomes.join(ends.select("subscriber_id", "last_page"), "subscriber_id").where(F.col("page") <= F.col("last_page"))
    counts = taken.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("pages_taken"), F.sum("n_events").alias("events"))
    stop_status = outcomes.select("subscriber_id", F.col("page").alias("_stop_page"), F.col("status").alias("_stop_status"))
    out = ends.join(counts, "subscriber_id", "left").join(stop_status, ["subscriber_id", "_stop_page"], "left")
    return out.select(
        "subscriber_id",
        F.coalesce(F.col("pages_taken"), F.lit(0)).cast("int").alias("pages_taken"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.when(F.col("_end") == "short", F.lit(200)).when(F.col("_end") == "error", F.col("_stop_status")).cast("int").alias("end_status"),
        (F.col("_end") == "short").alias("complete"),
        "retried",
    )


def events_from_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The raw event log from the taken pages, each event stamped with its subscriber and page."""
    outcomes = page_outcomes(pages)
    ends = fetch_ends(outcomes, page_size).select("subscriber_id", "last_page")
    taken = outcomes.join(ends, "subscriber_id").where(F.col("page") <= F.col("last_page"))
    events = taken.select("subscriber_id", "page", F.explode(F.from_json("body", ACTIVITY_PAGE_BODY)["data"]).alias("e"))
    return events.select(
        _to_long(F.col("e.id")).alias("id"), F.col("e.log_name").alias("log_name"),
        _to_long(F.col("e.subject_id")).alias("subject_id"), F.col("e.subject_type").alias("subject_type"),
        F.col("e.properties").alias("properties"), F.col("e.created_at").alias("created_at"),
        F.col("e.updated_at").alias("updated_at"), "subscriber_id", "page",
    )


def append_new_events(log: DataFrame, new_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of ``new_events`` whose id is not yet in ``log`` (each id once), and the merged log."""
    fresh = new_events.select(*EVENT_COLUMNS).dropDuplicates(["id"])
    added = fresh.join(log.select("id").distinct(), "id", "left_anti").select(*EVENT_COLUMNS)
    return added, log.select(*EVENT_COLUMNS).unionByName(added)
