"""Raw activity log to clean campaign opens and clicks.

Cleaning is narrow (no shuffle): a subject-type filter that reaches the
parquet scan, the payload id read, and a projection. Automation mail has no
``campaign_id`` and so drops out; payloads that parse as neither a Python
literal nor JSON go to a quarantine output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.columns import parse_time_strict
from clickguard.functions.payload import with_payload_ids

OPEN_CLICK_TYPES = ("opens", "clicks")
CLEAN_EVENT_COLUMNS = ("subscriber_id", "email_id", "subject_type", "event_time")
OUTCOME_SCHEMA = ("outcome string, id long, subscriber_id long, email_id string, subject_type string, "
                  "event_time timestamp_ntz, properties string")


def keep_event_types(log: DataFrame, types=OPEN_CLICK_TYPES) -> DataFrame:
    """Rows whose ``subject_type`` equals one of ``types`` exactly (case-sensitive)."""
    if isinstance(types, str):
        types = (types,)
    return log.where(F.col("subject_type").isin(*types))


def open_click_payloads(log: DataFrame, types=OPEN_CLICK_TYPES) -> DataFrame:
    """Open and click rows with ``campaign_id``, ``automation_id`` and ``parse_ok`` added."""
    return with_payload_ids(keep_event_types(log, types))


def _to_clean(parsed: DataFrame, *more) -> DataFrame:
    return parsed.where(F.col("parse_ok") & F.col("campaign_id").isNotNull()).select(
        "subscriber_id",
        F.col("campaign_id").alias("email_id"),
        "subject_type",
        parse_time_strict(F.col("created_at"), F.col("id"), "created_at").alias("event_time"),
        *more,
    )


def clean_events(log: DataFrame, types=OPEN_CLICK_TYPES) -> DataFrame:
    """Clean campaign events: ``subscriber_id, email_id, subject_type, event_time``.

    Repeated raw rows stay repeated: a duplicate open or click is counted, as
    the features expect.
    """
    return _to_clean(open_click_payloads(log, types))


def clean_events_with_links(log: DataFrame) -> DataFrame:
    """Clean events with the ``link`` that a click followed: its url up to the first ``?`` or ``#``.

    What follows there differs from mail to mail. ``link`` is null for opens and for clicks without a url.
    """
    parsed = with_payload_ids(keep_event_types(log), text_keys=("url",))
    followed = (F.col("subject_type") == "clicks") & (F.col("url") != "")
    return _to_clean(parsed, F.when(followed, F.regexp_extract("url", "^[^?#]*", 0)).alias("link"))


def cleaning_outcomes(log: DataFrame, types=OPEN_CLICK_TYPES) -> DataFrame:
    """Every open/click row's cleaning outcome in one pass: ``outcome`` is 'clean',
    'quarantine' (payload does not parse) or 'dropped' (no campaign id).

    Clean rows carry the clean event columns; quarantined rows their id and
    payload. Writing this once, partitioned by ``outcome``, produces both the
    event table and the quarantine without parsing the log twice.
    """
    parsed = open_click_payloads(log, types)
    outcome = (F.when(~F.col("parse_ok"), F.lit("quarantine"))
               .when(F.col("campaign_id").isNotNull(), F.lit("clean")).otherwise(F.lit("dropped")))
    is_clean = outcome == "clean"
    return parsed.where(outcome != "dropped").select(
        outcome.alias("outcome"),
        "id",
        "subscriber_id",
        F.col("campaign_id").alias("email_id"),
        "subject_type",
        F.when(is_clean, parse_time_strict(F.col("created_at"), F.col("id"), "created_at")).alias("event_time"),
        F.when(~is_clean, F.col("properties")).alias("properties"),
    )
