"""Queries against their expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from clickguard.plans import activity_queries as aq
from clickguard.plans import subscriber_queries as sq

from conftest import duck

# Query, its expected-result SQL, and whether row order is part of the result.
PAIRS = [
    (aq.event_type_counts, aq.EVENT_TYPE_COUNTS_SQL, True),
    (aq.distinct_event_categories, aq.DISTINCT_EVENT_CATEGORIES_SQL, False),
    (aq.repeated_key_counts, aq.REPEATED_KEY_COUNTS_SQL, False),
    (aq.created_updated_agreement, aq.CREATED_UPDATED_AGREEMENT_SQL, False),
    (aq.event_log_preview, aq.EVENT_LOG_PREVIEW_SQL, True),
    (aq.opens_clicks_filter, aq.OPENS_CLICKS_FILTER_SQL, False),
    (aq.parse_event_times, aq.PARSE_EVENT_TIMES_SQL, False),
    (sq.subscriber_ctor, sq.SUBSCRIBER_CTOR_SQL, False),
    (sq.ctor_tiers, sq.CTOR_TIERS_SQL, False),
    (sq.dedupe_subscribers_by_email, sq.DEDUPE_SUBSCRIBERS_BY_EMAIL_SQL, False),
    (sq.eligible_subscriber_list, sq.ELIGIBLE_SUBSCRIBER_LIST_SQL, False),
    (sq.subscriber_metrics_long, sq.SUBSCRIBER_METRICS_LONG_SQL, False),
]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_query_matches_sql(spark, data, query, sql, ordered):
    from conftest import data_root
    import os
    folder = f"{data_root()}/{data}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {data} tables")
    got = _rows([tuple(r) for r in query(spark, folder).collect()])
    want = _rows(duck(folder).execute(sql).fetchall())
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want)


def test_tier_counts_match_sql(spark, sf001):
    from clickguard.operators import subscribers
    from clickguard.plans import pipeline
    cleaned = subscribers.clean_export(pipeline.subscriber_table(spark, sf001))
    got = {r["tier"]: r["count"] for r in cleaned.groupBy("tier").count().collect()}
    want = dict(duck(sf001).execute(sq.SAMPLE_TIER_COUNTS_SQL).fetchall())
    assert got == want
