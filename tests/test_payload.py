"""Payload id extraction against hand-made cases and a plain-Python parse of a whole table."""

from __future__ import annotations

import ast
import json
from collections import Counter

import pyarrow.parquet as pq

from clickguard.functions.literals import payload_json
from clickguard.functions.payload import with_payload_ids
from clickguard.plans import activity_queries as aq

CASES = [
    ("{'campaign_id': '11'}", "11", None, True),
    ("{'campaign_id': 900000000000000001}", "900000000000000001", None, True),
    ("{'x': None, 'y': True, 'campaign_id': '13'}", "13", None, True),
    ("""{'n': "it's None", 'campaign_id': '14'}""", "14", None, True),
    ("{'n': 'a\\xa0b', 'campaign_id': '15'}", "15", None, True),
    ('{"campaign_id": "16", "x": null}', "16", None, True),
    ("{'automation_id': '7'}", None, "7", True),
    ("{'m': {'campaign_id': 'nested'}}", None, None, True),
    ("{'campaign_id': None}", None, None, True),
    ("[]", None, None, True),
    ("{'n': 'it\\'s \"q\"', 'campaign_id': '17', 'f': False}", "17", None, True),
    ("{'n': 'Noneish', 'b': [True, False, None], 'campaign_id': '18', 'automation_id': 5}", "18", "5", True),
    ("{'campaign_id': '19', 'n': 'x\\\\', 'z': None}", "19", None, True),
    ("{'u': 'ünïcødé Ω', 'campaign_id': '20'}", "20", None, True),
    ("{'campaign_id': '22', 't': (1, 'a(b'), 'e': ()}", "22", None, True),
    ("{'campaign_id': '23', 'raw': b'x\\x00', 'z': None,}", "23", None, True),
    ("{1: 'a', None: 2, 'n': [1, 2, ], 'campaign_id': 24}", "24", None, True),
    ("{'campaign_id': '\\x31\\x32'}", "12", None, True),
    ("{'campaign_id': '\\\\x31'}", "\\x31", None, True),
    ("{'campaign_id': '25'}, {'campaign_id': '26'}", None, None, True),
    ("{'campaign_id': '\\061\\62', 'n': '\\\\061 \\7'}", "12", None, True),
    ("{'campaign_id': '\\\\061'}", "\\061", None, True),
    ("{'campaign_id': '2' \"7\"\n'1', 'n': 'a\"b' 'c\\'d'}", "271", None, True),
    ("{'campaign_id': '28', 's': {1, 'a: {b}', (2, 'x')}, 'e': {}}", "28", None, True),
    ("{'s': {'campaign_id', 'automation_id'}, 'm': {'k': {3}}, 'automation_id': 29}", None, "29", True),
    ("{'campaign_id', '30'}", None, None, True),
    ("{'a' 'b'", None, None, False),
    ("None", None, None, True),
    ("", None, None, False),
    (None, None, None, False),
    # Made-up damaged payloads: truncated text, junk after a value, plain words.
    ('{"campaign_id": null, "campaign_name": "Survey", "url": "h', None, None, False),
    ("{'campaign_id': '21'} trailing", None, None, False),
    ("not a dict", None, None, False),
]


def test_hand_made_payloads(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, p string")
    rows = with_payload_ids(df, "p").collect()
    assert len(rows) == len(CASES)
    got = {r["i"]: r for r in rows}
    for i, (text, campaign, automation, ok) in enumerate(CASES):
        r = got[i]
        assert (r["campaign_id"], r["automation_id"], r["parse_ok"]) == (campaign, automation, ok), text


JSON_OF = [
    ("""{'a': None, 'b': True, 'c': (1, 2.5, [False,]), "d": 'it\\'s "q"'}""", {"a": None, "b": True, "c": [1, 2.5, [False]], "d": "it's \"q\""}),
    ("{'x': '\\x41\\u00e9\\U0001F600\\101\\n', 'ü': 'Ω'}", {"x": "Aé😀A\n", "ü": "Ω"}),
    ("{1: 'a', None: 2, 'k': 123456789012345678901234567890, '1': 'b'}", {"1": "b", "null": 2, "k": 123456789012345678901234567890}),
    ('{"a": true, "b": [null, 1.5]}', {"a": True, "b": [None, 1.5]}),
    ('{"a": 1, "a": 2}', {"a": 2}),
    ("'half \\ud83d'", "half \ud83d"),
    ("{'s': {3, 1, 2}, 'b': b'\\xff', 'j': 'a' 'b'}", {"s": [1, 2, 3], "b": "ÿ", "j": "ab"}),
    ("[]", []), ("7", 7), ("None", None), ("{'n': " + "[" * 90 + "]" * 90 + "}", {"n": json.loads("[" * 90 + "]" * 90)}),
    ("{'long': '" + "x" * 200_000 + "'}", {"long": "x" * 200_000}),
]
NOT_JSON = ["", "plain words", "{'a': 1", "{'a': 1} junk", "NaN", "...", "f(1)", "{'a': nan}", None]


def test_payload_json_keeps_every_value(spark):
    texts = [t for t, _ in JSON_OF] + NOT_JSON
    df = spark.createDataFrame(list(enumerate(texts)), "i int, p string")
    got = {r["i"]: r["j"] for r in df.select("i", payload_json("p").alias("j")).collect()}
    assert [json.loads(got[i]) for i in range(len(JSON_OF))] == [v for _, v in JSON_OF]
    assert [got[i + len(JSON_OF)] for i in range(len(NOT_JSON))] == [None] * len(NOT_JSON)


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def python_ids(text):
    """Plain-Python reading of one payload: Python literal first, then JSON."""
    try:
        value = ast.literal_eval(text)
    except Exception:
        try:
            value = json.loads(text)
        except Exception:
            return None, None, False
    if not isinstance(value, dict):
        return None, None, True
    return _as_text(value.get("campaign_id")), _as_text(value.get("automation_id")), True


def test_whole_table_matches_python_parse(spark, odd):
    table = pq.read_table(f"{odd}/activity_log.parquet", columns=["id", "properties"]).to_pylist()
    expected = Counter((r["id"], *python_ids(r["properties"])) for r in table)
    rows = aq.extract_payload_ids(spark, odd).collect()
    got = Counter((r["id"], r["campaign_id"], r["automation_id"], r["parse_ok"]) for r in rows)
    assert got == expected


def test_clean_log_writes_events_and_quarantine_once(spark, odd, tmp_path):
    from clickguard.operators import clean
    from clickguard.sources import tables
    out = str(tmp_path / "clean")
    events = aq.clean_activity_log(spark, odd, out)
    log = tables.read_activity_log(spark, odd)
    want_events = clean.clean_events(log)
    want_quarantine = clean.open_click_payloads(log).where("not parse_ok").select("id", "subscriber_id", "subject_type", "properties")
    assert Counter(map(tuple, events.collect())) == Counter(map(tuple, want_events.collect()))
    quarantined = aq.clean_activity_quarantine(spark, out)
    assert Counter(map(tuple, quarantined.collect())) == Counter(map(tuple, want_quarantine.collect()))
    assert quarantined.count() >= 1


def test_rerun_on_a_clean_log_empties_the_quarantine(spark, odd, tmp_path):
    from clickguard.sources import tables
    out = str(tmp_path / "clean")
    aq.clean_activity_log(spark, odd, out)
    assert aq.clean_activity_quarantine(spark, out).count() >= 1
    mended = str(tmp_path / "mended")
    with_payload_ids(tables.read_activity_log(spark, odd)).where("parse_ok").select(*tables.ACTIVITY_LOG_SCHEMA.names) \
        .write.parquet(f"{mended}/activity_log.parquet")
    for folder in (out, str(tmp_path / "fresh")):
        assert aq.clean_activity_log(spark, mended, folder).count() > 0
        assert aq.clean_activity_quarantine(spark, folder).count() == 0
