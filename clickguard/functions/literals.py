"""Payload text to JSON text of the same value.

Most payloads are Python literals, which neither Spark's JSON functions nor
other tools read. The JVM-side id reader in ``payload`` rewrites just enough of
them to find two ids. Here every value counts, so Python's own literal parser
reads each text, in Arrow batches of the payload column alone.
"""

from __future__ import annotations

import ast
import json
import sys
import warnings

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(value):
    """A literal's value as JSON knows it; keys become text, and of equal keys the last counts."""
    if isinstance(value, dict):
        return {k if isinstance(k, str) else json.dumps(_plain(k), allow_nan=False): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, (set, frozenset)):
        return [_plain(v) for v in sorted(value, key=repr)]
    if isinstance(value, bytes):
        return value.decode("latin-1")
    if value is None or isinstance(value, (str, bool, int, float)):
        return value
    raise ValueError(f"no JSON form for {type(value).__name__}")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def literal_to_json(text: str | None) -> str | None:
    """JSON text of the value that ``text`` states as JSON or else as a Python literal; null if it is neither.

    Valid JSON stays as it is unless a mapping repeats a key. Tuples and sets
    become arrays, bytes become text with one character per byte.
    """
    if text is None:
        return None
    repeats = []

    def mapping(pairs):
        found = dict(pairs)
        repeats.extend([True] * (len(found) < len(pairs)))
        return found

    try:
        value = json.loads(text, object_pairs_hook=mapping, parse_constant=_no_constant)
        if not repeats:
            return text
    except (ValueError, RecursionError):
        try:
            value = ast.literal_eval(text)
        except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
            return None
    try:
        out = json.dumps(_plain(value), ensure_ascii=False, allow_nan=False)
        out.encode()
        return out
    except UnicodeEncodeError:  # half of a surrogate pair has no UTF-8 form, but JSON can escape it
        return json.dumps(_plain(value), allow_nan=False)
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(T.StringType())
def payload_json(texts: pd.Series) -> pd.Series:
    """``literal_to_json`` for a column."""
    sys.set_int_max_str_digits(0)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # unknown escapes are read as written
        return texts.map(literal_to_json, na_action="ignore").astype(object)
