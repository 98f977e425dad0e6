"""Top-level ids from event payloads written as Python literal text or JSON.

The mail service's payloads are Python ``repr`` text (single quotes, ``None``,
``True``, ``False``, ``\\xa0`` escapes), and a small share are JSON. Both are
read inside the JVM without a Python UDF:

1. ``None``, ``True`` and ``False`` outside quoted strings become JSON
   ``null`` in one ``regexp_replace``. The pattern walks whole quoted strings
   (either quote kind, backslash escapes) and runs of other characters with
   possessive quantifiers, so keywords inside text are left alone and the
   scan is linear. Only the ids are read from a payload, so the boolean
   values of other keys need no faithful spelling.
2. The text is wrapped as a JSON array and parsed once by ``from_json`` with
   single quotes and any backslash escape allowed. The wrapping makes a value
   followed by junk, or a truncated value, fail as a whole, the way a literal
   parser fails.
3. Only texts that fail are rewritten further (joined strings, bytes, tuples,
   sets, trailing commas, keys that are no text) and parsed again.
4. Ids are read as strings: a quoted id comes out as given, a bare integer as
   its decimal digits, so 18-digit ids never pass through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python literal keywords that JSON spells differently; all three read as null.
PYTHON_KEYWORDS = ("None", "True", "False")

# Quoted strings of either kind with backslash escapes, matched possessively.
_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""

PAYLOAD_KEYS = ("campaign_id", "automation_id")

_JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowSingleQuotes": "true"}


def _replace_outside_strings(text: Column, first: str, token: str, replacement: str) -> Column:
    """Replace ``token``, which starts with one of the characters ``first``, outside quoted strings."""
    # A step takes a string, or such a character without the token, and all that follows up to the next.
    other = rf"[^'\"{first}]*+"
    return F.regexp_replace(text, rf"\G({other}(?:(?:{_QUOTED}|(?!{token})[{first}]){other})*+){token}", "$1" + replacement)


def _decode_octal(text: Column) -> Column:
    r"""Write ``\ooo`` as ``\uHHHH``."""
    pattern = r"((?:[^\\]|\\[^0-7])*+)(?:\\([0-7]{1,3}))?"
    before, digits = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (1, 2))
    code = lambda d: F.when(d != "", F.concat(F.lit("\\u"), F.lpad(F.conv(d, 8, 16), 4, "0"))).otherwise("")
    return F.array_join(F.zip_with(before, digits, lambda b, d: F.concat(b, code(d))), "")


def _decode_escapes(text: Column) -> Column:
    r"""Write ``\xHH``, ``\ooo`` and ``\U0000HHHH`` as ``\uHHHH``, which JSON knows too."""
    plain = F.when(text.rlike(r"\\[0-7]"), _decode_octal(text)).otherwise(text)
    escape = r"(?<!\\)((?:\\\\)*+)\\"
    decoded = F.regexp_replace(plain, escape + "x([0-9a-fA-F]{2})", r"$1\\u00$2")
    decoded = F.regexp_replace(decoded, escape + "U0000([0-9a-fA-F]{4})", r"$1\\u$2")
    # Most payloads hold no backslash at all; finding that out takes no pattern.
    return F.when(~text.contains("\\"), text).when(plain.contains("\\x") | plain.contains("\\U"), decoded).otherwise(plain)


def python_literal_to_json(text: Column) -> Column:
    """Rewrite ``None``/``True``/``False`` outside quoted strings as JSON ``null``."""
    return _replace_outside_strings(text, "NTF", f"(?:{'|'.join(PYTHON_KEYWORDS)})", "null")


def _joined_strings(text: Column) -> Column:
    """Write strings side by side, which Python joins, as one string in double quotes."""
    parts = F.regexp_extract_all(text, F.lit(rf"({_QUOTED}|[^'\"]+|['\"])"), F.lit(1))
    parts = F.filter(parts, lambda p: p.rlike(r"\S"))

    def quote(i: Column) -> Column:
        return F.when(F.length(F.get(parts, i)) > 1, F.get(parts, i).rlike("^['\"]")).otherwise(F.lit(False))

    def write(part: Column, i: Column) -> Column:
        inner = part.substr(F.lit(2), F.length(part) - 2)
        inner = F.when(part.startswith("'"), F.regexp_replace(inner, r"((?:[^\"\\]|\\[\s\S])*+)\"", r'$1\\"')).otherwise(inner)
        edge = lambda beside: F.when(quote(beside), F.lit("")).otherwise(F.lit('"'))
        return F.when(quote(i), F.concat(edge(i - 1), inner, edge(i + 1))).otherwise(part)

    return F.array_join(F.transform(parts, write), "")


def _without_python_forms(text: Column) -> Column:
    """Rewrite what else Python literals allow: joined strings, bytes, tuples, sets, trailing commas, numbers and null as keys."""
    text = _joined_strings(_replace_outside_strings(text, "bB", r"[bB](?=['\"])", ""))
    text = _replace_outside_strings(text, "(", r"\(", "[")
    text = _replace_outside_strings(text, ")", r"\)", "]")
    # A set has no colon between its braces. Its items can be tuples, whose brackets are square by now.
    items = rf"\{{(?=\s*+[^\s}}])((?:{_QUOTED}|[^'\"{{}}:\[\]]|\[(?:{_QUOTED}|[^'\"{{}}\[\]])*+\])*+)\}}"
    text = _replace_outside_strings(text, "{", items, "[$2]")
    text = _replace_outside_strings(text, ",", r",(?=\s*[\]}])", "")
    return _replace_outside_strings(text, "{,", r"([{,]\s*)(-?\d+(?:\.\d+)?|null)(?=\s*:)", '$2"$3"')


def with_payload_ids(df, column: str = "properties", keys: tuple[str, ...] = PAYLOAD_KEYS, text_keys: tuple[str, ...] = ()):
    """Add the payload's top-level ``keys`` (as strings) and ``parse_ok`` as columns; one row out per row in.

    A key is null when absent, null-valued, only nested, or when the payload
    is not a mapping. ``parse_ok`` is false when the text is null or neither a
    Python literal nor JSON; all keys are then null. ``text_keys`` are read
    likewise, but are also null where their value is no text.

    The parsed payload comes out of a generator over a one-element array, so a
    later filter on the ids cannot be pushed below it with the parse copied
    into the condition: every payload is normalised and parsed exactly once.
    """
    cols = list(df.columns)
    maps = "array<struct<" + ",".join([*(f"`{k}`:string" for k in keys), *(f"`{k}`:variant" for k in text_keys)]) + ">>"

    def parse(text: Column, as_type: str) -> Column:
        return F.from_json(F.concat(F.lit("["), text, F.lit("]")), as_type, _JSON_OPTIONS)

    plain = python_literal_to_json(_decode_escapes(F.col(column)))
    rewritten = _without_python_forms(plain)
    parsed = F.coalesce(parse(plain, maps), parse(rewritten, maps))
    step = df.select(*cols, F.explode_outer(F.array(parsed)).alias("_m"))
    # Only payloads that hold no mapping pay for the last, validity-only parse.
    values = F.coalesce(F.array_size("_m"), F.array_size(parse(rewritten, "array<string>")), F.lit(0))
    # Several values side by side are a tuple, which has no keys.
    value = lambda k: F.when(F.array_size("_m") == 1, F.get("_m", F.lit(0))[k])
    ids = [value(k).alias(k) for k in keys]
    ids += [F.when(F.schema_of_variant(value(k)) == "STRING", value(k).cast("string")).alias(k) for k in text_keys]
    return step.select(*cols, *ids, (values > 0).alias("parse_ok"))
