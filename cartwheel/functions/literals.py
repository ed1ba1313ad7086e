"""Parsing of Python-literal text columns (``[{'product_id': 1, 'quantity': None}]``).

The text is rewritten into JSON inside the JVM (bare ``None``/``True``/``False`` become
``null``/``true``/``false``) and parsed with ``from_json`` allowing single quotes. A value that
is not of the declared shape parses to null, which callers count or quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.expressions import col

# A Python constant outside quotes. Each match starts where the last one ended and steps over
# whole quoted texts, so a constant's name inside them stays as it is.
_BARE = r"""\G((?:[^'"{first}]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|{first}(?!{rest}\b))*+){first}{rest}\b"""
# \xa0 after an even number of backslashes; JSON writes it \u00a0.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true",
                "mode": "PERMISSIVE"}

BOOKING_ITEMS = "array<struct<product_id:bigint,quantity:int,item_price:bigint>>"


def python_literal_to_json(c: str | Column) -> Column:
    out = F.regexp_replace(col(c), _HEX_ESCAPE, r"$1\\u00$2")
    for word, repl in (("None", "null"), ("True", "true"), ("False", "false")):
        pattern = _BARE.replace("{first}", word[0]).replace("{rest}", word[1:])
        out = F.regexp_replace(out, pattern, f"$1{repl}")
    return out


def parse_literal(c: str | Column, schema: str) -> Column:
    """Parse Python-literal text into ``schema``; null when the text has another shape."""
    return F.from_json(python_literal_to_json(c), schema, JSON_OPTIONS)


def booking_items(c: str | Column = "product_metadata") -> Column:
    """The list of ``{'product_id', 'quantity', 'item_price'}`` dicts of a booking."""
    return parse_literal(c, BOOKING_ITEMS)


def metadata_field(c: str | Column, field: str, kind: str = "string") -> Column:
    """One key of a Python-literal dict such as ``{'search_keywords': 'kaos'}``."""
    return parse_literal(c, f"struct<{field}:{kind}>").getField(field)
