"""Decoding of review messages: UTF-8 bytes, an optional byte-order mark, one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.schemas import FLAT_REVIEW_DDL

# The byte-order mark some producers put before a UTF-8 payload.
BYTE_ORDER_MARK = "\ufeff"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_bom(text: Column | str) -> Column:
    """Text without one leading byte-order mark."""
    t = _c(text)
    return F.when(t.startswith(BYTE_ORDER_MARK), F.substring(t, 2, 2147483647)).otherwise(t)


def decoded_text(value: Column | str) -> Column:
    """Message bytes as text, without one leading byte-order mark; null if the bytes are not valid UTF-8."""
    raw = _c(value).cast("string")
    return F.when(F.is_valid_utf8(raw), strip_bom(raw))


# Standard JSON only: the reader otherwise takes single quotes and NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_items(text: Column | str) -> Column:
    """The flat reviews in the text, read as the items of one JSON array; see `only_object`.

    A missing field or a value of another type is null.
    """
    return F.from_json(F.concat(F.lit("["), _c(text), F.lit("]")), f"array<struct<{FLAT_REVIEW_DDL}>>", _STRICT)


def only_object(text: Column | str, items: Column) -> Column:
    """The flat review if the text is exactly one JSON object, given its `parse_items`; else null.

    Blank text has no item, `null` a null one, and two objects have two. Brackets
    outside the braces would end the array early, so the text must begin and end with a brace.
    """
    return F.when(_c(text).rlike(r"^\s*\{(?s:.*)\}\s*$") & (F.size(items) == 1), F.get(items, F.lit(0)))


def parse_flat_review(text: Column | str) -> Column:
    """The 20 flat-review fields of a text that is one JSON object; null for any other text."""
    return only_object(text, parse_items(text))


def is_json_object(text: Column | str) -> Column:
    """True if the text is one JSON object (not an array, a scalar, several objects or broken JSON)."""
    return parse_flat_review(text).isNotNull()
