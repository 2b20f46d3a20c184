"""Identifiers: review ids as numbers, game keys in paths, landing object names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that is a base-10 integer: ASCII digits with an optional minus sign, nothing else.
DECIMAL_INTEGER = r"\A-?[0-9]+\z"
# Folder name Hive-style writers give to a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_id(col: Column | str) -> Column:
    """A review id text as a 64-bit number; null unless it is a base-10 integer that fits.

    Ids differ in length, so they are ordered as numbers: '100' is above '9'.
    """
    text = _c(col)
    return F.when(text.rlike(DECIMAL_INTEGER), text.try_cast("bigint"))


def key_from_path(col: Column | str, key: str) -> Column:
    """The value of a `key=value` folder in a partitioned path, as text; null if absent or the null folder."""
    path, folder = _c(col), f"(^|/){key}=([^/]*)"
    value = F.regexp_extract(path, folder, 2)
    return F.when(path.rlike(folder) & (value != NULL_PARTITION), value)


def landing_path(topic: Column | str, review_id: Column | str) -> Column:
    """The Bronze object a review lands in: topics/<topic>/<review id>.json."""
    return F.concat(F.lit("topics/"), _c(topic), F.lit("/"), _c(review_id), F.lit(".json"))
