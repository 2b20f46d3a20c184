"""Game-name rules and text flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlake.schemas import MAX_NAME_LENGTH, UNIDENTIFIED_NAME


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_game_name(col: Column | str) -> Column:
    """The name itself if it has at most 50 characters; otherwise, and for null, the unidentified name."""
    name = _c(col)
    return F.when(name.isNotNull() & (F.char_length(name) <= MAX_NAME_LENGTH), name).otherwise(
        F.lit(UNIDENTIFIED_NAME))


def is_selectable_name(col: Column | str) -> Column:
    """True for names with an ASCII letter that are not the unidentified name; false for null.

    Numeric titles and titles written wholly in other scripts are left out of Gold.
    """
    name = _c(col)
    return F.coalesce(name.rlike("[A-Za-z]") & (name != F.lit(UNIDENTIFIED_NAME)), F.lit(False))


def text_flag(col: Column | str) -> Column:
    """'True' / 'False' in any letter case as a boolean; anything else is null."""
    text = F.lower(_c(col))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
