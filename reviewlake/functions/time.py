"""Epoch-second and calendar conversions that do not depend on the session time zone.

Reviews carry epoch seconds. Silver and Gold store each as the midnight (UTC) of
its day, so that two copies of a review edited on the same day compare equal.
All arithmetic stays on integers; the session time zone never enters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _whole_seconds(col: Column | str) -> Column:
    # floor keeps bigint as is and rounds fractional seconds down, also before 1970.
    return F.floor(F.col(col) if isinstance(col, str) else col)


def day_start_of_epoch(col: Column | str) -> Column:
    """Timestamp at midnight UTC of the day holding the given epoch second; null stays null."""
    seconds = _whole_seconds(col)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY)))


def epoch_date_text(col: Column | str) -> Column:
    """The UTC calendar date of an epoch second as zero-padded yyyy-MM-dd text."""
    seconds = _whole_seconds(col)
    days = F.floor((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))
