"""Calendar-day expressions.

A transaction's day arrives as text.  Only the exact ``yyyy-MM-dd`` shape
(ten characters, no blanks) that names a real calendar day is a day; every
other text, and NULL, gives NULL.  The shape check rejects what a plain
cast would accept (``2024-3-7``, blanks, a time suffix); ``try_cast`` then
rejects impossible days such as ``2024-02-30`` without raising under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted day text shape: four digits, dash, two digits, dash, two digits.
DAY_TEXT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """The DATE named by a strict ``yyyy-MM-dd`` text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DAY_TEXT_SHAPE), t.try_cast("date"))


def is_valid_day_text(text: Column | str) -> Column:
    """True when the text is a valid day, False otherwise (NULL text gives False)."""
    return parse_day(text).isNotNull()


def month_start(day: Column | str) -> Column:
    """First day of the day's month, kept as a DATE."""
    return F.trunc(_col(day), "month")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
