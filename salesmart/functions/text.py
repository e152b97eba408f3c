"""Normal forms used to find values that differ only in case or blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense ((?U) widens \s).
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing white space (not only ASCII spaces)."""
    return F.regexp_replace(_col(text), _EDGE_BLANKS, "")


def lower_form(text: Column | str) -> Column:
    """Blank-stripped, lower-cased text: the normal form of a category name."""
    return F.lower(strip_blanks(text))


def upper_form(text: Column | str) -> Column:
    """Blank-stripped, upper-cased text: the normal form of a customer id."""
    return F.upper(strip_blanks(text))
