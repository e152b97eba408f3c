"""Column expressions built from Spark's own functions (no Python UDFs)."""

from salesmart.functions.dates import is_valid_day_text, month_start, parse_day, utc_day
from salesmart.functions.text import lower_form, strip_blanks, upper_form

__all__ = [
    "is_valid_day_text",
    "lower_form",
    "month_start",
    "parse_day",
    "strip_blanks",
    "upper_form",
    "utc_day",
]
