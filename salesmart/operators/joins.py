"""Join helpers with an explicit bound on what is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is shipped whole to every task.
# At a few hundred bytes per category row this stays in the tens of MB.
DEFAULT_BROADCAST_ROWS = 100_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when the relation has no more than ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large
    relation costs no more than reading that many rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after proving the relation is within ``max_rows``.

    Larger relations are returned unhinted, so Spark plans a shuffle join
    (and adaptive execution may still broadcast at run time from real sizes).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
