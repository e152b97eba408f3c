"""Row filters on literal key lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; NULL never matches.

    The literal list becomes an ``In`` predicate that Parquet scans push down.
    """
    return df.where(F.col(column).isin(list(values)))
