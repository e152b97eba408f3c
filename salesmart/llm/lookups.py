"""Looking up values for rows of which very many may share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, values: DataFrame, key: str, parts: int = 10_000) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which holds each ``key`` at most once.

    Fewer than ``parts`` keys can each be on more than one in ``parts`` rows, so the values
    of these are broadcast and their rows stay where they are; only the other rows are
    shuffled by key.  No task gets all rows of a common key.  Both tables are read more
    than once and should be stored or cheap.  Needs a checkpoint folder.
    """
    least = rows.count() // parts
    common = rows.groupBy(key).agg(F.count("*").alias("rows")).where(F.col("rows") > least).select(key).checkpoint()
    of_common = F.broadcast(values.join(F.broadcast(common), key, "left_semi"))
    others = rows.join(F.broadcast(common), key, "left_anti")
    return rows.join(of_common, key).unionByName(others.join(values, key))
