"""The curated table: total amount and transaction count per day and category.

One row per (transaction_date, category_id, category_name).  A NULL day is
its own group and NULL names group together.  ``total_amount`` skips NULL
amounts (NULL when all are NULL); ``transaction_count`` counts non-NULL
transaction ids, so repeated rows count each time and a group can hold 0.
The aggregation runs partially before the shuffle, so each task sends at
most one row per group it saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_day
from salesmart.functions.money import money_sum
from salesmart.operators.enrich import sized_lookup
from salesmart.schemas import CURATED_COLUMNS

# The catalog table's fixed daily window.
WINDOW_2024 = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def daily_category_totals(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched transactions into curated rows."""
    return enriched.groupBy(
        F.col("date").alias("transaction_date"), "category_id", "category_name"
    ).agg(
        money_sum("amount").alias("total_amount"),
        F.count("transaction_id").alias("transaction_count"),
    )


def totals_by_id(transactions: DataFrame) -> DataFrame:
    """Amount and number of transactions per day and category id, before names are joined."""
    return transactions.where(F.col("category_id").isNotNull()).groupBy(
        parse_day("date").alias("transaction_date"), "category_id"
    ).agg(money_sum("amount").alias("amount"), F.count("transaction_id").alias("transactions"))


def totals_by_name(named: DataFrame) -> DataFrame:
    """Curated rows from totals per id that were joined to their names."""
    return named.groupBy("transaction_date", "category_id", "category_name").agg(
        money_sum("amount").alias("total_amount"), F.sum("transactions").alias("transaction_count")
    )


def totals_by_category(transactions: DataFrame, dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Curated rows straight from raw transactions.

    Transactions are totalled per day and category id before the join, so the
    join handles daily totals and a popular category never gathers in one task.
    """
    lookup = sized_lookup(dim, dim_rows)
    return totals_by_name(totals_by_id(transactions).join(lookup, F.col("category_id") == F.col("_dim_id")))


def with_avg_amount(curated: DataFrame) -> DataFrame:
    """Add ``avg_amount`` = total / count, NULL (never an error) for a zero count."""
    return curated.withColumn(
        "avg_amount", F.try_divide(F.col("total_amount"), F.col("transaction_count").cast("double"))
    )


def from_date(curated: DataFrame, start: dt.date) -> DataFrame:
    """Curated rows on or after ``start``; NULL days are excluded."""
    return curated.where(F.col("transaction_date") >= F.lit(start))


def within_window(curated: DataFrame, window: tuple[dt.date, dt.date] = WINDOW_2024) -> DataFrame:
    """Curated rows whose day lies in the inclusive window; prunes day partitions on a scan."""
    lo, hi = window
    return curated.where(F.col("transaction_date").between(F.lit(lo), F.lit(hi)))


def sorted_output(curated: DataFrame) -> DataFrame:
    """The job's output order: day (NULL first), category id, then name (NULL first)."""
    return curated.orderBy(
        F.col("transaction_date").asc_nulls_first(),
        F.col("category_id").asc_nulls_first(),
        F.col("category_name").asc_nulls_first(),
    ).select(*CURATED_COLUMNS)


def preview(curated: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in output order (a top-n, not a full sort)."""
    return sorted_output(curated).limit(n)
