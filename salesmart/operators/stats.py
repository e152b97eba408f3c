"""Customer and amount statistics over transactions.

Distinct counts use Spark's two-level distinct aggregation (de-duplicate
pairs map-side, then count); quantiles use a mergeable sketch whose
partial results combine from every task without moving the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_day
from salesmart.functions.money import money_sum
from salesmart.functions.text import upper_form
from salesmart.operators.reach import customer_sketch

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
TREND_ORIGIN = dt.date(2024, 1, 1)


def distinct_customers_by_category(enriched: DataFrame) -> DataFrame:
    """Exact distinct non-NULL customer ids per category name (exact text)."""
    return enriched.groupBy("category_name").agg(F.count_distinct("customer_id").alias("customers"))


def approx_distinct_customers_by_day(transactions: DataFrame) -> DataFrame:
    """Distinct customers per parsed day (the NULL day is one group), as a DOUBLE estimate.

    Each task sends one HyperLogLog sketch per day instead of its (day, customer)
    pairs; counts are exact for days with few customers.
    """
    estimate = F.hll_sketch_estimate(customer_sketch("customer_id"))
    return transactions.groupBy(parse_day("date").alias("transaction_date")).agg(
        estimate.cast("double").alias("customers_estimate")
    )


# Relative standard error of the HyperLogLog++ estimate.
ESTIMATE_ERROR = 0.01


def sketched_customers_by_day(transactions: DataFrame) -> DataFrame:
    """Distinct customers per parsed day as a whole number, by a HyperLogLog++ sketch of stated error."""
    return transactions.groupBy(parse_day("date").alias("transaction_date")).agg(
        F.approx_count_distinct("customer_id", ESTIMATE_ERROR).alias("customers_estimate")
    )


def approx_amount_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category name: amount count, approximate median and 90th percentile."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        enriched.where(F.col("amount").isNotNull())
        .groupBy("category_name")
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
        .select(
            "category_name",
            "amounts",
            F.col("q")[0].alias("median_amount"),
            F.col("q")[1].alias("p90_amount"),
        )
    )


def category_trend_fit(curated: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares line of daily sales against days since ``origin``, per category name."""
    daily = (
        curated.where(F.col("transaction_date").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("category_name", "transaction_date")
        .agg(money_sum("total_amount").alias("y"))
        .withColumn("x", F.datediff(F.col("transaction_date"), F.lit(origin)).cast("double"))
    )
    return daily.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )


def top_customers_by_spend(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total spend (exact id text)."""
    return (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transactions"))
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc())
        .limit(k)
    )


def customer_spend_by_normal_id(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest spend after folding case and blank variants of the id.

    Rows are totalled per stored id first (a partial aggregation, so a hot
    customer sends one row per task), then per normal form.  ``forms`` is
    the number of distinct stored ids folded together.
    """
    stored = (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(money_sum("amount").alias("spend"), F.count(F.lit(1)).alias("rows"))
    )
    return (
        stored.groupBy(upper_form("customer_id").alias("normal_id"))
        .agg(
            money_sum("spend").alias("total_amount"),
            F.sum("rows").alias("transactions"),
            F.count(F.lit(1)).alias("forms"),
        )
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("normal_id").asc())
        .limit(k)
    )
