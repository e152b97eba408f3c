"""Reports over the curated daily totals.

Reports group by category *name*: ids that share a name merge and a NULL
name is one group.  They sum ``transaction_count`` rather than counting
curated rows.  Sums skip NULLs and are NULL when every input is NULL.
Every sort breaks ties on a key column so the order is fully defined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start
from salesmart.functions.money import money_sum
from salesmart.operators.curate import from_date, with_avg_amount, within_window


def _by_name(curated: DataFrame) -> DataFrame:
    return curated.groupBy("category_name").agg(
        money_sum("total_amount").alias("total_sales"),
        F.sum("transaction_count").alias("total_transactions"),
    )


def _by_day(curated: DataFrame) -> DataFrame:
    return curated.groupBy("transaction_date").agg(
        money_sum("total_amount").alias("daily_total"),
        F.sum("transaction_count").alias("daily_transactions"),
    )


def _by_month(curated: DataFrame) -> DataFrame:
    return curated.groupBy(month_start("transaction_date").alias("month"), "category_name").agg(
        money_sum("total_amount").alias("monthly_sales")
    )


def sales_by_category(curated: DataFrame) -> DataFrame:
    """Total sales and transactions per category name, highest sales first."""
    return _by_name(curated).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category_name").asc_nulls_last())


def category_total_sales(curated: DataFrame) -> DataFrame:
    """Sales only, per category name, highest first."""
    return (
        curated.groupBy("category_name")
        .agg(money_sum("total_amount").alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), F.col("category_name").asc_nulls_last())
    )


def top_categories(curated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` names with the highest sales; planned as a top-k, not a full sort."""
    return category_total_sales(curated).limit(k)


def daily_sales_trend(curated: DataFrame, start: dt.date | None = dt.date(2024, 1, 1)) -> DataFrame:
    """Total sales and transactions per day from ``start`` (all dated days if None), oldest first."""
    rows = from_date(curated, start) if start is not None else curated.where(
        F.col("transaction_date").isNotNull()
    )
    return _by_day(rows).orderBy("transaction_date")


def monthly_category_sales(curated: DataFrame) -> DataFrame:
    """Sales per month and category name; every category of every month is listed."""
    return _by_month(curated).orderBy(
        F.col("month").asc_nulls_last(),
        F.col("monthly_sales").desc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    )


def top_category_per_month(curated: DataFrame) -> DataFrame:
    """The best-selling category name of each dated month.

    Sales rank NULL below every number; ties go to the smallest name with
    a NULL name last.  The winner is the minimum of one ordered struct per
    (month, name), an aggregate that combines partially before the
    shuffle instead of sorting each month.
    """
    monthly = (
        curated.where(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"), "category_name")
        .agg(money_sum("total_amount").alias("monthly_sales"))
    )
    rank_key = F.struct(
        F.col("monthly_sales").isNull().alias("no_sales"),
        (-F.col("monthly_sales")).alias("neg_sales"),
        F.col("category_name").isNull().alias("no_name"),
        F.col("category_name").alias("name"),
        F.col("monthly_sales").alias("sales"),
    )
    best = monthly.groupBy("month").agg(F.min(rank_key).alias("best"))
    return best.select(
        "month",
        F.col("best.name").alias("category_name"),
        F.col("best.sales").alias("monthly_sales"),
    ).orderBy("month")


def avg_transaction_by_category(curated: DataFrame) -> DataFrame:
    """Unweighted mean of the curated rows' average amounts per category name."""
    return with_avg_amount(curated).groupBy("category_name").agg(
        F.avg("avg_amount").alias("avg_transaction")
    )


def report_total_reconciliation(curated: DataFrame) -> DataFrame:
    """One row checking that category, month and day reports share the grand total.

    The report totals are computed by one aggregation over a labelled
    union of the reports' unsorted rows (no join between one-row results).
    """
    def labelled(df: DataFrame, measure: str, value: str, count: str | None = None) -> DataFrame:
        return df.select(
            F.lit(measure).alias("measure"),
            F.col(value).cast("double").alias("value"),
            (F.col(count) if count else F.lit(None)).cast("bigint").alias("count"),
        )

    parts = (
        labelled(curated, "curated_total", "total_amount", "transaction_count")
        .unionByName(labelled(_by_name(curated), "by_category", "total_sales"))
        .unionByName(labelled(_by_month(curated), "by_month", "monthly_sales"))
        .unionByName(labelled(_by_day(curated), "by_day", "daily_total"))
    )

    def total(measure: str) -> Column:
        return money_sum(F.when(F.col("measure") == measure, F.col("value")))

    return parts.agg(
        total("curated_total").alias("curated_total"),
        total("by_category").alias("by_category"),
        total("by_month").alias("by_month"),
        total("by_day").alias("by_day"),
        F.sum(F.when(F.col("measure") == "curated_total", F.col("count"))).alias("curated_count"),
    )


def category_sales_share(curated: DataFrame) -> DataFrame:
    """Each category name's sales and share of its day's total sales.

    One row per (transaction_date, category_name); the NULL day is one day.
    ``share`` is NULL when the day's total is zero or NULL.  The day total
    is a window over the day, so each day's rows (at most one per category)
    meet in one task and no per-day totals are joined back.
    """
    by_name = curated.groupBy("transaction_date", "category_name").agg(
        money_sum("total_amount").alias("sales")
    )
    day = Window.partitionBy("transaction_date")
    day_total = money_sum("sales", over=day)
    return by_name.select(
        "transaction_date",
        "category_name",
        "sales",
        day_total.alias("day_total"),
        F.try_divide(F.col("sales"), day_total).alias("share"),
    )


def monthly_category_growth(curated: DataFrame) -> DataFrame:
    """Month-over-month change of each category name's sales over dated months.

    ``previous_sales`` is the same name's sales in the calendar month just
    before (NULL when that month has no sales row), ``change`` the
    difference and ``growth`` the change relative to the previous month
    (NULL when that is zero or NULL).  A name's months meet in one window
    partition, one row per month, so no task holds more than a name's months.
    """
    monthly = (
        curated.where(F.col("transaction_date").isNotNull())
        .groupBy(month_start("transaction_date").alias("month"), "category_name")
        .agg(money_sum("total_amount").alias("monthly_sales"))
    )
    by_name = Window.partitionBy("category_name").orderBy("month")
    prev_month = F.lag("month").over(by_name)
    prev_sales = F.lag("monthly_sales").over(by_name)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    with_prev = monthly.select(
        "month",
        "category_name",
        "monthly_sales",
        F.when(adjacent, prev_sales).alias("previous_sales"),
    )
    change = F.col("monthly_sales") - F.col("previous_sales")
    return with_prev.select(
        "month",
        "category_name",
        "monthly_sales",
        "previous_sales",
        change.alias("change"),
        F.try_divide(change, F.col("previous_sales")).alias("growth"),
    )


def sales_subtotals(curated: DataFrame) -> DataFrame:
    """Sales per month and category name, per month, per name and of everything, from one aggregation.

    ``level`` says what a row totals: 'month_category', 'month', 'category' or 'total'.
    A missing month or name is a group of its own in each level that groups by it, so
    it is told from a subtotal by the level alone.
    """
    level = (
        F.when(F.grouping("month") + F.grouping("category_name") == 2, "total")
        .when(F.grouping("month") == 1, "category")
        .when(F.grouping("category_name") == 1, "month")
        .otherwise("month_category")
    )
    monthly = curated.select(
        month_start("transaction_date").alias("month"), "category_name", "total_amount", "transaction_count"
    )
    totals = monthly.cube("month", "category_name").agg(
        level.alias("level"),
        money_sum("total_amount").alias("total_sales"),
        F.sum("transaction_count").alias("total_transactions"),
    )
    return totals.select("level", "month", "category_name", "total_sales", "total_transactions")


def monthly_sales_matrix(curated: DataFrame, year: int) -> DataFrame:
    """Sales of one year with a row per category name and a column per month, whatever months have rows."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    column = F.concat(F.lit("sales_"), F.date_format("transaction_date", "yyyy_MM"))
    named = within_window(curated, (first, last)).withColumn("month_column", column)
    # The names are given, so no pass over the data looks for the months there are.
    columns = [f"sales_{year}_{month:02}" for month in range(1, 13)]
    return named.groupBy("category_name").pivot("month_column", columns).agg(money_sum("total_amount"))


def all_reports(curated: DataFrame) -> dict[str, DataFrame]:
    """The four sales reports by name, for one run over one curated table."""
    return {
        "sales_by_category": sales_by_category(curated),
        "daily_sales_trend": daily_sales_trend(curated),
        "monthly_category_sales": monthly_category_sales(curated),
        "avg_transaction_by_category": avg_transaction_by_category(curated),
    }


def as_one_table(named: dict[str, DataFrame]) -> DataFrame:
    """Rows of several reports under common columns; what a report lacks is NULL.

    ``report`` names a row's report, ``period`` is its day or month.
    """
    common = {
        "period": ("date", ["transaction_date", "month"]),
        "category_name": ("string", ["category_name"]),
        "sales": ("double", ["total_sales", "daily_total", "monthly_sales"]),
        "transactions": ("bigint", ["total_transactions", "daily_transactions"]),
        "avg_transaction": ("double", ["avg_transaction"]),
    }
    parts = []
    for name, report in named.items():
        columns = [F.lit(name).alias("report")]
        for target, (kind, sources) in common.items():
            found = next((F.col(c) for c in sources if c in report.columns), F.lit(None))
            columns.append(found.cast(kind).alias(target))
        parts.append(report.select(*columns))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table
