"""Days on which a category sold far more or less than it usually does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import money_sum
from salesmart.operators.daily_series import every_day


def _median(values: Column, size: int) -> Column:
    """The median of an array that holds ``size`` numbers."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))) / 2


def unusual_days(curated: DataFrame, before: int = 28, times: float = 5.0, least_spread: float = 0.01) -> DataFrame:
    """Days whose sales differ from the usual by more than ``times`` the usual difference.

    ``usual`` is the median of the name's sales on the ``before`` days before, days
    without sales counting as 0, and ``spread`` the median distance from it on the same
    days.  Unlike a mean, neither moves with a single odd day.  A name is judged from
    ``before`` days after its first day on, and only where the spread is at least
    ``least_spread``.  A name's days meet in one task, one row each.
    """
    dated = curated.where(F.col("transaction_date").isNotNull())
    daily = dated.groupBy("category_name", "transaction_date").agg(
        F.coalesce(money_sum("total_amount"), F.lit(0.0)).alias("sales")
    )
    days_before = Window.partitionBy("category_name").orderBy("transaction_date").rowsBetween(-before, -1)
    judged = (
        every_day(daily, "sales")
        .withColumn("recent", F.collect_list("sales").over(days_before))
        .where(F.size("recent") == before)
        .withColumn("usual", _median(F.col("recent"), before))
        .withColumn("spread", _median(F.transform("recent", lambda x: F.abs(x - F.col("usual"))), before))
    )
    return judged.where(
        (F.col("spread") >= least_spread) & (F.abs(F.col("sales") - F.col("usual")) > times * F.col("spread"))
    ).select("category_name", "transaction_date", "sales", "usual", "spread")
