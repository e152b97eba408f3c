"""Daily values per category name, with a row for every day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def every_day(daily: DataFrame, value: str, last: Column | None = None) -> DataFrame:
    """Add the days without a row, as 0, from each name's first day to ``last``.

    ``daily`` has category_name, transaction_date and ``value``, with one row per name
    and day at most and no missing days.  Without ``last`` the latest day of any name
    is used.  Days after ``last`` are dropped, and so are names that begin after it.
    """
    names = daily.groupBy("category_name").agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("latest")
    )
    if last is None:  # one row per name meets in this window
        last = F.max("latest").over(Window.partitionBy(F.lit(0)))
    names = names.withColumn("last", last).where("first <= last")
    zeros = names.select(
        "category_name",
        F.explode(F.sequence("first", "last")).alias("transaction_date"),
        F.lit(0).cast(daily.schema[value].dataType).alias(value),
        F.lit(True).alias("inside"),
    )
    both = daily.select("category_name", "transaction_date", value, F.lit(False).alias("inside")).unionByName(zeros)
    filled = both.groupBy("category_name", "transaction_date").agg(
        F.sum(value).alias(value), F.bool_or("inside").alias("inside")
    )
    return filled.where("inside").drop("inside")
