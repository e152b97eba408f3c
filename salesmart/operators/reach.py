"""How many different customers bought within a span of days, from stored daily sketches.

A customer who buys on several days counts once in a span, so daily numbers can't be
added.  Their sketches can: each day's customers are kept as one small HyperLogLog
sketch, and a span's sketch is the union of its days'.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_day

#: Binary logarithm of a sketch's size: a relative error of about 0.8%.
SKETCH_BITS = 14
SKETCHES = "customers binary, day date"


def customer_sketch(customer_id: Column | str) -> Column:
    """Aggregate the distinct non-NULL ids into one sketch; the empty text is an id, too."""
    column = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    # A sketch of texts would leave out the empty one.
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), F.lit(SKETCH_BITS))


def store_daily_sketches(transactions: DataFrame, path: str, days: Iterable[dt.date] | None = None) -> None:
    """Write the sketch of each day under ``path``, replacing those days only.

    With ``days`` only the transactions of these days are read; sketches of other days stay.
    """
    rows = transactions.where(F.col("customer_id").isNotNull())
    if days is not None:
        # A day has one valid text, so the filter reaches the scan.
        rows = rows.where(F.col("date").isin([day.isoformat() for day in days]))
    daily = rows.groupBy(parse_day("date").alias("day")).agg(customer_sketch("customer_id").alias("customers"))
    writer = daily.where(F.col("day").isNotNull()).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    """The stored sketches: day and customers."""
    return spark.read.schema(SKETCHES).parquet(path)


def customers_reached(sketches: DataFrame, span: int = 30) -> DataFrame:
    """For each day, about how many customers bought on it or the ``span`` - 1 days before.

    Days up to the latest stored one have a row if anyone bought within their span.
    """
    latest = sketches.agg(F.max("day")).first()[0]
    ahead = F.sequence("day", F.least(F.date_add("day", span - 1), F.lit(latest).cast("date")))
    spans = sketches.select("customers", F.explode(ahead).alias("day"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return spans.groupBy("day").agg(estimate.alias("customers_estimate"))
