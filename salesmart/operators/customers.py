"""What customers buy together and whether they come back.

Customer ids and category names compare as exact text.  All reports first
reduce the transactions to small sets per customer, partly before the shuffle,
so a customer with very many rows costs a task no more than the categories or
months there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_start, parse_day
from salesmart.operators.enrich import sized_lookup


def _customer_names(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """The set of category names that each customer bought."""
    bought = transactions.where(F.col("customer_id").isNotNull()).select("customer_id", "category_id").distinct()
    named = bought.join(sized_lookup(dim), F.col("category_id") == F.col("_dim_id")).where(
        F.col("category_name").isNotNull()
    )
    return named.groupBy("customer_id").agg(F.array_sort(F.collect_set("category_name")).alias("names"))


def bought_together(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Customers shared by each pair of category names, and how far that exceeds chance.

    ``lift`` is the number of customers of both names over the number expected
    if purchases were independent.  Rows without a customer or a category name
    do not count; pairs without a common customer have no row.  Customers with
    the same set of names are counted together before pairs are formed.  Needs a
    checkpoint folder.
    """
    baskets = (
        _customer_names(transactions, dim)
        .groupBy("names")
        .agg(F.count("*").alias("customers"))
        .checkpoint()
    )
    everyone = baskets.agg(F.sum("customers")).first()[0]
    # A name paired with itself counts the name's own customers.
    counts = (
        baskets.select("names", "customers", F.posexplode("names").alias("place", "second_category"))
        .select("customers", "second_category", F.explode(F.slice("names", 1, F.col("place") + 1)).alias("first_category"))
        .groupBy("first_category", "second_category")
        .agg(F.sum("customers").alias("customers"))
        .checkpoint()
    )
    own = counts.where("first_category = second_category")
    first = own.select("first_category", F.col("customers").alias("first_customers"))
    second = own.select("second_category", F.col("customers").alias("second_customers"))
    pairs = counts.where("first_category <> second_category").join(first, "first_category").join(second, "second_category")
    expected = F.col("first_customers").cast("double") * F.col("second_customers") / F.lit(everyone).cast("double")
    return pairs.select("first_category", "second_category", "customers", (F.col("customers") / expected).alias("lift"))


def _name_bits(names: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each batch of customers, one row of bits per name: who bought it."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("names")
            places = pc.fill_null(pc.index_in(lists.flatten(), pa.array(names, pa.string())), -1).to_numpy()
            customers = pc.list_parent_indices(lists).to_numpy()
            bought = np.zeros((len(names), len(lists)), dtype=bool)
            bought[places[places >= 0], customers[places >= 0]] = True
            yield pa.record_batch([pa.array([np.packbits(bought, axis=1).tobytes()], pa.binary())], names=["bits"])

    return pack


def _set_counts(sets: np.ndarray, names: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the customers who bought all of each set; a set is a row of name numbers."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sets), dtype=np.int64)
        for bits in (value for batch in batches for value in batch.column("bits")):
            bought = np.frombuffer(bits.as_py(), dtype=np.uint8).reshape(names, -1)
            for start in range(0, len(sets), 256):
                first, *others = sets[start : start + 256].T
                every = bought[first]
                for name in others:
                    every &= bought[name]
                totals[start : start + 256] += np.bitwise_count(every).sum(axis=1, dtype=np.int64)
        yield pa.record_batch([pa.array(np.arange(len(sets))), pa.array(totals)], names=["number", "customers"])

    return count


def _one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one name more of which every part is among ``sets``, all in ascending order."""
    known = set(sets)
    pairs = (pair for _, same in groupby(sorted(sets), key=lambda x: x[:-1]) for pair in combinations(same, 2))
    larger = ((*first, second[-1]) for first, second in pairs)
    return [x for x in larger if all(part in known for part in combinations(x, len(x) - 1))]


def frequent_sets(transactions: DataFrame, dim: DataFrame, percent: int = 10, least_size: int = 3) -> DataFrame:
    """Sets of ``least_size`` or more category names that at least ``percent`` % of the customers bought all of.

    Every such set has a row, also if it is part of a larger one.  Sets are counted by size,
    and only those whose parts are all frequent.  Customers are kept as bits, one row of bits
    per frequent name, so that a set costs a task a few operations on whole rows.  The driver
    holds the names and sets found, never customers.  Needs a checkpoint folder.
    """
    baskets = _customer_names(transactions, dim).select("names").checkpoint()
    everyone = baskets.count()
    least = max(1, -(-everyone * percent // 100))
    own = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("customers"))
    frequent = sorted(own.where(F.col("customers") >= least).collect())
    names = [r["name"] for r in frequent]
    found = {(number,): r["customers"] for number, r in enumerate(frequent)}
    bits = baskets.mapInArrow(_name_bits(names), "bits binary").checkpoint()
    sets = _one_larger(list(found))
    while sets:
        counts = bits.mapInArrow(_set_counts(np.array(sets), len(names)), "number long, customers long")
        total = counts.groupBy("number").agg(F.sum("customers").alias("customers")).where(F.col("customers") >= least)
        level = {sets[r["number"]]: r["customers"] for r in total.collect()}
        found |= level
        sets = _one_larger(list(level))
    rows = [([names[n] for n in x], customers, customers / everyone) for x, customers in found.items() if len(x) >= least_size]
    return transactions.sparkSession.createDataFrame(rows, "categories array<string>, customers long, share double")


def purchase_streaks(transactions: DataFrame, gap: int = 30) -> DataFrame:
    """Each customer's periods of buying without a break of more than ``gap`` days.

    Rows without a customer or a valid day do not count.  A customer's rows are first
    counted per day, so one with very many rows costs a task no more than the days there are.
    """
    daily = transactions.where(F.col("customer_id").isNotNull()).groupBy("customer_id", parse_day("date").alias("day")).agg(
        F.count("*").alias("transactions")
    ).where(F.col("day").isNotNull())
    in_order = Window.partitionBy("customer_id").orderBy("day")
    after_break = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap, F.lit(True))
    streaks = daily.withColumn("after_break", after_break.cast("int")).withColumn(
        "streak", F.sum("after_break").over(in_order)
    )
    return streaks.groupBy("customer_id", "streak").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("active_days"),
        F.sum("transactions").alias("transactions"),
    ).drop("streak")


def retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who are active in each month after it.

    Rows without a customer or a valid day do not count.  Months in which nobody
    of a cohort is active have no row.
    """
    active = transactions.select("customer_id", month_start(parse_day("date")).alias("month")).where(
        F.col("customer_id").isNotNull() & F.col("month").isNotNull()
    )
    months = active.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    counts = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    # Everyone is active in the first month, so that month's count is the cohort's size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )
