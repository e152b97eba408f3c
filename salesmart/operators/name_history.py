"""When each category had which names, and daily totals under the names of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_day
from salesmart.operators.curate import totals_by_id, totals_by_name
from salesmart.schemas import CURATED_COLUMNS
from salesmart.sources import result_pages


def totals_by_name_of_day(transactions: DataFrame, pages: DataFrame) -> DataFrame:
    """Curated totals named after the latest complete warehouse result of each day.

    A day's name of a category is the one in the last complete statement that
    started on or before that day (UTC) and lists the category; a category keeps
    its last name when later statements leave it out.  Days before its first
    listing are dropped, as are rows without a valid day.  Statements and daily
    totals of a category are put in one order by day, so no day is compared with
    every statement.  Needs a checkpoint folder.
    """
    complete = result_pages.completeness(pages).where("complete").select("statement_id", "started_at")
    records = result_pages.decode(pages).where(F.col("id").isNotNull()).select(
        "statement_id", F.col("id").alias("category_id"), F.col("name").alias("category_name")
    )
    records = records.join(complete, "statement_id").checkpoint()
    listings = records.groupBy("category_id", utc_day("started_at").alias("transaction_date")).agg(
        F.max(F.struct("started_at", "statement_id")).alias("listing")
    )
    totals = totals_by_id(transactions).where(F.col("transaction_date").isNotNull())
    both = totals.unionByName(listings, allowMissingColumns=True)
    # Rows of one day share the day's listing, whichever comes first.
    so_far = Window.partitionBy("category_id").orderBy("transaction_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dated = both.withColumn("statement_id", F.max("listing").over(so_far)["statement_id"])
    named = dated.where(F.col("transactions").isNotNull()).join(
        records.select("statement_id", "category_id", "category_name"), ["statement_id", "category_id"]
    )
    return totals_by_name(named).select(*CURATED_COLUMNS)


def _next_starts(statements: DataFrame) -> DataFrame:
    """Add ``next_start``, the start of the statement that follows, without sorting all statements in one task."""
    dated = statements.withColumn("day", utc_day("started_at"))
    # One row per calendar day at most.
    following = dated.groupBy("day").agg(F.min("started_at").alias("first_start")).select(
        "day", F.lead("first_start").over(Window.orderBy("day")).alias("next_day_start")
    )
    same_day = F.lead("started_at").over(Window.partitionBy("day").orderBy("started_at"))
    dated = dated.withColumn("same_day_start", same_day).join(following, "day")
    return dated.select(*statements.columns, F.coalesce("same_day_start", "next_day_start").alias("next_start"))


def _joined_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods of ``keys`` with the same names that follow each other without a gap, as one."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(in_order) == F.col("valid_from")) & (F.lag("names").over(in_order) == F.col("names"))
    begins = periods.withColumn("begins", F.coalesce(~goes_on, F.lit(True)).cast("int"))
    return begins.withColumn("period", F.sum("begins").over(in_order)).groupBy(*keys, "period").agg(
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.min_by("names", "valid_from").alias("names"),
        F.min("valid_from").alias("valid_from"),
    )


def name_periods(pages: DataFrame) -> DataFrame:
    """The periods in which each category had the same names, from all complete warehouse results.

    A period starts with the first statement that lists the category with these names and
    ends when the next statement after its last one starts; it has no end if the latest
    statement still lists them.  A category left out of a statement has a gap there.  ``names``
    are the category's distinct names in ascending order, without NULL.  Of statements that
    started together only the one with the largest id counts.  Periods are joined per day
    first, so a task that joins a category's days gets its changes and not every statement.
    """
    complete = result_pages.completeness(pages).where("complete")
    statements = _next_starts(complete.groupBy("started_at").agg(F.max("statement_id").alias("statement_id")))
    records = result_pages.decode(pages).where(F.col("id").isNotNull()).join(statements, "statement_id")
    listed = records.groupBy("id", F.col("started_at").alias("valid_from"), F.col("next_start").alias("valid_to")).agg(
        F.array_sort(F.collect_set("name")).alias("names")
    )
    by_day = _joined_periods(listed.withColumn("day", utc_day("valid_from")), "id", "day")
    return _joined_periods(by_day.drop("period"), "id").select("id", "valid_from", "valid_to", "names")
