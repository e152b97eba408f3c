"""Join transactions to the category dimension.

The join is an inner equi-join on ``category_id = id``: transactions with
a NULL or unknown category drop out, and an id stored on several dimension
rows yields one joined row per dimension row.  The dimension is
broadcast when its size is proven small, so the large transaction side is
never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_day
from salesmart.functions.money import money_sum
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

ENRICHED_COLUMNS = [
    "transaction_id",
    "amount",
    "date",
    "customer_id",
    "category_id",
    "category_name",
    "category_description",
]


def dimension_lookup(dim: DataFrame) -> DataFrame:
    """The dimension columns the join needs, renamed with a ``category_`` prefix."""
    return dim.select(
        F.col("id").alias("_dim_id"),
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )


def sized_lookup(
    dim: DataFrame, dim_rows: int | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """The join's dimension side, broadcast if it has at most ``broadcast_rows`` rows."""
    lookup = dimension_lookup(dim)
    if dim_rows is None:
        return broadcast_if_small(lookup, broadcast_rows)
    return F.broadcast(lookup) if dim_rows <= broadcast_rows else lookup


def enrich(
    transactions: DataFrame,
    dim: DataFrame,
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep: list[str] | tuple[str, ...] = (),
    dim_rows: int | None = None,
) -> DataFrame:
    """Seven-column enriched transactions with the strictly parsed day in ``date``.

    Columns named in ``keep`` are carried through after the seven.  A
    caller that already counted the dimension passes ``dim_rows`` so the
    size check needs no second count.
    """
    lookup = sized_lookup(dim, dim_rows, broadcast_rows)
    joined = transactions.join(lookup, transactions["category_id"] == lookup["_dim_id"], "inner")
    return joined.select(
        "transaction_id",
        "amount",
        parse_day(F.col("date")).alias("date"),
        "customer_id",
        "category_id",
        "category_name",
        "category_description",
        *keep,
    )


def match_flags(
    transactions: DataFrame, dim: DataFrame, *, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Each transaction once, with ``matches`` = number of dimension rows sharing its id.

    The dimension is first reduced to one row per id with its row count,
    so the left join cannot multiply transactions.
    """
    ids = dim.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_dim_id")).agg(
        F.count(F.lit(1)).alias("_dim_rows")
    )
    ids = broadcast_if_small(ids, broadcast_rows)
    joined = transactions.join(ids, transactions["category_id"] == ids["_dim_id"], "left")
    return joined.select(*transactions.columns, F.coalesce("_dim_rows", F.lit(0)).alias("matches"))


def join_coverage(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """One row reconciling the join: raw = matched + unmatched; joined >= matched."""
    flagged = match_flags(transactions, dim)
    return flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("matches") > 0).alias("matched_rows"),
        F.count_if(F.col("matches") == 0).alias("unmatched_rows"),
        F.sum("matches").cast("bigint").alias("joined_rows"),
    ).select(
        "raw_rows",
        "matched_rows",
        "unmatched_rows",
        F.coalesce("joined_rows", F.lit(0).cast("bigint")).alias("joined_rows"),
    )


def unmatched_transactions(transactions: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows the inner join drops, totalled by reason and category id."""
    dropped = match_flags(transactions, dim).where(F.col("matches") == 0)
    reason = F.when(F.col("category_id").isNull(), F.lit("null_category")).otherwise(
        F.lit("unknown_category")
    )
    return dropped.groupBy(reason.alias("reason"), F.col("category_id")).agg(
        F.count(F.lit(1)).alias("rows"), money_sum("amount").alias("amount")
    )
