"""Data-quality views of the raw transactions.

They find what silently skews the reports: malformed day texts, repeated
rows and ids, and customer ids stored in several forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_valid_day_text
from salesmart.functions.text import upper_form
from salesmart.schemas import RAW_COLUMNS


def date_parse_audit(transactions: DataFrame) -> DataFrame:
    """Always three rows: how many day texts are valid, invalid and NULL."""
    d = F.col("date")
    counts = transactions.agg(
        F.count_if(is_valid_day_text(d)).alias("valid"),
        F.count_if(d.isNotNull() & ~is_valid_day_text(d)).alias("invalid"),
        F.count_if(d.isNull()).alias("null"),
    )
    return counts.selectExpr(
        "stack(3, 'valid', `valid`, 'invalid', `invalid`, 'null', `null`) AS (status, rows)"
    )


def invalid_date_texts(transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL day texts that are not valid days, with their row counts."""
    d = F.col("date")
    return (
        transactions.where(d.isNotNull() & ~is_valid_day_text(d))
        .groupBy(d.alias("date_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dedupe(transactions: DataFrame) -> DataFrame:
    """One row per distinct full row; NULLs compare equal, nothing is trimmed."""
    return transactions.select(*RAW_COLUMNS).distinct()


def transaction_id_repeats(transactions: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many distinct rows and amounts they carry.

    Rows are first reduced to distinct full rows with their multiplicity,
    so the per-id step sees each variant once however often it repeats.
    """
    variants = (
        transactions.where(F.col("transaction_id").isNotNull())
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("amount").alias("amounts"),
        )
        .where(F.col("rows") >= 2)
    )


def customer_id_variants(transactions: DataFrame) -> DataFrame:
    """Customer ids whose trimmed, upper-cased form is shared by several stored forms."""
    stored = (
        transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grouped = stored.groupBy(upper_form("customer_id").alias("normal_id")).agg(
        F.count(F.lit(1)).alias("forms"),
        F.sum("rows").alias("rows"),
        F.sort_array(F.collect_list("customer_id")).alias("variants"),
    )
    return grouped.where(F.col("forms") >= 2).select("normal_id", "variants", "rows")


def row_counts(raw: DataFrame, dim: DataFrame, curated: DataFrame) -> DataFrame:
    """Rows of the raw, dimension and curated relations, as the daily job logs them."""

    def counted(df: DataFrame, relation: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(relation).alias("relation"), "row_count"
        )

    return counted(raw, "raw").unionByName(counted(dim, "dim")).unionByName(counted(curated, "curated"))
