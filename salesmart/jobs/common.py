"""Inputs shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.curate import totals_by_category
from salesmart.operators.enrich import enrich
from salesmart.sources import tables


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions joined to the stored dimension."""
    return enrich(tables.transactions(spark, data_dir), tables.categories(spark, data_dir))


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated daily totals built from transactions and the stored dimension."""
    return totals_by_category(tables.transactions(spark, data_dir), tables.categories(spark, data_dir))
