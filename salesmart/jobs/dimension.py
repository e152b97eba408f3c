"""Named queries over the category dimension (checks; maintenance is in plans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dimension
from salesmart.sources import tables


def category_seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed rows under the fixed seed schema."""
    return dimension.as_seed(tables.category_seed(spark, data_dir))


def check_category_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared key, not-null and length rules."""
    return dimension.check_constraints(tables.categories(spark, data_dir))


def category_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several ids."""
    return dimension.name_collisions(tables.categories(spark, data_dir))


def category_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that differ only in case or surrounding blanks."""
    return dimension.name_variants(tables.categories(spark, data_dir))


def append_categories_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension with the seed rows appended, stamped with the current time."""
    return dimension.append_with_defaults(
        tables.categories(spark, data_dir), tables.category_seed(spark, data_dir)
    )
