"""Named queries over the warehouse's paged statement results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dimension, name_history
from salesmart.sources import result_pages, tables


def decode_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dimension rows decoded from every result page."""
    return result_pages.decode(tables.result_pages(spark, data_dir))


def result_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement, whether all its pages were fetched."""
    return result_pages.completeness(tables.result_pages(spark, data_dir))


def result_cell_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells by column type and tag, marking tags that do not fit."""
    return result_pages.cell_tag_audit(tables.result_pages(spark, data_dir))


def dimension_from_latest_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension returned by the latest complete statement."""
    return result_pages.dimension_from_latest(tables.result_pages(spark, data_dir))


def dimension_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched versus stored dimension, id by id."""
    fetched = result_pages.dimension_from_latest(tables.result_pages(spark, data_dir))
    return dimension.drift(fetched, tables.categories(spark, data_dir))


def category_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each category was added, renamed or removed, as periods with the same names."""
    return name_history.name_periods(tables.result_pages(spark, data_dir))
