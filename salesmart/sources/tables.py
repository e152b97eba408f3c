"""Project tables stored as one Parquet dataset each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; later selects and filters prune the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions with the fixed raw columns."""
    return read_table(spark, data_dir, "transactions").select(*RAW_COLUMNS)


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension as the warehouse holds it (id, name, description, created_at)."""
    return read_table(spark, data_dir, "categories").select("id", "name", "description", "created_at")


def category_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a reseed writes into the dimension."""
    return read_table(spark, data_dir, "category_seed").select("id", "name", "description")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed raw files (file_path, line_number, arrived_at, line)."""
    return read_table(spark, data_dir, "txn_lines").select("file_path", "line_number", "arrived_at", "line")


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages fetched from the warehouse's statement API."""
    return read_table(spark, data_dir, "result_pages").select(
        "statement_id", "started_at", "page_number", "next_token", "body"
    )
