"""Named queries over the raw landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import resends
from salesmart.session import scratch_path
from salesmart.sources import landing, tables


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines read with the fixed raw schema, corrupt lines flagged."""
    return landing.scan(tables.landing_lines(spark, data_dir))


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: arrival time and line counts by kind."""
    return landing.file_inventory(tables.landing_lines(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month: lines dated before the month and the longest arrival lag."""
    return landing.late_lines(tables.landing_lines(spark, data_dir))


def inferred_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema inferred from every value of the landing lines."""
    return landing.inferred_schema(tables.landing_lines(spark, data_dir))


def resent_file_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each re-sent file holds its original's lines; the differing lines are stored beside."""
    copies = resends.line_copies(tables.landing_lines(spark, data_dir))
    resends.changed_lines(copies).write.parquet(scratch_path(spark, "resent-lines"))
    return resends.file_differences(copies)
