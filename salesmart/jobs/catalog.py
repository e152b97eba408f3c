"""Named queries that keep tables in the session catalog or export files.

The ``salesmart`` namespace is created on first use with its managed
tables under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import curated
from salesmart.operators import reports
from salesmart.plans import catalog
from salesmart.plans.sinks import export_csv, read_csv_export, write_curated
from salesmart.session import scratch_path
from salesmart.sources import tables

NAMESPACE = "salesmart"
SEED_IDS = range(1, 21)


def _namespace(spark: SparkSession) -> str:
    if not spark.catalog.databaseExists(NAMESPACE):
        catalog.ensure_namespace(spark, NAMESPACE, scratch_path(spark, "namespace"))
    return NAMESPACE


def _fresh_dimension(spark: SparkSession, data_dir: str, stem: str) -> tuple[str, str]:
    """A new dimension table holding the stored categories; returns (table, version root)."""
    ns = _namespace(spark)
    table = f"{stem}_{uuid.uuid4().hex[:8]}"
    root = scratch_path(spark, table)
    catalog.create_dimension_table(spark, ns, table, root)
    catalog.publish_version(spark, ns, table, tables.categories(spark, data_dir), root)
    return table, root


def save_curated_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated rows stored as a managed table, replacing its contents, read back by name."""
    return catalog.save_as_table(curated(spark, data_dir), _namespace(spark), "curated_daily")


def curated_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated folder registered as a partitioned table, queried by name in its 2024 window."""
    path = scratch_path(spark, "curated")
    write_curated(curated(spark, data_dir), path)
    table = f"curated_{uuid.uuid4().hex[:8]}"
    view = catalog.register_curated_table(spark, _namespace(spark), table, path)
    return spark.sql(f"SELECT * FROM {view}")


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales-by-category report stored as CSV and read back with its types."""
    report = reports.sales_by_category(curated(spark, data_dir))
    path = scratch_path(spark, "export")
    export_csv(report, path)
    return read_csv_export(spark, path, report.schema)


def delete_categories_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension rewritten without ids 1..20."""
    table, root = _fresh_dimension(spark, data_dir, "dim_delete")
    return catalog.delete_ids(spark, NAMESPACE, table, SEED_IDS, root)


def reseed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after a repeatable reseed, in one rewrite."""
    table, root = _fresh_dimension(spark, data_dir, "dim_reseed")
    return catalog.reseed_table(spark, NAMESPACE, table, tables.category_seed(spark, data_dir), root)


def category_dim_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Namespace and table created if absent, reseeded, checked and published."""
    ns = _namespace(spark)
    table = f"dim_category_{uuid.uuid4().hex[:8]}"
    published, _ = catalog.bootstrap_dimension(
        spark,
        ns,
        table,
        tables.categories(spark, data_dir),
        tables.category_seed(spark, data_dir),
        scratch_path(spark, table),
    )
    return published
