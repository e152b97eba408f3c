"""Named queries that run the refresh and its variants into fresh scratch folders.

Each call writes under the session's checkpoint folder (see
``salesmart.session``) and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import curated
from salesmart.operators import reports
from salesmart.plans import refresh
from salesmart.plans.refresh import RefreshSettings
from salesmart.plans.sinks import export_csv, write_curated
from salesmart.session import scratch_path
from salesmart.sources import curated as curated_source
from salesmart.sources import result_pages, tables

# Files that landed from this instant on are "late" for the merge and restatement jobs.
CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
BACKFILL_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def daily_category_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the landing lines into a day-partitioned curated folder.

    The dimension is named as a table (a session view over the stored
    categories); the counts and first rows are printed as the job's log.
    """
    view = f"dim_category_{uuid.uuid4().hex[:8]}"
    tables.categories(spark, data_dir).createOrReplaceTempView(view)
    settings = RefreshSettings(
        raw=tables.landing_lines(spark, data_dir),
        curated_path=scratch_path(spark, "curated"),
        dimension=view,
    )
    try:
        report = refresh.run_daily_refresh(spark, settings)
    finally:
        spark.catalog.dropTempView(view)
    print(report.summary())
    return report.curated


def once_counted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh that counts only the last landed version of each transaction."""
    settings = RefreshSettings(
        raw=tables.landing_lines(spark, data_dir),
        curated_path=scratch_path(spark, "curated"),
        dimension=tables.categories(spark, data_dir),
        count_once=True,
    )
    report = refresh.run_daily_refresh(spark, settings)
    print(report.summary())
    return report.curated


def refresh_with_fetched_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh using the dimension decoded from the latest complete warehouse result."""
    pages = tables.result_pages(spark, data_dir)
    if result_pages.latest_complete_statement(pages).limit(1).count() == 0:
        raise RuntimeError("no complete warehouse statement to take the dimension from")
    # Decode once into the checkpoint folder; the join and its size check reuse it.
    dim = result_pages.dimension_from_latest(pages).checkpoint(eager=True)
    settings = RefreshSettings(
        raw=tables.landing_lines(spark, data_dir),
        curated_path=scratch_path(spark, "curated"),
        dimension=dim,
    )
    return refresh.run_daily_refresh(spark, settings).curated


def curated_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files per day directory written by a full refresh."""
    path = scratch_path(spark, "curated")
    refresh.run_daily_refresh(
        spark,
        RefreshSettings(tables.landing_lines(spark, data_dir), path, tables.categories(spark, data_dir)),
    )
    audit = curated_source.audit_output(spark, path)
    curated_source.warn_if_empty(audit, path)
    return audit


def scan_curated_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated totals day-partitioned and read the folder back."""
    path = scratch_path(spark, "curated")
    write_curated(curated(spark, data_dir), path)
    return curated_source.read_curated(spark, path)


def backfill_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from files landed before the cutoff, then backfill March 2024 from all files."""
    lines = tables.landing_lines(spark, data_dir)
    dim = tables.categories(spark, data_dir)
    path = scratch_path(spark, "curated")
    refresh.run_daily_refresh(spark, RefreshSettings(refresh.arrived_before(lines, CUTOFF), path, dim))
    first, last = BACKFILL_RANGE
    return refresh.backfill_days(spark, lines, dim, path, first, last)


def incremental_day_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load before the cutoff, then merge later files rewriting only touched days."""
    lines = tables.landing_lines(spark, data_dir)
    dim = tables.categories(spark, data_dir)
    path = scratch_path(spark, "curated")
    ledger = scratch_path(spark, "ledger")
    early = refresh.arrived_before(lines, CUTOFF)
    refresh.run_daily_refresh(spark, RefreshSettings(early, path, dim))
    refresh.record_initial_load(spark, early, ledger)
    return refresh.merge_new_files(spark, refresh.arrived_from(lines, CUTOFF), dim, path, ledger)


def late_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated keys whose totals change once files landed after the cutoff are merged."""
    return refresh.late_restatement(
        tables.landing_lines(spark, data_dir), tables.categories(spark, data_dir), CUTOFF
    )


def raw_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be loaded cleanly, written apart from the loaded rows."""
    return refresh.split_landing(spark, tables.landing_lines(spark, data_dir), scratch_path(spark, "landing"))


def stored_curated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four sales reports, all read from the curated table that one refresh stored.

    Each report is also exported as a CSV file of its own.
    """
    stored = daily_category_refresh(spark, data_dir)
    exports = scratch_path(spark, "reports")
    named = reports.all_reports(stored)
    for name, report in named.items():
        export_csv(report, f"{exports}/{name}")
    return reports.as_one_table(named)
