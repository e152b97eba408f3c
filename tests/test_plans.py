"""Plan shape: pruned scans, pushed filters, broadcast joins, top-k, no Python evaluation."""

from __future__ import annotations

import datetime as dt
import os

from salesmart.jobs import landing, refresh, reports
from salesmart.session import scratch_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_broadcasts_dimension_and_prunes_columns(spark, small_dir):
    p = plan(reports.sales_by_category(spark, small_dir))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    assert "PushedFilters: [IsNotNull(category_id)]" in p
    assert "customer_id" not in p.split("ReadSchema:")[1].split("\n")[0]
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_top_k_is_planned_without_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(reports.top_categories(spark, small_dir))


def test_inferred_schema_matches_spark_json_reader(spark, small_dir):
    from salesmart.jobs import landing as landing_jobs
    from salesmart.sources import tables

    folder = scratch_path(spark, "infer-test")
    tables.landing_lines(spark, small_dir).select("line").write.text(folder)
    expected = {f.name: f.dataType.simpleString() for f in spark.read.json(folder).schema.fields}
    got = {r.column_name: r.data_type for r in landing_jobs.inferred_raw_schema(spark, small_dir).collect()}
    assert got == expected


def test_checkpoint_folder_comes_from_the_session(spark):
    path = scratch_path(spark, "x")
    assert path.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
    assert os.path.basename(path).startswith("x-")


def test_daily_trend_uses_start_date(spark, small_dir):
    days = [r.transaction_date for r in reports.daily_sales_trend(spark, small_dir).collect()]
    assert days == sorted(days) and min(days) >= dt.date(2024, 1, 1)


def test_dimension_over_the_bound_is_joined_by_shuffle(spark, small_dir):
    from salesmart.operators import enrich
    from salesmart.sources import tables

    tx, dim = tables.transactions(spark, small_dir), tables.categories(spark, small_dir)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over = plan(enrich.enrich(tx, dim, broadcast_rows=5))
        under = plan(enrich.enrich(tx, dim, broadcast_rows=1000))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in over and "BroadcastHashJoin" not in over
    assert "BroadcastHashJoin" in under


def test_repeated_listings_are_removed_without_a_sort(spark, small_dir):
    for report in (landing.late_line_report, refresh.late_restatement_report):
        assert "SortAggregate" not in plan(report(spark, small_dir))


def test_reconciliation_does_not_sort_the_reports(spark, small_dir):
    assert "rangepartitioning" not in plan(reports.report_total_reconciliation(spark, small_dir))
