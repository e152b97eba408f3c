"""Every query with a SQL-stated answer equals that answer, computed by DuckDB."""

from __future__ import annotations

import pytest

from salesmart.jobs import catalog, dimension, landing, quality, refresh, reports, warehouse
from salesmart.jobs import oracle_sql as sql
from tests.compare import assert_same, duck, duck_rows, spark_rows

# (query function, its SQL answer, whether row order is part of the answer)
CASES = {
    "enriched_transactions": (reports.enriched_transactions, sql.ENRICHED_TRANSACTIONS_SQL, False),
    "daily_category_totals": (reports.daily_category_totals, sql.DAILY_CATEGORY_TOTALS_SQL, False),
    "curated_with_avg_amount": (reports.curated_with_avg_amount, sql.CURATED_WITH_AVG_AMOUNT_SQL, False),
    "curated_from_date": (reports.curated_from_date, sql.CURATED_FROM_DATE_SQL, False),
    "curated_sorted": (reports.curated_sorted, sql.CURATED_SORTED_SQL, True),
    "curated_preview": (reports.curated_preview, sql.CURATED_PREVIEW_SQL, True),
    "curated_2024_window": (reports.curated_2024_window, sql.CURATED_2024_WINDOW_SQL, False),
    "sales_by_category": (reports.sales_by_category, sql.SALES_BY_CATEGORY_SQL, True),
    "sales_by_category_2024": (reports.sales_by_category_2024, sql.SALES_BY_CATEGORY_2024_SQL, True),
    "category_total_sales": (reports.category_total_sales, sql.CATEGORY_TOTAL_SALES_SQL, True),
    "top_categories": (reports.top_categories, sql.TOP_CATEGORIES_SQL, True),
    "daily_sales_trend": (reports.daily_sales_trend, sql.DAILY_SALES_TREND_SQL, True),
    "monthly_category_sales": (reports.monthly_category_sales, sql.MONTHLY_CATEGORY_SALES_SQL, True),
    "monthly_category_sales_2024": (reports.monthly_category_sales_2024, sql.MONTHLY_CATEGORY_SALES_2024_SQL, True),
    "top_category_per_month": (reports.top_category_per_month, sql.TOP_CATEGORY_PER_MONTH_SQL, False),
    "avg_transaction_by_category": (reports.avg_transaction_by_category, sql.AVG_TRANSACTION_BY_CATEGORY_SQL, False),
    "report_total_reconciliation": (reports.report_total_reconciliation, sql.REPORT_TOTAL_RECONCILIATION_SQL, False),
    "row_counts": (quality.row_counts, sql.ROW_COUNTS_SQL, False),
    "join_coverage_check": (quality.join_coverage_check, sql.JOIN_COVERAGE_CHECK_SQL, False),
    "unmatched_transactions_report": (quality.unmatched_transactions_report, sql.UNMATCHED_TRANSACTIONS_REPORT_SQL, False),
    "transactions_in_categories": (quality.transactions_in_categories, sql.TRANSACTIONS_IN_CATEGORIES_SQL, False),
    "distinct_customers_by_category": (quality.distinct_customers_by_category, sql.DISTINCT_CUSTOMERS_BY_CATEGORY_SQL, False),
    "top_customers_by_spend": (quality.top_customers_by_spend, sql.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    "category_trend_fit": (quality.category_trend_fit, sql.CATEGORY_TREND_FIT_SQL, False),
    "date_parse_audit": (quality.date_parse_audit, sql.DATE_PARSE_AUDIT_SQL, False),
    "invalid_date_texts": (quality.invalid_date_texts, sql.INVALID_DATE_TEXTS_SQL, False),
    "dedupe_transactions": (quality.dedupe_transactions, sql.DEDUPE_TRANSACTIONS_SQL, False),
    "transaction_id_repeats": (quality.transaction_id_repeats, sql.TRANSACTION_ID_REPEATS_SQL, False),
    "customer_id_variants": (quality.customer_id_variants, sql.CUSTOMER_ID_VARIANTS_SQL, False),
    "check_category_constraints": (dimension.check_category_constraints, sql.CHECK_CATEGORY_CONSTRAINTS_SQL, False),
    "category_name_collisions": (dimension.category_name_collisions, sql.CATEGORY_NAME_COLLISIONS_SQL, False),
    "category_name_variants": (dimension.category_name_variants, sql.CATEGORY_NAME_VARIANTS_SQL, False),
    "category_seed_table": (dimension.category_seed_table, sql.CATEGORY_SEED_TABLE_SQL, False),
    "delete_categories_by_ids": (catalog.delete_categories_by_ids, sql.DELETE_CATEGORIES_BY_IDS_SQL, False),
    "scan_curated_folder": (refresh.scan_curated_folder, sql.DAILY_CATEGORY_TOTALS_SQL, False),
    "save_curated_as_table": (catalog.save_curated_as_table, sql.DAILY_CATEGORY_TOTALS_SQL, False),
    "curated_catalog_table": (catalog.curated_catalog_table, sql.CURATED_2024_WINDOW_SQL, False),
    "report_csv_export": (catalog.report_csv_export, sql.SALES_BY_CATEGORY_SQL, True),
    "scan_raw_json": (landing.scan_raw_json, sql.SCAN_RAW_JSON_SQL, False),
    "raw_file_inventory": (landing.raw_file_inventory, sql.RAW_FILE_INVENTORY_SQL, False),
    "late_line_report": (landing.late_line_report, sql.LATE_LINE_REPORT_SQL, False),
    "raw_line_quarantine": (refresh.raw_line_quarantine, sql.RAW_LINE_QUARANTINE_SQL, False),
    "daily_category_refresh": (refresh.daily_category_refresh, sql.DAILY_CATEGORY_REFRESH_SQL, False),
    "incremental_day_merge": (refresh.incremental_day_merge, sql.INCREMENTAL_DAY_MERGE_SQL, False),
    "curated_output_audit": (refresh.curated_output_audit, sql.CURATED_OUTPUT_AUDIT_SQL, False),
    "backfill_day_range": (refresh.backfill_day_range, sql.BACKFILL_DAY_RANGE_SQL, False),
    "late_restatement_report": (refresh.late_restatement_report, sql.LATE_RESTATEMENT_REPORT_SQL, False),
    "refresh_with_fetched_dimension": (
        refresh.refresh_with_fetched_dimension,
        sql.REFRESH_WITH_FETCHED_DIMENSION_SQL,
        False,
    ),
    "decode_result_pages": (warehouse.decode_result_pages, sql.DECODE_RESULT_PAGES_SQL, False),
    "result_page_completeness": (warehouse.result_page_completeness, sql.RESULT_PAGE_COMPLETENESS_SQL, False),
    "result_cell_tag_audit": (warehouse.result_cell_tag_audit, sql.RESULT_CELL_TAG_AUDIT_SQL, False),
    "dimension_from_latest_statement": (
        warehouse.dimension_from_latest_statement,
        sql.DIMENSION_FROM_LATEST_STATEMENT_SQL,
        False,
    ),
    "dimension_drift_report": (warehouse.dimension_drift_report, sql.DIMENSION_DRIFT_REPORT_SQL, False),
    "category_name_history": (warehouse.category_name_history, sql.CATEGORY_NAME_HISTORY_SQL, False),
    "category_sales_share": (reports.category_sales_share, sql.CATEGORY_SALES_SHARE_SQL, False),
    "approx_distinct_customers_by_day": (
        quality.approx_distinct_customers_by_day,
        sql.APPROX_DISTINCT_CUSTOMERS_BY_DAY_SQL,
        False,
    ),
    "monthly_category_growth": (reports.monthly_category_growth, sql.MONTHLY_CATEGORY_GROWTH_SQL, False),
    "customer_spend_by_normal_id": (
        quality.customer_spend_by_normal_id,
        sql.CUSTOMER_SPEND_BY_NORMAL_ID_SQL,
        True,
    ),
    "categories_bought_together": (quality.categories_bought_together, sql.CATEGORIES_BOUGHT_TOGETHER_SQL, False),
    "customer_retention_cohorts": (quality.customer_retention_cohorts, sql.CUSTOMER_RETENTION_COHORTS_SQL, False),
    "once_counted_refresh": (refresh.once_counted_refresh, sql.ONCE_COUNTED_REFRESH_SQL, False),
    "totals_by_name_of_day": (reports.totals_by_name_of_day, sql.TOTALS_BY_NAME_OF_DAY_SQL, False),
    "sales_subtotals": (reports.sales_subtotals, sql.SALES_SUBTOTALS_SQL, False),
    "monthly_sales_matrix": (reports.monthly_sales_matrix, sql.MONTHLY_SALES_MATRIX_SQL, False),
    "unusual_sales_days": (reports.unusual_sales_days, sql.UNUSUAL_SALES_DAYS_SQL, False),
    "customer_purchase_streaks": (quality.customer_purchase_streaks, sql.CUSTOMER_PURCHASE_STREAKS_SQL, False),
    "resent_file_differences": (landing.resent_file_differences, sql.RESENT_FILE_DIFFERENCES_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, answer, ordered = CASES[name]
    actual = spark_rows(fn(spark, data_dir))
    expected = duck_rows(duck(data_dir), answer)
    assert_same(actual, expected, ordered)
