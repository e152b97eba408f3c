"""Named queries over the curated daily totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import curated, enriched
from salesmart.operators import curate, forecast, name_history, reports, unusual_days
from salesmart.schemas import CURATED_COLUMNS
from salesmart.session import checkpoint_root
from salesmart.sources import tables

START_2024 = dt.date(2024, 1, 1)
FORECAST_START = dt.date(2024, 11, 1)
BACKTEST_STARTS = [dt.date(2024, month, 1) for month in range(6, 12)]


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction joined to its category rows, with the parsed day."""
    return enriched(spark, data_dir)


def daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table: totals per day, category id and category name."""
    return curated(spark, data_dir).select(*CURATED_COLUMNS)


def curated_with_avg_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with the average amount per transaction."""
    return curate.with_avg_amount(curated(spark, data_dir))


def curated_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows dated 2024-01-01 or later."""
    return curate.from_date(curated(spark, data_dir), START_2024)


def curated_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All curated rows in the job's output order."""
    return curate.sorted_output(curated(spark, data_dir))


def curated_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten curated rows in output order."""
    return curate.preview(curated(spark, data_dir), 10)


def curated_2024_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows inside the fixed 2024 daily window."""
    return curate.within_window(curated(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and transactions per category name, highest sales first."""
    return reports.sales_by_category(curated(spark, data_dir))


def sales_by_category_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by category name within the 2024 window."""
    return reports.sales_by_category(curate.within_window(curated(spark, data_dir)))


def category_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category name, highest first."""
    return reports.category_total_sales(curated(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling category names."""
    return reports.top_categories(curated(spark, data_dir), 5)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and transactions per day from 2024-01-01, oldest first."""
    return reports.daily_sales_trend(curated(spark, data_dir), START_2024)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month and category name, by month then sales."""
    return reports.monthly_category_sales(curated(spark, data_dir))


def monthly_category_sales_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per category name within the 2024 window."""
    return reports.monthly_category_sales(curate.within_window(curated(spark, data_dir)))


def top_category_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling category name of every month."""
    return reports.top_category_per_month(curated(spark, data_dir))


def avg_transaction_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of daily average transaction amounts per category name."""
    return reports.avg_transaction_by_category(curated(spark, data_dir))


def report_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of the category, month and day reports side by side."""
    checkpoint_root(spark)
    return reports.report_total_reconciliation(curated(spark, data_dir).checkpoint())


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category name's share of its day's total sales."""
    return reports.category_sales_share(curated(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each category name's sales."""
    return reports.monthly_category_growth(curated(spark, data_dir))


def totals_by_name_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals under the category name in force on each day, so renames leave past reports alone."""
    checkpoint_root(spark)
    return name_history.totals_by_name_of_day(tables.transactions(spark, data_dir), tables.result_pages(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual transactions per category name and day of November 2024."""
    found = forecast.demand_forecasts(curated(spark, data_dir), [FORECAST_START])
    return found.select("category_name", "transaction_date", "predicted", "actual")


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts from the first of six months, beside what happened and a simple forecast."""
    return forecast.demand_forecasts(curated(spark, data_dir), BACKTEST_STARTS)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by month and category name with subtotals for months, names and everything."""
    return reports.sales_subtotals(curated(spark, data_dir))


def monthly_sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales of 2024: a row per category name, a column per month."""
    return reports.monthly_sales_matrix(curated(spark, data_dir), 2024)


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category name sold far more or less than in the four weeks before."""
    return unusual_days.unusual_days(curated(spark, data_dir))
