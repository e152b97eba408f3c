"""Named data-quality, customer and statistics queries over transactions and the dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import curated, enriched
from salesmart.operators import customers, enrich, filters, quality, reach, stats
from salesmart.session import checkpoint_root, scratch_path
from salesmart.sources import tables


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid, invalid and missing day texts."""
    return quality.date_parse_audit(tables.transactions(spark, data_dir))


def invalid_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct malformed day texts with their frequency."""
    return quality.invalid_date_texts(tables.transactions(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without exact repeated rows."""
    return quality.dedupe(tables.transactions(spark, data_dir))


def transaction_id_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on several rows and how their copies differ."""
    return quality.transaction_id_repeats(tables.transactions(spark, data_dir))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids stored in several case or blank forms."""
    return quality.customer_id_variants(tables.transactions(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, dimension and curated row counts."""
    return quality.row_counts(
        tables.transactions(spark, data_dir), tables.categories(spark, data_dir), curated(spark, data_dir)
    )


def join_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, unmatched and joined row counts of the category join."""
    return enrich.join_coverage(tables.transactions(spark, data_dir), tables.categories(spark, data_dir))


def unmatched_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions dropped by the category join, by reason and category id."""
    return enrich.unmatched_transactions(
        tables.transactions(spark, data_dir), tables.categories(spark, data_dir)
    )


def transactions_in_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose category id is one of 1..20."""
    return filters.in_list(tables.transactions(spark, data_dir), "category_id", range(1, 21))


def distinct_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers per category name."""
    return stats.distinct_customers_by_category(enriched(spark, data_dir))


def approx_distinct_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per transaction day."""
    return stats.approx_distinct_customers_by_day(tables.transactions(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile amount per category name."""
    return stats.approx_amount_quantiles(enriched(spark, data_dir))


def category_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of each category name's daily sales."""
    return stats.category_trend_fit(curated(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest total spend."""
    return stats.top_customers_by_spend(tables.transactions(spark, data_dir), 10)


def customer_spend_by_normal_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest spenders after folding case and blank variants of customer ids."""
    return stats.customer_spend_by_normal_id(tables.transactions(spark, data_dir), 10)


def sketched_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per day from a sketch with a relative standard error of 1%."""
    return stats.sketched_customers_by_day(tables.transactions(spark, data_dir))


def customers_reached_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many customers bought in the 30 days up to each day, from sketches stored per day."""
    path = scratch_path(spark, "customer-sketches")
    reach.store_daily_sketches(tables.transactions(spark, data_dir), path)
    return reach.customers_reached(reach.read_daily_sketches(spark, path))


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of category names by the customers they share, against chance."""
    checkpoint_root(spark)
    return customers.bought_together(tables.transactions(spark, data_dir), tables.categories(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in each later month."""
    return customers.retention_cohorts(tables.transactions(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more category names that at least 10% of the customers bought."""
    checkpoint_root(spark)
    return customers.frequent_sets(tables.transactions(spark, data_dir), tables.categories(spark, data_dir))


def customer_purchase_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's periods of buying without a break of more than 30 days."""
    return customers.purchase_streaks(tables.transactions(spark, data_dir))
