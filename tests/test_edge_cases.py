"""Semantics on small rows built by the test, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import curate, enrich, reports
from salesmart.schemas import RAW, SEED

D = dt.date


@pytest.fixture()
def edge(spark):
    # Categories and transactions made up for the test, with odd rows on purpose.
    dim = spark.createDataFrame(
        [(1, "Alpha", None), (2, "Beta", None), (3, "Beta", None), (4, "Unused", None)], SEED
    )
    rows = [
        ("X1", 10.0, "2024-01-15", 1, "C1"),
        ("X2", 30.0, "2024-01-15", 1, "C1"),
        ("X2", 20.0, "2024-01-15", 1, "C2"),
        ("X3", 100.0, "2024-01-16", 1, "C3"),
        (None, 5.0, "2024-01-16", 2, "C4"),
        ("X4", None, "2024-02-29", 2, "C5"),
        ("X5", -7.5, "2024-12-31", 3, "C6"),
        ("X6", 8.0, "2025-01-01", 3, "C7"),
        ("X7", 9.0, "2024-01-15", 99, "C8"),
        ("X8", 9.0, "2024-01-15", None, "C9"),
        ("X9", 4.0, None, 1, "C1"),
        ("X10", 1.0, "2024-13-40", 1, "C1"),
        ("X11", 1.0, " 2024-01-15", 1, "C1"),
    ]
    tx = spark.createDataFrame(rows, RAW)
    return tx, dim


def test_curated_rows_follow_the_rules(edge):
    tx, dim = edge
    got = {tuple(r) for r in curate.daily_category_totals(enrich.enrich(tx, dim)).collect()}
    assert got == {
        (D(2024, 1, 15), 1, "Alpha", 60.0, 3),
        (D(2024, 1, 16), 1, "Alpha", 100.0, 1),
        (D(2024, 1, 16), 2, "Beta", 5.0, 0),
        (D(2024, 2, 29), 2, "Beta", None, 1),
        (D(2024, 12, 31), 3, "Beta", -7.5, 1),
        (D(2025, 1, 1), 3, "Beta", 8.0, 1),
        (None, 1, "Alpha", 6.0, 3),
    }


def test_reports_merge_names_and_average_daily_means(edge):
    tx, dim = edge
    curated = curate.daily_category_totals(enrich.enrich(tx, dim))
    sales = [tuple(r) for r in reports.sales_by_category(curated).collect()]
    assert sales == [("Alpha", 166.0, 7), ("Beta", 5.5, 3)]
    window = [tuple(r) for r in reports.sales_by_category(curate.within_window(curated)).collect()]
    assert window == [("Alpha", 160.0, 4), ("Beta", -2.5, 2)]
    avg = {r.category_name: r.avg_transaction for r in reports.avg_transaction_by_category(curated).collect()}
    assert avg["Alpha"] == pytest.approx((20.0 + 100.0 + 2.0) / 3)
    assert avg["Beta"] == pytest.approx((-7.5 + 8.0) / 2)


def test_duplicate_dimension_id_multiplies_and_is_reported(spark, edge):
    tx, dim = edge
    dup = dim.unionByName(spark.createDataFrame([(1, "Alpha", None)], SEED))
    cov = enrich.join_coverage(tx, dup).collect()[0]
    assert (cov.raw_rows, cov.matched_rows, cov.unmatched_rows) == (13, 11, 2)
    assert cov.joined_rows == 11 + 7
    curated = curate.daily_category_totals(enrich.enrich(tx, dup))
    alpha = curated.where("transaction_date = DATE'2024-01-15' AND category_id = 1").collect()[0]
    assert (alpha.total_amount, alpha.transaction_count) == (120.0, 6)


def test_unmatched_report_reasons(edge):
    tx, dim = edge
    got = {tuple(r) for r in enrich.unmatched_transactions(tx, dim).collect()}
    assert got == {("unknown_category", 99, 1, 9.0), ("null_category", None, 1, 9.0)}


def test_top_category_ties_go_to_smallest_name(spark):
    curated = spark.createDataFrame(
        [
            (D(2024, 1, 1), 1, "b", 5.0, 1),
            (D(2024, 1, 2), 2, "a", 5.0, 1),
            (D(2024, 1, 3), 3, None, 5.0, 1),
            (D(2024, 2, 1), 4, "z", None, 1),
            (D(2024, 2, 1), 5, "y", None, 1),
        ],
        "transaction_date date, category_id int, category_name string, total_amount double, transaction_count bigint",
    )
    got = [tuple(r) for r in reports.top_category_per_month(curated).collect()]
    assert got == [(D(2024, 1, 1), "a", 5.0), (D(2024, 2, 1), "y", None)]


def test_money_sums_do_not_depend_on_row_order(spark):
    amounts = [0.1] * 10 + [0.2] * 5 + [1e6, -1e6]
    a = spark.createDataFrame([("k", x) for x in amounts], "k string, amount double").repartition(7)
    b = spark.createDataFrame([("k", x) for x in reversed(amounts)], "k string, amount double").coalesce(1)
    from salesmart.functions.money import money_sum

    ra = a.groupBy("k").agg(money_sum("amount").alias("s")).collect()[0].s
    rb = b.groupBy("k").agg(money_sum("amount").alias("s")).collect()[0].s
    assert ra == rb == 2.0


def test_growth_compares_with_the_calendar_month_before(spark):
    curated = spark.createDataFrame(
        [
            (D(2024, 1, 3), 1, "a", 10.0, 1),
            (D(2024, 2, 3), 1, "a", 15.0, 1),
            (D(2024, 4, 3), 1, "a", 5.0, 1),
            (D(2024, 2, 9), 2, None, 0.0, 1),
            (D(2024, 3, 9), 2, None, 4.0, 1),
            (None, 1, "a", 99.0, 1),
        ],
        "transaction_date date, category_id int, category_name string, total_amount double, transaction_count bigint",
    )
    got = {(r.month, r.category_name): tuple(r)[2:] for r in reports.monthly_category_growth(curated).collect()}
    assert got == {
        (D(2024, 1, 1), "a"): (10.0, None, None, None),
        (D(2024, 2, 1), "a"): (15.0, 10.0, 5.0, 0.5),
        (D(2024, 4, 1), "a"): (5.0, None, None, None),
        (D(2024, 2, 1), None): (0.0, None, None, None),
        (D(2024, 3, 1), None): (4.0, 0.0, 4.0, None),
    }
