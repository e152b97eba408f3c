"""Reports on customers, demand and single days, on rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_day
from salesmart.jobs import quality, refresh, reports
from salesmart.operators import customers, forecast, reach, resends, stats, unusual_days
from salesmart.operators.reports import monthly_sales_matrix, sales_subtotals
from salesmart.schemas import CURATED
from salesmart.session import scratch_path
from salesmart.sources import tables

TRANSACTIONS = "transaction_id string, amount double, date string, category_id int, customer_id string"
CATEGORIES = "id int, name string, description string, created_at timestamp"
DAY = dt.date(2024, 3, 1)


def curated(spark, rows):
    """Curated rows from (day, category name, amount, count)."""
    return spark.createDataFrame([(day, 1, name, amount, count) for day, name, amount, count in rows], CURATED)


def exact_reach(rows, span=30):
    """Distinct customers of each day's span, from (day, customer)."""
    by_day = defaultdict(set)
    for day, customer in rows:
        by_day[day].add(customer)
    last, found = max(by_day), {}
    for ahead in range((last - min(by_day)).days + 1):
        day = min(by_day) + dt.timedelta(days=ahead)
        within = set().union(*[by_day.get(day - dt.timedelta(days=k), set()) for k in range(span)])
        if within:
            found[day] = len(within)
    return found


def test_customers_reached_lie_near_the_exact_counts(spark, medium_dir):
    rows = tables.transactions(spark, medium_dir).select(parse_day("date").alias("day"), "customer_id").dropna()
    exact = exact_reach([tuple(r) for r in rows.distinct().collect()])
    found = {r.day: r.customers_estimate for r in quality.customers_reached_30_days(spark, medium_dir).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[day] - number) <= max(3, 0.05 * number) for day, number in exact.items())


def test_adding_a_day_reads_and_rewrites_that_day_only(spark):
    rows = [("t", 1.0, f"2024-03-{day:02}", 1, customer) for day, customer in
            [(1, "A"), (1, ""), (1, None), (2, "A"), (2, "B"), (20, "C")]]
    all_days, by_day = scratch_path(spark, "all-days"), scratch_path(spark, "by-day")
    source = scratch_path(spark, "transactions")
    spark.createDataFrame([*rows, ("t", 1.0, "no day", 1, "D")], TRANSACTIONS).write.parquet(source)
    transactions = spark.read.parquet(source)
    reach.store_daily_sketches(transactions, all_days)
    for number in (1, 2, 20):
        reach.store_daily_sketches(transactions, by_day, [dt.date(2024, 3, number)])
    found = [
        {r.day.day: r.customers_estimate for r in reach.customers_reached(reach.read_daily_sketches(spark, path), span=5).collect()}
        for path in (all_days, by_day)
    ]
    # The empty text is a customer like any other.  Nobody bought from the 7th to the 19th.
    assert found == [{1: 2, 2: 3, 3: 3, 4: 3, 5: 3, 6: 2, 20: 1}] * 2


def test_empty_ids_are_customers_in_daily_estimates(spark):
    rows = [("t", 1.0, "2024-03-01", 1, ""), ("t", 1.0, "2024-03-01", 1, "A"), ("t", 1.0, "2024-03-02", 1, ""),
            ("t", 1.0, "2024-03-03", 1, None)]
    transactions = spark.createDataFrame(rows, TRANSACTIONS)
    for estimate in (stats.approx_distinct_customers_by_day, stats.sketched_customers_by_day):
        assert {r.transaction_date.day: r.customers_estimate for r in estimate(transactions).collect()} == {1: 2, 2: 1, 3: 0}


def test_frequent_sets_equal_brute_force(spark, small_dir):
    names = {r.id: set() for r in tables.categories(spark, small_dir).collect()}
    for r in tables.categories(spark, small_dir).collect():
        names[r.id] |= {r.name} - {None}
    buyers = defaultdict(set)
    for r in tables.transactions(spark, small_dir).dropna(subset=["customer_id"]).collect():
        for name in names.get(r.category_id, ()):
            buyers[name].add(r.customer_id)
    everyone = len(set().union(*buyers.values()))
    for percent in (10, 25):
        level = {(name,): own for name, own in buyers.items() if 100 * len(own) >= percent * everyone}
        expected = {}
        while level:
            expected |= {key: len(own) for key, own in level.items() if len(key) >= 3}
            level = {
                (*key, name): both for key, own in level.items() for name in buyers
                if name > key[-1] and 100 * len(both := own & buyers[name]) >= percent * everyone
            }
        found = customers.frequent_sets(tables.transactions(spark, small_dir), tables.categories(spark, small_dir), percent)
        rows = {tuple(r.categories): (r.customers, r.share) for r in found.collect()}
        assert rows == {key: (number, number / everyone) for key, number in expected.items()}
    assert everyone


def test_a_set_held_by_exactly_the_least_share_is_frequent(spark):
    dim = spark.createDataFrame([(k, name, None, None) for k, name in enumerate("abcd")], CATEGORIES)
    rows = [("t", 1.0, None, k, f"C{n}") for n in range(30) for k in (range(4) if n < 3 else [n % 4])]
    found = customers.frequent_sets(spark.createDataFrame(rows + rows, TRANSACTIONS), dim).collect()
    assert {"".join(r.categories): r.customers for r in found} == {
        "".join(names): 3 for size in (3, 4) for names in combinations("abcd", size)
    }
    assert customers.frequent_sets(spark.createDataFrame([], TRANSACTIONS), dim).collect() == []


def test_streaks_break_after_the_gap(spark):
    days = ["2024-01-01", "2024-01-31", "2024-01-31", "2024-03-02", "bad", None]
    rows = [("t", None, day, None, customer) for day in days for customer in ("A", None)]
    found = customers.purchase_streaks(spark.createDataFrame(rows, TRANSACTIONS)).collect()
    day = dt.date
    assert sorted(tuple(r) for r in found) == [
        ("A", day(2024, 1, 1), day(2024, 1, 31), 2, 3), ("A", day(2024, 3, 2), day(2024, 3, 2), 1, 1)
    ]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_forecasts_beat_the_mean_of_past_weekdays(spark, request, which):
    rows = reports.demand_forecast_backtest(spark, request.getfixturevalue(which))
    errors = rows.groupBy("start").agg(
        F.sum(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("own"),
        F.sum(F.pow(F.col("yardstick") - F.col("actual"), 2)).alias("simple"),
        F.min("predicted").alias("least"),
    ).collect()
    assert len(errors) == 6
    assert all(r.own < r.simple and r.least >= 0 for r in errors)


def test_forecasts_depend_on_earlier_days_only(spark):
    start = DAY + dt.timedelta(days=100)
    rows = [(DAY + dt.timedelta(days=k), name, 1.0, (k % 7 + 1) * number) for k in range(130) for name, number in (("a", 1), (None, 5))]
    later = [(day, name, amount, count if day < start else 99) for day, name, amount, count in rows]
    new = [(start, "starts too late", 1.0, 5), (None, "no day", 1.0, 5), (DAY, "once", 1.0, 0)]
    found = []
    for table in (rows, later + new):
        forecasts = forecast.demand_forecasts(curated(spark, table), [start], days=10).where("category_name is null or category_name <> 'once'")
        found.append({(r.category_name, r.transaction_date): r for r in forecasts.collect()})
    assert found[0].keys() == found[1].keys() and len(found[0]) == 20
    assert {r.actual for r in found[1].values()} == {99}
    for key, r in found[0].items():
        assert r.yardstick == found[1][key].yardstick
        assert r.actual == r.yardstick  # every week is the same
        assert r.predicted == pytest.approx(r.actual, rel=0.4)


def test_unusual_days_count_missing_days_as_zero(spark):
    # Sales of 10 and 12 in turn; day 30 has no row at all, day 31 the usual sales, day 32 a hundred.
    rows = [(DAY + dt.timedelta(days=k), None, 100.0 if k == 32 else 10.0 + 2 * (k % 2), 1) for k in range(34) if k != 30]
    found = unusual_days.unusual_days(curated(spark, [*rows, (None, None, 5.0, 1)])).collect()
    assert [((r.transaction_date - DAY).days, r.sales, r.usual, r.spread) for r in sorted(found)] == [
        (30, 0.0, 11.0, 1.0), (32, 100.0, 11.0, 1.0)
    ]


def test_resent_files_are_compared_by_repeated_texts(spark):
    def file(path, texts):
        return [(path, k + 1, None, text) for k, text in enumerate(texts)]

    lines = (
        file("raw/a.json", ["x", "x", "", "y"]) * 2 + file("raw/resend/a.json", ["y", "x", "z", "z", ""])
        + file("raw/resend/resend/a.json", ["y"]) + file("resend/b.json", ["only here"]) + file("raw/c.json", ["x"])
    )
    copies = resends.line_copies(spark.createDataFrame(lines, "file_path string, line_number long, arrived_at timestamp, line string"))
    assert {tuple(r) for r in resends.file_differences(copies).collect()} == {
        ("raw/resend/a.json", 3, 1, 2), ("raw/resend/resend/a.json", 1, 4, 0), ("resend/b.json", 0, 0, 1)
    }
    changed = resends.changed_lines(copies).where("file_path = 'raw/resend/a.json'")
    assert {tuple(r)[1:] for r in changed.collect()} == {("missing", "x", 1), ("added", "z", 2)}


def test_subtotals_keep_missing_values_apart(spark):
    rows = [(DAY, "a", 1.0, 1), (None, "a", 2.0, 1), (DAY, None, None, 1), (None, None, 4.0, 0)]
    found = {(r.level, r.month, r.category_name): (r.total_sales, r.total_transactions) for r in sales_subtotals(curated(spark, rows)).collect()}
    assert found == {
        ("month_category", DAY, "a"): (1.0, 1), ("month_category", None, "a"): (2.0, 1),
        ("month_category", DAY, None): (None, 1), ("month_category", None, None): (4.0, 0),
        ("month", DAY, None): (1.0, 2), ("month", None, None): (6.0, 1),
        ("category", None, "a"): (3.0, 2), ("category", None, None): (4.0, 1), ("total", None, None): (7.0, 3),
    }


def test_matrix_has_all_months_without_looking_for_them(spark):
    matrix = monthly_sales_matrix(curated(spark, [(DAY, None, 3.0, 1), (dt.date(2023, 3, 1), "b", 3.0, 1)]), 2024)
    assert matrix.columns == ["category_name"] + [f"sales_2024_{month:02}" for month in range(1, 13)]
    assert [r.asDict() for r in matrix.collect()] == [dict.fromkeys(matrix.columns) | {"sales_2024_03": 3.0}]


def test_stored_reports_equal_the_reports_of_the_same_rows(spark, small_dir):
    stored = refresh.stored_curated_reports(spark, small_dir).collect()
    daily = refresh.daily_category_refresh(spark, small_dir)
    sales = {(r.transaction_date, r.category_name): r for r in daily.groupBy("transaction_date", "category_name").agg(
        F.sum("total_amount").alias("sales"), F.sum("transaction_count").alias("count")).collect()}
    by_name = defaultdict(float)
    for (_, name), r in sales.items():
        by_name[name] += r.sales or 0.0
    found = {r.category_name: r.sales for r in stored if r.report == "sales_by_category"}
    assert found.keys() == by_name.keys()
    assert all((found[name] or 0.0) == pytest.approx(total) for name, total in by_name.items())
    days = {day for day, _ in sales if day and day >= dt.date(2024, 1, 1)}
    assert {r.period for r in stored if r.report == "daily_sales_trend"} == days
    months = {(day and day.replace(day=1), name) for day, name in sales}
    assert {(r.period, r.category_name) for r in stored if r.report == "monthly_category_sales"} == months
    assert {r.category_name for r in stored if r.report == "avg_transaction_by_category"} == set(by_name)


def test_customers_of_a_set_are_counted_on_rows_of_bits():
    names = ["a", "b", "c"]
    bought = [["a", "b", "c"], ["a", "b", "other"], [], ["c"]] * 5 + [["b", "c"]]
    batches = [pa.record_batch([pa.array(part, pa.list_(pa.string()))], names=["names"]) for part in (bought[:11], bought[11:])]
    bits = list(customers._name_bits(names)(batches))
    assert sum(len(value.as_py()) for batch in bits for value in batch.column("bits")) == 2 * 3 * 2
    (counts,) = customers._set_counts(np.array([(0, 1), (0, 2), (1, 2)]), len(names))(bits)
    assert counts.column("customers").to_pylist() == [10, 5, 6]
    assert customers._one_larger([(0, 1), (0, 2), (1, 2), (1, 3)]) == [(0, 1, 2)]
