"""Odd amounts, lines, days and folders keep their defined results."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from salesmart.functions.dates import parse_day
from salesmart.functions.money import money_sum
from salesmart.operators.curate import totals_by_category
from salesmart.sources.result_pages import completeness

GOOD = '{"amount": 1.5, "category_id": 7}'


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_sums_keep_huge_and_undefined_amounts(spark, ansi):
    rows = [("a", 1e30), ("a", 1.0), ("b", math.nan), ("b", 2.0), ("c", 0.1), ("c", 0.2), ("d", None)]
    df = spark.createDataFrame(rows, "k string, amount double")
    found = {r.k: r.total for r in df.groupBy("k").agg(money_sum("amount").alias("total")).collect()}
    assert found["a"] == 1e30 and math.isnan(found["b"]) and found["c"] == 0.3 and found["d"] is None


def test_a_day_text_ends_with_its_day(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "day string")
    assert [r.d for r in df.select(parse_day("day").alias("d")).collect()] == [dt.date(2024, 1, 5), None]


def _lines(spark, days):
    text = '{{"transaction_id": "t{0}", "amount": 1.0, "date": "{1}", "category_id": 1}}'
    rows = [("raw/f.json", n, dt.datetime(2024, 5, 1), text.format(n, day)) for n, day in enumerate(days)]
    return spark.createDataFrame(rows, "file_path string, line_number long, arrived_at timestamp, line string")


def test_a_page_without_records_counts_none(spark, ansi):
    body = '{"ColumnMetadata": [], "TotalNumRows": 0}'
    rows = [("s", dt.datetime(2024, 1, 1), 1, None, body)]
    kinds = "statement_id string, started_at timestamp, page_number int, next_token string, body string"
    found = completeness(spark.createDataFrame(rows, kinds)).first()
    assert (found.records, found.complete) == (0, True)


def test_totals_precede_the_join_and_repeat_with_repeated_categories(spark):
    rows = [("t1", 1.0, "2024-01-01", 1, "c"), ("t2", 2.0, "2024-01-01", 1, "c"), ("t3", 4.0, "2024-01-01", None, "c")]
    kinds = "transaction_id string, amount double, date string, category_id int, customer_id string"
    dim = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (1, "b", "")], "id int, name string, description string")
    totals = totals_by_category(spark.createDataFrame(rows, kinds), dim)
    assert {(r.category_name, r.total_amount, r.transaction_count) for r in totals.collect()} == {
        ("a", 6.0, 4), ("b", 3.0, 2)
    }
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join") < plan.rindex("Aggregate")
