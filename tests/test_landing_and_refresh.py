"""Raw landing lines, the refresh, merges and exports on rows built by the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import daily_refresh
from salesmart.schemas import LANDING_LINES, SEED

T0 = dt.datetime(2024, 2, 3, 4, 5, 6)
T1 = dt.datetime(2024, 8, 1, 0, 0, 0)

# Lines made up for the test, dirty on purpose.
LINES = [
    ("raw/2024/01/a.json", 1, T0, '{"transaction_id":"T1","amount":12.5,"date":"2024-01-05","category_id":1,"customer_id":"C1"}'),
    ("raw/2024/01/a.json", 2, T0, '{"amount":"12.50","category_id":1,"customer_id":"C2","date":"2024-01-05","transaction_id":"T2"}'),
    ("raw/2024/01/a.json", 3, T0, '{"transaction_id":"T3","amount":3,"date":"2024-01-06","category_id":7.0,"customer_id":" C3 "}'),
    ("raw/2024/01/a.json", 4, T0, ""),
    ("raw/2024/01/a.json", 5, T0, "   "),
    ("raw/2024/01/a.json", 6, T0, "[1,2,3]"),
    ("raw/2024/01/a.json", 7, T0, "null"),
    ("raw/2024/01/a.json", 8, T0, '{"transaction_id":"T4","amount":1.25,'),
    ("raw/2024/01/a.json", 9, T0, '{"transaction_id":"T5","amount":null,"date":"2024-1-7","category_id":2147483648}'),
    ("raw/2024/01/a.json", 10, T0, '{"transaction_id":"T6","amount":-2,"date":"2023-12-30","category_id":2,"currency":"EUR","note":"café"}'),
    ("raw/2024/01/a.json", 10, T0, '{"transaction_id":"T6","amount":-2,"date":"2023-12-30","category_id":2,"currency":"EUR","note":"café"}'),
    ("raw/2024/01/resend/a.json", 1, T1, '{"transaction_id":"T1","amount":12.5,"date":"2024-01-05","category_id":1,"customer_id":"C1"}'),
    ("raw/2024/02/b.json", 1, T1, '{"transaction_id":"T7","amount":5,"date":"2024-02-10","category_id":"7","customer_id":"C7"}'),
    ("raw/2024/02/b.json", 2, T1, '{"transaction_id":"T8","amount":5,"date":"2024-02-10","category_id":2,"customer_id":"C8"}'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, LANDING_LINES)


@pytest.fixture()
def dim(spark):
    return spark.createDataFrame([(1, "One", None), (2, "Two", "d"), (7, "Seven", None)], SEED)


def landed_files():
    """A new folder holding the files that LINES lists."""
    root = tempfile.mkdtemp(prefix="landing-scan-")
    distinct = sorted({(p, n, line) for p, n, _, line in LINES})
    for path in {p for p, _, _ in distinct}:
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.write("\n".join(line for p, _, line in distinct if p == path) + "\n")
    return f"{root}/raw"


def test_submitted_refresh_can_take_its_dimension_from_a_database_schema(spark, dim, monkeypatch):
    asked = []
    monkeypatch.setattr(daily_refresh.jdbc, "fetch_dimension", lambda *given: asked.append(given[1:]) or dim)
    given = {"raw.path": "r", "curated.path": "c", "dimension.table": "dim_category", "jdbc.url": "jdbc:made-up",
             "jdbc.schema": "public", "jdbc.option.user": "reader"}
    for name, value in given.items():
        spark.conf.set(daily_refresh.PREFIX + name, value)
    try:
        assert daily_refresh.configured_settings(spark).dimension.count() == 3
    finally:
        for name in given:
            spark.conf.unset(daily_refresh.PREFIX + name)
    assert asked == [("jdbc:made-up", "dim_category", {"user": "reader"}, "public")]


@pytest.mark.parametrize("empty", ["raw.path", "jdbc.url", "jdbc.schema"])
def test_submitted_refresh_names_an_empty_setting(spark, empty):
    given = {"raw.path": "r", "curated.path": "c", "jdbc.url": "jdbc:made-up", "jdbc.schema": "sales", empty: " "}
    for name, value in given.items():
        spark.conf.set(daily_refresh.PREFIX + name, value)
    try:
        with pytest.raises(ValueError, match=f"settings: {daily_refresh.PREFIX}{empty}$"):
            daily_refresh.configured_settings(spark)
    finally:
        for name in given:
            spark.conf.unset(daily_refresh.PREFIX + name)
