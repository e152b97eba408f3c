"""Category names over time, and customers erased from landed files, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salesmart.operators.name_history import name_periods
from salesmart.plans import erasure
from salesmart.session import scratch_path

NOON = dt.datetime(2024, 3, 1, 12)
LINES = "file_path string, line_number long, arrived_at timestamp, line string"


def statement(number, hours, rows, complete=True):
    """One page that holds a whole statement, started some hours after noon."""
    body = {
        "ColumnMetadata": [{"name": "id", "typeName": "int4"}, {"name": "name", "typeName": "varchar"}],
        "Records": [[{"longValue": i}, {"stringValue": n} if n else {"isNull": True}] for i, n in rows],
        "TotalNumRows": len(rows) if complete else len(rows) + 1,
    }
    return f"s{number}", NOON + dt.timedelta(hours=hours), 1, None, json.dumps(body)


def test_names_are_joined_into_periods(spark):
    pages = spark.createDataFrame(
        [
            statement(1, 0, [(1, "Toys"), (2, "Food"), (2, "Drink")]),
            statement(2, 1, [(1, "Toys"), (2, "Drink"), (2, "Food")]),
            statement(3, 2, [(1, "Lost")], complete=False),
            statement(4, 30, [(1, "Toys")]),
            statement(5, 60, [(1, "Games"), (2, "Food"), (3, None)]),
            statement(6, 60, [(1, "Games"), (3, None)]),
            statement(7, 61, [(1, "Toys"), (2, "Food"), (3, None)]),
        ],
        "statement_id string, started_at timestamp, page_number int, next_token string, body string",
    )
    hours = [(F.unix_seconds(c) - int(NOON.replace(tzinfo=dt.timezone.utc).timestamp())) / 3600 for c in ("valid_from", "valid_to")]
    found = name_periods(pages).select("id", *hours, "names").collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 0, 60, ["Toys"]),
        (1, 60, 61, ["Games"]),
        (1, 61, None, ["Toys"]),
        (2, 0, 30, ["Drink", "Food"]),
        (2, 61, None, ["Food"]),
        (3, 60, None, []),
    ]
    assert name_periods(pages.limit(0)).count() == 0


@pytest.fixture
def landed(spark):
    """Landed files with made-up customer ids; the first line of the second file is listed twice."""
    rows = [
        ("raw/a.json", 1, '{"customer_id":"cust.7"}'),
        ("raw/a.json", 2, "broken CUST.7,CUST.7 é"),
        ("raw/b.json", 1, "CUST.70 XCUST.7 CUSTx7"),
        ("raw/b.json", 1, "CUST.70 XCUST.7 CUSTx7"),
        ("raw/b.json", 2, ""),
    ]
    path = scratch_path(spark, "landed")
    erasure.write_landed_files(spark.createDataFrame([(f, n, NOON, line) for f, n, line in rows], LINES), path)
    return path


ERASED_LINES = {
    ("raw/a.json", 1, '{"customer_id":"ERASED"}'),
    ("raw/a.json", 2, "broken ERASED,ERASED é"),
    ("raw/b.json", 1, "CUST.70 XCUST.7 CUSTx7"),
    ("raw/b.json", 2, ""),
}


def stored_files(spark, path):
    """Names of the stored Parquet files by landed file."""
    listed = erasure.read_landed_files(spark, path).groupBy("file_path").agg(F.collect_set("_metadata.file_name").alias("names"))
    return {r.file_path: set(r.names) for r in listed.collect()}


def rows_of(lines):
    return {(r.file_path, r.line_number, r.line) for r in lines.collect()}


def test_only_files_with_the_customer_are_rewritten(spark, landed):
    before, work = stored_files(spark, landed), scratch_path(spark, "work")
    assert rows_of(erasure.erase_customer(spark, landed, "CUST.7", work)) == ERASED_LINES
    after = stored_files(spark, landed)
    assert after["raw/b.json"] == before["raw/b.json"] and after["raw/a.json"] != before["raw/a.json"]
    assert rows_of(erasure.erase_customer(spark, landed, "CUST.7", work)) == ERASED_LINES
    assert stored_files(spark, landed) == after


def test_a_stopped_erasure_is_finished(spark, landed, monkeypatch):
    work, write = scratch_path(spark, "work"), erasure.write_landed_files

    def stop_before_replacing(lines, path, others="keep"):
        if path == landed:
            # The worst moment: the old file is gone and the new one isn't there yet.
            write(lines.limit(0).union(lines.where("line_number = 1")), path)
            raise KeyboardInterrupt
        write(lines, path, others)

    monkeypatch.setattr(erasure, "write_landed_files", stop_before_replacing)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_customer(spark, landed, "CUST.7", work)
    assert rows_of(erasure.read_landed_files(spark, landed)) != ERASED_LINES
    monkeypatch.setattr(erasure, "write_landed_files", write)
    assert rows_of(erasure.erase_customer(spark, landed, "CUST.7", work)) == ERASED_LINES


def test_an_empty_customer_id_is_refused(spark, landed):
    with pytest.raises(ValueError):
        erasure.erase_customer(spark, landed, "", scratch_path(spark, "work"))
