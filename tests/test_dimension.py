"""Dimension maintenance: appends, repeatable reseeds and the bootstrap."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from salesmart.jobs import catalog as catalog_jobs
from salesmart.jobs import dimension as dimension_jobs
from salesmart.operators import dimension
from salesmart.sources import tables


def _rows(df, with_created=True):
    cols = ["id", "name", "description"] + (["created_at"] if with_created else [])
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_append_keeps_every_row_and_stamps_seed_once(spark, odd_dir):
    out = dimension_jobs.append_categories_with_defaults(spark, odd_dir)
    dim = tables.categories(spark, odd_dir)
    seed = tables.category_seed(spark, odd_dir)
    stamped = out.join(dim.select("created_at").distinct(), "created_at", "left_anti")
    assert out.count() == dim.count() + seed.count()
    assert stamped.select("created_at").distinct().count() == 1
    assert stamped.where(F.col("created_at").isNull()).count() == 0
    assert _rows(stamped, False) == _rows(seed, False)


def test_reseed_replaces_seed_ids_and_keeps_others(spark, odd_dir):
    out = catalog_jobs.reseed_categories(spark, odd_dir)
    dim = tables.categories(spark, odd_dir)
    seed = tables.category_seed(spark, odd_dir)
    seed_ids = {r.id for r in seed.select("id").collect()}
    kept = out.where(~F.col("id").isin(list(seed_ids)))
    assert _rows(kept) == _rows(dim.where(~F.col("id").isin(list(seed_ids))))
    reseeded = out.where(F.col("id").isin(list(seed_ids)))
    assert _rows(reseeded, False) == _rows(seed, False)
    assert reseeded.select("created_at").distinct().count() == 1


def test_lengths_count_characters_not_bytes(spark):
    # Dimension rows made up for the test: two-byte letters at the length limits.
    rows = [
        (1, "é" * 100, "d" * 255, None),
        (2, "é" * 101, "ü" * 256, None),
        (3, None, None, None),
        (3, "x", None, None),
    ]
    dim = spark.createDataFrame(rows, "id int, name string, description string, created_at timestamp")
    got = {r.rule: r.violations for r in dimension.check_constraints(dim).collect()}
    assert got == {"duplicate_id": 1, "null_name": 1, "name_too_long": 1, "description_too_long": 1}


def test_drift_statuses(spark):
    # Fetched and stored rows made up for the test.
    schema = "id int, name string, description string"
    fetched = spark.createDataFrame(
        [(1, "A", None), (2, "B", "x"), (3, "C", None), (3, "C2", None), (5, None, None)], schema
    )
    stored = spark.createDataFrame(
        [(1, "A", None), (1, "A", None), (2, "B", "y"), (3, "C", None), (3, "C2", None), (4, "D", None)],
        schema,
    )
    got = {r.id: (r.status, r.fetched_names, r.stored_names) for r in dimension.drift(fetched, stored).collect()}
    assert got == {
        1: ("same", ["A"], ["A"]),
        2: ("changed", ["B"], ["B"]),
        3: ("same", ["C", "C2"], ["C", "C2"]),
        4: ("removed", [], ["D"]),
        5: ("added", [], []),
    }


def test_name_variants_fold_unicode_blanks_and_case(spark):
    # Category names made up for the test, one padded with a no-break space.
    rows = [(1, "Audio", None, None), (2, "Audio ", None, None), (3, " audio", None, None), (4, "Video", None, None)]
    dim = spark.createDataFrame(rows, "id int, name string, description string, created_at timestamp")
    got = [tuple(r) for r in dimension.name_variants(dim).collect()]
    assert got == [("audio", [" audio", "Audio", "Audio "], [1, 2, 3])]
