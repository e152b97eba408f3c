"""Maintenance and checks of the category dimension.

The dimension is small, but nothing here assumes it: deletes and upserts
are anti-joins against a key set whose size is checked before it is
broadcast, and every check is a grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import lower_form
from salesmart.operators.joins import broadcast_if_small
from salesmart.schemas import DESCRIPTION_MAX_CHARS, NAME_MAX_CHARS, SEED

DIM_COLUMNS = ["id", "name", "description", "created_at"]


def seed_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A seed relation from literal ``(id, name, description)`` rows under the fixed seed schema."""
    return spark.createDataFrame(list(rows), SEED)


def as_seed(df: DataFrame) -> DataFrame:
    """Any relation with id, name and description, cast to the fixed seed schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SEED.fields])


def delete_by_ids(dim: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Dimension rows whose id is not listed; every row of a listed id goes."""
    listed = [int(i) for i in ids]
    keep = F.col("id").isNull() | ~F.col("id").isin(listed)
    return dim.where(keep)


def stamped(seed: DataFrame, now: Column | None = None) -> DataFrame:
    """Seed rows with ``created_at`` filled by one timestamp for the whole statement."""
    ts = now if now is not None else F.current_timestamp()
    return as_seed(seed).withColumn("created_at", ts)


def append_with_defaults(dim: DataFrame, seed: DataFrame) -> DataFrame:
    """All dimension rows plus the seed rows stamped with the current time."""
    return dim.select(*DIM_COLUMNS).unionByName(stamped(seed))


def reseed(dim: DataFrame, seed: DataFrame) -> DataFrame:
    """Repeatable upsert: seed rows replace every row of their ids, other ids survive."""
    seed_ids = broadcast_if_small(as_seed(seed).select(F.col("id").alias("_seed_id")).distinct())
    survivors = dim.join(seed_ids, dim["id"] == seed_ids["_seed_id"], "left_anti")
    return survivors.select(*DIM_COLUMNS).unionByName(stamped(seed))


def check_constraints(dim: DataFrame) -> DataFrame:
    """Always four rows counting violations of the declared key, not-null and length rules.

    Lengths count characters, not bytes.  Rows are first grouped per id, so
    the duplicate-key count and the row rules come from one shuffle.
    """
    per_id = dim.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.char_length("name") > NAME_MAX_CHARS).alias("long_names"),
        F.count_if(F.char_length("description") > DESCRIPTION_MAX_CHARS).alias("long_descriptions"),
    )
    totals = per_id.agg(
        F.count_if(F.col("id").isNotNull() & (F.col("rows") > 1)).alias("duplicate_id"),
        F.coalesce(F.sum("null_names"), F.lit(0)).cast("bigint").alias("null_name"),
        F.coalesce(F.sum("long_names"), F.lit(0)).cast("bigint").alias("name_too_long"),
        F.coalesce(F.sum("long_descriptions"), F.lit(0)).cast("bigint").alias("description_too_long"),
    )
    return totals.selectExpr(
        "stack(4, 'duplicate_id', duplicate_id, 'null_name', null_name, "
        "'name_too_long', name_too_long, 'description_too_long', description_too_long) "
        "AS (rule, violations)"
    )


def name_collisions(dim: DataFrame) -> DataFrame:
    """Non-NULL names held by two or more distinct ids."""
    pairs = dim.where(F.col("name").isNotNull() & F.col("id").isNotNull()).select("name", "id").distinct()
    return (
        pairs.groupBy("name")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


def name_variants(dim: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) shared by several distinct stored names."""
    named = dim.where(F.col("name").isNotNull()).select(lower_form("name").alias("normal_name"), "name", "id")
    grouped = named.groupBy("normal_name").agg(
        F.sort_array(F.collect_set("name")).alias("variants"),
        F.sort_array(F.collect_set("id")).alias("ids"),
    )
    return grouped.where(F.size("variants") >= 2)


def drift(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a fetched dimension with the stored one, id by id.

    'added' = only fetched, 'removed' = only stored, 'changed' = on both
    sides with different sets of distinct (name, description) pairs
    (NULL equal to NULL), else 'same'.
    """

    def per_id(df: DataFrame, side: str) -> DataFrame:
        return (
            df.where(F.col("id").isNotNull())
            .select("id", "name", "description")
            .distinct()
            .groupBy("id")
            .agg(
                F.sort_array(F.collect_list(F.struct("name", "description"))).alias(f"{side}_pairs"),
                F.sort_array(F.collect_set("name")).alias(f"{side}_names"),
            )
        )

    f = per_id(fetched, "fetched")
    s = per_id(stored, "stored")
    both = f.join(s, "id", "full_outer")
    status = (
        F.when(F.col("stored_pairs").isNull(), F.lit("added"))
        .when(F.col("fetched_pairs").isNull(), F.lit("removed"))
        .when(F.col("fetched_pairs") != F.col("stored_pairs"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    empty = F.array().cast("array<string>")
    return both.select(
        "id",
        status.alias("status"),
        F.coalesce("fetched_names", empty).alias("fetched_names"),
        F.coalesce("stored_names", empty).alias("stored_names"),
    )
