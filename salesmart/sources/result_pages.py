"""Warehouse statement results delivered as pages of tagged cells.

A page body is JSON: ``ColumnMetadata`` names and types the columns,
``Records`` holds lists of cells in that order, each cell an object with
one tag such as ``{"longValue": 1}``, ``{"stringValue": "x"}``,
``{"isNull": true}`` or ``{}``.  Bodies are parsed with one fixed schema
by ``from_json``; records and cells are flattened with ``posexplode``, so
a statement of any size is decoded by many tasks, never on the Spark
driver.  A cell's value is taken only from the tag that fits its column
type (``longValue`` for ``int4``, ``stringValue`` otherwise); any other
tag, ``isNull`` and the empty cell give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "ColumnMetadata ARRAY<STRUCT<name: STRING, typeName: STRING>>, "
    "Records ARRAY<ARRAY<MAP<STRING, STRING>>>, "
    "TotalNumRows BIGINT, NextToken STRING"
)
INT_TYPE = "int4"
INT_TAG = "longValue"
TEXT_TAG = "stringValue"
DIMENSION_FIELDS = {"id": "int", "name": "string", "description": "string"}


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Each (statement_id, page_number) once; repeated fetches are identical copies."""
    return pages.dropDuplicates(["statement_id", "page_number"])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with their body parsed under the fixed schema."""
    return distinct_pages(pages).withColumn("parsed", F.from_json("body", BODY_SCHEMA))


def _usable_tag(type_name: Column) -> Column:
    return F.when(type_name == INT_TYPE, F.lit(INT_TAG)).otherwise(F.lit(TEXT_TAG))


def decode(pages: DataFrame) -> DataFrame:
    """One typed row per record: statement_id, page_number, record_index, id, name, description.

    Columns are found by exact metadata name; a column missing from a
    statement is NULL throughout.
    """
    parsed = parsed_pages(pages).select(
        "statement_id",
        "page_number",
        F.col("parsed.ColumnMetadata").alias("meta"),
        F.col("parsed.Records").alias("records"),
    )
    records = parsed.select(
        "statement_id",
        "page_number",
        "meta",
        F.posexplode("records").alias("pos", "record"),
    )
    out = [
        F.col("statement_id"),
        F.col("page_number"),
        (F.col("pos") + 1).cast("int").alias("record_index"),
    ]
    for field, spark_type in DIMENSION_FIELDS.items():
        idx = F.array_position(F.transform("meta", lambda m: m["name"]), F.lit(field)).cast("int")
        found = idx > 0
        type_name = F.try_element_at("meta", F.when(found, idx))["typeName"]
        cell = F.when(found & (idx <= F.size("record")), F.try_element_at("record", idx))
        raw = F.try_element_at(cell, _usable_tag(type_name))
        out.append((raw.try_cast("int") if spark_type == "int" else raw).alias(field))
    return records.select(*out)


def cell_tag_audit(pages: DataFrame) -> DataFrame:
    """Cells counted by column type and tag, flagging tags that do not fit the type."""
    parsed = parsed_pages(pages).select(
        F.col("parsed.ColumnMetadata").alias("meta"), F.explode("parsed.Records").alias("record")
    )
    cells = parsed.select("meta", F.posexplode("record").alias("pos", "cell"))
    type_name = F.try_element_at("meta", (F.col("pos") + 1).cast("int"))["typeName"]
    keys = F.array_sort(F.map_keys("cell"))
    tag = F.when(F.size(keys) == 0, F.lit("empty")).otherwise(F.array_join(keys, ","))
    tagged = cells.select(type_name.alias("type_name"), tag.alias("tag"))
    return tagged.groupBy("type_name", "tag").agg(F.count(F.lit(1)).alias("cells")).withColumn(
        "usable", F.coalesce(F.col("tag") == _usable_tag(F.col("type_name")), F.lit(False))
    )


def completeness(pages: DataFrame) -> DataFrame:
    """Per statement: pages, records, declared total and whether every page arrived.

    Complete means page numbers run 1..pages without gaps, only the last
    page lacks a next token, and the records add up to the declared total.
    """
    p = parsed_pages(pages).select(
        "statement_id",
        "started_at",
        "page_number",
        "next_token",
        F.coalesce(F.array_size("parsed.Records"), F.lit(0)).alias("records"),
        F.col("parsed.TotalNumRows").alias("total_rows"),
    )
    per_statement = p.groupBy("statement_id").agg(
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("records").cast("bigint").alias("records"),
        F.max("total_rows").alias("total_rows"),
        F.min("page_number").alias("first_page"),
        F.max("page_number").alias("last_page"),
        F.max(F.when(F.col("next_token").isNull(), F.col("page_number"))).alias("untokened_page"),
        F.count_if(F.col("next_token").isNull()).alias("untokened_pages"),
    )
    complete = (
        (F.col("first_page") == 1)
        & (F.col("last_page") == F.col("pages"))
        & (F.col("untokened_page") == F.col("last_page"))
        & (F.col("untokened_pages") == 1)
        & (F.col("records") == F.col("total_rows"))
    )
    return per_statement.select(
        "statement_id",
        "started_at",
        "pages",
        "records",
        "total_rows",
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def latest_complete_statement(pages: DataFrame) -> DataFrame:
    """At most one row: the complete statement with the latest start (ties: largest id)."""
    done = completeness(pages).where("complete")
    pick = done.agg(F.max(F.struct("started_at", "statement_id")).alias("latest"))
    return pick.where(F.col("latest").isNotNull()).select(F.col("latest.statement_id").alias("statement_id"))


def dimension_from_latest(pages: DataFrame) -> DataFrame:
    """The dimension rows (id, name, description) of the latest complete statement."""
    latest = latest_complete_statement(pages)
    rows = decode(pages)
    return rows.join(F.broadcast(latest), "statement_id", "left_semi").select("id", "name", "description")
