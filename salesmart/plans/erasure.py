"""Erasing a customer's id from landed files on request.

The landed files are kept as a Parquet table with a directory per file, so single
files can be rewritten.  A rewritten file is stored whole in a work folder before it
replaces the landed one: a run that stops in between loses no line, and the next run
with the same work folder finishes it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.schemas import LANDING_LINES
from salesmart.session import path_exists

ERASED = "ERASED"


def _occurrence(customer_id: str) -> str:
    """Pattern of the id in any mix of case, not as a part of a longer word."""
    return rf"(?<![A-Za-z0-9])(?i:{re.escape(customer_id)})(?![A-Za-z0-9])"


def without_customer(line: Column, customer_id: str) -> Column:
    """``line`` with each occurrence of the id replaced; every other character stays."""
    return F.regexp_replace(line, _occurrence(customer_id), ERASED)


def write_landed_files(lines: DataFrame, path: str, others: str = "keep") -> None:
    """Put whole landed files into the table at ``path``, replacing files of the same names.

    Files that ``lines`` doesn't hold stay as they are, or go if ``others`` is "drop".
    """
    mode = "dynamic" if others == "keep" else "static"
    columns = lines.select(*LANDING_LINES.fieldNames())
    columns.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("file_path").parquet(path)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the table at ``path``; a line that was listed repeatedly has several rows."""
    return spark.read.schema(LANDING_LINES).parquet(path)


def _stored(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _replace_files(spark: SparkSession, step: str, landed_path: str) -> None:
    """Replace the landed files by those rewritten in ``step``, then note that it is done."""
    rewritten = read_landed_files(spark, f"{step}/rewritten")
    write_landed_files(rewritten, landed_path)
    rewritten.select("file_path").distinct().write.mode("overwrite").parquet(f"{step}/replaced")


def erase_customer(spark: SparkSession, landed_path: str, customer_id: str, work_path: str) -> DataFrame:
    """Erase ``customer_id`` from the landed files and return their lines.

    Only files that hold the id are read a second time and rewritten.  ``work_path`` keeps
    the rewritten files, which no longer hold the id, by the step that wrote them; no other
    job may change the landed files that a stopped run was about to replace.
    """
    if not customer_id:
        raise ValueError("an empty customer id can't be erased")
    number = 0
    while _stored(spark, f"{work_path}/{number}/replaced"):
        number += 1
    if _stored(spark, f"{work_path}/{number}/rewritten"):
        _replace_files(spark, f"{work_path}/{number}", landed_path)
        number += 1
    lines = read_landed_files(spark, landed_path)
    found = lines.where(F.col("line").rlike(_occurrence(customer_id))).select("file_path").distinct().persist()
    if not found.isEmpty():
        step = f"{work_path}/{number}"
        rewritten = lines.join(broadcast_if_small(found), "file_path", "left_semi").withColumn(
            "line", without_customer(F.col("line"), customer_id)
        )
        write_landed_files(rewritten, f"{step}/rewritten", others="drop")
        _replace_files(spark, step, landed_path)
    found.unpersist()
    return read_landed_files(spark, landed_path)
