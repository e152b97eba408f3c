"""Whether re-sent landing files hold the lines of their originals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small

#: A re-sent file lies in a folder of this name, which lies where the original is.
RESEND_FOLDER = "resend"


def line_copies(lines: DataFrame) -> DataFrame:
    """How often each text stands in a re-sent file and in its original.

    Returns file_path (of the re-sent file), line, in_original and in_copy.  Lines count
    by exact text, wherever they stand; a line listed twice counts once.  An original
    that never landed has no lines.  Only files that have or are a copy are compared.
    """
    is_copy = rf"^(.*/)?{RESEND_FOLDER}/[^/]*$"
    copies = lines.select(F.col("file_path").alias("copy_path")).where(F.col("copy_path").rlike(is_copy)).distinct()
    folder = F.regexp_extract("file_path", r"^(.*/)?[^/]*$", 1)
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    # A line counts for the copy that its file is and for the copy that its file has.
    sides = F.explode(F.array(
        F.struct(F.col("file_path").alias("copy_path"), F.lit(True).alias("copied")),
        F.struct(F.concat(folder, F.lit(f"{RESEND_FOLDER}/"), name).alias("copy_path"), F.lit(False).alias("copied")),
    ))
    sided = lines.select("file_path", "line_number", "line", sides.alias("side")).select("*", "side.*")
    compared = sided.join(broadcast_if_small(copies), "copy_path", "left_semi")
    each = compared.dropDuplicates(["copy_path", "copied", "line_number"])
    return each.groupBy(F.col("copy_path").alias("file_path"), "line").agg(
        F.count_if(~F.col("copied")).alias("in_original"), F.count_if("copied").alias("in_copy")
    )


def changed_lines(copies: DataFrame) -> DataFrame:
    """The lines that a re-sent file lacks (``missing``) or has beyond its original (``added``), and how often."""
    surplus = F.col("in_copy") - F.col("in_original")
    change = F.when(surplus > 0, "added").otherwise("missing")
    return copies.where(surplus != 0).select("file_path", change.alias("change"), "line", F.abs(surplus).alias("times"))


def file_differences(copies: DataFrame) -> DataFrame:
    """Per re-sent file, how many lines are the same as in its original, missing and added."""
    same = F.least("in_original", "in_copy")
    return copies.groupBy("file_path").agg(
        F.sum(same).alias("same_lines"),
        F.sum(F.col("in_original") - same).alias("missing_lines"),
        F.sum(F.col("in_copy") - same).alias("added_lines"),
    )
