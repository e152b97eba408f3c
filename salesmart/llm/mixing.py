"""Mixing the sources of a corpus to target weights.

Words are totalled by source, each source gets a target and thereby a rate of
repetition, and every document is taken as often as its rate says: the whole
part always, and once more by a seeded draw whose chance is the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.session import checkpoint_root

#: A word is what stands between ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: Seeds tried for each source; the one whose draws come nearest to the target is used.
SEEDS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, source_size), as column ``target``.

    The sources in order of name, a missing name last, weigh ``weights`` in turn and
    share ``share`` times all words.  No target exceeds ``most`` times its source's
    words; what is over goes to the other sources by weight.  ``sizes`` has one row
    per source, and these rows meet in one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    limit = F.col("source_size") * F.lit(float(most))
    weighed = sizes.withColumn("weight", weight).withColumn("limit", limit)
    # Sources reach their limits in this order.  If all before one are at theirs, the rest is shared
    # from that one on; the level of shares that holds in the end is the highest of these.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(onwards))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def _draw(key: Column, seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(2.0**53)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("key"),
    )


def source_rates(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's target with its rate: ``whole`` copies, ``fraction`` of one more, and the draws' ``seed``.

    ``sized`` holds the documents' source, size and key.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = source_targets(sizes, weights, share, most).withColumn("whole", F.floor(rate))
    rates = rates.withColumn("fraction", rate - F.col("whole")).checkpoint()
    # Long documents can carry a source far from its target, so several seeds are compared.
    drawn = _by_source(sized, rates).groupBy("source").agg(
        F.array(*[
            F.coalesce(F.sum(F.when(_draw(F.col("key"), F.lit(seed)) < F.col("fraction"), F.col("size"))), F.lit(0))
            for seed in range(SEEDS)
        ]).alias("drawn")
    )
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    away = F.transform("drawn", lambda words: F.abs(words - missing))
    seed = F.array_position(away, F.array_min(away)).cast("int") - 1
    named = drawn.withColumnRenamed("source", "_drawn_source")
    joined = rates.join(named, F.col("source").eqNullSafe(F.col("_drawn_source")))
    return joined.withColumn("seed", seed).drop("drawn", "_drawn_source").checkpoint()


def _by_source(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add their source's rates to rows; a missing source is a source, too."""
    named = broadcast_if_small(rates.withColumnRenamed("source", "_rated_source"))
    return rows.join(named, F.col("source").eqNullSafe(F.col("_rated_source"))).drop("_rated_source")


def _copies() -> Column:
    return F.col("whole") + (_draw(F.col("key"), F.col("seed")) < F.col("fraction")).cast("long")


def copies_to_take(
    docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target (both of the source)
    and copies, one row for each row of ``docs``; other columns are ignored.  A null
    text has no words and a null source is a source.  The same documents give the
    same copies in every run, whatever their order; equal rows are drawn alike.
    """
    checkpoint_root(docs.sparkSession)
    sized = _sized(docs).checkpoint()
    rated = _by_source(sized, source_rates(sized, weights, share, most))
    return rated.select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``copies_to_take`` says."""
    checkpoint_root(docs.sparkSession)
    rates = source_rates(_sized(docs).checkpoint(), weights, share, most)
    keyed = docs.select("source", F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))
    taken = _by_source(keyed, rates).withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))))
    return taken.select("doc.*")
