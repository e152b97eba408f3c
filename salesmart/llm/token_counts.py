"""Token counts of texts, kept in a cache keyed by content and tokenizer digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.encoding import worker_encoder
from salesmart.llm.lookups import look_up
from salesmart.session import checkpoint_root, path_exists

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def tokenizer_version(tokenizer_json: str) -> str:
    """Digest of everything that decides a count: the tokenizer's file and its library."""
    return hashlib.sha256(f"{tokenizers.__version__}\n{tokenizer_json}".encode()).hexdigest()


def _encode(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in text_slices(batches, "text"):
            counts = pa.array(encoder.counts(batch.column("text")))
            yield pa.record_batch([batch.column("digest"), counts], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(work, "digest string, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_json: str, cache_path: str, limit: int = 1024) -> DataFrame:
    """Count every text's tokens, encoding only contents that the cache lacks.

    A null text is normalised to an empty one; any further normalisation would
    change counts, so the digest covers the exact UTF-8 bytes.  Counts of new
    contents are appended to the Parquet table at ``cache_path``, which is made if
    absent; a run that stops before its end appends nothing.  Returns doc_id,
    n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row;
    copies share one encoding, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    version = tokenizer_version(tokenizer_json)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The hash of a null id is a number too, so rows without an id are joined like any other.
    texts = texts.withColumn("digest", F.sha2("text", 256)).withColumn("row", F.xxhash64("doc_id"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = texts.select("doc_id", "row", "digest", n_bytes).checkpoint()

    def stored() -> DataFrame:
        cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == version)
        return cached.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    misses = digests.groupBy("digest").agg(F.min("row").alias("row"))
    if path_exists(spark, cache_path):
        misses = misses.join(stored(), "digest", "left_anti")
    chosen = texts.join(misses, ["row", "digest"], "left_semi").dropDuplicates(["row", "digest"])
    fresh = _encode(chosen, tokenizer_json)
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    return look_up(digests, stored(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
