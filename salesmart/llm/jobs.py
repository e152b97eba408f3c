"""The corpus queries: each takes (spark, data_dir) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    alignment,
    contamination,
    language,
    mixing,
    neighbours,
    packing,
    personal_data,
    repeats,
    simhash,
    token_counts,
    toxicity,
    url_rules,
    vector_codes,
)
from salesmart.llm.encoding import read_tokenizer
from salesmart.session import scratch_path
from salesmart.sources.tables import read_table

#: The tokenizer that counts and packs the corpus.
TOKENIZER = "byte_bpe_50k.json"
#: The tokenizer whose tokens are matched with those.
OTHER_TOKENIZER = "piece_bpe_32k.model"

#: Hosts (with their subdomains) and paths whose verdict is settled.
URL_RULES = [
    url_rules.Rule("block", "net", "/"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]


def _part(parts: int):
    """Which of ``parts`` fixed parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter is held out of training."""
    held_out = _part(4) == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer(TOKENIZER))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, through a count cache that starts empty."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, read_tokenizer(TOKENIZER), scratch_path(spark, "token-counts"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of a fifth of the documents are held out."""
    held_out = _part(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    found = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, plain and disguised."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contamination.contaminated_documents(docs, benchmark)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte passages that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code of four bytes, with its error and that of its label."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    copies = mixing.copies_to_take(read_table(spark, data_dir, "documents"), weights=(3, 1, 2))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return copies.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens of two tokenizers match, and how usual the matches are."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.align_tokenizers(docs, read_tokenizer(TOKENIZER), alignment.read_piece_model(OTHER_TOKENIZER))
