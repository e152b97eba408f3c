"""Near-duplicate texts by SimHash fingerprints and a binary-trie self-join.

A text's 64-bit fingerprint holds the majority bits of its word shingles'
hashes, so texts that share most shingles differ in few bits.  Two
fingerprints within ``max_bits`` differing bits must agree on at least two of
``max_bits + 2`` bit blocks; Spark brings fingerprints together by every pair
of blocks, and each task joins the binary trie of a group with itself:
it walks node pairs together, adds up differing bits and leaves a pair as soon
as the bits exceed the budget or both nodes already lie in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.components import connected_components, join_labels
from salesmart.llm.lookups import look_up
from salesmart.session import checkpoint_root

#: Seed of the shingle hash (Spark's own xxhash64 uses the same one).
HASH_SEED = 42
#: Fingerprints of one group that a task compares at once; larger groups are split into cells.
CELL_ROWS = 20_000
#: Trie node pairs held at once; more are worked off in turns.
MAX_PAIRS = 1_000_000
#: Shingle hashes expanded to bits at once.
HASH_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of one text: ASCII letters folded, words split at ASCII blanks.

    Texts with fewer words than a shingle hash the whole sequence; texts
    without words (and null) have fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    total = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, HASH_BLOCK):
        size = min(HASH_BLOCK, total - start)
        hashes = np.fromiter((digest(next(shingles)) for _ in range(size)), np.uint64, size)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``docs`` with fp, the fingerprint as a signed long, in place of every text."""
    kept = [c for c in docs.columns if c != "text"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column("text")]
            longs = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(longs)], names=[*kept, "fp"])

    return docs.mapInArrow(work, docs.select(*kept).schema.add("fp", "long"))


def trie_links(groups: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Label rows so that rows of one group linked within ``max_bits`` share a label.

    Rows must be distinct and sorted by (group, unsigned fingerprint).  Returns
    for each row the number of the first row of its component.
    """
    n = len(fps)
    labels = np.arange(n)
    if n < 2:
        return labels
    # Neighbours in a few rotated orders link most dense groups before the walk starts.
    for turn in (0, 16, 32, 48):
        turned = (fps << np.uint64(turn)) | (fps >> np.uint64((64 - turn) % 64)) if turn else fps
        order = np.lexsort((turned, groups))
        a, b = order[:-1], order[1:]
        near = (groups[a] == groups[b]) & (np.bitwise_count(fps[a] ^ fps[b]) <= max_bits)
        labels = join_labels(labels, a[near], b[near])
    ones = np.zeros((64, n + 1), dtype=np.int32)
    for depth in range(64):
        np.cumsum((fps >> np.uint64(63 - depth)) & np.uint64(1), out=ones[depth, 1:])

    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], n]
    roots = ends - starts > 1
    starts, ends = starts[roots], ends[roots]
    waiting = [(0, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    changes = None
    while waiting:
        depth, us, ue, vs, ve, bits = waiting.pop()
        if changes is None:
            changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        joined = (
            (changes[us] == changes[ue - 1]) & (changes[vs] == changes[ve - 1]) & (labels[us] == labels[vs])
        )
        us, ue, vs, ve, bits = (x[~joined] for x in (us, ue, vs, ve, bits))
        if not len(us):
            continue
        if depth == 64:
            labels = join_labels(labels, us, vs)
            changes = None
            continue
        if len(us) > MAX_PAIRS:
            half = len(us) // 2
            waiting += [
                (depth, *(x[part] for x in (us, ue, vs, ve, bits)))
                for part in (slice(half, None), slice(half))
            ]
            continue
        um = ue - (ones[depth, ue] - ones[depth, us])
        vm = ve - (ones[depth, ve] - ones[depth, vs])
        same = us == vs
        pairs = [
            (us, um, vs, vm, bits, np.where(same, um - us > 1, True)),
            (um, ue, vm, ve, bits, np.where(same, ue - um > 1, True)),
            (us, um, vm, ve, bits + 1, np.True_),
            (um, ue, vs, vm, bits + 1, ~same),
        ]
        kept = []
        for a, b, c, d, cost, wanted in pairs:
            keep = wanted & (b > a) & (d > c) & (cost <= max_bits)
            kept.append([x[keep] for x in (a, b, c, d, cost)])
        waiting.append((depth + 1, *(np.concatenate(x) for x in zip(*kept, strict=True))))
    return labels


def _block_keys(max_bits: int) -> list:
    """One long per pair of bit blocks: which pair, and the bits both blocks hold."""
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        mask = sum(((1 << (cuts[k + 1] - cuts[k])) - 1) << cuts[k] for k in (i, j))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fp").bitwiseAND(F.lit(signed))))
    return keys


def linked_fingerprints(fps: DataFrame, max_bits: int = 4, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(a, b): links that connect all distinct ``fp`` within ``max_bits`` differing bits.

    Not every near pair is listed, but pairs always end in one component.
    Groups of more than ``cell_rows`` fingerprints are dealt over blocks, and
    every two blocks meet in a cell of their own, so no task holds a whole group.
    """
    from pyspark.sql import Window

    keyed = fps.select("fp", F.explode(F.array(*_block_keys(max_bits))).alias("key"))
    shared = keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    blocks = F.ceil(F.col("n") / F.lit(max(1, cell_rows // 2))).cast("int")
    blocks = F.when(F.col("n") <= cell_rows, F.lit(1)).otherwise(blocks)
    own = F.pmod(F.xxhash64("fp", F.lit(7)), blocks).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda j: F.xxhash64("key", F.least(own, j), F.greatest(own, j))
    )
    # Flipping the top bit makes Spark's signed order the trie's unsigned one.
    flipped = F.col("fp").bitwiseXOR(F.lit(-(1 << 63)))
    celled = shared.select(F.explode(cells).alias("cell"), flipped.alias("fp"))
    celled = celled.repartition("cell").sortWithinPartitions("cell", "fp")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(final: bool) -> pa.RecordBatch | None:
            cell, fp = (np.concatenate(x) for x in zip(*held, strict=True))
            cut = len(cell) if final else int(np.searchsorted(cell, cell[-1]))
            held[:] = [(cell[cut:], fp[cut:])]
            cell, fp = cell[:cut], fp[:cut]
            labels = trie_links(cell, fp.view(np.uint64) ^ np.uint64(1 << 63), max_bits)
            linked = labels != np.arange(len(labels))
            plain = fp ^ np.int64(-(1 << 63))
            return pa.record_batch([pa.array(plain[linked]), pa.array(plain[labels[linked]])], names=["a", "b"])

        rows = 0
        for batch in batches:
            held.append(tuple(batch.column(k).to_numpy() for k in ("cell", "fp")))
            rows += batch.num_rows
            if rows >= CELL_ROWS:
                yield links(final=False)
                rows = len(held[0][0])
        if held:
            yield links(final=True)

    return celled.mapInArrow(work, "a long, b long").distinct()


def _components(prints: DataFrame, first: Column, max_bits: int) -> DataFrame:
    """(fp, component, first) of all distinct fingerprints; ``first`` is the aggregate of each one's rows."""
    distinct = prints.groupBy("fp").agg(first.alias("first")).checkpoint()
    parts = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    return distinct.join(parts.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )


def near_duplicates(docs: DataFrame, max_bits: int = 4, shingle_words: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked within ``max_bits`` differing bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links, itself included.
    Null and blank texts have fingerprint zero and are linked like any other;
    an empty table gives no rows; further columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.select("doc_id", "text"), shingle_words).checkpoint()
    labelled = _components(prints, F.min("doc_id"), max_bits).checkpoint()
    firsts = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    member = look_up(labelled, firsts, "component").select("fp", "component_id").checkpoint()
    return look_up(prints, member, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_near_duplicate(docs: DataFrame, max_bits: int = 4, shingle_words: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id.

    Rows are told apart by id and text together, so different texts stay though
    they share an id or have none.
    """
    checkpoint_root(docs.sparkSession)
    content = F.xxhash64("text")
    prints = fingerprints(docs.select("doc_id", content.alias("content"), "text"), shingle_words).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content"))
    chosen = _components(prints, first, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    # The hash of a null id is a number too, so rows without an id are joined like any other.
    chosen = chosen.select(F.xxhash64("first.doc_id").alias("id"), F.col("first.content").alias("content"))
    # Rows are carried whole, so none of their columns can clash with the keys.
    keyed = docs.select(F.xxhash64("doc_id").alias("id"), content.alias("content"), F.struct("*").alias("doc"))
    return keyed.join(chosen, ["id", "content"], "left_semi").dropDuplicates(["id", "content"]).select("doc.*")
