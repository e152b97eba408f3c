"""Exact removal of long byte passages that occur more than once in a corpus.

Comparing every suffix of a corpus with every other would need them all in one
order.  Here each passage of ``length`` bytes is first tied to an anchor: the
short byte group inside it with the least hash.  Equal passages have equal
anchors, so the corpus falls apart into blocks of consecutive passages with
one anchor.  Blocks that recur as a whole are repeats throughout; where a repeat
begins or ends, blocks share their anchor only, and the suffix order of the
blocks of an anchor shows which of their passages recur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.suffixes import shared_prefixes, suffix_order
from salesmart.session import checkpoint_root

#: Bytes of a passage.
LENGTH = 200
#: Corpus bytes searched for anchors at once.
SEARCH_BYTES = 2 << 20
#: Block bytes put into one suffix order, and most different blocks of an anchor that are.
ORDER_BYTES, ORDER_BLOCKS = 1 << 20, 5_000

_BLOCK_SCHEMA = "id long, start long, passages long, anchor long, block long, known boolean"
_RANGE_SCHEMA = "id long, start long, passages long"


def _group_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    total, done, step = None, 0, 1
    part = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor = np.uint64(0x100000001B3)
    with np.errstate(over="ignore"):
        part ^= part >> np.uint64(29)
        while step <= size:
            if size & step:
                total = part.copy() if total is None else total[: len(part) - done] * factor + part[done:]
                done += step
            part = part[:-step] * factor + part[step:]
            factor *= factor
            step *= 2
        total = total[: len(data) - size + 1]
        total ^= total >> np.uint64(32)
        return total * np.uint64(0xD6E8FEB86659FD93)


def anchored_blocks(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts that lie end to end in ``data`` into blocks of passages with one anchor.

    Returns each block's text, first place in ``data``, number of passages and
    anchor hash.  ``ends`` holds the texts' ends.
    """
    size = max(4, length * 4 // 25)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    hashes = _group_hashes(data, size)
    # The place in the low bits makes the leftmost of equal groups the least.
    least = hashes & ~np.uint64(0xFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - size + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
    anchors = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    whole = np.flatnonzero(owner[: len(anchors)] == owner[length - 1 :])
    if not len(whole):
        return none, none, none, none
    new = np.r_[True, (np.diff(anchors[whole]) != 0) | (np.diff(whole) > 1) | (np.diff(owner[whole]) != 0)]
    first = np.flatnonzero(new)
    starts = whole[first]
    return owner[starts], starts, np.diff(np.r_[first, len(whole)]), hashes[anchors[starts]].view(np.int64)


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    """Blocks of all texts; a task leaves out texts whose content it has seen before.

    Blocks that recur within one search are ``known`` repeats.  All but the first
    of them get a key of their own instead of their anchor, so that a line that
    many texts hold does not gather in one task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in text_slices(batches, "text", SEARCH_BYTES):
            ids, starts, parts = [], [], []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                content = text.as_buffer()
                digest = xxhash.xxh3_128_digest(content)
                if content.size < length or digest in seen:
                    continue
                seen.add(digest)
                # A text longer than a search is searched in stretches that overlap by a passage.
                for start in range(0, content.size - length + 1, SEARCH_BYTES):
                    ids.append(doc_id)
                    starts.append(start)
                    parts.append(np.frombuffer(content, np.uint8)[start : start + SEARCH_BYTES + length - 1])
            for some in _by_size(parts):
                data = np.concatenate(parts[some])
                ends = np.cumsum([len(p) for p in parts[some]])
                text, place, passages, anchor = anchored_blocks(data, ends, length)
                view = memoryview(data)
                digests = np.fromiter(
                    (xxhash.xxh3_64_intdigest(view[a : a + n + length - 1])
                     for a, n in zip(place.tolist(), passages.tolist(), strict=True)),
                    np.uint64, len(place),
                )
                begin = np.array(starts[some], np.int64)[text] + place - np.r_[0, ends][text]
                digests = digests.view(np.int64)
                order = np.lexsort((digests, anchor))
                again = (np.diff(anchor[order]) == 0) & (np.diff(digests[order]) == 0)
                known = np.zeros(len(order), dtype=bool)
                known[order[1:][again]] = known[order[:-1][again]] = True
                owner, later = np.array(ids[some], np.int64)[text], order[1:][again]
                anchor[later] = [hash(key) for key in zip(owner[later].tolist(), begin[later].tolist(), strict=True)]
                columns = (owner, begin, passages, anchor, digests, known)
                yield pa.record_batch(list(map(pa.array, columns)), names=names)

    names = ["id", "start", "passages", "anchor", "block", "known"]
    return texts.select("id", "text").mapInArrow(work, _BLOCK_SCHEMA)


def _by_size(parts: list[np.ndarray]) -> Iterator[slice]:
    """Slices of ``parts`` of about one search each."""
    start, held = 0, 0
    for k, part in enumerate(parts):
        if held and held + len(part) > 2 * SEARCH_BYTES:
            yield slice(start, k)
            start, held = k, 0
        held += len(part)
    if held:
        yield slice(start, len(parts))


def _repeats_in_order(blocks: DataFrame, length: int) -> DataFrame:
    """Passages of lone blocks that recur in another block of their anchor, by suffix order."""

    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        found = []
        if len(rows) > 1:
            contents = [r[3] + b"\0" for r in rows]
            data = np.frombuffer(b"".join(contents), np.uint8)
            begins = np.r_[0, np.cumsum([len(c) for c in contents])]
            order = suffix_order(data, length)
            ends = np.repeat(begins[1:] - 1, np.diff(begins))
            order = order[ends[order] - order >= length]
            repeated = np.zeros(len(data) + 1, dtype=np.int8)
            repeated[order[shared_prefixes(data, order, length)]] = 1
            edges = np.flatnonzero(np.diff(np.r_[0, repeated]))
            block = np.searchsorted(begins, edges[::2], side="right") - 1
            for k, a, b in zip(block, edges[::2], edges[1::2], strict=True):
                if rows[k][4]:
                    found.append((rows[k][1], rows[k][2] + int(a - begins[k]), int(b - a)))
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id", "start", "passages"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in names), strict=True):
                if size >= ORDER_BYTES and row[0] != held[-1][0]:
                    yield ranges(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        yield ranges(held)

    names = ["anchor", "id", "start", "content", "lone"]
    ordered = blocks.select(*names).repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(work, _RANGE_SCHEMA)


def _repeats_by_digest(blocks: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many blocks: passages are counted by their digests."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                view = memoryview(row["content"])
                count = len(view) - length + 1
                digests = [xxhash.xxh3_128_digest(view[k : k + length]) for k in range(count)]
                places = np.arange(row["start"], row["start"] + count)
                columns = [np.full(count, row["id"]), places, np.full(count, row["lone"])]
                yield pa.record_batch(
                    [*map(pa.array, columns), pa.array(digests, pa.binary())], names=["id", "start", "lone", "digest"]
                )

    passages = blocks.select("id", "start", "lone", "content").mapInArrow(
        work, "id long, start long, lone boolean, digest binary"
    )
    repeated = passages.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    return passages.filter("lone").join(repeated, "digest").select("id", "start", F.lit(1).cast("long").alias("passages"))


def repeated_passages(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, start, passages): where runs of passages start that also start anywhere else.

    ``texts`` has a unique ``id`` and a non-null ``text``.  Texts whose whole
    content recurs may be listed for one of their ids only.
    """
    by_anchor = Window.partitionBy("anchor")
    by_block = by_anchor.orderBy("block")
    blocks = _blocks(texts, length).withColumns(
        {"before": F.lag("block").over(by_block), "after": F.lead("block").over(by_block)}
    )
    lone = ~F.col("known") & ~F.coalesce(F.col("block") == F.col("before"), F.lit(False)) & ~F.coalesce(
        F.col("block") == F.col("after"), F.lit(False)
    )
    first = F.col("before").isNull() | (F.col("before") != F.col("block"))
    blocks = blocks.select("id", "start", "passages", "anchor", lone.alias("lone"), first.alias("first"))
    blocks = blocks.withColumns(
        {
            "kinds": F.sum(F.col("first").cast("long")).over(by_anchor),
            "open": F.max("lone").over(by_anchor),
        }
    )
    found = blocks.filter("NOT lone OR kinds > 1").checkpoint()
    whole = found.filter("NOT lone").select("id", "start", "passages")
    unsure = found.filter("first AND open AND kinds > 1")
    content = F.substring(
        F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("passages") + length - 1).cast("int")
    )
    unsure = texts.select("id", "text").join(unsure, "id").select(
        "anchor", "id", "start", "lone", "kinds", content.alias("content")
    )
    unsure = unsure.checkpoint()
    few = _repeats_in_order(unsure.filter(F.col("kinds") <= ORDER_BLOCKS), length)
    many = _repeats_by_digest(unsure.filter(F.col("kinds") > ORDER_BLOCKS), length)
    return whole.union(few).union(many)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that a repeated passage of ``length`` bytes covers.

    Texts are UTF-8 bytes; passages never reach over a text's end, may overlap
    and may recur in the same text.  Returns for every row doc_id, n_bytes,
    n_removed, n_spans (removed runs), kept_sha256 (of the remaining bytes) and
    removed (the runs as start and end).  Null texts count as empty, rows that are
    repeated are copies of each other, an empty table gives no rows and further
    columns are ignored.
    """
    if length < 25:
        raise ValueError("passages must have at least 25 bytes")
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("id", F.coalesce("doc_id", F.xxhash64("text")))
    digests = texts.select("id", F.md5("text").alias("digest"), F.octet_length("text").alias("size"))
    digests = digests.filter(F.col("size") >= length)
    copied = digests.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    whole = digests.join(copied, "digest").select(
        "id", F.lit(0).cast("long").alias("start"), (F.col("size") - length + 1).cast("long").alias("passages")
    )
    runs = repeated_passages(texts, length).union(whole).distinct()
    runs = runs.groupBy("id").agg(F.collect_list(F.struct("start", "passages")).alias("runs"))
    joined = texts.join(runs, "id", "left").select("doc_id", "text", "runs")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text, found in zip(batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                content, removed, kept, place = memoryview(text.as_buffer()), [], hashlib.sha256(), 0
                for start, end in sorted((r["start"], r["start"] + r["passages"] + length - 1) for r in found or ()):
                    if removed and start <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], end)
                    else:
                        removed.append({"start": start, "end": end})
                for run in removed:
                    kept.update(content[place : run["start"]])
                    place = run["end"]
                kept.update(content[place:])
                cut = sum(r["end"] - r["start"] for r in removed)
                rows.append((len(content), cut, len(removed), kept.hexdigest(), removed))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=names)

    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(run)]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
    return joined.mapInArrow(
        work,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "removed array<struct<start: long, end: long>>",
    )
