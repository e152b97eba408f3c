"""Best-fit packing of documents into training sequences of a fixed length.

The plan is made over counts of lengths, not over documents: however many
documents there are, at most ``capacity`` different lengths exist, so the plan
is a small table of runs of equal slots.  Every piece then takes the slot that
the plan holds for its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.encoding import worker_encoder
from salesmart.session import checkpoint_root

#: Tokens of a training sequence.
CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Encode every text, add ``end_id`` and cut what is longer than ``capacity``.

    All pieces of a cut document but its first are full.  A null or empty text
    is one piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        last = np.array([end_id], dtype="<u4")
        for batch in text_slices(batches, "text"):
            ids, offsets = encoder.ids(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                own = np.concatenate([ids[a:b], last]).astype("<u4")
                cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                rows += [
                    (doc_id, k, start, end - start, zlib.crc32(own[start:end]))
                    for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch(columns, names=list(names))

    return docs.select("doc_id", "text").mapInArrow(work, PIECE_SCHEMA)


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit-decreasing plan for ``counts`` pieces of each length.

    Each row is a run of slots: (length, first rank, first sequence, offset,
    pieces per sequence).  Longest pieces are placed first, each into the open
    sequence with the least sufficient room; sequences of equal room are kept
    as ranges, so work depends on the number of lengths, not of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_rooms, sequences, slots = 0, 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = open_rooms >> length
            if fitting:
                free = length + (fitting & -fitting).bit_length() - 1
                first, number = room[free].pop()
            else:
                free, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = free // length
            if left < each:
                each = left
            used = min(number, left // each)
            slots.append((length, rank, first, capacity - free, each))
            if used < number:
                room[free].append((first + used, number - used))
            room[free - each * length].append((first, used))
            for size in (free, free - each * length):
                open_rooms = open_rooms | 1 << size if size and room[size] else open_rooms & ~(1 << size)
            rank += used * each
            left -= used * each
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add (sequence_id, offset) to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` must be checkpointed or stored, so that its partitions hold the
    same rows each time they are read.  Pieces of one length are ranked within
    partitions, shifted by the counts of the partitions before; so no length,
    however common, gathers in one task.
    """
    placed = pieces.withColumn("part", F.spark_partition_id())
    sizes = placed.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan_slots(histogram, capacity)
    starts = slots[:, 0] << 48 | slots[:, 1]

    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = placed.withColumn("rank", F.row_number().over(within) - 1).join(shifts, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("shift")).alias("rank"))
    kept = pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            slot = slots[np.searchsorted(starts, length << 48 | rank, side="right") - 1]
            turn = rank - slot[:, 1]
            sequence = slot[:, 2] + turn // slot[:, 4]
            offset = slot[:, 3] + turn % slot[:, 4] * length
            columns = [batch.column(k) for k in kept] + [pa.array(sequence), pa.array(offset)]
            yield pa.record_batch(columns, names=[*kept, "sequence_id", "offset"])

    return ranked.mapInArrow(work, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all texts into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers),
    sequence_id and offset (its place there, without gaps).  Null texts count as
    empty, repeated rows are packed each, an empty table gives no rows and
    further columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer_json, capacity).checkpoint(), capacity)
