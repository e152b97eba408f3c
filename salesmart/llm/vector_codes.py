"""Compression of vectors to short codes, one byte for each part of a vector.

Vectors become whole numbers and are cut into parts; a codebook for each part is
refined in rounds, and a part's code is its nearest entry.  The nearest entry is
found by slices: in each dimension the entries are sorted by their coordinate and
every place in that order keeps the set of entries before it as a bitmask.  Two
such masks give the entries of a range, the ranges of all dimensions are ANDed,
and only entries that are left are measured.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import list_offsets
from salesmart.operators.joins import broadcast_if_small
from salesmart.session import checkpoint_root

#: Entries of a codebook (a code is one byte), parts of a vector, rounds of refinement.
ENTRIES, PARTS, ROUNDS = 256, 4, 4
#: Whole numbers for each unit of a component.
SCALE = 1024
#: Vectors that a task works on at once.
BLOCK = 8192


class SlicedEntries:
    """Finds the nearest of up to 256 entries (rows of whole numbers), ties to the first."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        number = len(entries)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((number, 4), dtype=np.uint64)
        places = np.arange(number)
        bits[places, places // 64] = np.uint64(1) << (places % 64).astype(np.uint64)
        # before[d, k]: the first k entries in dimension d's order, one bit each.
        self.before = np.zeros((entries.shape[1], number + 1, 4), dtype=np.uint64)
        np.bitwise_or.accumulate(bits[order.T], axis=1, out=self.before[:, 1:])
        gaps = np.abs(entries[:, None] - entries[None]).max(axis=2, initial=0)
        gaps[places, places] = np.iinfo(np.int64).max
        #: Half of the entries have another one this near in every dimension.
        self.first_radius = max(1, int(np.median(gaps.min(axis=1)))) if number > 1 else 1

    def within(self, rows: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A row of truth values over the entries: which differ by at most ``radius`` in every dimension."""
        found = np.full((len(rows), 4), ~np.uint64(0))
        for d, before in enumerate(self.before):
            low = np.searchsorted(self.sorted[:, d], rows[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], rows[:, d] + radius, side="right")
            found &= before[high] ^ before[low]
        return np.unpackbits(found.astype("<u8").view(np.uint8), axis=1, bitorder="little").astype(bool)

    def _nearest_within(self, rows: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = np.full(len(rows), -1)
        least = np.full(len(rows), np.iinfo(np.int64).max)
        near = self.within(rows, radius).T
        for code, entry in enumerate(self.entries):
            some = np.flatnonzero(near[code])
            gaps = rows[some] - entry
            away = np.einsum("nd,nd->n", gaps, gaps)
            better = away < least[some]
            codes[some[better]], least[some[better]] = code, away[better]
        return codes, least

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest entry and its squared distance."""
        codes, least = np.full(len(rows), -1), np.zeros(len(rows), dtype=np.int64)
        radius = np.full(len(rows), self.first_radius)
        todo = np.arange(len(rows))
        while len(todo):  # widen until some entry is in reach
            codes[todo], least[todo] = self._nearest_within(rows[todo], radius[todo])
            todo = todo[codes[todo] < 0]
            radius[todo] *= 2
        # No entry beyond the best one's distance can be nearer, whatever the dimension.
        reach = np.ceil(np.sqrt(least.astype(np.float64))).astype(np.int64)
        unsure = np.flatnonzero(reach > radius)
        codes[unsure], least[unsure] = self._nearest_within(rows[unsure], reach[unsure])
        return codes, least


def _whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, with zeros after the end of shorter vectors."""
    offsets = list_offsets(vectors)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    # Within this limit no sum of squares leaves 64 bits.
    limit = math.isqrt(2**62 // max(1, size)) // 2
    rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    whole = np.zeros((len(vectors), size), dtype=np.int64)
    whole[rows, np.arange(offsets[-1]) - offsets[rows]] = np.clip(values, -limit, limit)
    return whole


def _coded_parts(batch: pa.RecordBatch, books: list[SlicedEntries]) -> Iterator[tuple]:
    """Blocks of a batch with their parts, the parts' codes and squared distances."""
    size = sum(book.entries.shape[1] for book in books)
    for start in range(0, batch.num_rows, BLOCK):
        block = batch.slice(start, BLOCK)
        parts = np.split(_whole_numbers(block.column("embedding"), size), len(books), axis=1)
        found = [book.nearest(part) for book, part in zip(books, parts, strict=True)]
        yield block, parts, [codes for codes, _ in found], [away for _, away in found]


def _usable(vectors: DataFrame) -> DataFrame:
    plain = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.filter(plain)


def _refined(usable: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Replace every entry by the rounded-down mean of the parts that are nearest to it."""

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedEntries(book) for book in books]
        # The last column counts the parts.
        sums = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in books]
        for batch in batches:
            for _, parts, codes, _ in _coded_parts(batch, sliced):
                for total, part, code in zip(sums, parts, codes, strict=True):
                    np.add.at(total, code, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        for k, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            columns = [np.full(len(used), k), used, pa.array(list(total[used]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "sums"])

    found = usable.select("embedding").mapInArrow(totals, "part long, entry long, sums array<long>")
    summed = found.select("part", "entry", F.posexplode("sums").alias("place", "value")).groupBy(
        "part", "entry", "place"
    ).agg(F.sum("value"))
    # As many numbers as the codebooks hold.
    part, entry, place, value = np.array(summed.collect(), dtype=np.int64).reshape(-1, 4).T
    refined = []
    for k, book in enumerate(books):
        total, own = np.zeros((len(book), book.shape[1] + 1), dtype=np.int64), part == k
        total[entry[own], place[own]] = value[own]
        count = total[:, -1:]
        refined.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), book))
    return refined


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part, started from the vectors with the smallest ``vec_id``.

    All vectors take part in every round but those that are null or hold null or
    non-finite components.  Without any vector there are no codebooks.  Vectors
    shorter than the longest one count as continued with zeros.
    """
    usable = _usable(vectors)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return []
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).select("embedding").collect()
    given = pa.array([row.embedding for row in first], pa.list_(pa.float64()))
    books = np.split(_whole_numbers(given, max(1, math.ceil(longest / PARTS)) * PARTS), PARTS, axis=1)
    for _ in range(rounds):
        books = _refined(usable, books)
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Each usable vector's ``code`` (two hex digits a part) and ``error`` (squared distance from what it says).

    Returns vec_id, label, code and error; other columns are ignored.  A component
    that would be too long for exact sums of squares counts as the largest that is not.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [SlicedEntries(book) for book in books]
        for batch in batches:
            for block, _, codes, away in _coded_parts(batch, sliced):
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                step = 2 * len(sliced)
                texts = [digits[k : k + step] for k in range(0, len(digits), step)]
                columns = [block.column("vec_id"), block.column("label"), pa.array(texts, pa.string()), pa.array(sum(away))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    kept = _usable(vectors).select(F.col("vec_id").cast("long"), "label", "embedding").filter(F.lit(bool(books)))
    kind = kept.schema["label"].dataType.simpleString()
    return kept.mapInArrow(encode, f"vec_id long, label {kind}, code string, error long")


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' numbers by part, entry and place, joined by commas."""
    numbers = np.concatenate([book.ravel() for book in books]) if books else np.zeros(0, np.int64)
    return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from ``vectors`` and encode them all, with the error of each label.

    Returns vec_id, code, error, label_error (the errors of all vectors with the same
    label, missing labels together) and codebooks_sha256.  Unusable vectors have no row.
    """
    checkpoint_root(vectors.sparkSession)
    books = learn_codebooks(vectors)
    coded = encode_vectors(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
