"""Benchmark items that occur in documents, word for word or with changed values.

Every word window of an item is kept twice: as written, and as a template in
which numbers, names and units are typed placeholders.  Documents' windows
join them by hash; for templates, each value of the item must have become one
value all along the passage, or the windows are not a copy.

A capitalised word at the start of a sentence may be a name or not, so there are
two kinds of templates: one keeps such words, the other has placeholders for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.words import numbered_words
from salesmart.session import checkpoint_root

#: Words of a window, and the share of an item's windows that makes a document contaminated.
WINDOW_WORDS, LEAST_SHARE = 5, 0.8
#: Placeholders that a template window may hold; with more, it says too little.
MOST_SLOTS = 3
#: Share of all an item's windows that a changed copy must hold, however few of them have templates.
LEAST_CHANGED = 0.5
#: Kinds of templates, as bits: sentence starts kept as words, or taken for names.
WORDS, NAMES = 1, 2
#: Bits of the filter that spares most document windows the join; its size never changes.
FILTER_BITS = 1 << 24

#: Units that a template replaces by their placeholder.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces "
    "pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros percent degrees"
).split()
_NUMBER = r"^[+-]?[$€£]?\d[\d.,:/]*(%|st|nd|rd|th)?$"
_NUMBER_WORDS = "two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred".split()

WINDOWS = "id long, place long, exact boolean, window long, slots array<string>, kinds int, fits boolean"


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of distinct words."""
    return np.fromiter((xxhash.xxh64_intdigest(w.encode()) for w in words.to_pylist()), np.uint64, len(words))


def _flags(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False).astype(bool)


def _rolled(hashes: np.ndarray) -> np.ndarray:
    """Hash of the window starting at each word; the last ones are short of words."""
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(WINDOW_WORDS):
        part = hashes[k:] * np.uint64(2 * k + 0x9E3779B97F4A7C15)
        rolled[: len(part)] += part ^ (part >> np.uint64(31))
    return rolled


def _windows(ids: pa.Array, texts: pa.Array, bitmap: np.ndarray | None) -> pa.RecordBatch:
    """Exact and template windows of the texts, those in ``bitmap`` if it is given.

    A capitalised word within a sentence is a name; one that follows a sentence
    end or begins the text is a name only in templates of the kind NAMES.  ``fits``
    tells whether a window is found whichever of its values and names change.
    """
    words, codes, offsets = numbered_words(texts, fold=False)
    bare = pc.replace_substring_regex(words, r"^[^\p{L}\p{N}$€£+-]+|[^\p{L}\p{N}%]+$", "")
    lower = pc.utf8_lower(bare)
    number = _flags(pc.match_substring_regex(lower, _NUMBER)) | _flags(pc.is_in(lower, pa.array(_NUMBER_WORDS)))
    unit = _flags(pc.is_in(lower, pa.array(UNITS)))
    titled = _flags(pc.match_substring_regex(bare, r"^\p{Lu}[\p{Ll}'’-]+$"))
    ends = _flags(pc.match_substring_regex(words, r"[.!?:…][\"'”’)]*$"))
    empty = _flags(pc.equal(lower, ""))

    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    real = ~empty[codes]
    codes, owner = codes[real], owner[real]
    if not len(codes):
        return pa.RecordBatch.from_pylist([], schema=_SCHEMA)
    first = np.r_[True, owner[1:] != owner[:-1]]
    place = np.arange(len(codes)) - np.maximum.accumulate(np.where(first, np.arange(len(codes)), 0))
    after_end = first | np.r_[True, ends[codes[:-1]]]
    kinds = np.where(number, 1, np.where(unit, 2, 0))[codes]
    named = np.where((kinds == 0) & titled[codes], 3, kinds)
    kinds = np.where(after_end, kinds, named)

    hashes = _hashes(lower)[codes]
    masks = np.array([0, 11, 22, 33], dtype=np.uint64)
    whole = np.zeros(len(codes), dtype=bool)
    last = len(codes) - WINDOW_WORDS + 1
    whole[: max(0, last)] = owner[: max(0, last)] == owner[WINDOW_WORDS - 1 :]

    def filled(kinds: np.ndarray) -> np.ndarray:
        slots = np.r_[0, np.cumsum(kinds > 0)]
        return slots[np.minimum(np.arange(len(codes)) + WINDOW_WORDS, len(codes))] - slots[:-1]

    def template(kinds: np.ndarray) -> np.ndarray:
        return _rolled(np.where(kinds > 0, masks[kinds], hashes)) ^ np.uint64(1)

    few, many = filled(kinds), filled(named)
    fits = many <= MOST_SLOTS
    both = np.where(few == many, WORDS | NAMES, WORDS)
    found = []
    for slots, windows, wanted, of in (
        (None, _rolled(hashes), whole, np.zeros(len(codes), dtype=int)),
        (kinds, template(kinds), whole & (few > 0) & (few <= MOST_SLOTS), both),
        (named, template(named), whole & (many > few) & fits, np.full(len(codes), NAMES)),
    ):
        at = np.flatnonzero(wanted)
        if bitmap is not None:
            bits = windows[at] % np.uint64(FILTER_BITS)
            at = at[(bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        values = None if slots is None else [
            [lower[int(codes[k])].as_py() for k in range(a, a + WINDOW_WORDS) if slots[k]] for a in at
        ]
        found.append(pa.record_batch([
            ids.take(pa.array(owner[at])).cast(pa.int64()), pa.array(place[at]),
            pa.array(np.full(len(at), slots is None)),
            pa.array(windows[at].view(np.int64)), pa.array(values or [None] * len(at), pa.list_(pa.string())),
            pa.array(of[at], pa.int32()), pa.array(fits[at]),
        ], schema=_SCHEMA))
    return pa.Table.from_batches(found).combine_chunks().to_batches()[0] if sum(map(len, found)) else found[0]


_SCHEMA = pa.schema([
    ("id", pa.int64()), ("place", pa.int64()), ("exact", pa.bool_()), ("window", pa.int64()),
    ("slots", pa.list_(pa.string())), ("kinds", pa.int32()), ("fits", pa.bool_()),
])


def word_windows(table: DataFrame, id_column: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """The columns WINDOWS of every text's windows, those in ``bitmap`` if given."""
    shared = None if bitmap is None else table.sparkSession.sparkContext.broadcast(bitmap)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield _windows(batch.column("id"), batch.column("text"), shared and shared.value)

    return table.select(F.col(id_column).alias("id"), "text").mapInArrow(work, WINDOWS)


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """The windows' places in a bitmap of fixed size, joined by Spark's bitmap aggregation."""
    bit = F.pmod(F.col("window"), F.lit(FILTER_BITS)) + 1
    rows = windows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in rows.collect():
        start = (row["bucket"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``least_share`` of the windows.

    Returns doc_id, item_id, share (of the item's windows found, as written or
    as a consistent template) and changed (windows found only as templates).
    The share of a changed copy leaves out windows that are not found and hold too
    many values for a template; at least half of all windows must still be found.
    Letter case and signs at word ends don't matter.  Null texts and texts
    shorter than a window have none, so such items match nothing; repeated items
    are each reported; without documents or items there are no rows.
    """
    checkpoint_root(docs.sparkSession)
    items = word_windows(benchmark, "item_id").distinct().checkpoint()
    sizes = items.filter("exact").groupBy("id").agg(
        F.countDistinct("place").alias("n"), F.countDistinct(F.when(F.col("fits"), F.col("place"))).alias("n_fit")
    )
    items = items.select(
        "window", "exact", "kinds", "fits", F.col("id").alias("item_id"), F.col("place").alias("item_place"),
        F.col("slots").alias("item_slots"),
    )
    hits = word_windows(docs, "doc_id", _filter_bits(items)).select(
        F.col("id").alias("doc_id"), "place", "exact", "window", "slots"
    )
    found = hits.join(items, ["window", "exact"]).withColumn("shift", F.col("place") - F.col("item_place"))
    kind = F.explode(F.filter(F.array(F.lit(0), F.lit(WORDS), F.lit(NAMES)), lambda k: (
        F.when(F.col("exact"), k == 0).otherwise(k.bitwiseAND(F.col("kinds")) > 0)
    )))
    found = found.select(
        "doc_id", "item_id", "item_place", "shift", "exact", "fits", "slots", "item_slots", kind.alias("kind")
    ).checkpoint()

    # One passage is one shift between the places in document and item.
    passage = ["doc_id", "item_id", "shift", "kind"]
    pairs = found.filter("NOT exact").select(*passage, F.explode(F.arrays_zip("slots", "item_slots")).alias("p"))
    pairs = pairs.select(*passage, F.col("p.slots").alias("here"), F.col("p.item_slots").alias("there")).distinct()
    clashes = pairs.groupBy(*passage).agg(F.count("*").alias("n"), F.countDistinct("there").alias("values"))
    kept = found.join(clashes.filter("n > values").select(*passage), passage, "left_anti")
    places = kept.groupBy("doc_id", "item_id", "item_place").agg(
        F.max("exact").alias("exact"), F.max("fits").alias("fits")
    )
    shares = places.groupBy("doc_id", "item_id").agg(
        F.count("*").alias("found"), F.count_if(~F.col("exact")).alias("changed"),
        F.count_if(~F.col("fits")).alias("unfit"),
    )
    shares = shares.join(sizes.withColumnRenamed("id", "item_id"), "item_id")
    whole = F.when(F.col("changed") > 0, F.col("n_fit") + F.col("unfit")).otherwise(F.col("n"))
    enough = (F.col("changed") == 0) | (F.col("found") >= LEAST_CHANGED * F.col("n"))
    shares = shares.filter(enough).withColumn("share", F.col("found") / whole)
    return shares.select("doc_id", "item_id", "share", "changed").filter(F.col("share") >= least_share)


def decontaminate(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, told apart by their texts, not by their ids."""
    content = F.xxhash64("text")
    found = contaminated_documents(docs.select(content.alias("doc_id"), "text"), benchmark, least_share)
    found = found.select(F.col("doc_id").alias("content")).distinct()
    keyed = docs.select(content.alias("content"), F.struct("*").alias("doc"))
    return keyed.join(found, "content", "left_anti").select("doc.*")
