"""Which tokens of two tokenizers stand for the same bytes, and how usual each match is.

Every text is encoded by both tokenizers and cut where tokens of both end.  Tokens
that share bytes are linked, and a pair of ids counts as many documents as hold it.

Counting is external.  A task writes its pair-document records in order of pair,
as compressed runs, and deals its pairs over buckets by the first tokenizer's id.
A bucket's runs are merged through a heap, so all of a pair's numbers come
together, and all pairs of one id, whose largest count is then known.  The counts
go back to the tasks' runs, where they are added up by document.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.batches import sums_by_row, text_slices
from salesmart.llm.encoding import space_led_words
from salesmart.session import scratch_path

#: Buckets over which the first tokenizer's ids are dealt.  A bucket's pairs are held by one task.
BUCKETS = 256
#: Distinct words remembered between slices before the memory starts anew.
MEMORY_WORDS = 150_000
#: Text that a task aligns at once.
SLICE_BYTES = 2 << 20
#: How a piece's name writes a space.
_SPACE_SIGN = "▁"
#: What follows an id in a written group: one of the same side, the other side, the next group, the next word.
_SIGNS = [",", "|", ";", "\n"]
#: A pair is one number, with the first id above this bit.
_SIDE = 32

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_WRITTEN = f"run long, documents array<struct<{_DOCUMENT}>>, bucket int, records array<binary>"
_ALIGNED = f"{_DOCUMENT}, n_best long, count_sum long"


def read_piece_model(path: str) -> bytes:
    """The content of a ``sentencepiece`` model file; relative paths are in ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as source:
        return source.read()


def _byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for; the vocabulary writes every byte as one sign."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        tokens[number] = bytes(byte_of[sign] for sign in token)
    return tokens


def _piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    return [
        bytes([int(piece[3:-1], 16)]) if pieces.is_byte(k) else piece.replace(_SPACE_SIGN, " ").encode()
        for k, piece in ((k, pieces.id_to_piece(k)) for k in range(pieces.get_piece_size()))
    ]


class WordAligner:
    """Aligns both tokenizers' ids word by word; each distinct word is encoded once.

    ``learn`` numbers new words.  ``sizes`` then has a row for each: ids of both
    sides, groups and links; ``links`` holds the links' pairs end to end, and
    ``faithful`` tells whether both tokenizers give the word back unchanged.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.first = Tokenizer.from_str(tokenizer_json)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.tokens = _byte_level_tokens(self.first), _piece_tokens(self.second)
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in self.tokens]
        names = (self.second.id_to_piece(k) for k in range(self.second.get_piece_size()))
        if any(_SPACE_SIGN in name.lstrip(_SPACE_SIGN) for name in names):
            raise ValueError("the second tokenizer has pieces that reach over a word's end")
        #: Every id with each of the signs that can follow it.
        self.written = [f"{k}{sign}" for k in range(max(map(len, self.tokens))) for sign in _SIGNS]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), dtype=np.int64)
        self.faithful = np.zeros(0, dtype=bool)
        self.links = np.zeros(0, dtype=np.int64)

    def learn(self, words: list[str]) -> np.ndarray:
        """The numbers of distinct words, each starting with a space; those not met before are aligned."""
        if len(self.known) + len(words) > MEMORY_WORDS:
            self.forget()
        new = [word for word in words if word not in self.known]
        if new:
            first = [found.ids for found in self.first.encode_batch_fast(new, add_special_tokens=False)]
            second = self.second.encode([word[1:] for word in new], num_threads=1)
            faithful = self._given_back(new, first, second)
            for k in np.flatnonzero(~faithful):
                first[k], second[k] = [], []
            sizes, groups, links = self._aligned(first, second)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.groups += groups
            self.sizes = np.concatenate([self.sizes, sizes])
            self.faithful = np.concatenate([self.faithful, faithful])
            self.links = np.concatenate([self.links, links])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _given_back(self, words: list[str], *sides: list[list[int]]) -> np.ndarray:
        """Which words both sides' ids stand for, byte by byte."""
        raw = [word.encode() for word in words]
        same = np.ones(len(words), dtype=bool)
        for side, tokens in zip(sides, self.tokens, strict=True):
            if b"".join([tokens[k] for ids in side for k in ids]) != b"".join(raw):
                same &= [b"".join([tokens[k] for k in ids]) == word for ids, word in zip(side, raw, strict=True)]
        # Where the whole is equal, words can only differ by what one leaves to the next.
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        for side, length in zip(sides, self.lengths, strict=True):
            ids, offsets = _flat(side)
            same &= sums_by_row(length[ids], offsets) == lengths
        return same

    def _aligned(self, first: list[list[int]], second: list[list[int]]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Sizes, written groups and links of words whose ids on both sides stand for the same bytes."""
        (a, offset_a), (b, offset_b) = _flat(first), _flat(second)
        end_a, end_b = (np.cumsum(length[ids]) for length, ids in zip(self.lengths, (a, b), strict=True))
        start_a, start_b = np.r_[0, end_a][:-1], np.r_[0, end_b][:-1]
        # Ids of b that share bytes with each id of a.
        low = np.searchsorted(end_b, start_a, side="right")
        many = np.searchsorted(start_b, end_a, side="left") - low
        links = np.repeat(a, many) << _SIDE | b[_ranges(low, many)]

        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        cut_a, cut_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        # A group is written as its ids of a, then its ids of b.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.zeros(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + np.r_[0, cut_b][group_a]] = a * len(_SIGNS) + last_a
        ends_word = np.zeros(len(b), dtype=bool)
        ends_word[offset_b[1:][np.diff(offset_b) > 0] - 1] = True
        written[np.arange(len(b)) + cut_a[group_b]] = b * len(_SIGNS) + 2 * last_b + ends_word
        texts = iter("".join([self.written[k] for k in written.tolist()]).split(_SIGNS[3]))
        groups = [next(texts) if ids else "" for ids in second]

        of_group = np.r_[0, np.cumsum(last_a)][offset_a]
        running = np.r_[0, np.cumsum(many)][offset_a]
        return np.diff(np.stack([offset_a, offset_b, of_group, running], axis=1), axis=0), groups, links


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids end to end, and where each starts and ends."""
    offsets = np.r_[0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]
    return np.fromiter(chain.from_iterable(lists), np.int64, offsets[-1]), offsets


def _ranges(starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The ``many`` numbers from each start on, end to end."""
    return np.arange(many.sum()) + np.repeat(starts - np.cumsum(many) + many, many)


@lru_cache(maxsize=1)
def _worker_aligner(tokenizer_json: str, piece_model: bytes) -> WordAligner:
    """This process's aligner, kept from task to task with the words it has learnt."""
    return WordAligner(tokenizer_json, piece_model)


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.diff(numbers, prepend=0).astype("<i8").tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype="<i8"))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's values."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values, starts) if len(starts) else values


def _aligned_slice(aligner: WordAligner, texts: pa.Array) -> tuple[list[tuple], tuple[np.ndarray, ...]]:
    """Each text's numbers and digest, and the slice's records in order of pair.

    The records are the distinct pairs, how many texts hold each, those texts'
    places in the slice, and how often each text holds the pair.
    """
    words, offsets = space_led_words(pc.fill_null(texts, ""))
    first = np.zeros(len(words), dtype=bool)
    first[offsets[:-1]] = True
    words = pc.binary_join_element_wise(pc.if_else(pa.array(first), " ", ""), words, "").dictionary_encode()
    words = aligner.learn(words.dictionary.to_pylist())[words.indices.to_numpy()]
    faithful = sums_by_row((~aligner.faithful[words]).astype(np.int64), offsets) == 0
    measures = sums_by_row(aligner.sizes[words], offsets) * faithful[:, None]
    digests = [
        hashlib.sha256(";".join([aligner.groups[k] for k in words[a:b].tolist()]).encode()).hexdigest() if good else ""
        for a, b, good in zip(offsets[:-1], offsets[1:], faithful, strict=True)
    ]

    place = np.repeat(np.arange(len(texts)), np.diff(offsets))
    held = faithful[place]
    number = max(1, len(aligner.known))
    held_words, times = np.unique(place[held] * number + words[held], return_counts=True)
    place, words = held_words // number, held_words % number
    starts, many = np.cumsum(aligner.sizes[:, 3]) - aligner.sizes[:, 3], aligner.sizes[words, 3]
    links = aligner.links[_ranges(starts[words], many)]
    pairs, which = np.unique(links, return_inverse=True)
    records, times = _summed(which * len(texts) + np.repeat(place, many), np.repeat(times, many))
    holders = np.bincount(records // max(1, len(texts)), minlength=len(pairs))
    return [(*row, digest) for row, digest in zip(measures.tolist(), digests, strict=True)], (
        pairs, holders, records % max(1, len(texts)), times,
    )


def _write_runs(docs: DataFrame, tokenizer_json: str, piece_model: bytes, buckets: int, path: str) -> DataFrame:
    """Align all documents; each task's records and its pairs by bucket are kept under ``path``."""
    schema = pa.schema([
        ("run", pa.int64()),
        ("documents", pa.list_(pa.struct([
            (name, pa.string() if kind == "string" else pa.int64())
            for name, kind in (column.split() for column in _DOCUMENT.split(", "))
        ]))),
        ("bucket", pa.int32()),
        ("records", pa.list_(pa.binary())),
    ])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(tokenizer_json, piece_model)
        run = TaskContext.get().partitionId()
        pairs, holders = np.zeros(0, np.int64), np.zeros(0, np.int64)
        names = [column.split()[0] for column in _DOCUMENT.split(", ")]
        for part in text_slices(batches, "text", SLICE_BYTES):
            measures, records = _aligned_slice(aligner, part.column("text"))
            ids = part.column("doc_id").to_pylist()
            documents = [dict(zip(names, (k, *row), strict=True)) for k, row in zip(ids, measures, strict=True)]
            row = {"run": run, "documents": documents, "bucket": None, "records": [_packed(x) for x in records]}
            yield pa.RecordBatch.from_pylist([row], schema=schema)
            pairs, holders = _summed(np.concatenate([pairs, records[0]]), np.concatenate([holders, records[1]]))
        bucket = (pairs >> _SIDE) % buckets
        for k in np.unique(bucket):
            own = [_packed(pairs[bucket == k]), _packed(holders[bucket == k])]
            yield pa.RecordBatch.from_pylist([{"run": run, "documents": None, "bucket": k, "records": own}], schema=schema)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _WRITTEN).write.parquet(path)
    return docs.sparkSession.read.schema(_WRITTEN).parquet(path)


def _merge_runs(bucket: pa.Table) -> pa.Table:
    """Count the pairs of one bucket and give every run the counts of its own pairs, in its order.

    A count is doubled, and one more if no pair of the same first id has a higher count.
    """
    records = bucket["records"].to_pylist()
    runs = [
        zip(_unpacked(pairs).tolist(), repeat(k), _unpacked(holders).tolist())
        for k, (pairs, holders) in enumerate(records)
    ]
    counts: list[list[int]] = [[] for _ in runs]
    for _, of_first_id in groupby(heapq.merge(*runs), key=lambda record: record[0] >> _SIDE):
        held = list(of_first_id)
        total: dict[int, int] = {}
        for pair, _, holders in held:
            total[pair] = total.get(pair, 0) + holders
        most = max(total.values())
        for pair, k, _ in held:
            counts[k].append(2 * total[pair] + (total[pair] == most))
    back = [[pairs, _packed(np.array(own, dtype=np.int64))] for (pairs, _), own in zip(records, counts, strict=True)]
    return pa.table([bucket["run"], pa.array(back, pa.list_(pa.binary()))], names=["run", "counts"])


def _add_up(slices: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of one run with the counts of their links."""
    answers = counted["counts"].to_pylist()
    pairs = np.concatenate([np.zeros(0, np.int64), *[_unpacked(x) for x, _ in answers]])
    counts = np.concatenate([np.zeros(0, np.int64), *[_unpacked(x) for _, x in answers]])
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    columns: dict[str, list] = {column.split()[0]: [] for column in _ALIGNED.split(", ")}
    for documents, records in zip(slices["documents"], slices["records"].to_pylist(), strict=True):
        own, holders, places, times = map(_unpacked, records)
        found = np.repeat(counts[np.searchsorted(pairs, own)], holders)
        best, total = np.zeros((2, len(documents)), dtype=np.int64)
        np.add.at(best, places, times * (found & 1))
        np.add.at(total, places, times * (found >> 1))
        for column in _DOCUMENT.split(", "):
            name = column.split()[0]
            columns[name] += documents.values.field(name).to_pylist()
        columns["n_best"] += best.tolist()
        columns["count_sum"] += total.tolist()
    kinds = {name: pa.string() if name == "groups_sha256" else pa.int64() for name in columns}
    return pa.table({name: pa.array(values, kinds[name]) for name, values in columns.items()})


def align_tokenizers(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, buckets: int = BUCKETS
) -> DataFrame:
    """How each document's tokens of two tokenizers match.

    The first tokenizer is byte-level (``tokenizers``) and gets the text with a
    space before it; the second (``sentencepiece``) adds that space itself.  Strings
    of special tokens are plain text.  Returns one row per document: doc_id, n_a and
    n_b (tokens), n_groups (shortest stretches that both cut out), n_links (pairs of
    tokens that share bytes), n_best (links whose pair is in as many documents as any
    pair of its first id), count_sum (those numbers added up over the links) and
    groups_sha256, the digest of all groups' ids.  Null and empty texts, and those
    that a tokenizer does not give back unchanged, have no tokens: zeros and ''.
    """
    written = _write_runs(docs, tokenizer_json, piece_model, buckets, scratch_path(docs.sparkSession, "aligned"))
    slices = written.filter("bucket IS NULL").select("run", "documents", "records")
    dealt = written.filter("bucket IS NOT NULL").select("run", "bucket", "records")
    counted = dealt.groupBy("bucket").applyInArrow(_merge_runs, "run long, counts array<binary>")
    return slices.groupBy("run").cogroup(counted.groupBy("run")).applyInArrow(_add_up, _ALIGNED)
