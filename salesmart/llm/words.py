"""Words of many texts as numbered distinct words, with hashed letter groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm.batches import list_offsets


def numbered_words(texts: pa.Array, fold: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, every word's number among them, and each text's word range.

    Words are separated by ASCII blanks and lower-cased if ``fold``; null texts
    have none.  The empty word stands where a text starts or ends with blanks.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts) if fold else texts)
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), list_offsets(lists)


class LetterGroups:
    """Hash buckets of the byte groups of ``<word>`` for an array of distinct words."""

    def __init__(self, words: pa.Array, buckets: int) -> None:
        start_mark, end_mark, nothing = (pa.scalar(x, pa.large_string()) for x in ("<", ">", ""))
        framed = pc.binary_join_element_wise(start_mark, words.cast(pa.large_string()), end_mark, nothing)
        start, stop = framed.offset, framed.offset + len(framed)
        offsets = np.frombuffer(framed.buffers()[1], dtype=np.int64)[start : stop + 1]
        data = np.frombuffer(framed.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        self.offsets, self.data, self.buckets = offsets - offsets[0], data, buckets
        self.ends = np.repeat(self.offsets[1:], np.diff(self.offsets))

    def at_each_byte(self, size: int) -> np.ndarray:
        """Bucket of the group starting at each byte; ``buckets`` where none fits in the word."""
        hashed = np.full(len(self.data), size, dtype=np.uint64)
        for k in range(size):
            begun = hashed[: max(0, len(self.data) - k)]
            begun *= np.uint64(0x100000001B3)
            begun ^= self.data[k:]
        hashed *= np.uint64(0x9E3779B97F4A7C15)
        found = ((hashed >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int32)
        found[np.arange(len(found)) + size > self.ends] = self.buckets
        return found

    def at_word_start(self, size: int) -> np.ndarray:
        """Bucket of each word's first ``size`` framed bytes, or ``buckets`` if it has fewer."""
        return self.at_each_byte(size)[self.offsets[:-1]]
