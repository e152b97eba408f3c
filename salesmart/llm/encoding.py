"""Token ids of many texts at once, exactly as a tokenizer file gives them.

Byte-level BPE never joins characters across a single space between two
words, so a text is the sequence of its space-led words.  Each distinct word of
a slice of texts is encoded once and its ids are reused for every place where
it stands.  Words of plain Latin letters and signs go through ``tiktoken``'s
faster merge loop, built from the same file's vocabulary; every other word,
and every file of another kind, goes through ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from salesmart.llm.batches import list_offsets

#: Distinct words remembered between slices before the memory starts anew.
MEMORY_WORDS = 600_000
#: Blanks beside a space: there a text is cut only between plain words.
_BLANKS = r"\s\x0B\x1C-\x1F\x{85}\p{Z}"
_BLANK_RUN = rf" [{_BLANKS}]|[{_BLANKS}] |^ | $"
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: Words for which both libraries' notions of letter, digit and blank are the same.
_PLAIN_WORD = "^ ?[!-~À-ÖØ-öø-ÿ]{1,200}$"
#: How byte-level BPE cuts a text into the units whose bytes it merges.
_UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _cuts_at_spaces(settings: dict) -> bool:
    """True for byte-level BPE without normalizer, added prefix or greedy special tokens."""
    before = settings.get("pre_tokenizer") or {}
    added = settings.get("added_tokens") or []
    return (
        before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space", True)
        and not settings.get("normalizer")
        and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"] for x in added)
    )


def _merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes to ids, if ids follow the order of merges; else None."""
    model, vocab = settings["model"], settings["model"]["vocab"]
    pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
    ids = [vocab.get(a + b, -1) for a, b in pairs]
    if ids != list(range(256, 256 + len(ids))) or any(model.get(k) for k in ("dropout", "ignore_merges")):
        return None
    signs = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in signs]
    byte_of = {chr(b): b for b in signs} | {chr(256 + k): b for k, b in enumerate(rest)}
    if set(byte_of) != set(ByteLevel.alphabet()):
        return None
    return {bytes(byte_of[c] for c in word): n for word, n in vocab.items() if n < 256 + len(ids)}


def read_tokenizer(path: str) -> str:
    """The content of a ``tokenizers`` JSON file; relative paths are in ``$TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), encoding="utf-8") as source:
        return source.read()


def space_led_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, each with the space before it, and where each text starts and ends."""
    runs = pc.match_substring_regex(texts, _BLANK_RUN).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(runs), "", texts), " ")
    offsets, words = list_offsets(lists), lists.flatten()
    first = np.zeros(len(words), dtype=bool)
    first[offsets[:-1]] = True
    words = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), words, "")
    if not runs.any():
        return words, offsets
    pieces = [
        pa.array(_WORD_START.split(text.as_py()), pa.string()) if run else words.slice(a, b - a)
        for text, run, a, b in zip(texts, runs, offsets[:-1], offsets[1:], strict=True)
    ]
    return pa.concat_arrays(pieces), np.r_[0, np.cumsum([len(p) for p in pieces])]


class WordEncoder:
    """Encodes Arrow text arrays with one tokenizer, given as its file's content."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self.by_word = _cuts_at_spaces(settings)
        ranks = _merge_ranks(settings) if self.by_word else None
        self.merger = ranks and tiktoken.Encoding(
            "plain words", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens={}
        )
        self.line_end = ranks and ranks[b"\n"]
        self.added = [re.escape(x["content"]) for x in settings.get("added_tokens") or []]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _library_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum()), sizes

    def _merged_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in one call, one to a line, and cut the ids at the line ends."""
        ids = self.merger.encode_to_numpy("\n".join(words))
        ends = ids == self.line_end
        return ids[~ends], np.diff(np.r_[-1, np.flatnonzero(ends), len(ids)]) - 1

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Each word's number in this encoder's store; new words are encoded and added."""
        names = words.to_pylist()
        if len(self.known) + len(names) > MEMORY_WORDS:
            self._forget()
        numbers = np.fromiter((self.known.get(w, -1) for w in names), np.int64, len(names))
        new = np.flatnonzero(numbers < 0)
        plain = np.zeros(len(new), dtype=bool)
        if self.merger is not None and len(new):
            fresh = words.take(pa.array(new))
            plain = pc.match_substring_regex(fresh, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            if self.added:
                special = pc.match_substring_regex(fresh, "|".join(self.added))
                plain &= ~special.to_numpy(zero_copy_only=False)
        flats, sizes = [self.flat], [np.diff(self.starts)]
        for chosen, encode in ((new[plain], self._merged_ids), (new[~plain], self._library_ids)):
            if len(chosen):
                ids, each = encode([names[k] for k in chosen])
                numbers[chosen] = np.arange(len(self.known), len(self.known) + len(chosen))
                self.known.update(zip((names[k] for k in chosen), numbers[chosen].tolist(), strict=True))
                flats.append(ids)
                sizes.append(each)
        self.flat = np.concatenate(flats)
        self.starts = np.r_[0, np.cumsum(np.concatenate(sizes))]
        return numbers

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return space_led_words(texts) if self.by_word else (texts, np.arange(len(texts) + 1))

    def _numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = self._words(pc.fill_null(texts, ""))
        coded = words.dictionary_encode()
        return self._learn(coded.dictionary)[coded.indices.to_numpy()], offsets

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text (null counts as empty)."""
        numbers, offsets = self._numbers(texts)
        running = np.r_[0, np.cumsum(np.diff(self.starts)[numbers])]
        return running[offsets[1:]] - running[offsets[:-1]]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and where each text starts and ends."""
        numbers, offsets = self._numbers(texts)
        sizes = np.diff(self.starts)[numbers]
        ends = np.r_[0, np.cumsum(sizes)]
        places = np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.flat[places], ends[offsets]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder, kept from task to task with the words it has learnt."""
    return WordEncoder(tokenizer_json)
