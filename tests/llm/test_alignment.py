"""Token alignment against a version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from salesmart.llm import alignment
from salesmart.llm.encoding import read_tokenizer

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "", None, "a", "   ", "\n", "  two  spaces ", "a\tb\n  c \r\n", "<|endoftext|> <s> hi</s><0x41>", "▁ a b",
    "日本語 テスト", "a b 　c", "don't we're  I'll 123 4567 !!! ...", "\x00 a\x01", "é é ﬁ 😀 👨‍👩‍👧",
    "a\x1c b \x85 c", "word " * 300, "nospace" * 500,
]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    return read_tokenizer(FIRST), alignment.read_piece_model(SECOND)


def _ranges(sizes: list[int]) -> list[tuple[int, int]]:
    ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
    return [(end - size, end) for end, size in zip(ends, sizes)]


def expected(texts: dict[int, str | None], files: tuple[str, bytes]) -> dict[int, tuple]:
    """Each text's row, from the whole text's tokens and all pairs of their byte ranges."""
    first = Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    signs = {sign: k for k, sign in enumerate(_byte_signs())}
    numbers, links = {}, {}
    for key, text in texts.items():
        raw = f" {text}".encode()
        a, b = (first.encode(f" {text}", add_special_tokens=False), second.encode(text)) if text else (None, [])
        sizes_a = [len(token) for token in a.tokens] if a else []
        bytes_a = bytes(signs[sign] for token in a.tokens for sign in token) if a else b""
        pieces = [second.id_to_piece(k) for k in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        links[key] = []
        if not text or bytes_a != raw or b"".join(bytes_b) != raw:
            numbers[key] = (0, 0, 0, 0, "")
            continue
        at_a, at_b = _ranges(sizes_a), _ranges([len(x) for x in bytes_b])
        links[key] = [
            (x, y) for x, (s, e) in zip(a.ids, at_a) for y, (t, f) in zip(b, at_b) if s < f and t < e
        ]
        groups, before = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            own = [
                ",".join(str(k) for k, (s, e) in zip(ids, at) if before <= s and e <= cut)
                for ids, at in ((a.ids, at_a), (b, at_b))
            ]
            groups.append("|".join(own))
            before = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        numbers[key] = (len(a.ids), len(b), len(groups), len(links[key]), digest)
    count = Counter(pair for own in links.values() for pair in set(own))
    most: dict[int, int] = {}
    for (a_id, _), number in count.items():
        most[a_id] = max(most.get(a_id, 0), number)
    return {
        key: (*numbers[key], sum(count[p] == most[p[0]] for p in own), sum(count[p] for p in own))
        for key, own in links.items()
    }


def _byte_signs() -> list[str]:
    """The sign of every byte, found by asking the library what each sign of its alphabet stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    signs = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}
    assert ByteLevel().decode([signs[b] for b in "é ".encode()]) == "é "
    return [signs[b] for b in range(256)]


def _rows(found) -> dict[int, tuple]:
    return {
        r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in found.collect()
    }


def test_alignment_equals_all_pairs_of_tokens(spark, files):
    letters = random.Random(7)
    made = ["".join(letters.choices("ab 'st\t\n é日😀1.,▁<|\x1f", k=letters.randint(1, 30))) for _ in range(400)]
    texts = dict(enumerate(TEXTS + made))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert _rows(alignment.align_tokenizers(docs, *files)) == expected(texts, files)


def test_alignment_ignores_other_columns_and_needs_no_rows(spark, files):
    docs = spark.createDataFrame([(1, "one text", 5, "x"), (1, "one text", 6, None)], "doc_id long, text string, run int, bucket string")
    rows = alignment.align_tokenizers(docs, *files).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].count_sum == 2 * rows[0].n_links
    assert alignment.align_tokenizers(docs.limit(0), *files).collect() == []
