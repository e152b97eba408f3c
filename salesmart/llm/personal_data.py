"""Personal data in texts, found also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
pattern.  Texts that show a trace of disguise are then rewritten step by step:
look-alike characters become plain ones, spelled digits become digits, "at" and
"dot" become signs.  Every rewritten character keeps the range of source
characters it stands for, so what is found in the rewritten text is reported,
and can be masked, at its place in the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")

# Starting only where a run of characters starts keeps the search linear on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_EMAIL_AT_RUN = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets that look like the Latin letter below them.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανİı",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoavIi",
)
#: Words for the digits 0 to 9, by language.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(n) for line in _DIGIT_WORDS for n, word in enumerate(line.split())}
_ONE_DIGIT = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
_AT, _DOT = "at|arobase|arroba|ät", "dot|punkt|point|punto"
#: A spoken address counts only if it ends like one: "at the dot of" is plain prose.
_ENDINGS = "com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|at|ch|uk|us|ca|au|mx|br"
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_NAME = r"[A-Za-z0-9._%+-]+"

_DIGIT_RUN = re.compile(rf"(?i)\b(?:plus[ -]+)?(?:{_ONE_DIGIT})(?:[ ,-]{{1,2}}(?:{_ONE_DIGIT})){{6,}}\b")
_BRACKETED = re.compile(rf"(?i){_OPEN}(?:(?P<at>@|{_AT})|(?:\.|{_DOT})){_CLOSE}")
_SPOKEN = re.compile(rf"(?i)(?<![\w.%+-]){_NAME}(?: (?:{_AT}) |@)[A-Za-z0-9-]+(?:(?: (?:{_DOT}) |\.)[A-Za-z0-9-]+)*"
                     rf"(?: (?:{_DOT}) |\.)(?:{_ENDINGS})\b")
_SPOKEN_SIGN = re.compile(rf"(?i) (?:(?P<at>{_AT})|(?:{_DOT})) ")
_SPOKEN_IP = re.compile(rf"(?i)\b[0-9]{{1,3}}(?: (?:{_DOT}) [0-9]{{1,3}}){{3}}\b")


def _plain_character(c: str) -> str:
    if unicodedata.category(c) == "Cf":
        return ""
    if unicodedata.category(c) == "Nd":
        return str(unicodedata.digit(c))
    wide = unicodedata.normalize("NFKC", c)
    return wide if len(wide) == 1 and wide.isascii() else c.translate(_LOOKALIKES)


def _rewritten_characters() -> str:
    """All characters that have a plain one, as ranges of a character class."""
    # Planes 2 to 13 hold no digits, format characters or variants of ASCII characters.
    points = [n for n in (*range(0x80, 0x20000), *range(0xE0000, 0xE1000)) if _plain_character(chr(n)) != chr(n)]
    starts = [n for n, before in zip(points, [0, *points], strict=False) if n != before + 1]
    ends = [n for n, after in zip(points, [*points[1:], 0], strict=True) if n != after - 1]
    return "".join(rf"\x{{{a:X}}}-\x{{{b:X}}}" for a, b in zip(starts, ends, strict=True))


#: A text without any of these traces is left as it is by every step of the rewriting.
#: The first class minds case: folded, the Kelvin sign in it would stand for every k.
_TRACES = (
    rf"[{_rewritten_characters()}]"
    rf"|(?is:[\[({{<].?(?:@|\.|{_AT}|{_DOT}).?[\])}}>]"
    rf"| (?:{_AT}) [^ ]+\.(?:{_ENDINGS})"
    rf"|[^ ] (?:{_DOT}) [^ ]"
    rf"|(?:(?:{_ONE_DIGIT})[ ,-]{{1,2}}){{6}})"
)


class Span(NamedTuple):
    """A find: code points from ``start`` up to, not including, ``end``."""

    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[re.Match]:
    place = 0
    while found := _EMAIL.match(text, place) or _EMAIL_AT_RUN.search(text, place):
        yield found
        place = found.end()


def plain_spans(text: str) -> list[Span]:
    """Undisguised data, leftmost first and without overlaps within a kind."""
    spans = [Span(m.start(), 0, m.end()) for m in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


class _Rewritten:
    """A text under rewriting; each character knows the source range it stands for."""

    def __init__(self, text: str) -> None:
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def replace(self, changes: list[tuple[int, int, str]]) -> None:
        """Put other characters in place of the given ranges (in order, apart)."""
        text, starts, ends, place = [], [], [], 0
        for a, b, new in [*changes, (len(self.text), len(self.text), "")]:
            text += [self.text[place:a], new]
            starts += self.starts[place:a] + [self.starts[a]] * len(new) if new else self.starts[place:a]
            ends += self.ends[place:a] + [self.ends[b - 1]] * len(new) if new else self.ends[place:a]
            place = b
        self.text, self.starts, self.ends = "".join(text), starts, ends


def _spelled_digits(run: str) -> str:
    words = re.findall(r"\w+", run.lower())
    return "".join("+" if w == "plus" else _DIGIT_OF[w] for w in words)


def disguised_spans(text: str) -> list[Span]:
    """Data that shows only after disguises are undone, at its place in the source."""
    work = _Rewritten(text)
    odd = [(m.start(), m.end(), _plain_character(m[0])) for m in re.finditer(r"[^\x00-\x7F]", text)]
    work.replace([x for x in odd if x[2] != text[x[0]]])
    work.replace([(m.start(), m.end(), _spelled_digits(m[0])) for m in _DIGIT_RUN.finditer(work.text)])
    work.replace([(m.start(), m.end(), "@" if m["at"] else ".") for m in _BRACKETED.finditer(work.text)])
    signs = []
    for pattern in (_SPOKEN, _SPOKEN_IP):
        for m in pattern.finditer(work.text):
            inner = _SPOKEN_SIGN.finditer(work.text, m.start(), m.end())
            signs += [(s.start(), s.end(), "@" if s["at"] else ".") for s in inner]
    work.replace(sorted(set(signs)))
    return [Span(work.starts[a], kind, work.ends[b - 1]) for a, kind, b in plain_spans(work.text)]


def all_spans(text: str, traced: bool = True) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and disguised ones that meet none of them."""
    plain = plain_spans(text)
    if not traced:
        return plain, plain
    added = [s for s in disguised_spans(text) if not any(s.start < p.end and p.start < s.end for p in plain)]
    return plain, sorted(plain + added)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span (overlapping ones as one) replaced by its first kind's name."""
    parts, place = [], 0
    for span in spans:
        if span.start >= place:
            parts += [text[place : span.start], f"<{KINDS[span.kind].upper()}>"]
        place = max(place, span.end)
    return "".join([*parts, text[place:]])


def _searched(batch: pa.RecordBatch) -> Iterator[tuple[str, list[Span], list[Span]]]:
    texts = pc.fill_null(batch.column("text"), "")
    likely = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    traces = pc.match_substring_regex(texts, _TRACES).to_pylist()
    for text, some, traced in zip(texts.to_pylist(), likely, traces, strict=True):
        yield text, *(all_spans(text, traced) if some or traced else ([], []))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """List the personal data of every text.

    Returns for every row doc_id, the number of plain finds of each kind,
    base_sha256 (digest of the plain spans), spans (all of them, as
    kind:start:end in code points, comma-joined) and n_disguised.  Null and
    empty texts have none; an empty table gives no rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for _, plain, every in _searched(batch):
                counts = [sum(s.kind == k for s in plain) for k in range(len(KINDS))]
                digest = hashlib.sha256(_written(plain).encode()).hexdigest()
                rows.append((*counts, digest, _written(every), len(every) - len(plain)))
            columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]
    kinds = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id long, {kinds}, base_sha256 string, spans string, n_disguised long"
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind, such as <EMAIL>; null stays null."""
    names = docs.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            masked = pa.array([mask(text, every) for text, _, every in _searched(batch)], pa.string())
            masked = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), masked)
            yield pa.record_batch([masked if c == "text" else batch.column(c) for c in names], names=names)

    return docs.mapInArrow(work, docs.schema)
