"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its words' hashed letter groups.
Embeddings and output layer are trained by stochastic gradient descent in
numpy on a bounded sample; because the model is linear, every bucket's share of
each language's logit is computed once, and a text is scored by adding shares.

The softmax always favours some language, so it can't tell an unknown one.  A text is
rejected if its letter groups are too rare in every language; how rare is too rare is
learnt by treating each language in turn as an unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import sums_by_row, text_slices
from salesmart.llm.words import LetterGroups, numbered_words

#: Hash buckets and size of the embeddings; lengths of the letter groups in bytes.
BUCKETS, WIDTH, GROUPS = 1 << 15, 16, (2, 3, 4)
#: Text scored at once: every distinct word's letter groups are held with a share for each language.
SCORED_BYTES = 2 << 20
#: Distinct words whose letter groups are looked up at once, in bytes: each byte takes a table row for each group length.
LOOKED_UP_BYTES = 128 << 10
#: Training sample: about so many excerpts per language, of so many characters, and most languages.
SAMPLE_ROWS, SAMPLE_CHARS, MAX_LANGUAGES = 1500, 400, 500
#: Share of the calibration excerpts that rejection may cost.
REJECTED_SHARE = 0.001
#: Share of the texts in an unknown language that is to be rejected where that costs no more known ones.
UNKNOWN_SHARE = 0.95
#: Usual letter groups that every text is taken to have besides its own, so that a few odd words reject no text.
USUAL_GROUPS = 60


@dataclass(frozen=True)
class LanguageModel:
    """The languages and, by bucket (last row: none), their logit shares and the logarithms of their frequencies."""

    languages: tuple[str, ...]
    shares: np.ndarray
    frequencies: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    #: Each language's usual average frequency, and how far a known text may lie below it.
    usual: np.ndarray | float = 0.0
    least: float = -np.inf

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logits, and how far its letter groups are from each language's usual frequency."""
        totals, counts = _sums(texts, np.hstack([self.shares, self.frequencies]))
        logits = totals[:, : len(self.languages)] / np.maximum(counts, 1) + self.bias
        surplus = totals[:, len(self.languages) :] - counts * self.usual
        return logits, surplus / (counts + USUAL_GROUPS)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language's number, its calibrated probability, and whether the text is in a known language."""
        logits, nearness = self.measure(texts)
        logits /= self.temperature
        logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        best = logits.argmax(axis=1)
        return best, odds.max(axis=1) / odds.sum(axis=1), nearness.max(axis=1) >= self.least


def _sums(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of ``table``'s rows over the letter groups of each text, and the number of groups as a column."""
    words, codes, offsets = numbered_words(texts)
    totals = np.zeros((len(words), table.shape[1] + 1), order="F")
    done = 0
    for piece in text_slices([pa.record_batch([words], names=["word"])], "word", LOOKED_UP_BYTES):
        groups = LetterGroups(piece.column("word"), len(table) - 1)
        part = totals[done : done + piece.num_rows]
        for size in GROUPS:
            buckets = groups.at_each_byte(size)
            part[:, :-1] += sums_by_row(table[buckets], groups.offsets)
            part[:, -1] += sums_by_row((buckets < groups.buckets).astype(np.int64), groups.offsets)
        done += piece.num_rows
    # Column by column, since a text has many more words than there are distinct ones.
    by_text = np.column_stack([sums_by_row(column[codes], offsets) for column in totals.T])
    return by_text[:, :-1], by_text[:, -1:]


def _frequencies(bags: list[np.ndarray], target: np.ndarray, languages: int) -> np.ndarray:
    """Logarithm of each bucket's share of each language's letter groups, smoothed; the last row is zero."""
    counts = np.zeros((BUCKETS + 1, languages))
    for bag, language in zip(bags, target, strict=True):
        counts[:, language] += np.bincount(bag, minlength=BUCKETS + 1)
    logs = np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * BUCKETS))
    logs[-1] = 0
    return logs


def _bags(texts: list[str]) -> list[np.ndarray]:
    """The letter-group buckets of each text."""
    found = []
    for text in texts:
        words, codes, _ = numbered_words(pa.array([text], pa.string()))
        groups = LetterGroups(words.take(pa.array(codes)), BUCKETS)
        buckets = np.concatenate([groups.at_each_byte(size) for size in GROUPS])
        found.append(buckets[buckets < BUCKETS])
    return found


def train(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 0.5) -> LanguageModel | None:
    """Fit the model on labelled excerpts; None if there are none.  A fifth calibrates it."""
    if not texts:
        return None
    random = np.random.default_rng(0)
    languages = tuple(sorted(set(labels)))
    target = np.searchsorted(languages, labels)
    bags = _bags(texts)
    order = random.permutation(len(texts))
    checked, learnt = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.uniform(-1, 1, (BUCKETS + 1, WIDTH)) / WIDTH
    embeddings[-1] = 0
    output, bias = np.zeros((WIDTH, len(languages))), np.zeros(len(languages))
    steps = epochs * (len(learnt) // 16 + 1)
    step = 0
    for _ in range(epochs):
        random.shuffle(learnt)
        for start in range(0, len(learnt), 16):
            rows = learnt[start : start + 16]
            rows = rows[[len(bags[r]) > 0 for r in rows]]
            now = rate * (1 - step / steps)
            step += 1
            if not len(rows):
                continue
            sizes = np.array([len(bags[r]) for r in rows])
            ids = np.concatenate([bags[r] for r in rows])
            mean = np.add.reduceat(embeddings[ids], np.r_[0, np.cumsum(sizes)[:-1]]) / sizes[:, None]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = error @ output.T * (now / sizes[:, None])
            output -= now * mean.T @ error
            bias -= now * error.mean(axis=0)
            np.subtract.at(embeddings, ids, np.repeat(back, sizes, axis=0))
    frequencies = _frequencies([bags[r] for r in learnt], target[learnt], len(languages))
    model = LanguageModel(languages, embeddings @ output, frequencies, bias)
    return _calibrate(model, [texts[r] for r in checked], target[checked])


def _calibrate(model: LanguageModel, texts: list[str], target: np.ndarray) -> LanguageModel:
    """Choose the temperature by likelihood, and the limit of rejection by leaving out each language in turn."""
    if not texts:
        return model
    column, rows = pa.array(texts, pa.string()), np.arange(len(texts))
    logits, _ = model.measure(column)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        scaled -= scaled.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(scaled).sum(axis=1)) - scaled[rows, target]))

    totals, counts = _sums(column, model.frequencies)
    own = np.zeros((len(model.languages), 2))
    np.add.at(own, target, np.column_stack([totals[rows, target], counts[:, 0]]))
    # A language without calibration excerpts is taken to be like the others.
    usual = np.where(own[:, 1] > 0, own[:, 0] / np.maximum(own[:, 1], 1), own[:, 0].sum() / max(own[:, 1].sum(), 1))
    model = replace(model, temperature=float(min(np.geomspace(0.05, 20, 61), key=loss)), usual=usual)
    if len(model.languages) < 2:
        return model
    _, nearness = model.measure(column)
    known = np.quantile(nearness.max(axis=1), REJECTED_SHARE)
    nearness[rows, target] = -np.inf
    return replace(model, least=float(min(known, np.quantile(nearness.max(axis=1), UNKNOWN_SHARE))))


def sample_excerpts(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[str]]:
    """About ``rows`` excerpts of each of the most frequent languages, from places spread over the texts."""
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return [], []
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, rows / r["count"]))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.lit(1_000_000)) / 1_000_000
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), spare) + 1
    drawn = known.filter(draw < F.try_element_at(share, F.col("lang")))
    found = drawn.select("doc_id", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), "lang")
    ordered = sorted(found.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["lang"], r["text"]))
    return [r["text"] for r in ordered], [r["lang"] for r in ordered]


def _free_name(columns: list[str], name: str) -> str:
    """``name``, or one made from it that no column has."""
    while name.lower() in {column.lower() for column in columns}:
        name = f"{name}_"
    return name


class _Judge:
    """Predicts the languages of a table's rows with a model learnt from some of them."""

    def __init__(self, docs: DataFrame, learn_from: Column | None) -> None:
        labelled = docs if learn_from is None else docs.filter(learn_from)
        self.model = docs.sparkSession.sparkContext.broadcast(train(*sample_excerpts(labelled)))
        self.flag = _free_name(docs.columns, "lettered")

    def lettered(self, docs: DataFrame, columns: list[str]) -> DataFrame:
        """``columns`` of ``docs``, and whether the text has a letter."""
        return docs.select(*columns, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(self.flag))

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's language, score and whether it is rejected."""
        known = batch.column(self.flag).to_numpy(zero_copy_only=False).astype(bool)
        model = self.model.value
        if model is None:
            return np.full(len(known), "und", dtype=object), np.zeros(len(known)), np.ones(len(known), dtype=bool)
        best, score, familiar = model.predict(batch.column("text"))
        names = np.where(known, np.array(model.languages, dtype=object)[best], "und")
        return names, np.where(known, score, 0.0), ~(known & familiar)


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Add lang_pred, score and rejected to every row of ``docs``.

    The model learns from the texts and non-null ``lang`` of the rows that
    ``learn_from`` selects (all by default) and predicts from whole texts alone.
    A null text or one without a letter is ``und`` with score 0, as is every
    text if there is nothing to learn from.  ``rejected`` marks ``und`` and
    texts whose letter groups are too rare in every learnt language; with a single language to learn from, only ``und``.
    Columns of ``docs`` with these three names are replaced.
    """
    judge = _Judge(docs, learn_from)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    schema = docs.select(*kept).schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("rejected", "boolean")):
        schema = schema.add(name, kind)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SCORED_BYTES):
            names, score, rejected = judge(batch)
            columns = [batch.column(c) for c in kept]
            columns += [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)]
            yield pa.record_batch(columns, names=schema.names)

    return judge.lettered(docs, kept).mapInArrow(work, schema)


def keep_known_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``docs`` without the rows that ``identify_languages`` rejects, with all columns as they are."""
    judge = _Judge(docs, learn_from)
    kept = docs.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SCORED_BYTES):
            *_, rejected = judge(batch)
            yield batch.select(kept).filter(pa.array(~rejected))

    return judge.lettered(docs, kept).mapInArrow(work, docs.schema)
