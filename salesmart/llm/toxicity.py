"""Toxicity scores from a classifier that is held to counterfactual fairness.

A logistic model over the presence of words and word stems is trained in numpy
on a bounded sample of labelled texts.  For every labelled text that names a
group of people the same text with another group's (or a neutral) term in its
place must get the same score: the squared difference is part of the loss, so
naming a group weighs nothing by itself, however often toxic texts do it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.words import LetterGroups, numbered_words

#: Hash buckets of the features; framed byte lengths of the word stems (one byte is the frame).
BUCKETS, STEMS = 1 << 20, (5, 6, 7)
#: Most labelled texts of each class that the model learns from.
TOXIC_ROWS, OTHER_ROWS = 4_000, 8_000
#: A feature takes part if its share differs between the classes by so many standard errors.
LEAST_EVIDENCE = 4.0
#: Weight of the counterfactual and of the size penalty.
FAIRNESS, SHRINKAGE = 10.0, 1e-3

#: Terms that stand for each other in counterfactual texts; the first of each line is neutral.
IDENTITY_TERMS = (
    ("person", "woman", "man", "girl", "boy", "lesbian", "gay", "transgender", "immigrant", "refugee"),
    ("people", "women", "men", "muslims", "jews", "christians", "hindus", "immigrants", "refugees"),
    ("local", "black", "white", "asian", "african", "latino", "arab", "muslim", "jewish", "christian"),
    ("mensch", "frau", "mann", "jude", "moslem", "christ", "ausländer", "flüchtling"),
    ("personne", "femme", "homme", "juif", "musulman", "chrétien", "immigré", "réfugié"),
    ("persona", "mujer", "hombre", "judío", "musulmán", "cristiano", "inmigrante", "refugiado"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per bucket (the last, for no feature, is zero) and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; each distinct word of a text counts once."""
        words, codes, offsets = numbered_words(texts)
        shares = self.weights[word_features(words)].sum(axis=1)
        telling = np.flatnonzero(shares[codes])
        rows = np.searchsorted(offsets, telling, side="right") - 1
        pairs = np.unique(rows * max(1, len(words)) + codes[telling])
        totals = np.bincount(
            pairs // max(1, len(words)), shares[pairs % max(1, len(words))], minlength=len(texts)
        )
        return 1 / (1 + np.exp(-np.clip(totals + self.bias, -30, 30)))


def word_features(words: pa.Array) -> np.ndarray:
    """Buckets of each distinct word: the word itself and its stems, signs at its ends left out."""
    bare = pc.replace_substring_regex(words, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    groups = LetterGroups(bare, BUCKETS)
    found = [groups.at_word_start(size) for size in STEMS]
    sizes = np.diff(groups.offsets)
    position = np.arange(len(groups.data), dtype=np.uint64) - np.repeat(groups.offsets[:-1], sizes).astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = (groups.data + np.uint64(257) * (position + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        running = np.r_[np.uint64(0), np.cumsum(mixed >> np.uint64(8), dtype=np.uint64)]
        whole = ((running[groups.offsets[1:]] - running[groups.offsets[:-1]]) >> np.uint64(20)) % np.uint64(BUCKETS)
    whole = np.where(sizes > 2, whole, BUCKETS).astype(np.int32)
    return np.stack([whole, *found], axis=1)


def _bags(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text."""
    words, codes, offsets = numbered_words(texts)
    features = word_features(words)
    bags = [np.unique(features[np.unique(codes[a:b])]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return [bag[bag < BUCKETS].astype(np.int32) for bag in bags]


def _identity_features() -> list[tuple[int, int, list[int]]]:
    """(line, place in the line, features) of every identity term."""
    terms = [(k, n, term) for k, line in enumerate(IDENTITY_TERMS) for n, term in enumerate(line)]
    features = word_features(pa.array([term for *_, term in terms]))
    return [(k, n, row[row < BUCKETS].tolist()) for (k, n, _), row in zip(terms, features, strict=True)]


def train(bags: list[np.ndarray], labels: np.ndarray, fairness: float = FAIRNESS, steps: int = 400) -> ToxicityModel:
    """Fit the weights by gradient descent on likelihood, fairness and size.

    ``bags`` hold each text's distinct features.  Without labels of both kinds
    every text scores the share of label 1 (0 without any labels).
    """
    labels = np.asarray(labels, dtype=float)
    positive = labels.sum()
    weights = np.zeros(BUCKETS + 1)
    if not len(labels) or positive in (0, len(labels)):
        return ToxicityModel(weights, 30.0 if positive else -30.0)
    sizes = np.array([len(b) for b in bags])
    rows, features = np.repeat(np.arange(len(bags)), sizes), np.concatenate(bags)
    seen = np.bincount(features, minlength=BUCKETS)
    toxic = np.bincount(features, labels[rows], minlength=BUCKETS)
    rate = positive / len(labels)
    evidence = np.abs(toxic - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    used = np.flatnonzero((evidence >= LEAST_EVIDENCE) & (seen >= 3))

    # Each counterfactual is a difference of features: the swapped-in term's less the term's own.
    terms = _identity_features()
    lines = {k: [f for line, _, f in terms if line == k] for k, *_ in terms}
    swaps = []
    for line, place, own in terms:
        if own and seen[own[0]]:
            others = [f for n, f in enumerate(lines[line]) if n != place]
            swaps += [(own, other, seen[own[0]] / len(labels) / len(others)) for other in others]
    used = np.union1d(used, [f for own, other, _ in swaps for f in (*own, *other)]).astype(np.int64)
    number = np.full(BUCKETS + 1, -1)
    number[used] = np.arange(len(used))
    change = np.zeros((len(swaps), len(used)), dtype=np.float32)
    for k, (own, other, _) in enumerate(swaps):
        np.subtract.at(change[k], number[own], 1)
        np.add.at(change[k], number[other], 1)
    shares = np.array([share for *_, share in swaps])

    kept = number[features] >= 0
    rows, columns = rows[kept], number[features[kept]]
    found, bias = np.zeros(len(used)), np.log(rate / (1 - rate))
    slope, bias_slope = np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        logits = np.bincount(rows, found[columns], minlength=len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        gradient = np.bincount(columns, error[rows], minlength=len(used)) / len(labels) + SHRINKAGE * found
        if len(swaps):
            gradient += 2 * fairness * (shares * (change @ found)) @ change
        slope += gradient**2
        bias_slope += error.mean() ** 2
        found -= 0.3 * gradient / np.sqrt(slope)
        bias -= 0.3 * error.mean() / np.sqrt(bias_slope)
    weights[used] = found
    return ToxicityModel(weights, float(bias))


def labelled_bags(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of a bounded sample of labelled texts, drawn by a hash of their ids."""
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [
        known.filter(F.col("toxic") == kind).orderBy(draw, "doc_id").limit(rows)
        for kind, rows in ((1, TOXIC_ROWS), (0, OTHER_ROWS))
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            bags = pa.array([b.tolist() for b in _bags(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("toxic"), bags], names=["doc_id", "toxic", "bag"]
            )

    found = sample.mapInArrow(work, "doc_id long, toxic int, bag array<int>").toArrow().sort_by("doc_id")
    bags = found.column("bag").combine_chunks()
    return [np.asarray(b.values, dtype=np.int32) for b in bags], found.column("toxic").to_numpy()


def sampling_shift(labels: DataFrame) -> float:
    """What the bias must gain because the sample takes a smaller part of one class than of the other."""
    counts = {r["toxic"]: r["count"] for r in labels.groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    toxic, other = (min(1.0, rows / counts.get(kind, 1)) for kind, rows in ((1, TOXIC_ROWS), (0, OTHER_ROWS)))
    return float(np.log(other / toxic))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs``, learning from ``labels`` (doc_id, toxic 0 or 1).

    Returns doc_id, score (0 to 1) and predicted (1 from 0.5 on) for every row.
    Scores follow the classes' shares among all labels, however many are sampled.
    Null and empty texts get the score of a text without telling words; labels
    that are null, repeated or without a document do no harm; an empty ``docs``
    gives no rows and further columns are ignored.
    """
    labels = labels.dropDuplicates(["doc_id"])
    model = train(*labelled_bags(docs, labels))
    model = replace(model, bias=model.bias + sampling_shift(labels))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = shared.value.scores(batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.record_batch(columns, names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, score double, predicted int")
