"""Vector codes against plain distances; mixes against shares dealt out step by step."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from salesmart.llm import mixing, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows: list[tuple]) -> tuple[list[tuple], str]:
    """Codes, errors and codebooks by measuring every part against every entry."""
    rows = sorted(rows)
    whole = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 1024).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [part[:256].copy() for part in parts]

    def nearest(part, book):
        away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(4):
        for part, book in zip(parts, books):
            codes, _ = nearest(part, book)
            for entry in np.unique(codes):
                own = part[codes == entry]
                book[entry] = own.sum(axis=0) // len(own)
    found = [nearest(part, book) for part, book in zip(parts, books)]
    errors = sum(away for _, away in found)
    by_label: dict = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + int(error)
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    coded = [
        (row[0], "".join(f"{codes[k]:02x}" for codes, _ in found), int(errors[k]), by_label[row[2]])
        for k, row in enumerate(rows)
    ]
    return coded, hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize("kind", ["spread", "copies", "few", "long"])
def test_codes_equal_plain_distances(spark, kind):
    made = np.random.default_rng(3)
    number = 40 if kind == "few" else 700
    points = made.normal(size=(number, 16)).astype(np.float32)
    if kind == "copies":  # ties: many vectors, and so entries, are equal
        points = points[made.integers(0, 90, number)].round(1)
    if kind == "long":
        points[5] *= 10_000
    rows = [(k, points[k].tolist(), [None, 1, 2][k % 3]) for k in range(number)]
    spoilt = [(1000, None, 1), (1001, [None] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [float("inf")] * 16, 1)]
    vectors = spark.createDataFrame(rows + spoilt, VECTORS).repartition(3)
    coded, digest = plain_codes(rows)
    found = sorted(tuple(r) for r in vector_codes.compress_vectors(vectors).collect())
    assert [r[:4] for r in found] == coded
    assert {r[4] for r in found} == {digest}


def test_codes_of_no_and_of_uneven_vectors(spark):
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    uneven = spark.createDataFrame([(1, [0.5], None), (2, [0.5, 0.0, 0.0, 0.0, 0.0], None), (3, [], 4)], VECTORS)
    codes = {r.vec_id: (r.code, r.error) for r in vector_codes.compress_vectors(uneven).collect()}
    assert codes == {1: ("00000000", 0), 2: ("00000000", 0), 3: ("02000000", 0)}


DOCUMENTS = "doc_id long, text string, source string"


def shared_out(sizes: dict, weights, share: float, most: float) -> dict:
    """Targets by dealing out what is left again and again among sources below their limit."""
    names = sorted((name for name in sizes if name is not None), key=lambda x: x.encode()) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, free = share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        whole = sum(weight[name] for name in free)
        for name in free:
            target[name] += left * weight[name] / whole
        left = sum(max(0.0, target[name] - most * sizes[name]) for name in free)
        target = {name: min(value, most * sizes[name]) for name, value in target.items()}
        free = {name for name in free if target[name] < most * sizes[name]}
    return target


def test_mix_meets_targets_and_repeats_itself(spark):
    made = np.random.default_rng(5)
    rows = []
    for source, number in (("a", 900), ("é", 400), ("b", 60), (None, 300), ("B", 3), ("~", 40)):
        rows += [(source, int(size)) for size in made.lognormal(2, 1.3, number).astype(int)]
    docs = spark.createDataFrame([(k, "wort eins\t" * size, source) for k, (source, size) in enumerate(rows)], DOCUMENTS)
    found = mixing.copies_to_take(docs, (3, 1, 2)).collect()
    again = mixing.copies_to_take(docs.repartition(7), (3, 1, 2)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, again))

    sizes: dict = {}
    for source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    target = shared_out(sizes, (3, 1, 2), 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r["size"] == rows[r.doc_id][1] and r.source_size == sizes[r.source] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r["size"] * r.copies
    for source in ("a", "é", "b", None, "~"):
        assert taken[source] == pytest.approx(target[source], rel=0.02)

    mixed = mixing.mix_documents(docs, (3, 1, 2))
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        r.doc_id: r.copies for r in found if r.copies
    }


def test_mix_of_odd_documents(spark):
    rows = [(None, None, "a", 1), (None, "", None, 2), (3, " one  two\n", "a", 3), (3, " one  two\n", "a", 4)]
    docs = spark.createDataFrame(rows, DOCUMENTS + ", target int")
    found = mixing.copies_to_take(docs, (1,)).collect()
    assert sorted(r["size"] for r in found) == [0, 0, 2, 2]
    assert mixing.mix_documents(docs, (1,)).columns == docs.columns
    assert mixing.copies_to_take(docs.limit(0), (1,)).collect() == []
    assert mixing.mix_documents(docs.filter("doc_id IS NULL"), (1,)).count() == 0
