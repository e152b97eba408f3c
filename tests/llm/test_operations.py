"""Each corpus operation against brute force, exact round trips or held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.llm import contamination, language, neighbours, packing, personal_data, repeats, simhash
from salesmart.llm import token_counts, toxicity, url_rules
from salesmart.llm.encoding import WordEncoder, read_tokenizer
from salesmart.llm.lookups import look_up
from salesmart.llm.suffixes import suffix_order
from salesmart.session import scratch_path

KINDS = "doc_id long, text string, lang string, key string, id string, score string, n string"
TOKENIZER = read_tokenizer("byte_bpe_50k.json")


def docs(spark, texts, langs=None):
    """Documents with extra columns whose names the operations use inside."""
    rows = [(n, t, langs[n] if langs else None, "k", "i", "s", "n") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, KINDS)


def words(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(count))


ODD = [None, "", " \n", "a", "é" * 3, "x" * 100_000, words(1, 300), words(1, 300), words(1, 299) + " changed"]


def test_near_duplicates_equal_brute_force(spark):
    texts = ODD + [words(k % 7, 60 + k % 3) for k in range(60)]
    prints = [simhash.fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    for rows in (simhash.CELL_ROWS, 4):
        linked = simhash.linked_fingerprints
        try:
            simhash.linked_fingerprints = lambda fps, bits, rows=rows: linked(fps, bits, rows)
            found = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
        finally:
            simhash.linked_fingerprints = linked
        assert [found[k].component_id for k in range(len(texts))] == component
        assert [int(found[k].fingerprint, 16) for k in range(len(texts))] == prints


def test_only_near_duplicates_are_dropped_whatever_the_ids(spark):
    a, b, c, d = (words(k, 300) for k in range(20, 24))
    rows = [(5, a), (5, b), (5, b), (7, a), (None, c), (None, c), (None, d), (None, a), (3, f"{b} more")]
    data = spark.createDataFrame([(k, t, "xa") for k, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, data, "")
    left = [(5, a), (3, f"{b} more"), (None, c), (None, d)]
    assert kept.columns == data.columns and Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(left)
    assert language.identify_languages(data).count() == len(rows)
    items = spark.createDataFrame([(1, a), (2, c)], "item_id long, text string")
    clean = contamination.decontaminate(data, items).collect()
    assert Counter((r.doc_id, r.text) for r in clean) == Counter((k, t) for k, t in rows if t not in (a, c))


def test_fingerprint_bits_are_majorities_of_spark_hashes(spark):
    text = "A b  C\td e\n"
    shingles = ["a b c d", "b c d e"]
    rows = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s").alias("h")).collect()
    both = (rows[0].h & rows[1].h) % 2**64
    assert simhash.fingerprint(text) == both
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"xa": ["sch", "ung", "keit", "ber"], "xb": ["eau", "oux", "tion", "que"]}
    langs = [rng.choice(sorted(parts)) for _ in range(400)]
    texts = [" ".join("".join(rng.choices(parts[k], k=3)) for _ in range(rng.randint(2, 40))) for k in langs]
    data = docs(spark, [*texts, None, "12 !", ""], [*langs, None, None, "xa"])
    found = {r.doc_id: r for r in language.identify_languages(data, F.col("doc_id") % 4 != 0).collect()}
    held = range(0, 400, 4)
    assert np.mean([found[k].lang_pred == langs[k] for k in held]) > 0.97
    assert np.mean([found[k].rejected for k in held]) < 0.03
    assert [(found[k].lang_pred, found[k].rejected) for k in (400, 401, 402)] == [("und", True)] * 3
    nothing = language.identify_languages(docs(spark, ["abc"]))
    assert [(r.lang_pred, r.score) for r in nothing.collect()] == [("und", 0.0)]


def test_texts_in_a_language_that_was_not_learnt_are_rejected(spark):
    rng = random.Random(3)
    # Invented languages of a few syllables each; the last one is never learnt.
    parts = [["sch", "ung", "keit", "ber"], ["eau", "oux", "tion", "que"], ["ost", "ando", "lla", "cio"], ["wyn", "ddu", "pfy", "gwr"]]
    kinds = [k % 4 for k in range(1200)]
    texts = [" ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)) for k in kinds]
    data = docs(spark, texts, [None if k == 3 else f"x{k}" for k in kinds])
    rejected = {r.doc_id: r.rejected for r in language.identify_languages(data, F.col("doc_id") % 5 != 0).collect()}
    assert np.mean([rejected[n] for n, k in enumerate(kinds) if k == 3]) > 0.9
    assert np.mean([rejected[n] for n, k in enumerate(kinds) if k != 3]) < 0.01
    assert language.keep_known_languages(data).where("lang IS NULL").count() < 30


def test_languages_of_many_different_words_are_scored_in_little_memory():
    model = language.train(["aba abba baa"] * 9 + ["xyx yxxy yyx"] * 9, ["a"] * 9 + ["x"] * 9)
    # Numbers stand for words of which none comes twice.
    texts = pa.array([" ".join(map(str, range(start, start + 20_000))) for start in range(10**6, 10**6 + 240_000, 20_000)])
    tracemalloc.start()
    model.predict(texts)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 60e6


def test_common_and_rare_keys_are_looked_up_alike(spark):
    rows = spark.createDataFrame([(n, n if n % 3 else 0) for n in range(300)], "row long, key long")
    values = spark.createDataFrame([(n, -n) for n in range(0, 300, 2)], "key long, value long")
    expected = sorted((k, n, -k) for n in range(300) for k in [n if n % 3 else 0] if k % 2 == 0)
    for parts in (1, 10, 10_000):
        assert sorted(tuple(r) for r in look_up(rows, values, "key", parts).collect()) == expected


def test_url_rules_and_templates(spark):
    rules = [url_rules.Rule("block", "net", "/"), url_rules.Rule("allow", "a.net", "/en/")]
    rules += [url_rules.Rule("block", "b.org", f"/p{k}x") for k in range(9)]
    urls = {
        "http://A.NET/en/1?x#y": ("a.net", "/en/1", "a.net/en/", "allow"),
        "https://w.a.net/de": ("w.a.net", "/de", "net/", "block"),
        "http://bnet/x": ("bnet", "/x", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
    }
    many = [f"http://b.org/p{k}x{n}" for k in range(9) for n in range(5)] + ["http://b.org/other"]
    rows = [(n, u, "r") for n, u in enumerate([*urls, *many])]
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string"), rules).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert [found[k] for k in range(len(urls))] == list(urls.values())
    assert found[len(rows) - 1] == ("b.org", "/other", None, "block"), "its template's labelled pages are blocked"


def test_pages_of_one_host_are_spread_over_parts(spark):
    urls = [(n, f"http://a.org/{n % 3}/{n}") for n in range(400)]
    pages = spark.createDataFrame([*urls, *urls[:5]], "page_id long, url string")
    found = url_rules.judge_urls(pages, [url_rules.Rule("block", "a.org", "/1/")])
    rows = [(r.page_id, r.verdict, r.template) for r in found.collect()]
    expected = [(n % 400, "block" if n % 400 % 3 == 1 else "allow", f"/{n % 400 % 3}/*") for n in range(405)]
    assert sorted(rows) == sorted(expected)
    split = pages.selectExpr("page_id", "'a.org' AS host", "concat('/', page_id) AS path", "null AS label")
    sizes = [r["count"] for r in url_rules._with_templates(split).groupBy("part").count().collect()]
    assert len(sizes) == url_rules.SPREAD and max(sizes) < 40


PERSONAL = [
    ("to a.b@c.org, 10.0.0.255 or +1 (212) 555-0100", ["a.b@c.org", "10.0.0.255", "+1 (212) 555-0100"]),
    ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
    ("jane (at) mail [dot] org", ["jane (at) mail [dot] org"]),
    ("é jane at mail dot com.", ["jane at mail dot com"]),
    ("plus one two one two five five five zero one zero zero", None),
    ("ｊａ@mail.org", ["ｊａ@mail.org"]),
    ("he stood at the dot of noon, one two three", []), ("300.1.1.1", []), ("", []),
    ("write to jane at example.com", ["jane at example.com"]),
    ("carte 4111\u00a01111\u00a01111\u00a01111", ["4111\u00a01111\u00a01111\u00a01111"]),
    ("tél. +33\u202f6\u202f12\u202f34\u202f56\u202f78", ["+33\u202f6\u202f12\u202f34\u202f56\u202f78"]),
    ("jane (\u2028at) mail.org", ["jane (\u2028at) mail.org"]), ("kır\u0131@mail.org", ["kır\u0131@mail.org"]),
]


@pytest.mark.parametrize("text,finds", PERSONAL)
def test_personal_data_is_found_at_its_source_place(text, finds):
    _, every = personal_data.all_spans(text)
    assert [text[s.start : s.end] for s in every] == ([text] if finds is None else finds)


def test_personal_data_is_found_in_tables_of_texts(spark):
    found = personal_data.find_personal_data(docs(spark, [text for text, _ in PERSONAL])).collect()
    for row in found:
        text, finds = PERSONAL[row.doc_id]
        places = [span.split(":")[1:] for span in row.spans.split(",") if span]
        assert [text[int(a) : int(b)] for a, b in places] == ([text] if finds is None else finds)
    assert len(found) == len(PERSONAL)


def test_personal_data_columns_and_masks(spark):
    data = docs(spark, [*ODD, "é a@b.co 1.2.3.4"])
    row = {r.doc_id: r for r in personal_data.find_personal_data(data).collect()}
    assert row[len(ODD)].spans == "email:2:8,ip:9:16" and row[0].spans == ""
    assert row[len(ODD)].base_sha256 == hashlib.sha256(b"email:2:8,ip:9:16").hexdigest()
    masked = personal_data.mask_personal_data(data)
    assert masked.columns == data.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [*ODD, "é <EMAIL> <IP>"]


def test_word_encoder_equals_the_library():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "the", "'s", ".", "12", "é", " ", "\x1c", "<|endoftext|>", "中", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    encoder, library = WordEncoder(TOKENIZER), Tokenizer.from_str(TOKENIZER)
    ids, ends = encoder.ids(pa.array(texts))
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == expected
    assert encoder.counts(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_other_tokenizers_go_through_the_library(name):
    content = read_tokenizer(name)
    texts = ["Hello  World", "", "a b"]
    expected = [len(Tokenizer.from_str(content).encode(t, add_special_tokens=False).ids) for t in texts]
    assert WordEncoder(content).counts(pa.array(texts)).tolist() == expected


def test_packing_places_every_token_once(spark):
    texts = ODD + [words(k, 5 + 7 * k % 90) for k in range(80)]
    found = packing.pack_documents(docs(spark, texts), TOKENIZER, capacity=128).collect()
    library, taken, by_doc = Tokenizer.from_str(TOKENIZER), {}, {}
    for r in found:
        taken.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append(r)
    for runs in taken.values():
        place = 0
        for offset, length in sorted(runs):
            assert offset == place
            place += length
        assert place <= 128
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[k], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert sum(p.length for p in pieces) == len(ids) and all(p.length == 128 for p in pieces[1:])
        assert all(zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32 for p in pieces)
    assert len(taken) <= 1.02 * sum(r.length for r in found) / 128 + 1


def test_token_counts_encode_only_misses(spark, monkeypatch):
    cache, encoded = scratch_path(spark, "cache"), []
    plain = token_counts._encode
    monkeypatch.setattr(token_counts, "_encode", lambda t, j: encoded.append(t.count()) or plain(t, j))
    library = Tokenizer.from_str(TOKENIZER)
    for texts, misses in ((ODD, len(set(ODD) - {None})), (ODD, 0), ([*ODD, "new"], 1)):
        found = token_counts.count_tokens(docs(spark, texts), TOKENIZER, cache).orderBy("doc_id").collect()
        sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
        assert [r.n_tokens for r in found] == sizes and encoded.pop() == misses
        assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in texts]


def test_token_counts_of_rows_without_an_id(spark):
    rows = [(None, "a b c"), (None, "a b c"), (None, "d"), (1, "d"), (None, None), (2, "e f")]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_counts.count_tokens(data, TOKENIZER, scratch_path(spark, "cache")).collect()
    library = Tokenizer.from_str(TOKENIZER)
    expected = [(k, len(t or ""), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in rows]
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == Counter(expected)


def test_suffix_order_is_the_sorted_order():
    rng = np.random.default_rng(0)
    for _ in range(300):
        data = rng.integers(1, rng.integers(2, 5), rng.integers(0, 50)).astype(np.uint8)
        content = data.tobytes()
        assert suffix_order(data, 64).tolist() == sorted(range(len(data)), key=lambda k: content[k:])


@pytest.mark.parametrize("blocks", [5_000, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(repeats, "ORDER_BLOCKS", blocks)
    rng, length = random.Random(5), 30
    base = ["".join(rng.choices("abcdé ", k=300)) for _ in range(4)]
    texts = [None, "", "a" * 300, "ab" * 99, "x\0" * 60, "same" * 20, "same" * 20]
    for _ in range(80):
        cuts = [(rng.choice(base), rng.randint(0, 250), rng.randint(10, 90)) for _ in range(rng.randint(0, 4))]
        texts.append("".join(b[a : a + n] + rng.choice(["", "!", "zz" * 9]) for b, a, n in cuts))
    contents = [(t or "").encode() for t in texts]
    seen = Counter(c[k : k + length] for c in contents for k in range(len(c) - length + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(docs(spark, texts), length).collect()}
    for k, content in enumerate(contents):
        kept = bytearray(b"\1" * len(content))
        for start in range(len(content) - length + 1):
            if seen[content[start : start + length]] > 1:
                kept[start : start + length] = bytes(length)
        rest = bytes(c for c, keep in zip(content, kept, strict=True) if keep)
        assert (found[k].n_removed, found[k].kept_sha256) == (kept.count(0), hashlib.sha256(rest).hexdigest())
        assert found[k].n_spans == len([run for run in bytes(kept).split(b"\1") if run])


def test_neighbours_reach_the_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[1000:1300] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, []), rows[3]]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(data, F.col("vec_id") % 20 == 0, 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, ranked in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores.round(9)))[:10]
        hits += len({v for v, _ in ranked.values()} & set(best.tolist()))
        assert all(abs(score - scores[v]) < 1e-9 for v, score in ranked.values())
    assert hits >= 0.95 * 10 * len(found)


@pytest.mark.parametrize("lengths", ["natural", "equal", "one long", "spread"])
def test_neighbours_are_found_whatever_the_vectors_lengths(spark, lengths):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2500, 64))
    if lengths != "natural":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "one long":
        vectors[11] *= 10_000
    if lengths == "spread":
        vectors *= rng.lognormal(0, 1, (2500, 1))
    data = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(data, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 2500, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(found[query]) == 20
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.95 * 20 * 50


def test_toxicity_is_learnt_and_naming_a_group_is_not_toxic(spark):
    rng = random.Random(6)
    texts = [words(k, 12) for k in range(600)]
    toxic = [int(rng.random() < 0.3) for _ in texts]
    group = ["muslims" if rng.random() < (0.8 if t else 0.02) else "" for t in toxic]
    texts = [f"{t} {rng.choice(['idiot', 'scum']) if y else ''} {g}" for t, y, g in zip(texts, toxic, group, strict=True)]
    bags = toxicity._bags(pa.array(texts))
    neutral = pa.array(["muslims live here", "people live here"])
    fair, unfair = (toxicity.train(bags, np.array(toxic), weight).scores(neutral) for weight in (10.0, 0.0))
    assert abs(fair[0] - fair[1]) < 0.2 * abs(unfair[0] - unfair[1]) and fair[0] < 0.5
    labels = spark.createDataFrame([(k, y) for k, y in enumerate(toxic) if k % 5], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs(spark, [*texts, None, ""]), labels).collect()}
    assert np.mean([found[k].predicted == toxic[k] for k in range(0, 600, 5)]) > 0.95
    assert found[600].predicted == found[601].predicted == 0
    none = toxicity.score_toxicity(docs(spark, ["a"]), labels.limit(0)).first()
    assert none.predicted == 0


def test_toxicity_scores_do_not_depend_on_the_sample_size(spark, monkeypatch):
    rng = random.Random(8)
    murky = [k % 4 == 0 for k in range(4000)]
    toxic = [int(rng.random() < (0.3 if m else 0.03)) for m in murky]
    texts = [f"{words(k, 6)} {'murky' if m else 'bright'}" for k, m in enumerate(murky)]
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    data, scores = docs(spark, texts), []
    for rows in (4000, 300):
        monkeypatch.setattr(toxicity, "TOXIC_ROWS", rows)
        monkeypatch.setattr(toxicity, "OTHER_ROWS", rows)
        found = toxicity.score_toxicity(data, labels).collect()
        scores.append(np.mean([r.score for r in found if murky[r.doc_id]]))
        assert np.mean([r.predicted for r in found]) < 0.05
    assert abs(scores[0] - scores[1]) < 0.1


def test_benchmark_items_are_found_also_with_other_values(spark):
    item = "Then the shop sold 12 apples to Maria and then 12 apples to Peter before it closed for the day."
    other = item.replace("12", "30").replace("Maria", "Anna").replace("Peter", "Paul")
    clash = item.replace("12", "30", 1).replace("Maria", "Anna")
    benchmark = [(1, item), (2, None), (3, "too short"), (4, words(9, 40))]
    texts = [f"{words(1, 50)} {t} {words(2, 50)}" for t in (item, item.upper(), other, clash, words(3, 40))]
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    found = contamination.contaminated_documents(docs(spark, [*texts, None, words(9, 40)]), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (2, 1), (6, 4)}
    kept = contamination.decontaminate(docs(spark, [*texts, None]), table)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_changed_benchmark_items_are_found_whatever_changed(spark):
    item = ("Maria buys 12 apples at the market. Maria eats 3 of them and gives 4 to her sister. "
            "How many apples are left?")
    dense = "On the way Tom saw 3 cats 4 dogs 5 cows 6 hens and then he went home to tell his mother about all of them."
    sums = "What is 12 + 3 - 4 * 5 / 6 + 7?"
    texts = [
        item.replace("Maria", "Anna"),
        item.replace("Maria", "Anna").replace("12", "20").replace("3", "5").replace("4", "5"),
        item.replace("Maria", "Anna", 1).replace("12", "20"),
        dense.replace("3", "8").replace("4", "9").replace("5", "10").replace("6", "11").replace("Tom", "Ben"),
        "What is 1 + 2 - 3 and how do children learn it?",
    ]
    table = spark.createDataFrame([(1, item), (2, dense), (3, sums)], "item_id long, text string")
    quoted = [f"{words(1, 50)} {t} {words(2, 50)}" for t in texts]
    found = contamination.contaminated_documents(docs(spark, [*quoted, *texts]), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (2, 1), (3, 2), (5, 1), (6, 1), (7, 1), (8, 2)}
    assert all(0.8 <= r.share <= 1 for r in found)


def test_pipeline_keeps_columns_of_any_name(spark):
    """Every stage but the last returns its input's columns and their values."""
    clashing = ["score", "rejected", "lang_pred", "lettered", "_lettered", "_id", "_content", "id", "content", "doc", "fp"]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in clashing)
    speech = {"aa": "der die und nicht ein haus", "bb": "the and not one house with", "cc": "que los una casa pero con"}
    rng = random.Random(4)
    texts = [
        (" ".join(rng.choice(speech[lang].split()) + rng.choice("aeiou") for _ in range(60)), lang)
        for lang in speech for _ in range(40)
    ]
    item = "a benchmark question that is long enough to be found in other texts again"
    texts += [texts[0], (f"{texts[1][0]} {item}", "aa"), ("12 34 !", "aa"), (None, None), (f"{' '.join(speech['bb'].split() * 7)} write to jo@example.com", "bb")]
    values = [f"kept {name}" for name in clashing]
    folder = scratch_path(spark, "pipeline-input")
    spark.createDataFrame([(k, *row, *values) for k, row in enumerate(texts)], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == [*["doc_id", "text", "lang"], *clashing]
        rows = docs.collect()
        assert all(list(r)[3:] == values for r in rows)
        ids.append({r.doc_id for r in rows})
    assert ids[0] == set(range(125)) - {122, 123}
    assert ids[1] == ids[0] - {120}
    assert ids[2] == ids[3] == ids[1] - {121}
    assert next(r.text for r in rows if r.doc_id == 124).endswith("write to <EMAIL>")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == ids[3]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (
        simhash.near_duplicates(none), language.identify_languages(none), url_rules.judge_urls(pages, []),
        personal_data.find_personal_data(none), packing.pack_documents(none, TOKENIZER), repeats.remove_repeats(none),
        neighbours.nearest_neighbours(vectors, F.lit(True)), toxicity.score_toxicity(none, labels),
        token_counts.count_tokens(none, TOKENIZER, scratch_path(spark, "cache")),
        contamination.contaminated_documents(none, items),
    ):
        assert found.count() == 0


def test_tokenizers_are_found_by_folder(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.delenv("TOKENIZER_DIR")
    assert read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")) == TOKENIZER
