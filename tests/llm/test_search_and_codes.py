"""Vector codes and lexical search against plain computations in whole numbers."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loomkit.llm import lexical_search, vector_codes


def plain_codes(rows):
    """Codes, errors and codebooks, computed with Python integers alone."""
    kept = {
        i: [math.floor(4096 * float(np.float32(x))) for x in v]
        for i, v, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    labels = {i: label for i, _, label in rows}
    size = len(kept[min(kept)]) // 8
    part = {i: [tuple(v[p * size : p * size + size]) for p in range(8)] for i, v in kept.items()}
    books = [[part[i][p] for i in sorted(kept)[:16]] for p in range(8)]

    def nearest(vector, book):
        return min((sum((a - b) ** 2 for a, b in zip(vector, entry)), n) for n, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            groups = defaultdict(list)
            for i in kept:
                groups[nearest(part[i][p], books[p])[1]].append(part[i][p])
            for n, members in groups.items():
                books[p][n] = tuple(sum(c) // len(members) for c in zip(*members))
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    best = {i: [nearest(part[i][p], books[p]) for p in range(8)] for i in kept}
    by_label = Counter()
    for i, found in best.items():
        by_label[labels[i]] += sum(d for d, _ in found)
    return {
        (i, "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f), by_label[labels[i]], digest) for i, f in best.items()
    }


@pytest.mark.parametrize("count, scale", [(400, 0.3), (9, 1.0), (300, 900.0)])
def test_vector_codes_equal_whole_number_arithmetic(spark, count, scale):
    rng = np.random.default_rng(5)
    rows = [(i * 3 - 50, (rng.normal(size=16) * scale).tolist(), [None, 1, 2][i % 3]) for i in range(count)]
    rows += [(5000 + i, rows[i % 4][1], 7) for i in range(40)]
    rows += [(-900, None, 1), (-901, [None] * 16, None), (-902, [math.inf] + [0.0] * 15, 1), (-903, [math.nan] * 16, 2)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, copy int")
    assert {tuple(r) for r in vector_codes.compress_vectors(frame).collect()} == plain_codes(rows)


def test_vector_codes_of_odd_tables(spark):
    types = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress_vectors(spark.createDataFrame([], types)).count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, 2)], types)).count() == 0
    # Components beyond the largest are cut, a length that 8 doesn't divide is cut into nearly equal parts.
    odd = [(1, [3e38] * 9, 0), (1, [3e38] * 9, 0), (2, [-3e38] * 9, 0), (None, [0.0] * 9, 0), (3, [1.0], 0)]
    got = vector_codes.compress_vectors(spark.createDataFrame(odd, types)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0)]


def test_products_are_exact():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-(1 << 25), 1 << 25, (7, 300)) for _ in range(2))
    assert vector_codes.exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def plain_ranking(documents, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = {i: Counter(terms(t)) for i, t in documents}
    held = Counter(w for t in texts.values() for w in t)
    count, total = sum(1 for t in texts.values() if t), sum(sum(t.values()) for t in texts.values())
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, found in texts.items():
            m = 25 + 75 * sum(found.values()) * count // total if found else 0
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * held[w] + 1))) * (10**9 * found[w] // (1000 * found[w] + 8 * m))
                for w in terms(text)
                if w in found
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("words_at_once", [200_000, 40])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, words_at_once):
    monkeypatch.setattr(lexical_search, "ITEM_WORDS", words_at_once)
    rng = np.random.default_rng(8)
    known = np.array([f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "naïve", "Über", "42"])
    chance = 1 / np.arange(1, len(known) + 1)

    def text(most):
        return " ".join(rng.choice(known, rng.integers(1, most), p=chance / chance.sum()))

    documents = [(i, text(80)) for i in range(700)]
    documents += [(1000 + i, documents[i % 5][1]) for i in range(60)]
    documents += [(2000, None), (2001, ""), (2002, " -- "), (2003, "W1,w1;W2\x00w3_w4" * 3000), (-7, documents[3][1])]
    items = [(i, text(30)) for i in range(25)] + [(90, None), (91, "?!"), (92, "absent"), (93, "w1 w1 W299")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, score int, item_id string")
    got = lexical_search.rank_documents(
        frame.repartition(5), spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id long")
    )
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(documents, items)


def test_ranking_of_odd_tables(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b"), (3, "c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "a"), (5, None)], "item_id long, text string")
    got = lexical_search.rank_documents(documents, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in got] == [(None, 1, 1), (None, 2, 1)]
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(documents.limit(0), items).count() == 0
