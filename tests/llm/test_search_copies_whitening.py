"""Lexical search, copied passages and whitening against plain-Python versions, on rows made for each test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from spendkit.llm.copied_passages import packed, remove_copied_passages, unpacked
from spendkit.llm.lexical_search import search
from spendkit.llm.whitening import stepped, whiten

DOCS = "doc_id long, text string, id string, rank string, range string"


def table(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], DOCS)


def sentence(rng: random.Random, n: int, letters: str = "abcdef") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 3))) for _ in range(n))


def best(docs: list[tuple], query: str, k: int = 10) -> list[tuple]:
    found = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    held = [(i, Counter(w), len(w)) for i, t in docs if (w := found.findall((t or "").translate(lower)))]
    n, length = len(held), sum(x for _, _, x in held)
    df = Counter(t for _, c, _ in held for t in c)
    scores = []
    for i, c, words in held:
        m = 25 + 75 * words * n // length
        terms = [t for t in found.findall((query or "").translate(lower)) if t in c]
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms)
        if score > 0:
            scores.append((-score, i is None, i or 0))
    return [(r + 1, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k])]


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(4)
    docs = [(i, sentence(rng, rng.randint(1, 80))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 430)]  # ties
    docs += [(430, None), (431, ""), (432, "... !"), (433, "Ärger ÄRGER ärger"), (434, sentence(rng, 30_000)), (None, docs[7][1]), (7, "a b c")]
    queries = [(i, sentence(rng, rng.randint(1, 40))) for i in range(30)]
    queries += [(30, docs[7][1]), (31, None), (32, "?"), (33, "ärger a A a"), (34, "nowhere")]
    got = search(table(spark, docs), spark.createDataFrame(queries, "item_id long, text string")).collect()
    by_item = {i: sorted(((r["rank"], r["doc_id"], r["score"]) for r in got if r["item_id"] == i), key=lambda r: r[0]) for i, _ in queries}
    assert by_item == {i: best(docs, q) for i, q in queries}


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(table(spark, []), queries).count() == 0
    assert search(table(spark, [(1, "a")]), queries.limit(0)).count() == 0
    twice = search(table(spark, [(1, "a b"), (2, "b c")]), queries.union(queries)).collect()
    assert [(r["rank"], r["doc_id"]) for r in twice] == [(1, 1), (1, 1)]


def remaining(docs: list[tuple]) -> list[tuple]:
    """(doc_id, words, removed words, digest) with every 20-word window compared with all before it."""
    seen, out = set(), []
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        rest = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(rest).hexdigest()))
    return out


def counted(df) -> list[tuple]:
    return sorted((r.doc_id, r.n_words, sum(s.end - s.begin for s in r.removed), r.kept_sha256) for r in df.collect())


def test_copied_passages_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(9)
    passages = [sentence(rng, n, "abcdefgh") for n in (19, 20, 21, 35, 60)]
    docs = []
    for i in range(150):
        parts = [sentence(rng, rng.randint(0, 40), "abcdefgh")]
        for p in rng.sample(passages, rng.randint(0, 3)):
            parts += [p, sentence(rng, rng.randint(0, 15), "abcdefgh")]
        docs.append((i, "\n ".join(parts)))
    docs += [(150 + i, docs[3][1]) for i in range(40)]
    docs += [(200, None), (201, ""), (202, "one"), (203, "again " * 300), (204, sentence(rng, 30_000)), (205, "again " * 20 + "Again")]
    rng.shuffle(docs)
    assert counted(remove_copied_passages(table(spark, docs).repartition(7))) == remaining(docs)


def test_copied_passages_of_repeated_and_unnamed_rows(spark):
    text = sentence(random.Random(1), 50)
    got = remove_copied_passages(table(spark, [(1, text), (1, text), (2, text), (None, text)])).collect()
    assert sorted((r.doc_id or 9, sum(s.end - s.begin for s in r.removed), r.kept) for r in got) == [(1, 0, None), (1, 0, None), (2, 50, ""), (9, 50, "")]
    assert remove_copied_passages(table(spark, [])).count() == 0


def test_packed_numbers_come_back():
    values = np.array([0, 1, 255, 256, 2**31, 2**40 - 1])
    assert unpacked(packed(values, 5), 5).tolist() == values.tolist()
    assert unpacked(packed(np.array([-5]), 8), 8).tolist() == [-5]


def whitened(spark, vectors: list, components: int = 32):
    rows = spark.createDataFrame([(i, v, "n") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string")
    return {r.vec_id: r for r in whiten(stepped(rows), components).collect()}


@pytest.mark.parametrize("size, components", [(6, 32), (40, 5)])
def test_whitening_equals_a_dense_decomposition(spark, size, components):
    draw = np.random.default_rng(size)
    good = draw.standard_normal((300, size)) * np.linspace(1, 3, size)
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size, [], [1.0]]
    got = whitened(spark, [*good.tolist(), good[0].tolist(), *odd], components)
    x = np.floor(np.vstack((good, good[:1])) * 64).astype(int) + 1_000_000
    far = len(x) * x - x.sum(axis=0)
    spread, directions = np.linalg.eigh((far / len(x)).T @ (far / len(x)) / len(x))
    kept = min(size, components)
    spread, directions = spread[::-1], directions[:, ::-1]
    want = (far / len(x) @ directions / np.sqrt(spread))[:, :kept]
    assert sorted(got) == list(range(301))
    white = np.array([got[i].whitened for i in range(301)])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-8)
    assert [got[i].deviation for i in range(301)] == (far**2).sum(axis=1).tolist()
    assert np.allclose(got[0].explained, spread[:kept] / spread.sum())
    assert got[0].identity_error < 1e-9


def test_whitening_of_flat_and_equal_directions(spark):
    corners = [[float(a), float(b), 2.0] for a in (0, 1) for b in (0, 1)]  # two equal spreads, one direction without any
    got = whitened(spark, corners)
    assert all(len(r.whitened) == 2 and np.allclose(r.explained, 0.5) for r in got.values())
    assert np.allclose(np.cov(np.array([r.whitened for r in got.values()]).T, bias=True), np.eye(2))
    assert whitened(spark, [[1.0, 2.0]] * 3) == {} and whitened(spark, [None]) == {}
