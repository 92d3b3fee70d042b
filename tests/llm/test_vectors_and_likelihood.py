"""Whitening, vector codes and text likelihood against plain versions of what they compute.

All vectors and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rnalake.llm import language_model, vector_codes, whitening

NAN, INF = float("nan"), float("inf")


def vectors(spark, n=300, length=16, seed=5):
    """Vectors of uneven spread with copies, rows to leave out, a zero vector and a clashing column."""
    rng = np.random.default_rng(seed)
    x = (rng.standard_normal((n, length)) * np.linspace(3, 0.1, length)).astype(np.float32)
    x[n // 2:n // 2 + 40] = x[0]
    rows = [(i, v.tolist(), [None, 0, 1, 2][i % 4], 0.5) for i, v in enumerate(x)]
    odd = [None, [], [NAN] * length, [1.0, None] * (length // 2), [INF] * length, [1.0] * (length - 1)]
    rows += [(n + i, v, 1, None) for i, v in enumerate(odd)] + [(n + 9, [0.0] * length, None, None), rows[3]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error double")


def rounded(df):
    """(id, whole numbers, label) of the usable rows."""
    length = Counter(len(r.embedding or []) for r in df.collect()).most_common(1)[0][0]
    return [(r.vec_id, [math.floor(256 * c) for c in r.embedding], r.label) for r in df.collect()
            if r.embedding and len(r.embedding) == length and all(c is not None and math.isfinite(c) for c in r.embedding)]


def test_whitening_equals_an_eigendecomposition(spark):
    df = vectors(spark)
    kept = rounded(df)
    fit = np.array(sorted({tuple(x) for _, x, _ in kept}))
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    got = defaultdict(list)
    for r in whitening.whiten(df, "vec_id", "embedding").collect():
        got[r.vec_id, r.component].append(r)
    assert len(got) == 4 * len({i for i, _, _ in kept}) and len(got[3, 1]) == 2
    signs = {}
    for i, x, _ in kept:
        for c in range(4):
            r = got[i, c + 1][0]
            want = (np.array(x) - fit.mean(0)) @ axes[:, c] / math.sqrt(values[c])
            if abs(want) > 0.1:
                signs.setdefault(c, np.sign(want * r.whitened))
            assert r.whitened == pytest.approx(want * signs.get(c, 1), abs=1e-8 if c in signs else 0.2)
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
            assert r.n == len(fit) and r.identity_error < 1e-9
            assert r.deviation == sum((r.n * a - int(s)) ** 2 for a, s in zip(x, fit.sum(0)))


def test_whitening_without_variance(spark):
    assert whitening.whiten(vectors(spark).limit(0), "vec_id", "embedding").count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert whitening.whiten(same, "vec_id", "embedding").count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line, "vec_id", "embedding").collect()} == {1}


@pytest.mark.parametrize("length", [1, 5, 16])
def test_rotations_find_eigenvalues(length):
    a = np.random.default_rng(length).standard_normal((length, 2 * length))
    a = a @ a.T
    values, axes = whitening.orthogonal_columns(whitening.pivoted_cholesky(a))
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], rtol=1e-10)
    assert np.allclose(axes * values @ axes.T, a, atol=1e-10)


def plain_codes(kept, parts, entries, rounds):
    """Codes, errors and the digest by comparing every part with every entry."""
    width = len(kept[0][1]) // parts
    cut = [[tuple(x[p * width:(p + 1) * width]) for p in range(parts)] for _, x, _ in kept]
    first = sorted(range(len(kept)), key=lambda i: kept[i][:2])[:entries]
    books = [[cut[i][p] for i in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for x in cut:
                members[nearest(x[p], book)[1]].append(x[p])
            for i, held in members.items():
                book[i] = tuple(sum(c) // len(held) for c in zip(*held))
    found = [[nearest(x[p], books[p]) for p in range(parts)] for x in cut]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], digest


@pytest.mark.parametrize(("parts", "entries"), [(4, 20), (16, 64), (2, 7)])
def test_codes_equal_plain_search(spark, parts, entries):
    df = vectors(spark)
    kept = rounded(df)
    want, digest = plain_codes(kept, parts, entries, 2)
    sums = Counter()
    for (_, _, label), (_, error) in zip(kept, want):
        sums[label] += error
    got = vector_codes.compress(df, "vec_id", "embedding", "label", parts, entries).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted(
        (i, code, error, sums[label]) for (i, _, label), (code, error) in zip(kept, want))
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_codes_of_large_numbers_and_uneven_parts(spark):
    rows = [(i, [1e12 * i, -3.0, float(i % 3)], 0) for i in range(9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_codes.compress(df, "vec_id", "embedding", "label", parts=2, entries=9).collect()
    assert {r.error for r in got} == {0} and len({r.code for r in got}) == 9
    assert vector_codes.compress(df.limit(0), "vec_id", "embedding", "label").count() == 0


TEXTS = ["the cat sat on the mat", "The cat\tsat on the  mat", "a dog sat on the cat", None, "", "mat mat mat Ünder",
         "the dog ran", "a cat ran on", "the cat ran", "on the mat the dog sat"]


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


def scored(spark, texts, train="doc_id < 8"):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    return {r.doc_id: r for r in language_model.score(docs, F.expr(train)).collect()}


@pytest.mark.parametrize("frequent", [0, 6, 1_000])
def test_likelihood_base_and_counts(spark, monkeypatch, frequent):
    want = scored(spark, TEXTS)
    monkeypatch.setattr(language_model.frequent, "__defaults__", (frequent,))
    got = scored(spark, TEXTS)
    counts = Counter(w for t in TEXTS[:8] for w in words(t))
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(TEXTS):
        w = words(t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(x in counts for x in w), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w))
        assert got[i].score == pytest.approx(want[i].score)


class PlainModel:
    """The same model, asked for one probability at a time."""

    def __init__(self, texts):
        tokens = [words(t) for t in texts]
        self.single = Counter(w for t in tokens for w in t)
        self.pairs = Counter(p for t in tokens for p in zip(["", *t], t))
        self.once = max(1, sum(n == 1 for n in self.single.values()))
        self.single_kept = self.kept(self.single)
        self.pair_kept = {p: k for p, k in self.kept(self.pairs).items() if self.pairs[p] > 1}

    @staticmethod
    def kept(counts):
        factors = language_model.discounts(Counter(counts.values()))
        return {k: n * (factors[n - 1] if n <= len(factors) else 1) for k, n in counts.items()}

    def word(self, w):
        total = max(sum(self.single.values()), sum(self.single_kept.values()) + 1)
        return self.single_kept[w] / total if w in self.single else (1 - sum(self.single_kept.values()) / total) / self.once

    def after(self, first, w):
        followers = {s: k for (f, s), k in self.pair_kept.items() if f == first}
        room = max(self.single[first], sum(followers.values()) + 1)
        if w in followers:
            return followers[w] / room
        return self.word(w) * (1 - sum(followers.values()) / room) / (1 - sum(map(self.word, followers)))


def test_likelihood_equals_backoff_pair_by_pair(spark):
    model = PlainModel(TEXTS[:8])
    for first in [*model.single, "never"]:
        assert sum(model.after(first, w) for w in model.single) + model.once * model.after(first, "unseen") == pytest.approx(1)
    got = scored(spark, TEXTS)
    for i, t in enumerate(TEXTS):
        w = words(t)
        assert got[i].score == pytest.approx(sum(math.log10(model.after(f, s)) for f, s in zip(["", *w], w)))


def test_pairs_make_held_out_text_likelier(spark):
    import random
    rng = random.Random(4)
    follows = {w: rng.sample("abcdefghijklmnopqrstuvwxyz", 3) for w in "abcdefghijklmnopqrstuvwxyz"}
    texts = []
    for _ in range(120):
        text = [rng.choice("abc")]
        while len(text) < 40:
            text.append(rng.choice(follows[text[-1]]))
        texts.append(" ".join(text))
    got = scored(spark, texts, "doc_id % 7 <> 2")
    assert all(r.score > r.base_score + 10 for r in got.values())


def test_likelihood_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a c"), (None, "a b")], "doc_id long, text string")
    rows = language_model.score(docs, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (1, 3), (1, 3)]
    assert len({r.score for r in rows}) == 2
    assert {(r.n_known, r.base_score, r.score) for r in language_model.score(docs, F.lit(False)).collect()} == {(0, 0.0, 0.0)}
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
