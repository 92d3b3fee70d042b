"""Neighbour search, graph weights, components and the layout on small built vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from rnalake.operators import neighbours as nb
from rnalake.operators.profiles import pack_profiles
from rnalake.operators.sizing import checkpointed


def _features(spark, vectors):
    rows = [(f"s{i:03d}", [float(v) for v in vec]) for i, vec in enumerate(vectors)]
    return spark.createDataFrame(rows, "id string, features array<double>")


def _brute_knn(vectors, k):
    ids = [f"s{i:03d}" for i in range(len(vectors))]
    x = np.asarray(vectors, dtype=float)
    out = {}
    for i, a in enumerate(ids):
        d = [(round(float(np.sqrt(((x[i] - x[j]) ** 2).sum())), 9), ids[j]) for j in range(len(ids)) if j != i]
        out[a] = [b for _, b in sorted(d)[:k]]
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    v = rng.normal(size=(40, 6)).round(3)
    v[7] = v[3]          # identical vectors of two different samples
    v[20] = v[21]
    return v


@pytest.mark.parametrize("blocks", [1, 3])
def test_knn_matches_brute_force(spark, vectors, blocks):
    got = nb.knn_graph(_features(spark, vectors), 5, n_blocks=blocks).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.src, r.rank)):
        lists.setdefault(r.src, []).append(r.dst)
    assert lists == _brute_knn(vectors, 5)
    same = [r for r in got if {r.src, r.dst} == {"s003", "s007"}]
    assert same and all(r.dist == 0.0 for r in same)


def test_fewer_rows_than_neighbours(spark):
    got = nb.knn_graph(_features(spark, [[0, 0], [1, 0], [0, 2]]), 15).collect()
    assert len(got) == 6 and max(r.rank for r in got) == 2


def test_pairwise_distances_all_pairs(spark, vectors):
    rows = nb.pairwise_distances(_features(spark, vectors[:12]), n_blocks=2).collect()
    assert len(rows) == 12 * 11 // 2
    x = np.asarray(vectors[:12])
    for r in rows:
        assert r.src < r.dst
        i, j = int(r.src[1:]), int(r.dst[1:])
        assert r.dist == pytest.approx(float(np.sqrt(((x[i] - x[j]) ** 2).sum())))


def test_approx_knn_recall_with_small_buckets(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(2_000, 12)) @ rng.normal(size=(12, 300)) + 0.1 * rng.normal(size=(2_000, 300))
    feats = checkpointed(_features(spark, x))
    truth = {(r.src, r.dst) for r in nb.knn_graph(feats, 15).collect()}
    rows = nb.approx_knn_graph(feats, 15, bucket_rows=100).collect()
    found = {(r.src, r.dst) for r in rows}
    assert len(found & truth) >= 0.9 * len(truth)
    assert len({r.src for r in rows}) == 2_000 and {(r.src, r.rank) for r in rows} == {(s, k) for s, _ in truth for k in range(1, 16)}
    assert len(found) == len(rows) and all(a != b for a, b in found)
    for r in rows[:50]:
        assert r.dist == pytest.approx(float(np.linalg.norm(x[int(r.src[1:])] - x[int(r.dst[1:])])))


def test_approx_knn_of_copies_and_tiny_cohorts(spark):
    same = nb.approx_knn_graph(_features(spark, np.ones((60, 3))), 4, bucket_rows=10).collect()
    assert len(same) == 240 and all(r.dist == 0.0 and r.src != r.dst for r in same)
    assert len(nb.approx_knn_graph(_features(spark, np.eye(3)), 15).collect()) == 6
    assert nb.approx_knn_graph(_features(spark, np.eye(1)), 15).collect() == []


def test_blocks_bound_the_distance_matrix():
    assert nb.block_count(100_000, 2) > 10


def test_components_of_disconnected_graph(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("x",), ("y",), ("z",)], "id string")
    got = {r.id: (r.component, r.size) for r in nb.connected_components(nodes, edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2), "z": ("z", 1)}


def test_embeddable_profiles_match_the_packed_route(spark):
    genes = {"a": [("g1", 1), ("g2", 5)], "b": [("g2", 3), ("g1", 0)], "short": [("g1", 1)], "null": [("g1", None), ("g2", 4)],
             "flat": [("g1", 2), ("g2", 2)], "runs": [("g1", 1), ("g1", 2), ("g2", 1), ("g2", 7)], "other": [("g1", 4), ("g2", 9)]}
    counts = spark.createDataFrame([(g, c, i) for i, rows in genes.items() for g, c in rows], "gene_id string, counts int, id string")
    notes = spark.createDataFrame([(i,) for i in genes if i != "other"] + [("a",), (None,), ("absent",)], "file_id string")
    direct = nb.embeddable_profiles(counts, notes).select("id", "norm_counts_arr").collect()
    packed = nb.feature_matrix(pack_profiles(counts), notes).collect()
    assert {r[0]: r[1] for r in direct} == {r[0]: r[1] for r in packed} and sorted(r.id for r in direct) == ["a", "b"]
    assert {r.id for r in nb.embeddable_profiles(counts).collect()} == {"a", "b", "other"}
    with pytest.raises(ValueError, match="unfit"):
        nb.embeddable_profiles(counts, notes, strict=True)
