"""Gene reports and sample clusters against plain NumPy on small made-up cohorts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rnalake.operators import clusters, genes
from rnalake.operators.sizing import checkpointed

NAMES = ["g1", "g2", "g2", "g3", "g4", "g5", "g6"]


def profiles(spark, counts):
    rows = [(f"s{i:02}", NAMES, [int(c) for c in row]) for i, row in enumerate(counts)]
    return spark.createDataFrame(rows, "id string, gene_id array<string>, counts_arr array<long>")


@pytest.fixture(scope="module")
def counts():
    made = np.random.default_rng(3).integers(0, 500, (12, 7))
    made[:, 4] = made[:, 3] * 2            # g4 follows g3
    made[:8, 5] = 0                        # g5 is rarely seen
    made[2, 0] = -5
    made[5] = 0
    return made


def plain_levels(counts):
    c = np.maximum(counts, 0).astype(float)
    c = np.column_stack([c[:, 0], c[:, 1] + c[:, 2], c[:, 3:]])
    total = c.sum(axis=1, keepdims=True)
    return np.log2(1 + 1e6 * c / np.where(total > 0, total, 1))


def test_levels_and_partners_equal_numpy(spark, counts):
    levels, names = genes.gene_levels(profiles(spark, counts))
    levels = checkpointed(levels)
    want = plain_levels(counts)
    got = {r.id: r.levels for r in levels.collect()}
    assert np.allclose([got[i] for i in sorted(got)], want)

    listed = [r.gene_id for r in names.orderBy("gene").collect()]
    taking_part = [i for i in range(6) if (want[:, i] > 0).mean() >= 0.5]
    assert listed[4] == "g5" and 4 not in taking_part
    r = np.corrcoef(want.T)
    rows = []
    for i in taking_part:
        others = sorted((j for j in taking_part if j != i), key=lambda j: (-round(r[i, j], 9), listed[j]))[:3]
        rows += [(listed[i], rank, listed[j], pytest.approx(r[i, j])) for rank, j in enumerate(others, 1)]
    for tile in (2, 100):
        found = genes.coexpressed_genes(levels, names, partners=3, tile=tile).collect()
        assert sorted((f.gene_id, f["rank"], f.partner, f.r) for f in found) == rows
    assert genes.coexpressed_genes(levels.limit(1), names).count() == 0


def test_tails_of_student_distribution():
    # One degree of freedom is Cauchy's distribution; two have a closed form; very many are nearly normal.
    t = np.array([0.0, 0.3, -1.0, 7.0, 60.0])
    assert genes.student_tails(t, np.full(5, 1.0)) == pytest.approx(1 - 2 * np.arctan(abs(t)) / math.pi, rel=1e-9)
    assert genes.student_tails(t, np.full(5, 2.0)) == pytest.approx(1 - abs(t) / np.sqrt(2 + t * t), rel=1e-9)
    assert genes.student_tails(t[:4], np.full(4, 1e7)) == pytest.approx([math.erfc(abs(x) / math.sqrt(2)) for x in t[:4]], rel=1e-4)
    # From a printed table: the two-sided 5 % point for 10 degrees of freedom.
    assert genes.student_tails(np.array([2.228139]), np.array([10.0])) == pytest.approx([0.05], rel=1e-5)


def test_tumour_against_normal_equals_welch(spark, counts):
    levels, names = genes.gene_levels(profiles(spark, counts))
    kinds = ["Primary Tumor ", "Solid Tissue Normal"]
    sheet = [("P1", f"s{i:02}", kinds[i % 2]) for i in range(10)] * 2 + [("P2", "s00", kinds[0]), ("P3", "s10", kinds[0]), ("P3", "s11", kinds[1])]
    groups = genes.tissue_groups(spark.createDataFrame(sheet, "project_id string, file_id string, sample_type string"))
    rows = genes.tumour_normal_genes(levels, names, groups).collect()
    assert {r.project_id for r in rows} == {"P1", "P3"} and len(rows) == 12
    assert all(r.t is r.p_value is r.q_value is None for r in rows if r.project_id == "P3")

    want = plain_levels(counts)[:10]
    a, b = want[::2], want[1::2]
    parts = a.var(axis=0, ddof=1) / 5, b.var(axis=0, ddof=1) / 5
    t = (a.mean(axis=0) - b.mean(axis=0)) / np.sqrt(sum(parts) + 1e-300)
    got = sorted((r for r in rows if r.project_id == "P1"), key=lambda r: r.gene_id)
    tested = [r for r in got if r.t is not None]
    assert [r.log2_fold for r in got] == pytest.approx(a.mean(axis=0) - b.mean(axis=0))
    assert [r.t for r in tested] == pytest.approx([x for x, r in zip(t, got) if r.t is not None]) and len(tested) >= 5
    p = sorted(r.p_value for r in tested)
    adjusted = {x: min(y * len(p) / (j + 1) for j, y in enumerate(p) if y >= x) for x in p}
    assert [r.q_value for r in tested] == pytest.approx([adjusted[r.p_value] for r in tested])


def test_clusters_find_separate_groups(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 10, (5, 8))
    x = np.vstack([c + rng.normal(0, 1, (30, 8)) for c in centres] + [np.repeat(centres[:1], 40, axis=0)])
    rows = [(f"s{i:03}", v.tolist()) for i, v in enumerate(x)]
    features = checkpointed(spark.createDataFrame(rows, "id string, features array<double>"))
    found = clusters.cluster_samples(features, 5).orderBy("id").toPandas()
    cluster = found["cluster"].to_numpy()
    assert set(cluster) == set(range(5))
    means = np.array([x[cluster == c].mean(axis=0) for c in range(5)])
    distance = np.linalg.norm(x[:, None] - means, axis=2)
    assert found["distance"].to_numpy() == pytest.approx(distance[np.arange(len(x)), cluster])
    assert (found["distance"] <= distance.min(axis=1) * (1 + 1e-6)).all()
    truth = np.append(np.repeat(np.arange(5), 30), np.zeros(40, int))
    by_truth = sum(((x[truth == c] - x[truth == c].mean(axis=0)) ** 2).sum() for c in range(5))
    assert (found["distance"] ** 2).sum() <= 1.25 * by_truth
    again = clusters.cluster_samples(checkpointed(features.repartition(3, "features")), 5).orderBy("id").toPandas()
    assert (again["cluster"] == found["cluster"]).all()


def test_clusters_of_few_distinct_vectors(spark):
    rows = [(f"s{i}", [float(i % 3), 1.0]) for i in range(9)]
    features = spark.createDataFrame(rows, "id string, features array<double>")
    found = clusters.cluster_samples(features, 7).collect()
    assert len(found) == 9 and {r.cluster for r in found} == {0, 1, 2} and all(r.distance == 0 for r in found)
    assert clusters.cluster_samples(features.limit(0), 7).count() == 0
