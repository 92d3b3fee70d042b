"""Profiles on the hand-made cohort: golden values, laws and plan shape."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rnalake.operators import annotations as ann
from rnalake.operators import profiles as prof
from rnalake.sources import raw

from . import cohort


@pytest.fixture(scope="module")
def counts(spark):
    return raw.read_counts(cohort.count_lines(spark))


def test_read_counts_drops_footer_and_other_files(counts):
    rows = counts.collect()
    assert len(rows) == 13
    assert not any(r.gene_id.startswith("_") for r in rows)
    assert {r.id for r in rows} == set("ABCDE")
    assert [r.counts for r in rows if r.id == "E" and r.gene_id == "g2"] == [None]


def test_packed_profiles_golden(counts):
    got = {r.id: r for r in prof.pack_profiles(counts).collect()}
    assert got["A"].counts_arr == [0, 10, 20]
    assert got["A"].norm_counts_arr == pytest.approx([-1.0, 0.0, 1.0])
    assert got["B"].gene_id == ["g1", "g2", "g3"]
    assert got["B"].counts_arr == [6, 4, 2]
    assert got["B"].norm_counts_arr == pytest.approx([1.0, 0.0, -1.0])
    assert got["C"].norm_counts_arr == [None, None, None]
    assert got["D"].counts_arr == [7] and got["D"].norm_counts_arr == [None]
    e = got["E"].norm_counts_arr
    assert e[1] is None and e[0] == pytest.approx(-math.sqrt(0.5)) and e[2] == pytest.approx(math.sqrt(0.5))


def test_hot_id_path_gives_same_profiles(counts):
    normal = sorted(map(repr, prof.pack_profiles(counts).collect()))
    split = sorted(map(repr, prof.pack_profiles(counts, hot_rows=1).collect()))
    assert normal == split


def test_large_ids_are_standardized_before_they_are_gathered(counts):
    gathered = prof._pack_split(counts)._jdf.queryExecution().optimizedPlan().toString()
    assert gathered.index("flatten") < gathered.index("collect_list(struct(gene_id") < gathered.index("Join")


def test_names_of_repeated_genes_are_not_copied(spark):
    rows = [(f"g{g:02d}", n, "runs") for g in range(12) for n in range(g * g)]
    counts = spark.createDataFrame(rows[::-1], "gene_id string, counts int, id string")
    packed = prof._pack_split(counts)
    assert "array_repeat(lambda" not in packed._jdf.queryExecution().optimizedPlan().toString()
    profile = packed.first()
    assert list(zip(profile.gene_id, profile.counts_arr)) == [r[:2] for r in rows]


def test_packing_tasks_follow_the_number_of_rows(counts, monkeypatch):
    monkeypatch.setattr(prof, "TASK_ROWS", 2)
    packed = prof.pack_profiles(counts)
    assert "REPARTITION_BY_NUM" in packed._jdf.queryExecution().executedPlan().toString()
    assert packed.count() == 5


def test_standardized_laws(spark):
    rng = random.Random(3)
    rows = []
    for f in range(5):
        for g in range(40):
            rows.append((f"g{g:03d}", rng.randint(0, 1000), f"f{f}"))
    df = spark.createDataFrame(rows, "gene_id string, counts int, id string")
    z = prof.standardize(df)
    stats = z.groupBy("id").agg(F.avg("counts_stand").alias("m"), F.stddev_samp("counts_stand").alias("s")).collect()
    for r in stats:
        assert r.m == pytest.approx(0.0, abs=1e-9)
        assert r.s == pytest.approx(1.0)
    scaled = df.withColumn("counts", (F.col("counts") * 3 + 7).cast("int"))
    a = {(r.id, r.gene_id): r.counts_stand for r in z.collect()}
    b = {(r.id, r.gene_id): r.counts_stand for r in prof.standardize(scaled).collect()}
    assert all(a[k] == pytest.approx(b[k]) for k in a)


def test_packing_ignores_row_order_and_partitioning(spark, counts):
    shuffled = counts.repartition(7).orderBy(F.rand(11))
    a = sorted(map(repr, prof.pack_profiles(counts).collect()))
    b = sorted(map(repr, prof.pack_profiles(shuffled).collect()))
    assert a == b


def test_invalid_and_summary(counts):
    profiles = prof.pack_profiles(counts)
    invalid = {r.id: r.reason for r in prof.invalid_profiles(profiles).collect()}
    assert invalid == {"C": "null_value", "D": "gene_list", "E": "null_value"}
    summary = {r.id: (r.n_genes, r.max_count) for r in prof.profile_summary(counts).collect()}
    assert summary["A"] == (3, 20) and summary["D"] == (1, 7)
    probes = {r.id: (r.c0, r.c10) for r in prof.probe_profiles(profiles).collect()}
    assert probes["A"] == (0, None)


def test_ragged_files_are_named_without_packing_them(counts, monkeypatch):
    packed = []

    def pack(rows, *args, **kwargs):
        packed.extend(r.id for r in rows.select("id").distinct().collect())
        return pack_profiles(rows, *args, **kwargs)

    pack_profiles = prof.pack_profiles
    expected = sorted(prof.invalid_profiles(pack_profiles(counts)).collect())
    monkeypatch.setattr(prof, "pack_profiles", pack)
    assert sorted(prof.invalid_files(counts).collect()) == expected
    assert set(packed) == set("ABCE")


def test_files_without_an_id_are_checked_too(spark):
    rows = [(g, n, i) for i in ("a", "b", None) for n, g in enumerate(("g1", "g2"))] + [("g1", 1, "c"), ("g1", 2, "c")]
    counts = spark.createDataFrame(rows, "gene_id string, counts int, id string")
    assert [tuple(r) for r in prof.invalid_files(counts).collect()] == [("c", "gene_list", 2)]
    odd = counts.withColumn("id", F.when(F.col("id") != "c", F.col("id")))
    key = lambda r: repr(r)
    assert sorted(prof.invalid_files(odd).collect(), key=key) == sorted(prof.invalid_profiles(prof.pack_profiles(odd)).collect(), key=key)


def test_count_quantiles_golden(counts):
    got = {r.id: (r.p50, r.p90) for r in prof.count_quantiles(counts).collect()}
    assert got == {"A": (10, 20), "B": (4, 6), "C": (5, 5), "D": (7, 7), "E": (1, 3)}


def test_approx_gene_detection_golden(counts):
    got = {r.gene_id: r.n_files for r in prof.approx_gene_detection(counts).collect()}
    assert got == {"g1": 4, "g2": 3, "g3": 4}


def test_annotation_joins_golden(spark, counts):
    clinical = raw.read_clinical(cohort.clinical(spark))
    pairs = ann.file_cases(cohort.metadata(spark))
    assert pairs.count() == 4
    distinct = ann.distinct_clinical(clinical)
    assert distinct.count() == 5
    linked = ann.link_clinical(distinct, pairs)
    assert linked.count() == 4
    meta = ann.attach_samples(linked, cohort.sample_sheet(spark))
    gold = ann.annotate_profiles(prof.pack_profiles(counts), meta)
    per_file = {r.id: r["count"] for r in gold.groupBy("id").count().collect()}
    assert per_file == {"A": 1, "B": 2}
    assert {r.project_id: r.total_samples for r in ann.rows_per_project(clinical).collect()} == {"P1": 4, "P2": 2}


def test_window_and_pack_plans_stay_in_the_jvm(counts):
    plan = prof.pack_profiles(counts)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    top = prof.top_genes_per_file(prof.standardize(counts))
    text = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
