"""Fetching a later release and merging its profiles into the stored tables, on made-up files."""

from __future__ import annotations

import gzip
import hashlib

from rnalake import schemas
from rnalake.operators import profiles
from rnalake.plans import jobs

FILES = {
    "old": ("old.counts.gz", gzip.compress(b"g1\t7\ng2\t9\n__summary\t1\n", mtime=0)),
    "new": ("new.counts.gz", gzip.compress(b"g1\t1\ng2\t2\n", mtime=0)),
    "notes": ("notes.txt", b"g1\t1\n"),
    "empty": ("empty.counts.gz", gzip.compress(b"__summary\t1\n", mtime=0)),
    "late": ("late.counts.gz", gzip.compress(b"g1\t3\ng2\t3\n", mtime=0)),
    "gone": ("gone.counts.gz", b"never sent"),
}
#: Listed with a size that no file has.
HUGE = ("huge", "huge.counts.gz", hashlib.md5(b"1").hexdigest(), "9" * 20, "live")


def whole(file_id, filename):
    if file_id == "gone":
        raise FileNotFoundError(file_id)
    return b"1" if file_id == "huge" else FILES[file_id][1]


def cut_short(file_id, filename):
    return whole(file_id, filename)[: 5 if file_id == "late" else None]


def manifest(spark):
    rows = [(i, name, hashlib.md5(data).hexdigest(), str(len(data)), "live") for i, (name, data) in FILES.items()]
    rows += [rows[0], ("../up", "x", "0" * 32, "1", "live"), HUGE]
    return spark.createDataFrame(rows, schemas.MANIFEST_RAW_DDL)


def test_a_release_updates_the_stored_profiles(spark, tmp_path):
    counts = spark.createDataFrame([("g1", 1, "old"), ("g2", 2, "old"), ("g1", 4, "kept"), ("g2", 5, "kept"), ("g1", 6, "empty")],
                                   "gene_id string, counts int, id string")
    store = jobs.scratch_store(spark)
    store.write(counts, "bronze", "expression")
    store.write(profiles.pack_profiles(counts), "silver", "expression")
    expected = {"old": [7, 9], "kept": [4, 5], "empty": [6], "new": [1, 2], "late": [3, 3]}
    for _ in range(2):
        stored = jobs.ingest_release(store, manifest(spark), str(tmp_path / "tree"), cut_short, whole)
        assert sorted((r.id, r.counts_arr) for r in stored.collect()) == sorted(expected.items())
        assert store.read("bronze", "expression").count() == 9
    assert [r.reason for r in store.read("quarantine", "manifest").collect()] == ["unsafe_path"]


def test_outcomes_of_fetching(spark, tmp_path):
    store = jobs.scratch_store(spark)
    got = {r.id: tuple(r)[1:] for r in jobs.acquire_release(store, manifest(spark), str(tmp_path / "tree"), cut_short, whole).collect()}
    assert got["new"] == ("ok", 1, "new/new.counts.gz", len(FILES["new"][1]))
    assert got["late"] == ("ok", 2, "late/late.counts.gz", len(FILES["late"][1]))
    assert got["gone"] == got["huge"] == ("failed", 2, None, None)
    assert got["../up"] == ("rejected", 0, None, None)
    kept = {p.name for p in (tmp_path / "tree").rglob("*") if p.is_file()}
    assert kept == {name for i, (name, _) in FILES.items() if i != "gone"}
