"""The table store: versions, history, catalog entries and compaction."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rnalake.operators import sizing
from rnalake.operators.annotations import clinical_meta
from rnalake.operators.profiles import pack_profiles
from rnalake.plans.jobs import run_gold
from rnalake.session import fresh_dir
from rnalake.sources import raw
from rnalake.sources.store import ARRAY_BATCHES, TableStore

from . import cohort


@pytest.fixture()
def store(spark):
    return TableStore(spark, fresh_dir(spark, "test-store"), database=f"t_{uuid.uuid4().hex[:8]}")


def test_write_read_and_history(spark, store):
    df = spark.range(10).repartition(5)
    assert store.write(df, "bronze", "numbers", note="first") == 10
    assert store.write(spark.range(3), "bronze", "numbers", note="second") == 3
    assert store.read("bronze", "numbers").count() == 3
    hist = store.history().collect()
    assert [(r.version, r.note, r.num_rows) for r in hist] == [(1, "second", 3), (0, "first", 10)]
    assert hist[0].ts > hist[1].ts


def test_register_and_compact_keep_rows(spark, store):
    df = spark.range(100).repartition(6)
    store.write(df, "silver", "numbers", note="n")
    old_location = store.location("silver", "numbers")
    store.register("numbers_silver", "silver", "numbers")
    assert store.table("numbers_silver").count() == 100
    report = store.compact("numbers_silver", "silver", "numbers")
    assert report["rows_before"] == report["rows_after"] == 100
    assert 1 <= report["files_after"] <= report["files_before"]
    assert sorted(r.id for r in store.table("numbers_silver").collect()) == list(range(100))
    assert spark.read.parquet(old_location).count() == 100
    store.register("numbers_silver", "silver", "numbers")
    assert store.table("numbers_silver").count() == 100


def test_reopened_store_sees_earlier_tables(spark, store):
    store.write(spark.range(4), "gold", "x")
    again = TableStore(spark, store.root, database=store.database)
    assert again.read("gold", "x").count() == 4
    again.write(spark.range(2), "gold", "x")
    assert [r.version for r in again.history().collect()] == [1, 0]


def data_files(folder):
    """Path and time of change of every data file below a folder."""
    found = [os.path.join(top, f) for top, _, names in os.walk(urlparse(folder).path) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def numbers(spark, ids, factor):
    return spark.createDataFrame([(f"k{i}", i * factor) for i in ids], "k string, v long")


def test_merge_writes_only_touched_partitions(spark, store):
    store.write(numbers(spark, range(100), 1), "silver", "t")
    assert store.merge(numbers(spark, [3], 10), "silver", "t", "k", partitions=8) == 8
    before = store.partition_locations("silver", "t")
    files = {p: data_files(f) for p, f in before.items()}
    assert store.merge(numbers(spark, [5, 1000], 10), "silver", "t", "k") <= 2
    after = store.partition_locations("silver", "t")
    changed = {p for p in after if after[p] != before.get(p)}
    assert 1 <= len(changed) <= 2
    assert all(data_files(after[p]) == files[p] for p in after if p not in changed)
    want = {f"k{i}": i * (10 if i in (3, 5, 1000) else 1) for i in [*range(100), 1000]}
    assert {r.k: r.v for r in store.read("silver", "t").collect()} == want
    store.merge(numbers(spark, [5, 1000], 10), "silver", "t", "k")
    reopened = TableStore(spark, store.root, database=store.database)
    assert {r.k: r.v for r in reopened.read("silver", "t").collect()} == want
    assert [(r.operation, r.num_rows) for r in reopened.history().collect()] == [("merge", 101)] * 2 + [("merge", 100), ("write", 100)]
    reopened.register("t_silver", "silver", "t")
    reopened.register("t_silver", "silver", "t")
    assert reopened.table("t_silver").count() == 101
    assert {r.v for r in store.read("silver", "t", keys=numbers(spark, [5, 77_777], 1).select("k")).collect()} == {50}


def test_merge_can_remove_rows_and_start_a_table(spark, store):
    nothing = numbers(spark, [], 1)
    store.merge(nothing, "silver", "t", "k")
    assert store.read("silver", "t").count() == 0 and store.read("silver", "t").columns == ["k", "v"]
    store.merge(numbers(spark, range(5), 1), "silver", "t", "k")
    assert store.merge(nothing, "silver", "t", "k") == 0
    store.merge(nothing, "silver", "t", "k", replaced=numbers(spark, range(4), 1).select("k"))
    assert [r.k for r in store.read("silver", "t").collect()] == ["k4"]
    with pytest.raises(ValueError, match="partitioned by k"):
        store.merge(nothing, "silver", "t", "v")


def test_compaction_of_a_merged_table_leaves_single_files_alone(spark, store):
    store.merge(numbers(spark, range(50), 1), "silver", "t", "k", partitions=4)
    folder = next(iter(store.partition_locations("silver", "t").values()))
    # A partition in several files, as a hot key leaves it.
    spark.read.parquet(folder).repartition(3).write.mode("append").parquet(folder)
    twice = spark.read.parquet(folder).count()
    before = store.partition_locations("silver", "t")
    report = store.compact("t_silver", "silver", "t")
    assert (report["files_before"], report["files_after"]) == (len(before) + 3, len(before))
    after = store.partition_locations("silver", "t")
    assert [p for p in after if after[p] != before[p]] == [next(iter(before))]
    assert store.table("t_silver").where(F.col("k").isNotNull()).count() == 50 + twice // 2


def test_rows_with_long_arrays_are_stored_in_small_groups(spark, store, monkeypatch):
    monkeypatch.setattr(sizing, "WIDE_GROUP_BYTES", 1 << 20)
    values = F.transform(F.sequence(F.lit(1), F.lit(1_000)), lambda i: F.sqrt(i + F.col("id") * 1_000))
    rows = spark.range(0, 1_000, 1, 1).select("id", values.alias("z"))
    store.write(rows, "silver", "wide")
    for stored in (store.read("silver", "wide"), sizing.checkpointed(rows)):
        files = [pq.ParquetFile(urlparse(f).path).metadata for f in stored.inputFiles()]
        assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 300
        assert stored.count() == 1_000


def test_stored_arrays_are_read_row_by_row_while_tables_are_written(spark, store, monkeypatch):
    read = []
    save = DataFrameWriter.save

    def noted(writer, *args, **kwargs):
        read.append(spark.conf.get(ARRAY_BATCHES))
        save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    rows = spark.range(20).select(F.col("id").cast("string").alias("k"), F.array("id", "id").alias("z"))
    store.write(rows.repartition(3), "silver", "wide")
    store.compact("wide_silver", "silver", "wide")
    store.merge(rows.limit(2), "silver", "wide", "k", partitions=2)
    assert read == ["false"] * 3 and spark.conf.get(ARRAY_BATCHES) == "true"
    assert sorted(int(r.k) for r in store.read("silver", "wide").collect()) == list(range(20))


def test_merge_writes_rows_with_long_arrays_without_a_shuffle(spark, store, monkeypatch):
    monkeypatch.setattr("rnalake.sources.store.LONG_ARRAY", 50)
    plans = []
    save = DataFrameWriter.save

    def noted(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        save(writer, *args, **kwargs)

    def rows(lengths):
        return spark.createDataFrame([(f"k{i}", [i] * n) for i, n in lengths.items()], "k string, z array<int>")

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    want = {i: 60 if i % 7 == 0 else 3 for i in range(20)}
    store.merge(rows(want), "silver", "wide", "k", partitions=4)
    store.merge(rows({7: 80, 8: 90, 14: 2}), "silver", "wide", "k")
    want |= {7: 80, 8: 90, 14: 2}
    assert {r.k: r.z for r in store.read("silver", "wide").collect()} == {f"k{i}": [i] * n for i, n in want.items()}
    assert sum("Repartition" not in p and "Rebalance" not in p for p in plans) >= 2
    assert sum(r["num_rows"] for r in store._latest["silver/wide"]["parts"].values()) == 20


def test_compaction_handles_wide_rows_one_at_a_time(spark, store, monkeypatch):
    seen = []
    save = DataFrameWriter.save

    def noted(writer, *args, **kwargs):
        seen.append({name: spark.conf.get(name) for name in sizing.ONE_BY_ONE})
        save(writer, *args, **kwargs)

    before = {name: spark.conf.get(name) for name in sizing.ONE_BY_ONE}
    store.write(spark.range(9).select("id", F.array("id").alias("z")).repartition(3), "silver", "wide")
    monkeypatch.setattr(DataFrameWriter, "save", noted)
    store.compact("wide_silver", "silver", "wide")
    assert seen == [sizing.ONE_BY_ONE] and {name: spark.conf.get(name) for name in before} == before
    assert sorted(r.id for r in store.read("silver", "wide").collect()) == list(range(9))


def test_gold_join_handles_profiles_one_at_a_time(spark, store, monkeypatch):
    seen = []
    save = DataFrameWriter.save

    def noted(writer, *args, **kwargs):
        seen.append({name: spark.conf.get(name) for name in sizing.ONE_BY_ONE})
        save(writer, *args, **kwargs)

    store.write(pack_profiles(raw.read_counts(cohort.count_lines(spark))), "silver", "expression")
    store.write(clinical_meta(raw.read_clinical(cohort.clinical(spark)), cohort.metadata(spark), cohort.sample_sheet(spark)),
                "silver", "clinical-meta")
    monkeypatch.setattr(DataFrameWriter, "save", noted)
    gold = run_gold(store)
    assert seen == [sizing.ONE_BY_ONE]
    assert sorted(r.id for r in gold.collect()) == ["A", "B", "B"]
