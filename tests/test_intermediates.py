"""Stored intermediate tables live as long as the scope that owns them, and no longer."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rnalake.operators import neighbours
from rnalake.operators.sizing import checkpointed, intermediates, leaves_only_result
from rnalake.session import shared_dir


def folder_of(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:").removeprefix("//")).parent


def stored_tables(spark) -> set[str]:
    root = f"{shared_dir(spark)}/rnalake"
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_scope_deletes_its_tables_and_keeps_the_result(spark):
    with intermediates() as kept:
        part = checkpointed(spark.range(5))
        gone = folder_of(part)
        result = kept(part.where("id > 2"))
        assert gone.exists()
    assert not gone.exists()
    assert sorted(r.id for r in result.collect()) == [3, 4]


def test_result_belongs_to_the_scope_around(spark):
    with intermediates():
        with intermediates() as kept:
            inner = kept(spark.range(3))
        folder = folder_of(inner)
        assert inner.count() == 3
    assert not folder.exists()


def test_tables_go_when_a_job_fails_and_those_outside_stay(spark):
    outside, seen = checkpointed(spark.range(2)), []

    @leaves_only_result
    def failing():
        seen.append(folder_of(checkpointed(outside)))
        raise ValueError("made up for the test")

    with pytest.raises(ValueError):
        failing()
    assert not seen[0].exists() and outside.count() == 2


def test_components_leave_one_table(spark):
    before = stored_tables(spark)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (6, 7)], "src long, dst long")
    found = neighbours.connected_components(spark.range(1, 8), edges)
    assert {r.id: r.component for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}
    assert len(stored_tables(spark) - before) == 1
