"""Strict number and digest rules, odd paths and stray quotes, and retries of failed fetches.

All ids, digests and file contents are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib

from rnalake import schemas
from rnalake.functions import parse_digits, parse_int
from rnalake.operators import downloads, neighbours
from rnalake.sources import fetch, files, raw


def test_numbers_end_where_their_text_ends(spark):
    texts = ["12", "-3", "12\r", "12\n", "12.0", " 7", "9999999999", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_int("t"), parse_digits("t")).collect()
    assert [r[0] for r in got] == [12, -3, None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [12, None, None, None, None, None, 9999999999, None, None]


def test_manifest_rules_look_at_the_whole_text(spark):
    md5 = "0123456789abcdef" * 2
    rows = [("a", "a.gz", md5, "1" * 20, "live"), ("b", "b.gz", md5 + "\n", "1", "live"), ("c", "c.gz", md5, "1\n", "live")]
    got = downloads.validate_manifest(spark.createDataFrame(rows, schemas.MANIFEST_RAW_DDL)).collect()
    assert {r.id: r.reason for r in got} == {"a": None, "b": "bad_md5", "c": "bad_size"}


def test_count_files_keep_odd_names_and_quotes(spark, tmp_path):
    for name in ("run 1", "50% + é"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.counts.gz").write_bytes(gzip.compress('"g1\t5\r\ng2\t7\r\n__summary\t1\r\n'.encode()))
    got = {tuple(r) for r in raw.read_counts(files.read_count_files(spark, str(tmp_path))).collect()}
    assert got == {(g, n, i) for i in ("run 1", "50% + é") for g, n in (('"g1', 5), ("g2", 7))}


def test_fetching_recovers_from_an_empty_first_attempt_and_a_corrupt_file(spark, tmp_path):
    data, seen = b"content", tmp_path / "seen"
    dest = tmp_path / "tree"

    def fetcher(file_id, filename):
        if not seen.exists():
            seen.touch()
            raise OSError("connection reset")
        return data

    manifest = spark.createDataFrame([("a", "a.gz", hashlib.md5(data).hexdigest(), str(len(data)), "live")], schemas.MANIFEST_RAW_DDL)
    got = fetch.acquire(spark, manifest, str(dest), fetcher, parallelism=1).collect()
    assert sorted((r.attempt, r.status) for r in got) == [(0, "failed"), (1, "fetched")]
    (dest / "a" / "a.gz").write_bytes(b"damaged")
    fetch.acquire(spark, manifest, str(dest), fetcher, parallelism=1).count()
    assert (dest / "a" / "a.gz").read_bytes() == data


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(61)
    edges = nodes.where("id < 60").selectExpr("id src", "id + 1 dst")
    got = neighbours.connected_components(nodes, edges).collect()
    assert {(r.component, r.size) for r in got} == {(0, 61)}
