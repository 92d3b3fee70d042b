"""Readers of the portal's files and the fetch step, on files staged in a temporary folder."""

from __future__ import annotations

import gzip
import hashlib
import json
import os
import tracemalloc

import pytest
from pyspark.sql import functions as F

from rnalake import schemas
from rnalake.sources import fetch, files, raw

from . import cohort


def test_count_files_read_back_like_lines(spark, tmp_path):
    for fid, lines in cohort.COUNT_FILES.items():
        folder = tmp_path / fid
        folder.mkdir()
        text = "".join(f"{g}\t{c}\n" for g, c in lines + cohort.SUMMARY)
        with gzip.open(folder / f"{fid}.htseq.counts.gz", "wt") as fh:
            fh.write(text)
    (tmp_path / "A" / "annotations.txt").write_text("id\tnotes\n")
    got = raw.read_counts(files.read_count_files(spark, str(tmp_path))).collect()
    expected = raw.read_counts(cohort.count_lines(spark)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, expected)))


def test_tsv_and_json_readers(spark, tmp_path):
    sheet = tmp_path / "sheet.tsv"
    sheet.write_text("File ID\tFile Name\tProject ID\tCase ID\tSample ID\tSample Type\n"
                     "f1\tf1.gz\tP1\tc-1\ts-1\tPrimary Tumor \n")
    got = raw.read_sample_sheet(files.read_sample_sheet_file(spark, str(sheet))).collect()
    assert [tuple(r) for r in got] == [("f1", "P1", "c-1", "Primary Tumor ", "s-1")]

    header = ["case_id" if c in ("case_id0", "case_id40") else c for c in schemas.CLINICAL_EXPORT_COLUMNS]
    values = ["c1" if c in ("case_id0", "case_id40") else "'--" for c in schemas.CLINICAL_EXPORT_COLUMNS]
    clin = tmp_path / "clinical.tsv"
    clin.write_text("\t".join(header) + "\n" + "\t".join(values) + "\n")
    row = raw.read_clinical(files.read_clinical_file(spark, str(clin))).first()
    assert row.case_id0 == "c1" and row.case_id40 == "c1" and row.tumor_stage == "'--"

    meta = tmp_path / "metadata.json"
    meta.write_text(json.dumps([{"file_id": "f1", "file_size": 12, "associated_entities": [],
                                 "analysis": {"input_files": [{"file_name": "a.bam", "data_format": "BAM",
                                                               "platform": None, "file_size": 7}]}}],
                               indent=2))
    m = raw.read_metadata(files.read_metadata_file(spark, str(meta))).first()
    assert m.file_id == "f1" and m.associated_entities == [] and m.analysis.input_files[0].file_size == 7


def test_acquire_fetches_verifies_and_retries(spark, tmp_path):
    source = tmp_path / "remote"
    source.mkdir()
    payload = {f"id{i}": f"content {i}\n".encode() for i in range(4)}
    for fid, data in payload.items():
        (source / f"{fid}.gz").write_bytes(data)
    flaky_marker = tmp_path / "flaky-seen"

    def fetcher(file_id, filename):
        if file_id == "id2" and not os.path.exists(flaky_marker):
            open(flaky_marker, "w").close()
            raise OSError("connection reset")
        with open(os.path.join(source, filename), "rb") as fh:
            return fh.read()

    rows = [(fid, f"{fid}.gz", hashlib.md5(d).hexdigest(), str(len(d)), "released") for fid, d in payload.items()]
    rows.append(("id3", "id3.gz", "0" * 32, "9", "live"))             # conflicting repeat of id3
    rows.append(("../x", "x.gz", "1" * 32, "1", "released"))          # unsafe
    manifest = spark.createDataFrame(rows, schemas.MANIFEST_RAW_DDL)
    dest = tmp_path / "tree"
    status = fetch.acquire(spark, manifest, str(dest), fetcher, parallelism=2, retries=1).collect()
    by = {(r.id, r.attempt): r.status for r in status}
    assert by[("id2", 0)] == "failed" and by[("id2", 1)] == "fetched"
    assert all((dest / fid / f"{fid}.gz").read_bytes() == payload[fid] for fid in ("id0", "id1", "id2"))
    assert not (dest / "id3").exists()
    listing = raw.list_downloads(files.list_tree(spark, str(dest)))
    assert sorted(r.id for r in listing.select("id").distinct().collect()) == ["id0", "id1", "id2"]
    assert listing.where(F.col("size") <= 0).count() == 0


def test_metadata_document_with_and_without_a_schema(spark, tmp_path):
    """Two objects made up for the test: one with every field, one with few."""
    whole = {"file_id": "f1", "file_size": 12, "updated_datetime": "2019-03-01T10:20:30.123456Z", "access": "open",
             "associated_entities": [], "archive": {"file_name": 'a "quoted"\nünïcode.tar.gz', "file_size": 5_000_000_000},
             "analysis": {"input_files": [{"file_name": "a.bam", "file_size": 7}, {"platform": "p"}]}}
    document = tmp_path / "metadata.json"
    document.write_text(json.dumps([whole, {"file_id": "f2"}, {"file_id": "f2"}], indent=2, ensure_ascii=False), encoding="utf-8")

    rows = files.read_metadata_document(spark, str(document)).orderBy("file_id").collect()
    assert len(rows) == 3 and set(rows[0].asDict()) == set(whole)
    assert rows[0].archive.asDict() == whole["archive"] and rows[0].associated_entities == []
    assert [f.asDict() for f in rows[0].analysis.input_files] == [
        {"file_name": "a.bam", "file_size": 7, "platform": None}, {"file_name": None, "file_size": None, "platform": "p"}]
    assert rows[0].updated_datetime == whole["updated_datetime"] and rows[1].archive is None

    schema = "file_id string, md5sum string, updated_datetime timestamp, archive struct<file_size: bigint>"
    chosen = files.read_metadata_document(spark, str(document), schema)
    assert chosen.schema.simpleString() == "struct<file_id:string,md5sum:string,updated_datetime:timestamp,archive:struct<file_size:bigint>>"
    first = chosen.where("archive IS NOT NULL").selectExpr("*", "string(updated_datetime) t").first()
    assert (first.md5sum, first.archive.file_size, first.t) == (None, 5_000_000_000, "2019-03-01 10:20:30.123456")

    document.write_text('[{"file_id": "f1"},')
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        files.read_metadata_document(spark, str(document), schema).collect()


def test_count_files_with_hidden_names_and_odd_line_ends(spark, tmp_path):
    for name in ("_a", ".b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.counts.gz").write_bytes(gzip.compress(b"g1\t1\r\ng\r2\t2\n\r\n\ng3"))
        (tmp_path / name / "empty.counts.gz").write_bytes(b"")
    got = raw.read_counts(files.read_count_files(spark, str(tmp_path))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(g, n, i) for i in ("_a", ".b") for g, n in (("g1", 1), ("g\r2", 2), ("g3", None))], key=str)


@pytest.mark.parametrize("address", ["{}", "file://{}"])
def test_fetching_in_pieces_keeps_memory_flat(tmp_path, address):
    dest = address.format(tmp_path / "tree")
    piece, n = b"x" * (1 << 20), 100
    md5 = hashlib.md5(piece * n).hexdigest()
    tracemalloc.start()
    got = fetch._fetch_one(lambda *_: (piece for _ in range(n)), dest, "a", "big", md5, n << 20)
    assert got == ("fetched", n << 20, None)
    assert fetch._fetch_one(lambda *_: b"", dest, "a", "big", md5, n << 20)[0] == "present"
    assert tracemalloc.get_traced_memory()[1] < 30 << 20
    tracemalloc.stop()

    def broken(*_):
        yield piece
        raise ConnectionError("reset")

    with pytest.raises(ConnectionError):
        fetch._fetch_one(broken, dest, "b", "cut", None, None)
    assert [p.name for p in tmp_path.rglob("*") if p.is_file()] == ["big"]
