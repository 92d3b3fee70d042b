"""Readers for the portal's files as they land on shared storage.

Each reader returns the same shape as the corresponding landed table, so the
typed loaders in :mod:`rnalake.sources.raw` apply to both.  Schemas are given
explicitly, so no extra pass over the data is made; only a metadata document read without
a schema has its types inferred.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rnalake import schemas
from rnalake.sources import storage


def _tsv(spark: SparkSession, header: bool = True):
    return (spark.read.option("sep", "\t").option("header", header)
            .option("mode", "PERMISSIVE"))


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated download manifest, every column as text."""
    return _tsv(spark).schema(schemas.MANIFEST_RAW_DDL).csv(path)


def read_count_files(spark: SparkSession, root: str, pattern: str = "*.counts.gz", parallelism: int = 1_000) -> DataFrame:
    """Lines of every gzipped count file below ``root`` as ``path, gene_id, count_text``.

    ``pattern`` filters file names.  Lines end with LF or CRLF, empty ones are left out, and
    tabs separate the two fields; quotation marks are ordinary characters.  The driver
    lists the names directly below ``root`` (the file ids), and up to ``parallelism`` tasks list
    and read what lies below them in pieces of bounded size.  Spark's own readers aren't used because they
    skip names that start with '_' or '.', which are valid ids.
    """
    store, top = storage.opened(root)
    names = [(f.path,) for f in store.get_file_info(fs.FileSelector(top))]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = storage.opened(root)
        for entry in chain.from_iterable(b["entry"].to_pylist() for b in batches):
            for file in storage.files_below(store, entry, pattern):
                for lines in storage.text_lines(storage.chunks(store, file.path, "gzip")):
                    yield pa.RecordBatch.from_pydict({"path": pa.array([file.path] * len(lines), pa.string()), "line": lines})

    entries = spark.createDataFrame(names, "entry string").repartition(max(1, min(parallelism, len(names))))
    lines = entries.mapInArrow(read, "path string, line string")
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), "\t")
    return (lines.select("path", fields.alias("f")).where(F.array_join("f", "\t") != "")
            .select("path", F.get("f", 0).alias("gene_id"), F.get("f", 1).alias("count_text")))


def read_sample_sheet_file(spark: SparkSession, path: str) -> DataFrame:
    """The portal's sample sheet, with headers such as ``File ID`` in snake case."""
    sheet = _tsv(spark).option("inferSchema", False).csv(path)
    renamed = {h: h.strip().lower().replace(" ", "_") for h in sheet.columns}
    return sheet.withColumnsRenamed(renamed)


def read_clinical_file(spark: SparkSession, path: str) -> DataFrame:
    """The wide clinical export, all strings.

    The export repeats the ``case_id`` header; Spark names the copies after
    their positions (``case_id0``, ``case_id40``), which is what later steps use.
    """
    return _tsv(spark).option("inferSchema", False).csv(path)


def read_metadata_document(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """One row per object of a metadata document, a JSON array that may span many lines.

    With a ``schema``, exactly its fields are returned with its types.  Without one, every
    field that any object holds is returned, nested ones included: whole numbers as bigint,
    texts, times among them, as text.  Inferring the types reads the document a second time.  A missing
    field is NULL and an empty list stays empty.  Times without a zone are UTC.

    A text that isn't valid JSON, or a value that doesn't fit its type, fails the read.  ``path`` may
    also name a folder of documents; each is read by one task, so a very large export should come in several.
    """
    reader = spark.read.option("multiLine", True).option("mode", "FAILFAST").option("timeZone", "UTC")
    return (reader.schema(schema) if schema is not None else reader).json(path)


def read_metadata_file(spark: SparkSession, path: str) -> DataFrame:
    """The usual eight fields of a metadata document."""
    return read_metadata_document(spark, path, schemas.METADATA_SCHEMA)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """The download tree as ``path, length, modification_time`` rows.

    Uses the ``binaryFile`` source without selecting ``content``, so only file
    metadata is read.  It omits zero-length files and empty directories, which
    therefore count as not downloaded.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", "length", "modificationTime")
            .withColumnRenamed("modificationTime", "modification_time"))
