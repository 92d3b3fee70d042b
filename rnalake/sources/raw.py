"""Loaders for the raw cohort inputs.

Two kinds of input carry the same information:

* the portal's files as they land on storage (tab-separated manifest, sample
  sheet and clinical export, gzipped count files, a JSON metadata document),
  read by :mod:`rnalake.sources.files`;
* the same content already landed as Parquet tables (``manifest``,
  ``downloads``, ``count_lines``, ``sample_sheet``, ``clinical``,
  ``file_metadata``), read by :func:`load`.

Either way the functions here turn them into the typed bronze shapes, so every
later step runs unchanged on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake import schemas
from rnalake.functions import file_name, parent_name, parse_digits, parse_int

RAW_TABLES = ("manifest", "downloads", "count_lines", "sample_sheet", "clinical",
              "file_metadata")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed input table, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_manifest(manifest: DataFrame) -> DataFrame:
    """The download manifest with its declared types applied.

    ``size`` becomes a bigint when it is plain ASCII digits and NULL otherwise
    (empty, padded, signed, ``NaN``).  Rows and repeated ids are all kept.
    """
    return manifest.select(
        "id", "filename", "md5", parse_digits("size").alias("size"), "state")


def read_counts(count_lines: DataFrame, keep_path: bool = False) -> DataFrame:
    """Long bronze expression rows ``gene_id, counts, id`` from count-file lines.

    Only files named ``*.counts.gz`` contribute, which leaves out interrupted
    ``.partial`` downloads and stray text files.  Summary lines (gene ids
    starting with ``_``) are dropped.  ``counts`` is NULL unless the text is a
    signed integer that fits in 32 bits.  ``id`` is the parent directory name,
    so several count files in one directory (replicate runs) share one id.
    ``keep_path`` adds the source file's path, for merges that replace files.
    """
    extra = ["path"] if keep_path else []
    return (count_lines
            .where(F.col("path").endswith(".counts.gz") & ~F.col("gene_id").startswith("_"))
            .select("gene_id", parse_int("count_text").alias("counts"),
                    parent_name("path").alias("id"), *extra))


def read_sample_sheet(sheet: DataFrame) -> DataFrame:
    """The five sample-sheet columns used downstream, values unchanged."""
    return sheet.select(*schemas.SAMPLE_SHEET_COLUMNS)


def read_clinical(clinical: DataFrame) -> DataFrame:
    """The wide clinical export, all 42 string columns in export order."""
    return clinical.select(*schemas.CLINICAL_EXPORT_COLUMNS)


def read_metadata(metadata: DataFrame) -> DataFrame:
    """Nested per-file metadata, the eight fields of the export unchanged."""
    return metadata.select(*schemas.METADATA_COLUMNS)


def list_downloads(downloads: DataFrame) -> DataFrame:
    """One row per non-empty file of the download tree: ``id, name, path, size``.

    ``id`` is the parent directory name.  Zero-length files count as not
    downloaded.  Every kind of file is listed, not only count files.
    """
    return (downloads.where(F.col("length") > 0)
            .select(parent_name("path").alias("id"), file_name("path").alias("name"),
                    "path", F.col("length").alias("size")))
