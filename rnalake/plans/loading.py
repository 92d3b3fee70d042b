"""Reports on the raw inputs: typed reads, download checks and count-file footers.

Each function takes a session and the folder holding the cohort's landed input
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the input tables; the test suite
compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rnalake.operators import downloads as dl
from rnalake.plans.cohort import Cohort

# --------------------------------------------------------------------------- typed reads

#: Manifest with ``size`` as a bigint when it is plain digits.
READ_MANIFEST_SQL = """
SELECT id, filename, md5,
       CASE WHEN regexp_full_match(size, '[0-9]+') THEN TRY_CAST(size AS BIGINT) END AS size,
       state
FROM manifest
"""

#: Long bronze expression rows from count-file lines.
READ_COUNTS_SQL = """
SELECT gene_id,
       CASE WHEN regexp_full_match(count_text, '-?[0-9]+') THEN TRY_CAST(count_text AS INTEGER) END
         AS counts,
       str_split(path, '/')[-2] AS id
FROM count_lines
WHERE suffix(path, '.counts.gz') AND NOT starts_with(gene_id, '_')
"""

#: The five kept sample-sheet columns.
READ_SAMPLE_SHEET_SQL = """
SELECT file_id, project_id, case_id, sample_type, sample_id FROM sample_sheet
"""

#: The clinical export, unchanged.
READ_CLINICAL_SQL = """
SELECT case_id0, case_submitter_id, project_id, age_at_index, days_to_birth, ethnicity, gender,
       race, vital_status, year_of_birth, days_to_death, age_at_diagnosis, ajcc_clinical_m,
       ajcc_clinical_n, ajcc_clinical_stage, ajcc_clinical_t, ajcc_pathologic_m, ajcc_pathologic_n,
       ajcc_pathologic_stage, ajcc_pathologic_t, anaplasia_present, anaplasia_present_type,
       ann_arbor_pathologic_stage, classification_of_tumor, icd_10_code, last_known_disease_status,
       masaoka_stage, morphology, percent_tumor_invasion, primary_diagnosis, synchronous_malignancy,
       tissue_or_organ_of_origin, tumor_focality, tumor_grade, tumor_stage, category, classification,
       entity_id, entity_type, treatment_or_therapy, case_id40, treatment_type
FROM clinical
"""

#: Non-empty files of the download tree keyed by their parent directory.
LIST_DOWNLOADS_SQL = """
SELECT str_split(path, '/')[-2] AS id, str_split(path, '/')[-1] AS name, path, length AS size
FROM downloads WHERE length > 0
"""

#: Manifest ids with no non-empty file in a directory of that name.
MISSING_FILES_SQL = f"""
SELECT DISTINCT id FROM manifest
WHERE id NOT IN (SELECT id FROM ({LIST_DOWNLOADS_SQL}) WHERE id IS NOT NULL)
"""

#: Download status of each distinct requested (id, filename, size).
DOWNLOAD_STATUS_SQL = """
WITH wanted AS (SELECT DISTINCT id, filename, size FROM manifest),
f AS (SELECT w.id, w.filename, w.size, min_by(d.length, d.path) AS f_len
      FROM wanted w JOIN downloads d ON suffix(d.path, '/' || w.id || '/' || w.filename)
      GROUP BY ALL),
p AS (SELECT w.id, w.filename, w.size, min_by(d.length, d.path) AS p_len
      FROM wanted w JOIN downloads d ON suffix(d.path, '/' || w.id || '/' || w.filename || '.partial')
      GROUP BY ALL)
SELECT w.id, w.filename, w.size,
       CASE WHEN f_len > 0 AND regexp_full_match(w.size, '[0-9]+')
                 AND f_len = TRY_CAST(w.size AS BIGINT) THEN 'ok'
            WHEN f_len > 0 THEN 'size_mismatch'
            WHEN f_len = 0 THEN 'empty'
            WHEN p_len IS NOT NULL THEN 'partial'
            ELSE 'missing' END AS status,
       coalesce(f_len, p_len) AS length
FROM wanted w
LEFT JOIN f ON f.id IS NOT DISTINCT FROM w.id AND f.filename IS NOT DISTINCT FROM w.filename
           AND f.size IS NOT DISTINCT FROM w.size
LEFT JOIN p ON p.id IS NOT DISTINCT FROM w.id AND p.filename IS NOT DISTINCT FROM w.filename
           AND p.size IS NOT DISTINCT FROM w.size
"""

#: Every manifest row with the first failing check.
VALIDATE_MANIFEST_SQL = """
WITH c AS (
  SELECT id AS cid, count(DISTINCT (filename, md5, size, state)) > 1 AS conflict
  FROM manifest GROUP BY id
)
SELECT id, filename, md5, size, state, reason IS NULL AS accepted, reason
FROM (
  SELECT m.*,
         CASE WHEN contains(m.id, '/') OR contains(m.id, '\\') OR contains(m.id, '..')
                OR contains(m.filename, '/') OR contains(m.filename, '\\')
                OR contains(m.filename, '..') THEN 'unsafe_path'
              WHEN m.md5 IS NULL OR NOT regexp_full_match(m.md5, '[0-9a-f]{32}') THEN 'bad_md5'
              WHEN m.size IS NULL OR NOT regexp_full_match(m.size, '[0-9]+') THEN 'bad_size'
              WHEN c.conflict THEN 'conflicting_id'
         END AS reason
  FROM manifest m LEFT JOIN c ON c.cid IS NOT DISTINCT FROM m.id
)
"""

#: Per count file: gene lines, assigned total and the summary-line values.
COUNT_FILE_SUMMARIES_SQL = """
WITH l AS (
  SELECT path, gene_id,
         CASE WHEN regexp_full_match(count_text, '-?[0-9]+') THEN TRY_CAST(count_text AS BIGINT) END
           AS v
  FROM count_lines WHERE suffix(path, '.counts.gz')
)
SELECT str_split(path, '/')[-2] AS id, path,
       CAST(count(*) FILTER (WHERE NOT starts_with(gene_id, '_')) AS BIGINT) AS n_genes,
       CAST(coalesce(sum(v) FILTER (WHERE NOT starts_with(gene_id, '_')), 0) AS BIGINT) AS assigned,
       max(v) FILTER (WHERE gene_id = '__no_feature') AS no_feature,
       max(v) FILTER (WHERE gene_id = '__ambiguous') AS ambiguous,
       max(v) FILTER (WHERE gene_id = '__too_low_aQual') AS too_low_aqual,
       max(v) FILTER (WHERE gene_id = '__not_aligned') AS not_aligned,
       max(v) FILTER (WHERE gene_id = '__alignment_not_unique') AS alignment_not_unique
FROM l GROUP BY path
"""


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The download manifest with ``size`` typed as bigint."""
    return Cohort(spark, source_dir).manifest


def read_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long bronze expression rows ``gene_id, counts, id``."""
    return Cohort(spark, source_dir).counts


def read_sample_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sample-sheet columns."""
    return Cohort(spark, source_dir).sample_sheet


def read_clinical(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide clinical export as strings."""
    return Cohort(spark, source_dir).clinical


def read_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested per-file metadata records."""
    return Cohort(spark, source_dir).metadata


def list_downloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-empty downloaded files keyed by the directory naming their file id."""
    return Cohort(spark, source_dir).listing


def missing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest ids a second fetch pass must retry."""
    cohort = Cohort(spark, source_dir)
    return dl.missing_files(cohort.manifest, cohort.listing)


def download_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of each requested file: ok, size_mismatch, empty, partial or missing."""
    cohort = Cohort(spark, source_dir)
    return dl.download_status(cohort.manifest_raw, cohort.downloads)


def count_file_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary-line values and assigned totals of every count file."""
    return dl.count_file_summaries(Cohort(spark, source_dir).count_lines)
