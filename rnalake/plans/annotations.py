"""Reports on sample annotations: file-case pairs, clinical rows, the annotation joins.

Each function takes a session and the folder of landed input tables.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the input tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake import schemas
from rnalake.operators import annotations as ann
from rnalake.operators import downloads as dl
from rnalake.plans.cohort import Cohort
from rnalake.plans.profiles import PACK_PROFILES_SQL

_CLIN = ", ".join(schemas.CLINICAL_COLUMNS)
_META_COLS = ", ".join(schemas.CLINICAL_META_COLUMNS)

#: Distinct (file, case) pairs of the metadata's associated entities.
FILE_CASES_SQL = """
SELECT DISTINCT file_id, e.case_id AS case_id
FROM (SELECT file_id, unnest(associated_entities) AS e FROM file_metadata)
"""

#: The 36 analysis columns of the clinical export, each distinct row once.
DISTINCT_CLINICAL_SQL = f"SELECT DISTINCT {_CLIN} FROM clinical"

#: Distinct clinical rows joined to files through their cases.
LINK_CLINICAL_SQL = f"""
SELECT d.*, fc.file_id
FROM ({DISTINCT_CLINICAL_SQL}) d JOIN ({FILE_CASES_SQL}) fc ON d.case_id0 = fc.case_id
"""

#: The silver sample-annotation table.
CLINICAL_META_SQL = f"""
SELECT {_META_COLS} FROM (
  SELECT l.*, s.case_id, s.sample_type, s.sample_id
  FROM ({LINK_CLINICAL_SQL}) l
  JOIN sample_sheet s ON l.file_id = s.file_id AND l.project_id = s.project_id
)
"""

#: Profiles joined to the label columns of their annotation rows.
BUILD_GOLD_SQL = f"""
SELECT p.id, p.norm_counts_arr, p.gene_id, p.counts_arr, {", ".join("m." + c for c in schemas.LABEL_COLUMNS)}
FROM ({PACK_PROFILES_SQL}) p JOIN ({CLINICAL_META_SQL}) m ON p.id = m.file_id
"""

#: Cases whose distinct clinical rows still disagree, and in which columns.
CLINICAL_CONFLICTS_SQL = f"""
SELECT case_id0, count(*) AS n_versions,
       list_filter([{", ".join(
           f"CASE WHEN count(DISTINCT coalesce({c}, chr(0) || 'null')) > 1 THEN '{c}' END"
           for c in schemas.CLINICAL_COLUMNS if c != "case_id0")}], lambda x: x IS NOT NULL)
         AS differing_columns
FROM ({DISTINCT_CLINICAL_SQL}) GROUP BY case_id0 HAVING count(*) >= 2
"""

#: The first annotation step each profiled file fails.
ANNOTATION_LOSSES_SQL = f"""
WITH p AS (SELECT DISTINCT str_split(path, '/')[-2] AS id FROM count_lines
           WHERE suffix(path, '.counts.gz') AND NOT starts_with(gene_id, '_')),
fc AS ({FILE_CASES_SQL}), l AS ({LINK_CLINICAL_SQL}), cm AS ({CLINICAL_META_SQL})
SELECT p.id,
       CASE WHEN p.id NOT IN (SELECT file_id FROM fc WHERE file_id IS NOT NULL) THEN 'no_metadata'
            WHEN p.id NOT IN (SELECT file_id FROM l WHERE file_id IS NOT NULL) THEN 'no_clinical'
            WHEN p.id NOT IN (SELECT file_id FROM sample_sheet WHERE file_id IS NOT NULL)
              THEN 'no_sample_sheet'
            WHEN p.id NOT IN (SELECT file_id FROM cm WHERE file_id IS NOT NULL) THEN 'project_mismatch'
            ELSE 'annotated' END AS stage,
       (SELECT count(*) FROM cm WHERE cm.file_id = p.id) AS n_gold_rows
FROM p
"""

#: Frequency tables of files per case and cases per file.
FILES_PER_CASE_SQL = f"""
WITH fc AS (SELECT * FROM ({FILE_CASES_SQL}) WHERE case_id IS NOT NULL)
SELECT 'files_per_case' AS kind, n, count(*) AS n_items
FROM (SELECT case_id, count(DISTINCT file_id) AS n FROM fc GROUP BY case_id) GROUP BY n
UNION ALL
SELECT 'cases_per_file' AS kind, n, count(*) AS n_items
FROM (SELECT file_id, count(DISTINCT case_id) AS n FROM fc GROUP BY file_id) GROUP BY n
"""

#: Distinct annotated files per project and sample type.
SAMPLE_TYPES_PER_PROJECT_SQL = f"""
SELECT project_id, sample_type, count(DISTINCT file_id) AS n_files
FROM ({CLINICAL_META_SQL}) GROUP BY project_id, sample_type
"""

#: One row per aligned input file of any metadata record.
INPUT_FILES_SQL = """
SELECT f.data_format, f.platform, f.file_size
FROM (SELECT unnest(analysis.input_files) AS f FROM file_metadata)
"""

#: Count, total and mean size of distinct aligned inputs per format and platform.
INPUT_SIZE_BY_PLATFORM_SQL = """
WITH d AS (SELECT DISTINCT f.file_name, f.data_format, f.platform, f.file_size
           FROM (SELECT unnest(analysis.input_files) AS f FROM file_metadata))
SELECT data_format, platform, count(*) AS n_inputs, CAST(sum(file_size) AS BIGINT) AS total_size,
       avg(file_size) AS mean_size
FROM d GROUP BY data_format, platform
"""

#: Clinical rows per project, largest first.
ROWS_PER_PROJECT_SQL = """
SELECT project_id, count(*) AS total_samples FROM clinical
GROUP BY project_id ORDER BY total_samples DESC, project_id NULLS FIRST
"""

#: Distinct gold files per value of each label column.
LABEL_COUNTS_SQL = f"""
WITH g AS (SELECT DISTINCT m.file_id AS id, {", ".join("m." + c for c in schemas.LABEL_COLUMNS[1:])}
           FROM ({CLINICAL_META_SQL}) m
           WHERE m.file_id IN (SELECT str_split(path, '/')[-2] FROM count_lines
                               WHERE suffix(path, '.counts.gz') AND NOT starts_with(gene_id, '_')))
{" UNION ALL ".join(
    f"SELECT '{c}' AS label_column, {c} AS label_value, count(DISTINCT id) AS n_files FROM g GROUP BY {c}"
    for c in schemas.LABEL_COLUMNS[1:])}
"""

#: Mean assigned and unassigned reads of each project's files.
PROJECT_LIBRARY_DEPTH_SQL = f"""
WITH s AS (
  SELECT str_split(path, '/')[-2] AS id,
         sum(CASE WHEN NOT starts_with(gene_id, '_') AND regexp_full_match(count_text, '-?[0-9]+')
                  THEN TRY_CAST(count_text AS BIGINT) END) AS assigned_raw,
         max(CASE WHEN gene_id = '__no_feature' AND regexp_full_match(count_text, '-?[0-9]+')
                  THEN TRY_CAST(count_text AS BIGINT) END) AS no_feature
  FROM count_lines WHERE suffix(path, '.counts.gz') GROUP BY path
),
per_id AS (SELECT id, sum(coalesce(assigned_raw, 0)) AS assigned, sum(no_feature) AS no_feature
           FROM s GROUP BY id),
pairs AS (SELECT DISTINCT file_id AS id, project_id FROM ({CLINICAL_META_SQL}))
SELECT pairs.project_id, count(*) AS n_files, avg(assigned) AS mean_assigned,
       avg(no_feature) AS mean_no_feature
FROM pairs JOIN per_id ON pairs.id = per_id.id GROUP BY pairs.project_id
"""


def file_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (file, case) pairs named by the file metadata."""
    return Cohort(spark, source_dir).file_cases


def distinct_clinical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clinical rows over the 36 analysis columns."""
    return Cohort(spark, source_dir).distinct_clinical


def case_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One analysis-ready record per case, with the columns named in which its rows disagree."""
    return ann.case_records(Cohort(spark, source_dir).clinical)


def clinical_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases whose clinical rows still disagree after projection."""
    return ann.clinical_conflicts(Cohort(spark, source_dir).distinct_clinical)


def link_clinical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clinical rows with the file ids of their cases."""
    return Cohort(spark, source_dir).linked


def clinical_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver sample-annotation table."""
    return Cohort(spark, source_dir).clinical_meta


def gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles joined to their label columns (the gold table, not stored)."""
    return Cohort(spark, source_dir).gold


def annotation_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each profiled file, where it drops out of annotation."""
    c = Cohort(spark, source_dir)
    ids = c.counts.select("id").distinct()
    return ann.annotation_losses(ids, c.file_cases, c.linked, c.sample_sheet, c.clinical_meta)


def files_per_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency tables of files per case and cases per file."""
    return ann.files_per_case(Cohort(spark, source_dir).file_cases)


def sample_types_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct annotated files per project and sample type."""
    return ann.sample_types_per_project(Cohort(spark, source_dir).clinical_meta)


def input_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aligned read files behind each count file."""
    return ann.input_files(Cohort(spark, source_dir).metadata)


def input_size_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of distinct aligned inputs per format and platform."""
    return ann.input_size_by_platform(Cohort(spark, source_dir).metadata)


def approx_cases_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cases per project."""
    return ann.approx_cases_per_project(Cohort(spark, source_dir).clinical)


def rows_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clinical rows per project, largest first."""
    return ann.rows_per_project(Cohort(spark, source_dir).clinical)


def label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct gold files per value of each label column.

    Only ids and labels are needed, so the gold rows are formed from the
    annotation rows of profiled files instead of joining whole profiles.
    """
    c = Cohort(spark, source_dir)
    profiled = c.counts.select(F.col("id").alias("file_id")).distinct()
    labels = ann.select_labels(c.clinical_meta).join(profiled, "file_id", "left_semi")
    return ann.label_counts(labels.withColumn("id", F.col("file_id")))


def project_library_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean assigned and unassigned reads of each project's files."""
    c = Cohort(spark, source_dir)
    per_id = (dl.count_file_summaries(c.count_lines).groupBy("id")
              .agg(F.sum("assigned").alias("assigned"), F.sum("no_feature").alias("no_feature")))
    pairs = c.clinical_meta.select(F.col("file_id").alias("id"), "project_id").distinct()
    return (pairs.join(per_id, "id", "inner").groupBy("project_id")
            .agg(F.count("*").alias("n_files"), F.avg("assigned").alias("mean_assigned"),
                 F.avg("no_feature").alias("mean_no_feature")))
