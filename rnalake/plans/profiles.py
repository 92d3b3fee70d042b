"""Reports on expression profiles: moments, z-scores, packed profiles and their checks.

Each function takes a session and the folder of landed input tables.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the input tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rnalake.operators import profiles as prof
from rnalake.plans.cohort import Cohort
from rnalake.plans.loading import READ_COUNTS_SQL

#: Mean and sample deviation of each file's counts.
FILE_MOMENTS_SQL = f"""
SELECT id, count(counts) AS n, avg(counts) AS mean, stddev_samp(counts) AS sd
FROM ({READ_COUNTS_SQL}) GROUP BY id
"""

#: Every count with its within-file z-score.
STANDARDIZE_COUNTS_SQL = f"""
WITH c AS ({READ_COUNTS_SQL}),
m AS (SELECT id, avg(counts) AS mean, stddev_samp(counts) AS sd FROM c GROUP BY id)
SELECT c.gene_id, c.counts, c.id, (c.counts - m.mean) / nullif(m.sd, 0) AS counts_stand
FROM c LEFT JOIN m ON c.id = m.id
"""

#: One profile row per file, arrays ordered by gene id then count (NULL first).
PACK_PROFILES_SQL = f"""
SELECT id,
       list(counts_stand ORDER BY gene_id, counts NULLS FIRST) AS norm_counts_arr,
       list(gene_id ORDER BY gene_id, counts NULLS FIRST) AS gene_id,
       list(counts ORDER BY gene_id, counts NULLS FIRST) AS counts_arr
FROM ({STANDARDIZE_COUNTS_SQL}) GROUP BY id
"""

#: Values at positions 0, 10, 20 and 30 of each profile.
PROBE_PROFILES_SQL = f"""
SELECT id, counts_arr[1] AS c0, counts_arr[11] AS c10, counts_arr[21] AS c20,
       counts_arr[31] AS c30, norm_counts_arr[1] AS z0, norm_counts_arr[11] AS z10,
       norm_counts_arr[21] AS z20, norm_counts_arr[31] AS z30
FROM ({PACK_PROFILES_SQL})
"""

#: Length and maxima of each profile.
PROFILE_SUMMARY_SQL = f"""
SELECT id, CAST(len(counts_arr) AS INTEGER) AS n_genes, list_max(counts_arr) AS max_count,
       list_max(norm_counts_arr) AS max_z
FROM ({PACK_PROFILES_SQL})
"""

#: Profiles that cannot be embedded, with the reason.
INVALID_PROFILES_SQL = f"""
WITH p AS ({PACK_PROFILES_SQL}),
ref AS (SELECT gene_id AS ref FROM p GROUP BY gene_id ORDER BY count(*) DESC, gene_id LIMIT 1)
SELECT id,
       CASE WHEN p.gene_id <> ref.ref THEN 'gene_list' ELSE 'null_value' END AS reason,
       CAST(len(p.gene_id) AS INTEGER) AS n_genes
FROM p, ref
WHERE p.gene_id <> ref.ref OR list_contains(list_transform(norm_counts_arr, lambda x: x IS NULL), true)
"""

#: Files whose gene and count arrays equal another file's.
DUPLICATE_PROFILES_SQL = f"""
WITH p AS ({PACK_PROFILES_SQL}),
g AS (SELECT gene_id, counts_arr, min(id) AS group_id, count(*) AS group_size
      FROM p GROUP BY gene_id, counts_arr HAVING count(*) >= 2)
SELECT p.id, g.group_id, g.group_size
FROM p JOIN g ON p.gene_id = g.gene_id AND p.counts_arr IS NOT DISTINCT FROM g.counts_arr
"""

#: Per-gene file count, mean count, mean z-score and share of zeros.
GENE_STATS_SQL = f"""
SELECT gene_id,
       count(DISTINCT id) FILTER (WHERE counts IS NOT NULL) AS n_files,
       avg(counts) AS mean_count, avg(counts_stand) AS mean_z,
       avg(CASE WHEN counts IS NULL THEN NULL WHEN counts = 0 THEN 1.0 ELSE 0.0 END)
         AS zero_fraction
FROM ({STANDARDIZE_COUNTS_SQL}) GROUP BY gene_id
"""

#: The ten highest z-scores of each file.
TOP_GENES_PER_FILE_SQL = f"""
SELECT id, CAST(rank AS INTEGER) AS rank, gene_id, counts, counts_stand FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY counts_stand DESC, gene_id, counts) AS rank
  FROM ({STANDARDIZE_COUNTS_SQL}) WHERE counts_stand IS NOT NULL
) WHERE rank <= 10
"""


def file_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    """``id, n, mean, sd`` of each file's counts."""
    return prof.file_moments(Cohort(spark, source_dir).counts)


def standardize_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every count with its z-score within its own file."""
    return Cohort(spark, source_dir).standardized


def pack_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per file with three parallel arrays ordered by gene id."""
    return Cohort(spark, source_dir).profiles


def probe_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and standardized values at positions 0, 10, 20, 30 of every profile."""
    return prof.probe_profiles(Cohort(spark, source_dir).profiles)


def profile_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genes measured and the largest raw and standardized value of each profile."""
    return prof.profile_summary(Cohort(spark, source_dir).counts)


def duplicate_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files whose count profiles are identical."""
    return prof.duplicate_profiles(Cohort(spark, source_dir).profiles)


def gene_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per gene: files measuring it, mean count, mean z-score, share of zeros."""
    return prof.gene_stats(Cohort(spark, source_dir).standardized)


def top_genes_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most over-expressed genes of each file."""
    return prof.top_genes_per_file(Cohort(spark, source_dir).standardized)


def count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each file's counts."""
    return prof.count_quantiles(Cohort(spark, source_dir).counts)


def approx_gene_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of files detecting each gene."""
    return prof.approx_gene_detection(Cohort(spark, source_dir).counts)
