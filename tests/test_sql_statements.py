"""Every report with an exact result equals its DuckDB statement, on the regular and the odd cohort."""

from __future__ import annotations

import pytest

from rnalake.plans import annotations, jobs, loading, profiles

from .conftest import duck_views
from .helpers import as_multiset

CASES = [
    (loading.read_manifest, loading.READ_MANIFEST_SQL),
    (loading.read_counts, loading.READ_COUNTS_SQL),
    (loading.read_sample_sheet, loading.READ_SAMPLE_SHEET_SQL),
    (loading.read_clinical, loading.READ_CLINICAL_SQL),
    (loading.list_downloads, loading.LIST_DOWNLOADS_SQL),
    (loading.missing_files, loading.MISSING_FILES_SQL),
    (loading.download_status, loading.DOWNLOAD_STATUS_SQL),
    (loading.count_file_summaries, loading.COUNT_FILE_SUMMARIES_SQL),
    (profiles.file_moments, profiles.FILE_MOMENTS_SQL),
    (profiles.standardize_counts, profiles.STANDARDIZE_COUNTS_SQL),
    (profiles.pack_profiles, profiles.PACK_PROFILES_SQL),
    (profiles.probe_profiles, profiles.PROBE_PROFILES_SQL),
    (profiles.profile_summary, profiles.PROFILE_SUMMARY_SQL),
    (jobs.invalid_profiles, profiles.INVALID_PROFILES_SQL),
    (profiles.duplicate_profiles, profiles.DUPLICATE_PROFILES_SQL),
    (profiles.gene_stats, profiles.GENE_STATS_SQL),
    (profiles.top_genes_per_file, profiles.TOP_GENES_PER_FILE_SQL),
    (annotations.file_cases, annotations.FILE_CASES_SQL),
    (annotations.distinct_clinical, annotations.DISTINCT_CLINICAL_SQL),
    (annotations.clinical_conflicts, annotations.CLINICAL_CONFLICTS_SQL),
    (annotations.link_clinical, annotations.LINK_CLINICAL_SQL),
    (annotations.clinical_meta, annotations.CLINICAL_META_SQL),
    (annotations.annotation_losses, annotations.ANNOTATION_LOSSES_SQL),
    (annotations.files_per_case, annotations.FILES_PER_CASE_SQL),
    (annotations.sample_types_per_project, annotations.SAMPLE_TYPES_PER_PROJECT_SQL),
    (annotations.input_files, annotations.INPUT_FILES_SQL),
    (annotations.input_size_by_platform, annotations.INPUT_SIZE_BY_PLATFORM_SQL),
    (annotations.rows_per_project, annotations.ROWS_PER_PROJECT_SQL),
    (annotations.label_counts, annotations.LABEL_COUNTS_SQL),
    (annotations.project_library_depth, annotations.PROJECT_LIBRARY_DEPTH_SQL),
    (jobs.validate_manifest, loading.VALIDATE_MANIFEST_SQL),
    (jobs.preview_table, jobs.PREVIEW_TABLE_SQL),
    (jobs.table_summary, jobs.TABLE_SUMMARY_SQL),
    (jobs.build_bronze, jobs.BUILD_BRONZE_SQL),
    (jobs.build_silver, jobs.BUILD_SILVER_SQL),
    (jobs.build_gold, annotations.BUILD_GOLD_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cohort(request, data_root):
    source = f"{data_root}/{request.param}"
    return source, duck_views(source)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, cohort, query, sql):
    source, con = cohort
    got = query(spark, source).collect()
    expected = con.execute(sql).fetchall()
    assert as_multiset(got) == as_multiset(expected)


def test_rows_per_project_order(spark, data_root):
    rows = annotations.rows_per_project(spark, f"{data_root}/sf0.01").collect()
    keys = [(-r.total_samples, r.project_id or "") for r in rows]
    assert keys == sorted(keys)
