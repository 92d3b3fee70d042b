"""Column lists and schemas of the raw inputs and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: Manifest columns, with ``size`` as the text found in the tab-separated file.
MANIFEST_RAW_DDL = "id string, filename string, md5 string, size string, state string"

#: The five sample-sheet columns kept by the loader, in output order.
SAMPLE_SHEET_COLUMNS = ["file_id", "project_id", "case_id", "sample_type", "sample_id"]

#: Headers of those columns in the portal's tab-separated export.
SAMPLE_SHEET_HEADERS = {
    "File ID": "file_id",
    "Project ID": "project_id",
    "Case ID": "case_id",
    "Sample Type": "sample_type",
    "Sample ID": "sample_id",
}

#: All 42 columns of the wide clinical export, in file order.  The export has two
#: ``case_id`` headers; Spark's CSV reader suffixes repeats with their position,
#: which gives ``case_id0`` and ``case_id40``.
CLINICAL_EXPORT_COLUMNS = [
    "case_id0", "case_submitter_id", "project_id", "age_at_index", "days_to_birth",
    "ethnicity", "gender", "race", "vital_status", "year_of_birth", "days_to_death",
    "age_at_diagnosis", "ajcc_clinical_m", "ajcc_clinical_n", "ajcc_clinical_stage",
    "ajcc_clinical_t", "ajcc_pathologic_m", "ajcc_pathologic_n", "ajcc_pathologic_stage",
    "ajcc_pathologic_t", "anaplasia_present", "anaplasia_present_type",
    "ann_arbor_pathologic_stage", "classification_of_tumor", "icd_10_code",
    "last_known_disease_status", "masaoka_stage", "morphology", "percent_tumor_invasion",
    "primary_diagnosis", "synchronous_malignancy", "tissue_or_organ_of_origin",
    "tumor_focality", "tumor_grade", "tumor_stage", "category", "classification",
    "entity_id", "entity_type", "treatment_or_therapy", "case_id40", "treatment_type",
]

#: The export's columns that hold whole numbers, and those that describe a treatment.
CLINICAL_NUMBERS = ["age_at_index", "days_to_birth", "year_of_birth", "days_to_death", "age_at_diagnosis"]
TREATMENT_COLUMNS = ["treatment_type", "treatment_or_therapy"]

#: The 36 demographic, staging and diagnosis columns kept for analysis, in order.
CLINICAL_COLUMNS = [
    "case_id0", "project_id",
    "ethnicity", "gender", "race", "vital_status", "year_of_birth", "age_at_diagnosis",
    "ajcc_clinical_m", "ajcc_clinical_n", "ajcc_clinical_stage", "ajcc_clinical_t",
    "ajcc_pathologic_m", "ajcc_pathologic_n", "ajcc_pathologic_stage", "ajcc_pathologic_t",
    "anaplasia_present", "anaplasia_present_type", "ann_arbor_pathologic_stage",
    "case_id40", "case_submitter_id", "category", "classification", "entity_id", "entity_type",
    "classification_of_tumor", "icd_10_code", "masaoka_stage", "morphology",
    "percent_tumor_invasion",
    "primary_diagnosis", "synchronous_malignancy", "tissue_or_organ_of_origin",
    "tumor_focality", "tumor_grade", "tumor_stage",
]

#: The 14 columns a point of the sample map can be labelled by, in order.
LABEL_COLUMNS = [
    "file_id", "project_id", "ethnicity", "gender", "race", "category", "classification",
    "classification_of_tumor", "icd_10_code", "masaoka_stage", "primary_diagnosis",
    "tissue_or_organ_of_origin", "tumor_grade", "tumor_stage",
]

#: Column order of the silver sample-annotation table (40 columns).
CLINICAL_META_COLUMNS = (
    ["file_id", "project_id"]
    + [c for c in CLINICAL_COLUMNS if c != "project_id"]
    + ["case_id", "sample_type", "sample_id"]
)

#: Column order of the silver profile table.
PROFILE_COLUMNS = ["id", "norm_counts_arr", "gene_id", "counts_arr"]

#: Column order of the gold table.
GOLD_COLUMNS = PROFILE_COLUMNS + LABEL_COLUMNS

#: Summary lines written at the foot of every count file, by gene id, with the
#: output column each one feeds.
SUMMARY_LINES = {
    "__no_feature": "no_feature",
    "__ambiguous": "ambiguous",
    "__too_low_aQual": "too_low_aqual",
    "__not_aligned": "not_aligned",
    "__alignment_not_unique": "alignment_not_unique",
}

ENTITY = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_submitter_id", T.StringType()),
    T.StructField("entity_type", T.StringType()),
])

INPUT_FILE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("data_format", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("file_size", T.LongType()),
])

#: Nested per-file metadata, as the portal exports it.
METADATA_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("md5sum", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("data_format", T.StringType()),
    T.StructField("updated_datetime", T.TimestampType()),
    T.StructField("associated_entities", T.ArrayType(ENTITY)),
    T.StructField("analysis", T.StructType([
        T.StructField("analysis_id", T.StringType()),
        T.StructField("workflow_type", T.StringType()),
        T.StructField("input_files", T.ArrayType(INPUT_FILE)),
    ])),
])

METADATA_COLUMNS = [f.name for f in METADATA_SCHEMA.fields]

#: One line of a count file: the file's path and its two tab-separated fields.
COUNT_LINE_DDL = "path string, line_no int, gene_id string, count_text string"
