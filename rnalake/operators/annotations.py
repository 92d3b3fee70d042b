"""Sample annotations: metadata unnesting, clinical de-duplication and the annotation joins.

The joins are plain equi-joins.  The annotation side tables hold one row per
file or case, so Spark's adaptive execution turns them into broadcasts when
their measured size is small and keeps shuffle joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnalake import schemas
from rnalake.functions.parsing import parse_int
from rnalake.operators.sizing import bounded_broadcast


def file_cases(metadata: DataFrame) -> DataFrame:
    """Distinct ``(file_id, case_id)`` pairs from each record's associated entities.

    Records with a NULL or empty entity list contribute nothing.  Only the two
    needed fields are read from the nested column.
    """
    return (metadata
            .select("file_id", F.explode(F.col("associated_entities.case_id")).alias("case_id"))
            .distinct())


def distinct_clinical(clinical: DataFrame, columns=schemas.CLINICAL_COLUMNS) -> DataFrame:
    """The clinical export projected onto the analysis columns, each distinct row once.

    Rows differing only in dropped columns (treatment records) collapse; NULLs
    compare equal.  A case may keep several rows when kept columns differ.
    """
    return clinical.select(*columns).distinct()


def case_records(clinical: DataFrame) -> DataFrame:
    """One analysis-ready record per case of the clinical export.

    Values lose the spaces around them, and the export's marks for a missing value become
    NULL, as does text that is no 32-bit integer in a column of numbers.  A column holds the one value that
    the case's rows agree on, or NULL if they disagree; ``conflicts`` names the columns
    where they do.  ``treatments`` lists the distinct pairs of treatment type and therapy.
    A NULL case id is one case.
    """
    def value(name: str) -> Column:
        text = F.trim(F.col(name))
        known = F.when(~(F.lower(text).isin("", "'--", "not reported")), text)
        return parse_int(known) if name in schemas.CLINICAL_NUMBERS else known

    treatment = F.struct(*[value(c).alias(c) for c in schemas.TREATMENT_COLUMNS])
    given = F.coalesce(*[value(c) for c in schemas.TREATMENT_COLUMNS]).isNotNull()
    names = [c for c in schemas.CLINICAL_EXPORT_COLUMNS if c not in ("case_id0", "case_id40", *schemas.TREATMENT_COLUMNS)]
    rows = clinical.select("case_id0", *[value(c).alias(c) for c in names], F.when(given, treatment).alias("treatment"))
    cases = rows.groupBy("case_id0").agg(
        *[F.min(c).alias(f"{c}_min") for c in names], *[F.max(c).alias(f"{c}_max") for c in names],
        F.sort_array(F.collect_set("treatment")).alias("treatments"))
    differs = {c: F.col(f"{c}_min") != F.col(f"{c}_max") for c in names}
    return cases.select("case_id0", *[F.when(~differs[c], F.col(f"{c}_min")).alias(c) for c in names], "treatments",
                        F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in names])).alias("conflicts"))


def clinical_conflicts(distinct_rows: DataFrame, key: str = "case_id0",
                       columns=schemas.CLINICAL_COLUMNS) -> DataFrame:
    """Cases with two or more distinct clinical rows, and the columns that differ.

    A column differs when its values are not all equal, NULL counting as a
    value.  Each test is a mergeable min/max/count aggregate, so no case's
    rows are gathered into a list.
    """
    tests = []
    for c in columns:
        if c == key:
            continue
        col = F.col(c)
        some_null = F.count("*") > F.count(col)
        some_value = F.count(col) > 0
        tests.append((c, (some_null & some_value) | (F.min(col) != F.max(col))))
    aggs = [F.count("*").alias("n_versions")] + [t.alias(f"_d_{c}") for c, t in tests]
    grouped = distinct_rows.groupBy(key).agg(*aggs).where(F.col("n_versions") >= 2)
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c, _ in tests])
    return grouped.select(key, "n_versions",
                          F.filter(names, lambda x: x.isNotNull()).alias("differing_columns"))


def link_clinical(distinct_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct clinical rows joined to files through their cases (many-to-many).

    ``case_id0 = case_id``; the metadata ``case_id`` is dropped and ``file_id``
    appended.  NULL keys never match.
    """
    return (distinct_rows.join(pairs, distinct_rows["case_id0"] == pairs["case_id"], "inner")
            .select(*[distinct_rows[c] for c in distinct_rows.columns], pairs["file_id"]))


def attach_samples(linked: DataFrame, sheet: DataFrame) -> DataFrame:
    """Linked clinical rows joined to the sample sheet where file and project both agree.

    Output columns follow the silver sample-annotation layout: ``file_id``,
    ``project_id``, the other clinical columns, then the sheet's ``case_id``,
    ``sample_type`` and ``sample_id``.  The sheet's ``case_id`` is a submitter
    id and is never compared with anything.
    """
    joined = linked.join(sheet, ["file_id", "project_id"], "inner")
    return joined.select(*schemas.CLINICAL_META_COLUMNS)


def clinical_meta(clinical: DataFrame, metadata: DataFrame, sheet: DataFrame) -> DataFrame:
    """The silver sample-annotation table from the three raw inputs."""
    linked = link_clinical(distinct_clinical(clinical), file_cases(metadata))
    return attach_samples(linked, sheet)


def select_labels(annotations: DataFrame) -> DataFrame:
    """The 14 columns a point of the sample map can be labelled by."""
    return annotations.select(*schemas.LABEL_COLUMNS)


def annotate_profiles(profiles: DataFrame, annotations: DataFrame) -> DataFrame:
    """The gold table: each profile joined to the label columns of its annotation rows.

    Repeated annotation rows repeat the profile.  The join is on ``id =
    file_id``; the narrow label side is written once and broadcast when its
    measured row count allows, so the wide profile rows are not shuffled.
    """
    labels = bounded_broadcast(select_labels(annotations))
    return (profiles.join(labels, profiles["id"] == labels["file_id"], "inner")
            .select(*schemas.GOLD_COLUMNS))


def annotation_losses(profiles: DataFrame, pairs: DataFrame, linked: DataFrame,
                      sheet: DataFrame, annotations: DataFrame) -> DataFrame:
    """For each profiled file, the first annotation step it fails, or 'annotated'.

    All membership tests come from one union of per-file flags aggregated by
    ``file_id``, one shuffle instead of a join per step; ``n_gold_rows`` is the
    number of annotation rows, which is the file's number of gold rows.
    """
    def flags(df, col, pair=0, clin=0, sheet_=0, meta=0):
        return df.select(F.col(col).alias("file_id"),
                         F.lit(pair).alias("has_pair"), F.lit(clin).alias("has_clinical"),
                         F.lit(sheet_).alias("has_sheet"), F.lit(meta).alias("n_meta"))
    union = (flags(pairs, "file_id", pair=1)
             .unionByName(flags(linked, "file_id", clin=1))
             .unionByName(flags(sheet, "file_id", sheet_=1))
             .unionByName(flags(annotations, "file_id", meta=1)))
    per_file = (union.where(F.col("file_id").isNotNull()).groupBy("file_id")
                .agg(F.max("has_pair").alias("has_pair"), F.max("has_clinical").alias("has_clinical"),
                     F.max("has_sheet").alias("has_sheet"),
                     F.sum("n_meta").cast("bigint").alias("n_meta")))
    ids = profiles.select("id")
    joined = ids.join(per_file, ids["id"] == per_file["file_id"], "left")
    stage = (F.when(F.coalesce("has_pair", F.lit(0)) == 0, "no_metadata")
             .when(F.coalesce("has_clinical", F.lit(0)) == 0, "no_clinical")
             .when(F.coalesce("has_sheet", F.lit(0)) == 0, "no_sample_sheet")
             .when(F.coalesce("n_meta", F.lit(0)) == 0, "project_mismatch")
             .otherwise("annotated"))
    return joined.select("id", stage.alias("stage"),
                         F.coalesce("n_meta", F.lit(0)).cast("bigint").alias("n_gold_rows"))


def files_per_case(pairs: DataFrame) -> DataFrame:
    """Two frequency tables: files per case and cases per file (``kind, n, n_items``)."""
    known = pairs.where(F.col("case_id").isNotNull())
    per_case = (known.groupBy("case_id").agg(F.count_distinct("file_id").alias("n"))
                .groupBy("n").count().select(F.lit("files_per_case").alias("kind"), "n",
                                             F.col("count").alias("n_items")))
    per_file = (known.groupBy("file_id").agg(F.count_distinct("case_id").alias("n"))
                .groupBy("n").count().select(F.lit("cases_per_file").alias("kind"), "n",
                                             F.col("count").alias("n_items")))
    return per_case.unionByName(per_file).where(F.col("n") >= 1)


def sample_types_per_project(annotations: DataFrame) -> DataFrame:
    """Distinct annotated files per ``(project_id, sample_type)``."""
    return (annotations.groupBy("project_id", "sample_type")
            .agg(F.count_distinct("file_id").alias("n_files")))


def input_files(metadata: DataFrame) -> DataFrame:
    """One row per aligned input file listed by any metadata record."""
    return (metadata.select(F.explode("analysis.input_files").alias("f"))
            .select("f.data_format", "f.platform", "f.file_size"))


def input_size_by_platform(metadata: DataFrame) -> DataFrame:
    """Count, total and mean size of distinct aligned inputs per format and platform."""
    distinct_inputs = (metadata.select(F.inline("analysis.input_files"))
                       .select("file_name", "data_format", "platform", "file_size").distinct())
    return (distinct_inputs.groupBy("data_format", "platform")
            .agg(F.count("*").alias("n_inputs"), F.sum("file_size").alias("total_size"),
                 F.avg("file_size").alias("mean_size")))


def approx_cases_per_project(clinical: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cases per project (HyperLogLog++, mergeable map-side)."""
    return clinical.groupBy("project_id").agg(
        F.approx_count_distinct("case_id0", rsd).cast("bigint").alias("n_cases"))


def rows_per_project(clinical: DataFrame) -> DataFrame:
    """Clinical rows per project, largest first.

    Counts rows of the raw export, so every treatment record and exact repeat
    counts: it measures rows, not cases or samples.
    """
    return (clinical.groupBy("project_id").agg(F.count("*").alias("total_samples"))
            .orderBy(F.desc("total_samples"), F.asc_nulls_first("project_id")))


def label_counts(gold: DataFrame, columns=None) -> DataFrame:
    """Distinct gold files per value of each label column: ``label_column, label_value, n_files``."""
    columns = columns or [c for c in schemas.LABEL_COLUMNS if c != "file_id"]
    narrow = gold.select("id", *columns)
    long = narrow.unpivot("id", columns, "label_column", "label_value")
    return (long.groupBy("label_column", "label_value")
            .agg(F.count_distinct("id").alias("n_files")))
