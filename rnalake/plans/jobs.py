"""The layered load jobs: bronze, silver and gold tables, their catalog and history.

``run_bronze``, ``run_silver`` and ``run_gold`` are the jobs proper: they take a
:class:`~rnalake.sources.store.TableStore` and write, register and (for silver)
compact its tables.  The ``(spark, source_dir)`` functions below run them on a
fresh store under the session's shared folder and report what was stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake.operators import annotations as ann
from rnalake.operators import downloads as dl
from rnalake.operators import explore
from rnalake.operators import profiles as prof
from rnalake.operators.sizing import ONE_BY_ONE, checkpointed, settings
from rnalake.plans.annotations import CLINICAL_META_SQL, DISTINCT_CLINICAL_SQL, FILE_CASES_SQL
from rnalake.plans.cohort import Cohort
from rnalake.plans.loading import READ_COUNTS_SQL
from rnalake.session import fresh_dir
from rnalake.sources import fetch, files, raw
from rnalake.sources.store import TableStore

#: Bronze tables by storage name, with their catalog names.
BRONZE_TABLES = {
    "expression": "expression_bronze",
    "gdc_sample_sheet": "gdc_sample_sheet_bronze",
    "clinical": "clinical_bronze",
    "metadata": "metadata_bronze",
}

#: Silver tables by storage name, with their catalog names.
SILVER_TABLES = {"expression": "expression_silver", "clinical-meta": "clinical_meta_silver"}

#: Gold tables by storage name, with their catalog names.
GOLD_TABLES = {"expressions-clinical": "expressions_clinical_gold"}

#: The columns of a packed profile besides its id.
PROFILE_ARRAYS = ("norm_counts_arr", "gene_id", "counts_arr")

COMPACTION_DDL = ("table_name string, files_before bigint, files_after bigint, "
                  "rows_before bigint, rows_after bigint")


def write_note(name: str) -> str:
    """The note recorded with each bronze and silver write."""
    return f"creating-{name}-deltatable"


def scratch_store(spark: SparkSession, purpose: str = "store") -> TableStore:
    """An empty store in a new folder under the session's shared folder, with a database of its own.

    Its catalog entries never replace those of another store.
    """
    root = fresh_dir(spark, purpose)
    return TableStore(spark, root, database=f"rnalake_{root[-12:]}")


def acquire_release(store: TableStore, manifest_raw: DataFrame, dest: str, fetcher: fetch.Fetcher,
                    mirror: fetch.Fetcher | None = None) -> DataFrame:
    """Fetch a manifest's files into ``dest``; one outcome per id.  Rejected rows are stored with their reason."""
    store.write(dl.validate_manifest(manifest_raw).where("NOT accepted"), "quarantine", "manifest")
    attempts = fetch.acquire(store.spark, manifest_raw, dest, fetcher, mirror=mirror)
    return fetch.outcomes(manifest_raw, attempts)


def ingest_release(store: TableStore, manifest_raw: DataFrame, dest: str, fetcher: fetch.Fetcher,
                   mirror: fetch.Fetcher | None = None) -> DataFrame:
    """Fetch a later release and bring bronze expression and the silver profiles up to date with it.

    A file id of the release replaces the stored rows of that id in both tables, so running
    the job again changes nothing.  Returns the silver profile table.
    """
    fetched = acquire_release(store, manifest_raw, dest, fetcher, mirror).where("status = 'ok'").select("id")
    counts = raw.read_counts(files.read_count_files(store.spark, dest)).join(fetched, "id", "left_semi")
    counts = checkpointed(counts)
    store.merge(counts, "bronze", "expression", "id")
    store.merge(prof.pack_profiles(counts), "silver", "expression", "id")
    return store.read("silver", "expression")


def _summary(store: TableStore, layer: str, names) -> DataFrame:
    return explore.table_summary({name: store.read(layer, name) for name in names})


# --------------------------------------------------------------------------- jobs

def run_bronze(cohort: Cohort, store: TableStore) -> DataFrame:
    """Load the four raw inputs into bronze tables, register them and report their sizes.

    Nothing is de-duplicated; the only rows dropped are those the count loader
    drops (summary lines, non-count files).  A re-run stores new versions that
    replace the old ones.
    """
    tables = {
        "expression": cohort.counts,
        "gdc_sample_sheet": cohort.sample_sheet,
        "clinical": cohort.clinical,
        "metadata": cohort.metadata,
    }
    for name, df in tables.items():
        store.write(df, "bronze", name, note=write_note(name))
    store.create_database()
    for name, table_name in BRONZE_TABLES.items():
        store.register(table_name, "bronze", name)
    return _summary(store, "bronze", tables)


@dataclass
class SilverResult:
    summary: DataFrame
    compaction: DataFrame


def run_silver(store: TableStore, compact: bool = True) -> SilverResult:
    """Build silver profiles and sample annotations from bronze, register and compact them.

    Reads the current bronze versions and writes new silver versions, so it
    never overwrites what it reads.  Compaction rewrites each table into a new
    version with fewer files and the same rows.
    """
    expression = store.read("bronze", "expression")
    profiles = prof.pack_profiles(expression)
    annotations = ann.clinical_meta(store.read("bronze", "clinical"),
                                    store.read("bronze", "metadata"),
                                    store.read("bronze", "gdc_sample_sheet"))
    tables = {"expression": profiles, "clinical-meta": annotations}
    for name, df in tables.items():
        store.write(df, "silver", name, note=write_note(name))
    for name, table_name in SILVER_TABLES.items():
        store.register(table_name, "silver", name)
    reports = []
    if compact:
        reports = [store.compact(table_name, "silver", name)
                   for name, table_name in SILVER_TABLES.items()]
    compaction = store.spark.createDataFrame(reports, COMPACTION_DDL)
    return SilverResult(_summary(store, "silver", tables), compaction)


def run_gold(store: TableStore) -> DataFrame:
    """Join silver profiles to their label columns, store and register the gold table.

    A profile can hold tens of millions of entries, so the join handles one row at a time.
    """
    gold = ann.annotate_profiles(store.read("silver", "expression"),
                                 store.read("silver", "clinical-meta"))
    with settings(store.spark, ONE_BY_ONE):
        store.write(gold, "gold", "expressions-clinical")
    store.register(GOLD_TABLES["expressions-clinical"], "gold", "expressions-clinical")
    return store.read("gold", "expressions-clinical")


def register_all(store: TableStore) -> None:
    """(Re-)register every stored bronze, silver and gold table in the catalog database."""
    store.create_database()
    for layer, tables in (("bronze", BRONZE_TABLES), ("silver", SILVER_TABLES),
                          ("gold", GOLD_TABLES)):
        for name, table_name in tables.items():
            if store.exists(layer, name):
                store.register(table_name, layer, name)


# --------------------------------------------------------------------------- reports

def build_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of the four bronze tables after loading them into a new store."""
    return run_bronze(Cohort(spark, source_dir), scratch_store(spark))


def build_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of the two silver tables, built from freshly loaded bronze."""
    store = scratch_store(spark)
    run_bronze(Cohort(spark, source_dir), store)
    return run_silver(store).summary


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored gold table after loading bronze and silver into a new store."""
    store = scratch_store(spark)
    run_bronze(Cohort(spark, source_dir), store)
    run_silver(store)
    return run_gold(store)


def register_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven catalogued tables, queried by their registered names."""
    store = scratch_store(spark)
    run_bronze(Cohort(spark, source_dir), store)
    run_silver(store)
    run_gold(store)
    register_all(store)
    names = list(BRONZE_TABLES.values()) + list(SILVER_TABLES.values()) + list(GOLD_TABLES.values())
    parts = [store.table(t).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and rows of the two silver tables before and after compaction."""
    store = scratch_store(spark)
    run_bronze(Cohort(spark, source_dir), store)
    return run_silver(store).compaction


def table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every write and compaction of one bronze, silver and gold run, newest first per table."""
    store = scratch_store(spark)
    run_bronze(Cohort(spark, source_dir), store)
    run_silver(store)
    run_gold(store)
    return store.history()


def table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of every intermediate relation of the load.

    There is a profile per distinct file id, so none is packed to be counted.
    """
    c = Cohort(spark, source_dir)
    profiles = c.counts.select("id").distinct().select("id", *[F.lit(None).alias(n) for n in PROFILE_ARRAYS])
    return explore.table_summary({
        "manifest": c.manifest,
        "expression": c.counts,
        "gdc_sample_sheet": c.sample_sheet,
        "clinical": c.clinical,
        "metadata": c.metadata,
        "file_cases": c.file_cases,
        "distinct_clinical": c.distinct_clinical,
        "clinical_meta": c.clinical_meta,
        "profiles": profiles,
        "gold": ann.annotate_profiles(profiles, c.clinical_meta),
    })


def preview_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five sample-sheet rows in a repeatable order."""
    return explore.preview(Cohort(spark, source_dir).sample_sheet, 5)


def validate_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every manifest row with its verdict; rejected rows are stored as a quarantine table."""
    c = Cohort(spark, source_dir)
    store = scratch_store(spark, "quarantine")
    validated = dl.validate_manifest(c.manifest_raw)
    store.write(validated.where(~F.col("accepted")), "quarantine", "manifest")
    return validated


def invalid_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles unfit for embedding, stored as a quarantine table and read back."""
    store = scratch_store(spark, "quarantine")
    store.write(prof.invalid_files(Cohort(spark, source_dir).counts), "quarantine", "profiles")
    return store.read("quarantine", "profiles")



#: The first five sample-sheet rows in the preview order.
PREVIEW_TABLE_SQL = """
SELECT file_id, project_id, case_id, sample_type, sample_id FROM sample_sheet
ORDER BY file_id NULLS FIRST, project_id NULLS FIRST, case_id NULLS FIRST,
         sample_type NULLS FIRST, sample_id NULLS FIRST
LIMIT 5
"""

#: Rows and columns of the four bronze tables.
BUILD_BRONZE_SQL = f"""
SELECT 'expression' AS table_name, count(*) AS n_rows, 3 AS n_columns FROM ({READ_COUNTS_SQL})
UNION ALL SELECT 'gdc_sample_sheet', count(*), 5 FROM sample_sheet
UNION ALL SELECT 'clinical', count(*), 42 FROM clinical
UNION ALL SELECT 'metadata', count(*), 8 FROM file_metadata
"""

#: Rows and columns of the two silver tables.
BUILD_SILVER_SQL = f"""
SELECT 'expression' AS table_name, count(DISTINCT id) AS n_rows, 4 AS n_columns FROM ({READ_COUNTS_SQL})
UNION ALL SELECT 'clinical-meta', count(*), 40 FROM ({CLINICAL_META_SQL})
"""

#: Rows and columns of every intermediate relation of the load.
TABLE_SUMMARY_SQL = f"""
SELECT 'manifest' AS table_name, count(*) AS n_rows, 5 AS n_columns FROM manifest
UNION ALL SELECT 'expression', count(*), 3 FROM ({READ_COUNTS_SQL})
UNION ALL SELECT 'gdc_sample_sheet', count(*), 5 FROM sample_sheet
UNION ALL SELECT 'clinical', count(*), 42 FROM clinical
UNION ALL SELECT 'metadata', count(*), 8 FROM file_metadata
UNION ALL SELECT 'file_cases', count(*), 2 FROM ({FILE_CASES_SQL})
UNION ALL SELECT 'distinct_clinical', count(*), 36 FROM ({DISTINCT_CLINICAL_SQL})
UNION ALL SELECT 'clinical_meta', count(*), 40 FROM ({CLINICAL_META_SQL})
UNION ALL SELECT 'profiles', count(DISTINCT id), 4 FROM ({READ_COUNTS_SQL})
UNION ALL SELECT 'gold', count(*), 18 FROM ({CLINICAL_META_SQL}) m
  WHERE m.file_id IN (SELECT id FROM ({READ_COUNTS_SQL}))
"""
