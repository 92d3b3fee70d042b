"""A cohort's inputs and the relations derived from them, built lazily on demand.

``Cohort(spark, source_dir)`` reads the landed input tables of one cohort
(``<source_dir>/<name>.parquet``) and exposes every intermediate relation of
the load jobs as a property.  Nothing runs until a property is used, and each
is built once per cohort object, so reports that share steps share plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rnalake.operators import annotations as ann
from rnalake.operators import profiles as prof
from rnalake.sources import raw


class Cohort:
    """Typed inputs and derived relations of one cohort."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _load(self, name: str) -> DataFrame:
        return raw.load(self.spark, self.source_dir, name)

    # ---------------------------------------------------------------- raw, typed
    @cached_property
    def manifest_raw(self) -> DataFrame:
        return self._load("manifest")

    @cached_property
    def manifest(self) -> DataFrame:
        return raw.read_manifest(self.manifest_raw)

    @cached_property
    def downloads(self) -> DataFrame:
        return self._load("downloads")

    @cached_property
    def listing(self) -> DataFrame:
        return raw.list_downloads(self.downloads)

    @cached_property
    def count_lines(self) -> DataFrame:
        return self._load("count_lines")

    @cached_property
    def counts(self) -> DataFrame:
        return raw.read_counts(self.count_lines)

    @cached_property
    def sample_sheet(self) -> DataFrame:
        return raw.read_sample_sheet(self._load("sample_sheet"))

    @cached_property
    def clinical(self) -> DataFrame:
        return raw.read_clinical(self._load("clinical"))

    @cached_property
    def metadata(self) -> DataFrame:
        return raw.read_metadata(self._load("file_metadata"))

    # ---------------------------------------------------------------- profiles
    @cached_property
    def standardized(self) -> DataFrame:
        return prof.standardize(self.counts)

    @cached_property
    def profiles(self) -> DataFrame:
        return prof.pack_profiles(self.counts)

    # ---------------------------------------------------------------- annotations
    @cached_property
    def file_cases(self) -> DataFrame:
        return ann.file_cases(self.metadata)

    @cached_property
    def distinct_clinical(self) -> DataFrame:
        return ann.distinct_clinical(self.clinical)

    @cached_property
    def linked(self) -> DataFrame:
        return ann.link_clinical(self.distinct_clinical, self.file_cases)

    @cached_property
    def clinical_meta(self) -> DataFrame:
        return ann.attach_samples(self.linked, self.sample_sheet)

    @cached_property
    def gold(self) -> DataFrame:
        return ann.annotate_profiles(self.profiles, self.clinical_meta)
