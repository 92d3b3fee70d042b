"""Reports on genes across the embeddable samples: tumour against normal tissue, and co-expression.

Each function takes a session and the folder of landed input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rnalake.operators import genes as g
from rnalake.operators import neighbours as nb
from rnalake.operators.sizing import checkpointed
from rnalake.plans.cohort import Cohort


def _levels(cohort: Cohort) -> tuple[DataFrame, DataFrame]:
    levels, genes = g.gene_levels(nb.embeddable_profiles(cohort.counts, cohort.clinical_meta))
    return checkpointed(levels), checkpointed(genes)


def tumour_normal_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each project's genes with their difference between tumour and normal tissue, and how sure it is."""
    cohort = Cohort(spark, source_dir)
    return g.tumour_normal_genes(*_levels(cohort), g.tissue_groups(cohort.clinical_meta))


def coexpressed_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten genes whose expression follows each gene's most closely across samples."""
    return g.coexpressed_genes(*_levels(Cohort(spark, source_dir)))
