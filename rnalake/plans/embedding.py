"""The sample map: feature vectors, neighbour graphs, the 2-D layout and reports on it.

Each function takes a session and the folder of landed input tables.  The
feature matrix and neighbour lists are checkpointed to the shared folder once
per call, because every later step reads them several times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake.functions import file_name, parent_name
from rnalake.operators import annotations as ann
from rnalake.operators import clusters, components, layout
from rnalake.operators import neighbours as nb
from rnalake.operators import profiles as prof
from rnalake.operators import spectral
from rnalake.operators.sizing import checkpointed, leaves_only_result
from rnalake.plans.cohort import Cohort
from rnalake.plans.jobs import run_bronze, run_gold, run_silver, scratch_store

#: Settings of the sample map used by the reports below.
N_NEIGHBORS = 15
MIN_DIST = 0.1
N_COMPONENTS = 2
SEED = 42
N_EPOCHS = 30


@dataclass
class MapInputs:
    cohort: Cohort
    profiles: DataFrame
    features: DataFrame
    knn: DataFrame


def _inputs(spark: SparkSession, source_dir: str, with_knn: bool = True) -> MapInputs:
    cohort = Cohort(spark, source_dir)
    profiles = nb.embeddable_profiles(cohort.counts, cohort.clinical_meta)
    features = checkpointed(profiles.select("id", F.col("norm_counts_arr").alias("features")))
    knn = checkpointed(nb.knn_graph(features, N_NEIGHBORS)) if with_knn else None
    return MapInputs(cohort, profiles, features, knn)


def _gold_labels(cohort: Cohort) -> DataFrame:
    """The gold table without its arrays: ``id`` plus the label columns."""
    labels = ann.select_labels(cohort.clinical_meta)
    return labels.withColumn("id", F.col("file_id"))


def _embedding(inputs: MapInputs, seed: int = SEED, n_epochs: int = N_EPOCHS,
               n_components: int = N_COMPONENTS, min_dist: float = MIN_DIST) -> DataFrame:
    graph = layout.fuzzy_graph(inputs.knn)
    return layout.embed(inputs.features.select("id"), graph, n_components=n_components,
                        min_dist=min_dist, seed=seed, n_epochs=n_epochs)


def feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One equal-length, NULL-free z-score vector per annotated, valid profile."""
    return _inputs(spark, source_dir, with_knn=False).features


def pairwise_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Euclidean distance of every pair of embeddable samples."""
    return nb.pairwise_distances(_inputs(spark, source_dir, with_knn=False).features)


def knn_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sample's 15 nearest other samples."""
    return _inputs(spark, source_dir).knn


def approx_knn_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate neighbour lists, refined among neighbours of neighbours."""
    return nb.approx_knn_graph(_inputs(spark, source_dir, with_knn=False).features, N_NEIGHBORS)


def fuzzy_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """Symmetric membership weights of the neighbour graph."""
    return layout.fuzzy_graph(_inputs(spark, source_dir).knn)


def knn_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of the neighbour graph."""
    inputs = _inputs(spark, source_dir)
    return nb.connected_components(inputs.features.select("id"), inputs.knn)


def spectral_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embeddable sample's place by the smoothest patterns over the neighbour graph, the start of the map."""
    inputs = _inputs(spark, source_dir)
    return spectral.spectral_layout(inputs.features.select("id"), layout.fuzzy_graph(inputs.knn))


def embed_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-dimensional coordinates of every embeddable sample, stored with their parameters."""
    inputs = _inputs(spark, source_dir)
    coords = _embedding(inputs)
    store = scratch_store(spark, "map")
    note = layout.coords_note(N_NEIGHBORS, MIN_DIST, N_COMPONENTS, SEED, N_EPOCHS)
    store.write(coords, "gold", "sample-coordinates", note=note)
    return store.read("gold", "sample-coordinates")


def label_points(spark: SparkSession, source_dir: str, label: str = "project_id") -> DataFrame:
    """Map coordinates of each sample with one clinical attribute."""
    layout.check_plot_arguments(label, N_COMPONENTS)
    inputs = _inputs(spark, source_dir)
    return layout.label_points(_embedding(inputs), _gold_labels(inputs.cohort), label)


def neighbour_preservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each sample's feature-space neighbours kept by the map."""
    inputs = _inputs(spark, source_dir)
    return layout.neighbour_preservation(_embedding(inputs), inputs.knn, N_NEIGHBORS)


def neighbour_label_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each sample's neighbours from the same project."""
    inputs = _inputs(spark, source_dir)
    return layout.neighbour_label_agreement(inputs.knn, _gold_labels(inputs.cohort))


def label_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean z-score profile of each project's embeddable samples."""
    inputs = _inputs(spark, source_dir, with_knn=False)
    return layout.label_centroids(inputs.features, _gold_labels(inputs.cohort))


def label_marker_genes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten genes that most distinguish each project from the other samples."""
    inputs = _inputs(spark, source_dir, with_knn=False)
    genes = inputs.profiles.select(F.col("gene_id").alias("reference_genes")).limit(1)
    return layout.label_marker_genes(inputs.features, _gold_labels(inputs.cohort), genes)


def marker_gene_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean z-score of every project's marker genes in every project."""
    inputs = _inputs(spark, source_dir, with_knn=False)
    genes = inputs.profiles.select(F.col("gene_id").alias("reference_genes")).limit(1)
    gold = _gold_labels(inputs.cohort)
    return layout.marker_gene_heatmap(layout.label_centroids(inputs.features, gold),
                                      layout.label_marker_genes(inputs.features, gold, genes), genes)


def predict_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid sample's project as annotated and as its expression suggests."""
    c = Cohort(spark, source_dir)
    features = checkpointed(nb.embeddable_profiles(c.counts).select("id", F.col("norm_counts_arr").alias("features")))
    return layout.predict_label(features, _gold_labels(c))


def cluster_samples(spark: SparkSession, source_dir: str, k: int | None = None, seed: int = SEED) -> DataFrame:
    """Embeddable samples grouped by expression alone, as many groups as they have projects, stored with their parameters."""
    inputs = _inputs(spark, source_dir, with_knn=False)
    if k is None:
        labels = _gold_labels(inputs.cohort).join(inputs.features.select("id"), "id", "left_semi")
        k = labels.select(F.count_distinct("project_id")).first()[0]
    store = scratch_store(spark, "clusters")
    store.write(clusters.cluster_samples(inputs.features, k, seed), "gold", "sample-clusters", note=f"k={k}, seed={seed}")
    return store.read("gold", "sample-clusters")


def principal_components(spark: SparkSession, source_dir: str, n_components: int = 10) -> DataFrame:
    """Each sample's place along the main directions of expression; the genes behind them are stored beside it."""
    inputs = _inputs(spark, source_dir, with_knn=False)
    scores, weights = components.principal_components(inputs.features, n_components, SEED)
    names = inputs.profiles.select("gene_id").limit(1).select(F.posexplode("gene_id").alias("position", "gene_id"))
    store = scratch_store(spark, "components")
    store.write(names.join(weights, "position"), "gold", "component-genes", note=f"n_components={n_components}")
    store.write(scores, "gold", "component-scores", note=f"n_components={n_components}")
    return store.read("gold", "component-scores")


@leaves_only_result
def cluster_browser(spark: SparkSession, source_dir: str, label: str = "project_id",
                    n_neighbors: int = N_NEIGHBORS, min_dist: float = MIN_DIST,
                    n_components: int = N_COMPONENTS, seed: int = SEED,
                    n_epochs: int = N_EPOCHS, approximate: bool = False) -> DataFrame:
    """The labelled map behind the interactive scatter plot.

    The exact neighbour search compares all samples with each other; ``approximate`` chooses the
    one for large cohorts, whose work grows with the number of samples.

    Validates the label and dimension first, loads and stores bronze, silver
    and gold, embeds the valid gold profiles, stores the coordinates with the
    fit's parameters as the note, and returns one point per (id, label value).
    """
    layout.check_plot_arguments(label, n_components)
    store = scratch_store(spark)
    run_bronze(Cohort(spark, source_dir), store)
    run_silver(store)
    gold = run_gold(store)
    features = checkpointed(nb.feature_matrix(store.read("silver", "expression"),
                                              store.read("silver", "clinical-meta")))
    search = nb.approx_knn_graph if approximate else nb.knn_graph
    knn = checkpointed(search(features, n_neighbors))
    coords = layout.embed(features.select("id"), layout.fuzzy_graph(knn), n_components=n_components,
                          min_dist=min_dist, seed=seed, n_epochs=n_epochs)
    note = layout.coords_note(n_neighbors, min_dist, n_components, seed, n_epochs)
    store.write(coords, "gold", "sample-coordinates", note=note)
    return layout.label_points(store.read("gold", "sample-coordinates"), gold.select("id", label),
                               label, n_components)


def cohort_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct file ids surviving each stage from the manifest to the embedding."""
    c = Cohort(spark, source_dir)
    downloaded = (c.downloads.where((F.col("length") > 0) & file_name("path").endswith(".counts.gz"))
                  .select(parent_name("path").alias("id")))
    embeddable = nb.embeddable_profiles(c.counts, c.clinical_meta)
    stages = [
        ("manifest", c.manifest_raw.select("id")),
        ("downloaded", downloaded),
        ("bronze", c.counts.select("id")),
        ("profiled", c.counts.select("id")),
        ("annotated", c.clinical_meta.select(F.col("file_id").alias("id"))),
        ("gold", c.counts.select("id").join(c.clinical_meta.select(F.col("file_id").alias("id")), "id", "left_semi")),
        ("embeddable", embeddable.select("id")),
    ]
    parts = [df.agg(F.count_distinct("id").alias("n_files")).select(F.lit(name).alias("stage"), "n_files")
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gene_lookup(spark: SparkSession, source_dir: str, genes=None) -> DataFrame:
    """Raw count and z-score of chosen genes in every gold row, with its project.

    Without an explicit gene list three widely measured genes are browsed.
    """
    c = Cohort(spark, source_dir)
    if genes is None:
        genes = prof.widely_measured_genes(c.counts)
    return prof.gene_lookup(c.counts, c.clinical_meta, genes)

