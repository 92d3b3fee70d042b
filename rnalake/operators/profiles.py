"""Per-file expression profiles: moments, z-scores, packing and profile checks.

Input is the long bronze expression table ``gene_id, counts, id`` (one row per
count line).  A directory of replicate runs forms one id that can hold a large
share of all rows, so nothing here sorts or buffers a whole id's rows in one
task when it can be avoided: moments are partial aggregates, packing groups by
``(id, gene_id)`` first, and the per-file top list is limited map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnalake.operators.sizing import bounded_broadcast, checkpointed


# --------------------------------------------------------------------------- moments

def file_moments(counts: DataFrame, key: str = "id", value: str = "counts") -> DataFrame:
    """``id, n, mean, sd`` per file: non-null count, mean and sample (n-1) deviation.

    A plain grouped aggregate, so Spark combines partial moments map-side and a
    hot id costs no more than any other.  ``sd`` is NULL below two values and
    both are NULL without any value.
    """
    return counts.groupBy(key).agg(
        F.count(value).alias("n"),
        F.avg(F.col(value).cast("double")).alias("mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("sd"),
    )


def standardize(counts: DataFrame, key: str = "id", value: str = "counts",
                out: str = "counts_stand") -> DataFrame:
    """Add ``counts_stand``, the z-score of each count within its own file.

    ``(counts - mean) / sd`` with the file's moments; NULL for a NULL count and
    for a file whose deviation is NULL or zero (never an error).  The moments
    are aggregated, checkpointed and broadcast when their size allows, so the
    long table is not shuffled at all.
    """
    moments = file_moments(counts, key, value).select(
        F.col(key).alias("_m_key"), F.col("mean").alias("_mean"), F.col("sd").alias("_sd"))
    moments = bounded_broadcast(moments)
    joined = counts.join(moments, F.col(key).eqNullSafe(F.col("_m_key")), "left")
    return (joined
            .withColumn(out, F.try_divide(F.col(value) - F.col("_mean"), F.col("_sd")))
            .drop("_m_key", "_mean", "_sd"))


# --------------------------------------------------------------------------- packing

#: Rows above which one file id is treated as a hot key when packing.
HOT_ID_ROWS = 1_000_000

#: Rows that one task packs, so that it can hold their profiles without sorting them all first.
TASK_ROWS = 500_000

#: Columns that name a gene list without holding it.
GENE_LIST = ("n_genes", "mixed", "total")


def _moment_columns():
    value = F.col("counts").cast("double")
    return [F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")]


def _z_scores(counts: str) -> Column:
    """The z-scores of an array of counts, from the moments beside it."""
    return F.transform(counts, lambda x: F.try_divide(x - F.col("_mean"), F.col("_sd")))


def _pack_single(counts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Profiles by one shuffle: rows are hash-partitioned by id once, then each id's
    rows are collected, sorted by (gene, count) and standardized in the same stage."""
    dealt = counts.repartition(tasks, "id") if tasks else counts.repartition("id")
    rows = F.array_sort(F.collect_list(F.struct("gene_id", "counts")))
    packed = (dealt.groupBy("id")
              .agg(rows.alias("_rows"), *_moment_columns())
              .select("id", F.col("_rows.gene_id").alias("gene_id"),
                      F.col("_rows.counts").alias("counts_arr"), "_mean", "_sd"))
    return packed.select("id", _z_scores("counts_arr").alias("norm_counts_arr"), "gene_id", "counts_arr")


def _repeated_names(genes: str) -> Column:
    """The name of each gene as often as it has runs, in order.

    Built from references to the names: a lambda that repeats each one would copy all of its repeats.
    Genes whose number of runs holds a power of two give that many copies of their list of names, and
    sorting brings equal names together.
    """
    def copies(power: int) -> Column:
        held = F.filter(genes, lambda g: F.size(g["runs"]).bitwiseAND(power) != 0)["gene_id"]
        return F.array_repeat(held, F.when(F.size(held) > 0, power).otherwise(0))
    return F.sort_array(F.flatten(F.flatten(F.array(*[copies(1 << bit) for bit in range(31)]))))


def _pack_split(counts: DataFrame) -> DataFrame:
    """Profiles in two levels, for ids with very many rows.

    Each gene's runs are gathered, sorted and standardized per ``(id, gene_id)`` in
    parallel first, as plain arrays of numbers.  The id then gathers one entry per gene and
    only strings these arrays together, so the task that holds a whole profile needs little
    more memory than the profile itself.
    """
    moments = bounded_broadcast(counts.groupBy("id").agg(*_moment_columns()))
    gaps = F.array_repeat(F.lit(None).cast("int"), F.count_if(F.col("counts").isNull()).cast("int"))
    per_gene = (counts.groupBy("id", "gene_id")
                .agg(F.concat(gaps, F.sort_array(F.collect_list("counts"))).alias("runs"))
                .join(moments, "id")
                .select("id", "gene_id", "runs", _z_scores("runs").alias("scores")))
    genes = F.sort_array(F.collect_list(F.struct("gene_id", "runs", "scores")))
    return (per_gene.groupBy("id").agg(genes.alias("genes"))
            .select("id", F.flatten("genes.scores").alias("norm_counts_arr"), _repeated_names("genes").alias("gene_id"),
                    F.flatten("genes.runs").alias("counts_arr")))


def pack_profiles(counts: DataFrame, hot_rows: int = HOT_ID_ROWS,
                  hot_ids: DataFrame | None = None) -> DataFrame:
    """One row per file: ``id, norm_counts_arr, gene_id, counts_arr``.

    The three arrays are parallel and ordered by gene id (code-point order),
    repeated genes by count with NULL first; NULL counts keep their slots.  The
    z-scores are those of :func:`standardize`.

    Most ids take the one-shuffle path: the narrow long rows are partitioned
    by id and every id is collected, sorted and standardized in one stage.  A
    pre-pass counts rows per id (a partial aggregate over one pruned column), which also
    sets the number of tasks; ids above ``hot_rows`` rows, such as a directory of replicate runs, are
    packed in two levels instead, so their sort is spread over tasks.  When
    the caller already knows the hot ids it passes them as ``hot_ids`` and the
    pre-pass is skipped.
    """
    tasks = None
    if hot_ids is None:
        sizes = checkpointed(counts.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")))
        hot_ids = sizes.where(F.col("_rows") > hot_rows)
        usual = sizes.where(F.col("_rows") <= hot_rows).agg(F.sum("_rows")).first()[0] or 0
        tasks = math.ceil(usual / TASK_ROWS) if usual > TASK_ROWS else None
    hot = checkpointed(hot_ids.select("id").distinct())
    if hot.limit(1).count() == 0:
        return _pack_single(counts, tasks)
    hot = bounded_broadcast(hot, materialize=False)
    return (_pack_single(counts.join(hot, "id", "left_anti"), tasks)
            .unionByName(_pack_split(counts.join(hot, "id", "left_semi"))))


# --------------------------------------------------------------------------- profile checks

def probe_profiles(profiles: DataFrame, positions=(0, 10, 20, 30)) -> DataFrame:
    """Raw (``c<i>``) and standardized (``z<i>``) values at fixed zero-based positions.

    A position past the end of a profile gives NULL, never an error.
    """
    raw = [F.get("counts_arr", i).alias(f"c{i}") for i in positions]
    norm = [F.get("norm_counts_arr", i).alias(f"z{i}") for i in positions]
    return profiles.select("id", *raw, *norm)


def profile_summary(counts: DataFrame) -> DataFrame:
    """``id, n_genes, max_count, max_z``: profile length and its two maxima (NULLs skipped).

    The largest z-score is that of the largest count, so partial aggregates of
    the long table give all three and no profile is packed.
    """
    value = F.col("counts").cast("double")
    return (counts.groupBy("id")
            .agg(F.count("*").cast("int").alias("n_genes"), F.max("counts").alias("max_count"),
                 F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))
            .select("id", "n_genes", "max_count",
                    F.try_divide(F.col("max_count") - F.col("_mean"), F.col("_sd")).alias("max_z")))


def reference_gene_list(profiles: DataFrame) -> DataFrame:
    """One row, ``reference_genes``: the gene list held by the most profiles.

    Ties go to the smallest list in element-wise order.  Counting is a grouped
    aggregate with map-side combining; only the winner is kept (a top-1, not a
    sort of all lists).
    """
    return (profiles.groupBy(F.col("gene_id").alias("reference_genes")).count()
            .orderBy(F.desc("count"), F.asc("reference_genes"))
            .limit(1)
            .select("reference_genes"))


def with_validity(profiles: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Add ``reason``: 'gene_list', 'null_value' or NULL for a profile fit for embedding."""
    reference = reference if reference is not None else reference_gene_list(profiles)
    keyed = reference.select(F.xxhash64("reference_genes").alias("_ref_key"), "reference_genes")
    marked = profiles.withColumn("_key", F.xxhash64("gene_id"))
    joined = marked.join(F.broadcast(keyed),
                         (F.col("_key") == F.col("_ref_key"))
                         & (F.col("gene_id") == F.col("reference_genes")), "left")
    reason = (F.when(F.col("_ref_key").isNull(), F.lit("gene_list"))
              .when(F.exists("norm_counts_arr", lambda x: x.isNull()), F.lit("null_value")))
    return joined.withColumn("reason", reason).drop("_key", "_ref_key", "reference_genes")


def invalid_profiles(profiles: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Quarantine list ``id, reason, n_genes`` of profiles that cannot be embedded.

    'gene_list' when the gene ids differ from the reference list in length,
    content or order; otherwise 'null_value' when a z-score is NULL (a bad count
    or a zero deviation).  Valid profiles are absent.
    """
    return (with_validity(profiles, reference)
            .where(F.col("reason").isNotNull())
            .select("id", "reason", F.size("gene_id").alias("n_genes")))


def common_gene_lists(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What aggregates of long ``gene_id, counts, id`` rows tell of each file, and the most common gene lists.

    Both name a gene list by ``GENE_LIST``: its length and two sums over its genes, free of order.
    The files also say whether no z-score will be NULL (``complete``); each list has an ``example``
    file.  Several lists are returned if they are equally common.
    """
    gene = F.xxhash64("gene_id")
    files = checkpointed(counts.groupBy("id").agg(
        F.count("*").alias("n_genes"), F.bit_xor(gene).alias("mixed"), F.sum(gene.bitwiseAND(0x7FFFFFFF)).alias("total"),
        ((F.count("counts") == F.count("*")) & (F.stddev_samp("counts") > 0)).alias("complete")))
    lists = checkpointed(files.groupBy(*GENE_LIST).agg(F.count("*").alias("n_files"), F.min("id").alias("example")))
    return files, lists.where(F.col("n_files") == lists.agg(F.max("n_files")).first()[0])


def invalid_files(counts: DataFrame) -> DataFrame:
    """The :func:`invalid_profiles` of all files, from long ``gene_id, counts, id`` rows.

    A file whose genes differ from the most common lists already as a sum is unfit without being
    packed, so a directory of replicate runs never becomes one huge row.  All others are packed
    and compared exactly.
    """
    files, common = common_gene_lists(counts)
    ragged = bounded_broadcast(files.join(common, list(GENE_LIST), "left_anti").select("id", "n_genes"))
    examples = bounded_broadcast(common.select("example"))
    reference = (pack_profiles(counts.join(examples, F.col("id").eqNullSafe(F.col("example")), "left_semi"))
                 .agg(F.min("gene_id").alias("reference_genes")))
    packed = pack_profiles(counts.join(ragged, counts["id"].eqNullSafe(ragged["id"]), "left_anti"))
    return invalid_profiles(packed, reference).unionByName(
        ragged.select("id", F.lit("gene_list").alias("reason"), F.col("n_genes").cast("int")))


def duplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Files with identical count profiles: ``id, group_id, group_size``.

    Profiles are equal when their gene and count arrays match element-wise
    (NULL equal to NULL).  Candidate groups are found on a 64-bit hash of the
    arrays, which only moves ids and hashes; the exact comparison then runs
    on candidates alone.  Group sizes and representatives are aggregates, so a
    very large group of copies is never gathered into one list.
    """
    keyed = profiles.select("id", "gene_id", "counts_arr",
                            F.xxhash64("gene_id", "counts_arr").alias("_h"))
    repeated = (keyed.groupBy("_h").count().where(F.col("count") >= 2).select("_h"))
    candidates = keyed.join(repeated, "_h", "left_semi")
    groups = (candidates.groupBy("_h", "gene_id", "counts_arr")
              .agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
              .where(F.col("group_size") >= 2))
    return (candidates.join(groups, ["_h", "gene_id", "counts_arr"], "inner")
            .select("id", "group_id", "group_size"))


# --------------------------------------------------------------------------- gene views

def gene_stats(standardized: DataFrame) -> DataFrame:
    """Per gene: files measuring it, mean count, mean z-score and share of zeros.

    ``n_files`` is a distinct count of ids with a non-null count, which Spark
    plans as a two-level aggregate (gene and id first), so no gene's ids are
    collected in one place.
    """
    counted = F.col("counts").isNotNull()
    return standardized.groupBy("gene_id").agg(
        F.count_distinct(F.when(counted, F.col("id"))).alias("n_files"),
        F.avg(F.col("counts").cast("double")).alias("mean_count"),
        F.avg("counts_stand").alias("mean_z"),
        F.avg(F.when(counted, (F.col("counts") == 0).cast("double"))).alias("zero_fraction"),
    )


def top_genes_per_file(standardized: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` genes of each file with the highest z-score: ``id, rank, gene_id, counts, counts_stand``.

    Ordered by z-score descending, then gene id, then count.  The rank filter
    lets Spark limit each id to ``n`` rows per partition before the shuffle
    (a partial window group limit), so a hot id sends only ``n`` rows per
    input partition.
    """
    order = Window.partitionBy("id").orderBy(F.desc("counts_stand"), F.asc("gene_id"),
                                             F.asc("counts"))
    return (standardized.where(F.col("counts_stand").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("id", "rank", "gene_id", "counts", "counts_stand"))


def widely_measured_genes(counts: DataFrame, places=(0, 10, 20)) -> list[str]:
    """The genes at some places of the id-ordered hundred that most count rows name."""
    common = counts.groupBy("gene_id").count().orderBy(F.desc("count"), "gene_id").limit(100)
    names = sorted(r.gene_id for r in common.where(F.col("gene_id").isNotNull()).collect())
    return [names[i] for i in places if i < len(names)]


def gene_lookup(counts: DataFrame, labels: DataFrame, genes) -> DataFrame:
    """Chosen genes across annotated samples: ``id, project_id, gene_id, count, z``.

    One row per count row of a chosen gene and annotation row of its file, so
    repeats on either side repeat the output.  Only rows of chosen genes are
    joined; the moments behind ``z`` are aggregates over all rows.
    """
    moments = file_moments(counts).select("id", "mean", "sd")
    hits = counts.where(F.col("gene_id").isin(list(genes))).select("id", "gene_id", F.col("counts").alias("count"))
    return (hits.join(moments, "id")
            .join(labels.select(F.col("file_id").alias("id"), "project_id"), "id")
            .select("id", "project_id", "gene_id", "count",
                    F.try_divide(F.col("count") - F.col("mean"), F.col("sd")).alias("z")))


# --------------------------------------------------------------------------- approximate views

def count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each file's counts: ``id, p50, p90``.

    ``percentile_approx`` keeps a mergeable sketch per id, so the work is
    combined map-side; ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx("counts", [0.5, 0.9], accuracy)
    return (counts.groupBy("id").agg(q.alias("_q"))
            .select("id", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90")))


def approx_gene_detection(counts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of files in which each gene has a count above zero."""
    detected = F.when(F.col("counts") > 0, F.col("id"))
    return counts.groupBy("gene_id").agg(
        F.approx_count_distinct(detected, rsd).cast("bigint").alias("n_files"))
