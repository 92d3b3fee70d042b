"""Gene levels across samples: what differs between tissues, and which genes rise and fall together.

A gene's level in a sample is log2(1 + counts per million), so samples of any
sequencing depth compare.  The driver holds lists with one entry per gene, never
one per sample.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rnalake.operators.sizing import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Samples turned into a matrix at once, and genes on each side of a tile of the gene-by-gene matrix (32 MB).
STRIP, TILE = 256, 2_048

PARTNER_DDL = "gene int, other int, r double"


def gene_levels(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, levels`` of every profile, and ``gene, gene_id``: which gene each position of ``levels`` is.

    All profiles must have the same gene list.  Counts of a gene listed repeatedly are
    added up, negative ones count as 0, and a sample without any count has level 0 throughout.
    """
    listed = profiles.select("gene_id").limit(1)
    genes = listed.select(F.posexplode(F.array_distinct("gene_id")).alias("gene", "gene_id"))
    row = listed.first()
    names = row.gene_id if row else []
    starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]]

    def levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in strips(batches):
            counts = np.maximum(np.stack(rows["counts_arr"].to_numpy()), 0).astype(float)
            counts = np.add.reduceat(counts, starts, axis=1)
            total = counts.sum(axis=1, keepdims=True)
            share = np.divide(1e6 * counts, total, out=np.zeros_like(counts), where=total > 0)
            yield pd.DataFrame({"id": rows["id"], "levels": list(np.log2(1 + share))})

    return profiles.select("id", "counts_arr").mapInPandas(levels, "id string, levels array<double>"), genes


def strips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), STRIP):
            yield batch.iloc[at:at + STRIP]


# --------------------------------------------------------------------------- tumour against normal

def tissue_groups(annotations: DataFrame) -> DataFrame:
    """``project_id, id, tumour``: each project's samples of primary tumours and of normal tissue, once each."""
    kind = F.trim("sample_type")
    return (annotations.where(kind.isin("Primary Tumor", "Solid Tissue Normal") & F.col("project_id").isNotNull())
            .select("project_id", F.col("file_id").alias("id"), (kind == "Primary Tumor").alias("tumour")).distinct())


def tumour_normal_genes(levels: DataFrame, genes: DataFrame, groups: DataFrame) -> DataFrame:
    """Per project and gene, how much its level differs between tumour and normal samples, by Welch's t-test.

    Returns project_id, gene_id, n_tumour, n_normal, log2_fold (tumour less normal), t,
    p_value (two-sided) and q_value, adjusted for the number of genes tested in the project
    (Benjamini-Hochberg).  The last three are NULL if a group has a single sample or if no
    level varies in either; projects without samples in both groups are left out.
    """
    level = {"tumour": F.when(F.col("tumour"), F.col("level")), "normal": F.when(~F.col("tumour"), F.col("level"))}
    found = levels.join(bounded_broadcast(groups), "id").select("project_id", "tumour", F.posexplode("levels").alias("gene", "level"))
    moments = [f(value).alias(f"{name}_{group}") for group, value in level.items()
               for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp), ("low", F.min), ("high", F.max))]
    found = found.groupBy("project_id", "gene").agg(*moments).where("n_tumour > 0 AND n_normal > 0")

    varies = (F.col("high_tumour") > F.col("low_tumour")) | (F.col("high_normal") > F.col("low_normal"))
    tested = (F.least("n_tumour", "n_normal") > 1) & varies
    a, b = F.col("var_tumour") / F.col("n_tumour"), F.col("var_normal") / F.col("n_normal")
    freedom = (a + b) ** 2 / (a ** 2 / (F.col("n_tumour") - 1) + b ** 2 / (F.col("n_normal") - 1))
    fold = F.col("mean_tumour") - F.col("mean_normal")
    found = found.select("project_id", "gene", "n_tumour", "n_normal", fold.alias("log2_fold"),
                         F.when(tested, fold / F.sqrt(a + b)).alias("t"), F.when(tested, freedom).alias("freedom"))
    found = found.withColumn("p_value", two_sided_p("t", "freedom"))
    return (with_adjusted(found, "project_id").join(F.broadcast(genes), "gene")
            .select("project_id", "gene_id", "n_tumour", "n_normal", "log2_fold", "t", "p_value", "q_value"))


def with_adjusted(tests: DataFrame, group: str) -> DataFrame:
    """Add ``q_value``, Benjamini-Hochberg's adjustment of the non-NULL values of ``p_value`` within each group."""
    tested = Window.partitionBy(group, F.col("p_value").isNull())
    # In an ordered window the count includes all rows with the same value.
    ratio = F.col("p_value") * F.count("*").over(tested) / F.count("*").over(tested.orderBy("p_value"))
    return (tests.withColumn("ratio", ratio)
            .withColumn("q_value", F.min("ratio").over(tested.orderBy(F.desc("p_value")))).drop("ratio"))


def two_sided_p(t: str, freedom: str) -> Column:
    @F.pandas_udf("double")
    def p(t: pd.Series, freedom: pd.Series) -> pd.Series:
        known = t.notna().to_numpy()
        out = np.full(len(t), None, dtype=object)
        out[known] = student_tails(t.to_numpy(float)[known], freedom.to_numpy(float)[known])
        return pd.Series(out, dtype="Float64")
    return p(t, freedom)


def student_tails(t: np.ndarray, freedom: np.ndarray) -> np.ndarray:
    """Probability that Student's t is at least as far from 0 as ``t``.

    This is the regularized incomplete beta function of (freedom / 2, 1 / 2) at freedom / (freedom + t^2).
    """
    whole = freedom + t * t
    x, rest = freedom / whole, t * t / whole
    a, b = freedom / 2, np.full(len(t), 0.5)
    near = x < (a + 1) / (a + b + 2)
    return np.where(near, _beta_part(a, b, x, rest), 1 - _beta_part(b, a, rest, x))


def _beta_part(a: np.ndarray, b: np.ndarray, x: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The incomplete beta function by its continued fraction, from the innermost term outwards; ``rest`` is 1 - x."""
    if not len(a):
        return a
    f = np.ones(len(a))
    with np.errstate(all="ignore"):
        for m in range(50 + 3 * math.isqrt(int(max(a.max(), b.max()))), -1, -1):
            odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            f = 1 + odd / f
            if m:
                f = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / f
        log_gamma = np.vectorize(math.lgamma, otypes=[float])
        front = a * np.log(x) + b * np.log(rest) + log_gamma(a + b) - log_gamma(a) - log_gamma(b)
        return np.exp(front) / (a * f)


# --------------------------------------------------------------------------- genes that vary together

def coexpressed_genes(levels: DataFrame, genes: DataFrame, partners: int = 10, tile: int = TILE) -> DataFrame:
    """``gene_id, partner, r, rank``: the genes whose levels correlate best with each gene's over all samples.

    Genes take part that have a count in at least half of the samples and whose level varies.
    Partners are ordered by Pearson's r, rounded to 9 decimals, then by name.

    The gene-by-gene matrix is cut into tiles.  Each tile adds up the products of one strip
    of samples after the other, so its memory depends neither on the samples nor on the genes.
    """
    spread = F.stddev_pop("level") * F.sqrt(F.count("*"))
    stats = levels.select(F.posexplode("levels").alias("gene", "level")).groupBy("gene").agg(
        F.avg("level").alias("mean"), spread.alias("norm"), (F.max("level") > F.min("level")).alias("varies"),
        (2 * F.count_if(F.col("level") > 0) >= F.count("*")).alias("common"))
    chosen = stats.where("common AND varies").orderBy("gene").toPandas()
    at, mean, norm = (chosen[c].to_numpy() for c in ("gene", "mean", "norm"))
    starts = range(0, len(at), tile)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in strips(batches):
            z = ((np.stack(rows["levels"].to_numpy())[:, at] - mean) / norm).T
            for lo in starts:
                for hi in range(lo, len(at), tile):
                    yield pd.DataFrame({"lo": [lo], "hi": [hi], "samples": [len(rows)],
                                        "a": [z[lo:lo + tile].tobytes()], "b": [z[hi:hi + tile].tobytes() if hi > lo else None]})

    def best(ids: np.ndarray, others: np.ndarray, r: np.ndarray) -> pd.DataFrame:
        order = np.argsort(-np.round(r, 9), axis=1, kind="stable")[:, :partners + 1]
        found = pd.DataFrame({"gene": np.repeat(ids, order.shape[1]), "other": others[order].ravel(),
                              "r": np.take_along_axis(r, order, axis=1).ravel()})
        return found[found["gene"] != found["other"]]

    def correlate(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lo, hi = key
        total = 0.0
        for batch in batches:
            for n, a, b in zip(batch["samples"], batch["a"], batch["b"]):
                a = np.frombuffer(a).reshape(-1, n)
                total = total + a @ (a if b is None else np.frombuffer(b).reshape(-1, n)).T
        r = np.clip(total, -1, 1)
        if lo == hi:
            r = np.triu(r) + np.triu(r, 1).T
        yield best(at[lo:lo + tile], at[hi:hi + tile], r)
        if lo != hi:
            yield best(at[hi:hi + tile], at[lo:lo + tile], r.T)

    tiles = levels.mapInPandas(products, "lo int, hi int, samples int, a binary, b binary")
    found = tiles.groupBy("lo", "hi").applyInPandas(correlate, PARTNER_DDL)
    order = Window.partitionBy("gene").orderBy(F.desc(F.round("r", 9)), "other")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners)
    partner = genes.select(F.col("gene").alias("other"), F.col("gene_id").alias("partner"))
    return found.join(F.broadcast(genes), "gene").join(F.broadcast(partner), "other").select("gene_id", "partner", "r", "rank")
