"""Groups of samples with similar expression: k-means with a start that is drawn in a few passes.

Samples far from all centres so far are likely to be drawn as further candidates (k-means||);
``k`` of these few candidates, chosen on the driver, start the search.  A pass over the samples
then assigns each to its nearest centre and moves the centres to the means, until none moves.
The driver and the tasks hold some multiple of ``k`` vectors, however many samples there are.
Draws depend on ids and the seed only, not on how the samples are stored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.operators.sizing import checkpointed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Samples compared at once, passes that draw candidates, and starts tried on the candidates.
STRIP, PASSES, TRIES = 256, 4, 20
#: Centres are at rest when none moves by more than this share of its length.
REST = 1e-10


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq = np.einsum("ij,ij->i", x, x)[:, None] - 2 * x @ centres.T + np.einsum("ij,ij->i", centres, centres)
    return np.maximum(sq, 0)


def _nearest(batches: Iterator[pd.DataFrame], centres: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), STRIP):
            rows = batch.iloc[at:at + STRIP]
            x = np.stack(rows["features"].to_numpy())
            yield rows, x, squared_distances(x, centres).argmin(axis=1)


def assign(features: DataFrame, centres: np.ndarray) -> DataFrame:
    """``id, cluster, distance``: each sample's nearest centre and how far it is."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, x, cluster in _nearest(batches, centres):
            yield pd.DataFrame({"id": rows["id"], "cluster": cluster, "distance": np.linalg.norm(x - centres[cluster], axis=1)})
    return features.mapInPandas(run, "id string, cluster int, distance double")


def means(features: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of samples nearest to each centre, and their mean; a centre without any stays."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, x, cluster in _nearest(batches, centres):
            held = np.unique(cluster)
            yield pd.DataFrame({"cluster": held, "n": [int((cluster == c).sum()) for c in held],
                                "total": [x[cluster == c].sum(axis=0) for c in held]})
    parts = features.mapInPandas(run, "cluster int, n long, total array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("total")))
    n, moved = np.zeros(len(centres), int), centres.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        n[r.cluster], moved[r.cluster] = r.n, np.array(r.total) / r.n
    return n, moved


def _vectors(features: DataFrame, ids: DataFrame) -> np.ndarray:
    """The distinct vectors of a few samples, in order of their ids."""
    rows = features.join(F.broadcast(ids.select("id")), "id").orderBy("id").select("features").collect()
    return np.array(list(dict.fromkeys(tuple(r.features) for r in rows)))


def _candidates(features: DataFrame, k: int, seed: int) -> np.ndarray:
    """Some multiple of ``k`` distinct vectors, drawn in proportion to their squared distance from those drawn before."""
    drawn = _vectors(features, features.select("id").orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(1))
    done = 0
    while done < PASSES or len(drawn) < k:
        done += 1
        near = checkpointed(assign(features, drawn))
        cost = near.agg(F.sum(F.col("distance") ** 2)).first()[0]
        if not cost:
            break
        chance = F.pmod(F.xxhash64("id", F.lit(seed), F.lit(done)), F.lit(1 << 30)) / float(1 << 30)
        new = _vectors(features, near.where(chance < 2 * k * F.col("distance") ** 2 / cost))
        drawn = np.array(list(dict.fromkeys(map(tuple, [*drawn, *new]))))
    return drawn


def _start(candidates: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of several ways to group the weighted candidates into ``k``."""
    rng = np.random.default_rng(seed)
    best, least = candidates[:k], np.inf
    for _ in range(TRIES):
        centres = candidates[[rng.choice(len(candidates), p=weight / weight.sum())]]
        while len(centres) < k:
            far = squared_distances(candidates, centres).min(axis=1) * weight
            if not far.any():
                break
            centres = np.vstack([centres, candidates[rng.choice(len(candidates), p=far / far.sum())]])
        for _ in range(10):
            cluster = squared_distances(candidates, centres).argmin(axis=1)
            for c in np.unique(cluster):
                centres[c] = np.average(candidates[cluster == c], axis=0, weights=weight[cluster == c])
        cost = (squared_distances(candidates, centres).min(axis=1) * weight).sum()
        if len(centres) == k and cost < least:
            best, least = centres, cost
    return best


def cluster_samples(features: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """``id, cluster, distance``: ``k`` groups of similar samples and each sample's distance from its group's mean.

    ``features`` is a stored table of id and an equally long vector each.  ``k`` is lowered to
    the number of distinct vectors, so that every cluster from 0 to k - 1 has samples.
    """
    k = min(k, features.select(F.count_distinct(F.xxhash64("features"))).first()[0])
    if k < 1:
        return features.select("id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    candidates = _candidates(features, k, seed)
    weight = np.maximum(means(features, candidates)[0], 1e-9)
    centres = _start(candidates, weight, k, seed)
    while True:
        n, moved = means(features, centres)
        if not n.all():
            # A centre without samples moves to the sample that is farthest from its own centre.
            farthest = assign(features, centres).orderBy(F.desc("distance"), "id").limit(1)
            moved[np.argmin(n)] = _vectors(features, farthest)[0]
        elif np.linalg.norm(moved - centres, axis=1).max() <= REST * max(1.0, np.linalg.norm(moved, axis=1).max()):
            return assign(features, moved)
        centres = moved
