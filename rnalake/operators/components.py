"""The directions in which samples differ most, found by a few passes over the samples.

A pass multiplies a narrow block of directions with the samples' scatter; tasks return
sums with one entry per position and direction, never per sample.  Each pass
adds the blocks' remaining error to the directions searched (a block Krylov method),
until the leading ones are settled.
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

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Samples multiplied at once, directions searched besides those asked for, and the most that are held at once.
STRIP, SPARE, WIDEST = 256, 10, 200
#: Components with a smaller share of the variance are left out.
LEAST_SHARE = 1e-9
#: Error at which a direction is settled, as a share of its own variance and of that of all positions.
SETTLED, ROUNDING = 1e-6, 1e-13

SCORE_DDL = "id string, component int, score double, share double"


def _centred(batches: Iterator[pd.DataFrame], mean: np.ndarray) -> Iterator[tuple[pd.Series, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), STRIP):
            rows = batch.iloc[at:at + STRIP]
            yield rows["id"], np.stack(rows["features"].to_numpy()) - mean


def _scattered(features: DataFrame, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The product of the centred samples' scatter matrix and ``block``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((x.T @ (x @ block) for _, x in _centred(batches, mean)), np.zeros(block.shape))
        yield pd.DataFrame({"direction": range(block.shape[1]), "total": list(total.T)})

    parts = features.select("id", "features").mapInPandas(run, "direction int, total array<double>")
    sums = parts.groupBy("direction").agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"))
    return np.array([r.total for r in sums.orderBy("direction").collect()]).T


def leading_directions(features: DataFrame, mean: np.ndarray, scatter: float, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit-length directions in columns, at most ``k``, and the scatter along each, largest first."""
    width = min(k + SPARE, len(mean))
    block = np.random.default_rng(seed).normal(size=(len(mean), width))
    basis = image = np.zeros((len(mean), 0))
    found, along = basis, np.zeros(0)
    while True:
        size = np.linalg.norm(block, axis=0).max()
        for _ in range(2):
            block = block - basis @ (basis.T @ block)
        left, length, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, length > 1e-10 * size]
        if not block.shape[1]:
            break
        block, _ = np.linalg.qr(block - basis @ (basis.T @ block))
        basis, image = np.hstack([basis, block]), np.hstack([image, _scattered(features, mean, block)])
        inner = basis.T @ image
        along, turn = np.linalg.eigh((inner + inner.T) / 2)
        along, turn = along[::-1], turn[:, ::-1]
        found, moved = basis @ turn, image @ turn
        block = (moved - found * along)[:, :width]
        error = np.linalg.norm(block[:, :k], axis=0)
        if (error <= SETTLED * np.abs(along[:k]) + ROUNDING * scatter).all():
            break
        if basis.shape[1] + width > max(WIDEST, 3 * width):
            basis, image = found[:, :2 * width], moved[:, :2 * width]
    held = along[:k] >= LEAST_SHARE * scatter
    return found[:, :k][:, held], along[:k][held]


def principal_components(features: DataFrame, n_components: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Each sample's scores, and what each position contributes to them.

    ``features`` holds ``id`` and ``features``, arrays of equal length without NULLs.  The first
    frame has a row per sample and component: ``id, component, score, share``, where
    ``share`` is the component's part of the variance of all positions.  The second has
    ``position, mean, weights``, with a weight per component.  Components number from 1; samples
    that don't vary have none.
    """
    if n_components < 1:
        raise ValueError("n_components must be at least 1")
    spark = features.sparkSession
    moments = Summarizer.metrics("mean", "variance", "count").summary(array_to_vector("features"))
    m = features.agg(moments.alias("m")).first().m if features.limit(1).count() else None
    mean = m.mean.toArray() if m else np.zeros(0)
    scatter = float(m.variance.toArray().sum()) * (m["count"] - 1) if m else 0.0
    found, along = np.zeros((len(mean), 0)), np.zeros(0)
    if scatter > 0:
        found, along = leading_directions(features, mean, scatter, n_components, seed)
    share = along / scatter if scatter else along

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, x in _centred(batches, mean):
            yield pd.DataFrame({"id": np.repeat(ids.to_numpy(), len(share)), "component": np.tile(np.arange(1, len(share) + 1), len(x)),
                                "score": (x @ found).ravel(), "share": np.tile(share, len(x))})

    weights = pd.DataFrame({"position": range(len(mean)), "mean": mean, "weights": found.tolist()})
    return (features.select("id", "features").mapInPandas(score, SCORE_DDL),
            spark.createDataFrame(weights, "position int, mean double, weights array<double>"))
