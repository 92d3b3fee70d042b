"""Logistic regression trained online with the FTRL-proximal rule (McMahan et al., 2013).

Every coordinate has its own learning rate, and the L1 term keeps most weights at
exactly zero, so that a model over a large hashed feature space stays small enough to
send to every task.  Features are binary: a row is the array of its feature numbers.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


class FtrlModel:
    """Weights over ``2**bits`` hashed features plus a bias, learned one row at a time."""

    def __init__(self, bits: int, alpha: float = 0.1, beta: float = 1.0, l1: float = 1.0, l2: float = 1.0):
        self.bits, self.alpha, self.beta, self.l1, self.l2 = bits, alpha, beta, l1, l2
        self.z = np.zeros((1 << bits) + 1)
        self.n = np.zeros((1 << bits) + 1)

    def weights(self, ids: np.ndarray) -> np.ndarray:
        z = self.z[ids]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(self.n[ids])) / self.alpha + self.l2)

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 3, least_rows: int = 1,
            seed: int = 7) -> FtrlModel:
        """Learn from ``rows`` in random order; features of fewer than ``least_rows`` rows are left out."""
        order = np.random.default_rng(seed)
        bias = np.array([1 << self.bits])
        rows = [np.unique(ids) for ids in rows]
        found = np.zeros(1 << self.bits, np.int32)
        for ids in rows:
            found[ids] += 1
        rows = [np.concatenate((ids[found[ids] >= least_rows], bias)) for ids in rows]
        for _ in range(epochs):
            for k in order.permutation(len(rows)):
                ids = rows[k]
                w = self.weights(ids)
                gradient = sigmoid(w.sum()) - labels[k]
                old = self.n[ids]
                new = old + gradient * gradient
                self.z[ids] += gradient - (np.sqrt(new) - np.sqrt(old)) / self.alpha * w
                self.n[ids] = new
        return self

    def table(self) -> np.ndarray:
        """All weights, the bias last."""
        return self.weights(np.arange(len(self.z))).astype(np.float32)


def logit(table: np.ndarray, ids: np.ndarray) -> float:
    """The log-odds of a row: its distinct features with a weight, and the bias."""
    ids = ids[table[ids] != 0]
    return float(table[np.unique(ids)].sum(dtype=np.float64) + table[-1])


def fit_platt(logits: np.ndarray, labels: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset that turn log-odds into calibrated ones, by Newton's method."""
    a, b = 1.0, 0.0
    x = np.clip(logits, -30, 30)
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(steps):
        p = sigmoid(a * x + b)
        v = p * (1 - p) + 1e-9
        g = np.array([((p - target) * x).sum() + 1e-3 * (a - 1), (p - target).sum()])
        h = np.array([[(v * x * x).sum() + 1e-3, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-6]])
        step = np.linalg.solve(h, g)
        step *= min(1.0, 1.0 / (np.abs(step).max() + 1e-12))
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-7:
            break
    return float(max(a, 1e-3)), float(b)
