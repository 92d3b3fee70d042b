"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features of a text are its distinct lower-cased words and their stems, pairs of
neighbouring words and pairs with one word between them (skip-grams), hashed into ``2**BITS`` numbers.  The
model is fitted with FTRL-proximal on a bounded sample of labelled documents; its L1
term leaves a weight table small enough for every task, and every document is then
scored over its whole text in one pass without a shuffle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.llm.ftrl import FtrlModel, logit, sigmoid
from rnalake.llm.texts import MIX, fit_in_one_task, held_out, labelled_sample, per_batch, scrambled, word_hashes

BITS = 20
#: Labelled documents that the model is fitted on, at most (about).
TRAINING_ROWS = 8_000
#: Scores from here on count as toxic.
THRESHOLD = 0.3

#: Letters of a word's stem, which lets inflected forms share what is learned.
STEM = 5

WORD = re.compile(r"\w+")


def features(text: str | None) -> np.ndarray:
    """Numbers of the words, stems, word pairs and skip-grams of a text; none for a null text."""
    words = WORD.findall((text or "").lower())
    h = word_hashes(words)
    stems = word_hashes([w[:STEM] for w in words])
    grams = np.concatenate((h, stems * MIX[2], h[:-1] * MIX[0] + h[1:], h[:-2] * MIX[1] + h[2:] * MIX[2]))
    return (scrambled(grams) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(sample: pa.Table) -> dict:
    rows = [features(t) for t in sample["text"].to_pylist()]
    shrink = min(10.0, len(rows) / 250)  # rarer features need more rows to stand out
    model = FtrlModel(BITS, alpha=0.5, l1=shrink)
    table = model.fit(rows, sample["label"].to_numpy(), epochs=5, least_rows=min(5, 1 + len(rows) // 200)).table()
    ids = np.flatnonzero(table)
    return {"ids": ids.tolist(), "weights": table[ids].tolist()}


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                   threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score in [0, 1] and predicted (0 or 1).

    ``docs`` needs doc_id and text; ``labels`` holds doc_id and toxic (0 or 1).  A null or
    empty text gets the score of a text without words.  Without any labelled row every
    score is 0.  The score depends on the text alone, never on ids or other columns.
    """
    sample = labelled_sample(docs, labels, "toxic", ["text"], training_rows)
    model = fit_in_one_task(sample, fit, "ids array<bigint>, weights array<float>")
    table = np.zeros((1 << BITS) + 1, np.float32)
    if model:
        table[np.array(model["ids"], np.int64)] = model["weights"]
    else:
        table[-1] = -np.inf

    def score(batch: pa.RecordBatch) -> dict:
        logits = np.array([logit(table, features(t.as_py())) for t in batch["text"]])
        p = np.where(np.isneginf(logits), 0.0, sigmoid(logits))
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": p,
                "predicted": (p >= threshold).astype(np.int32)}

    ids = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
            .mapInArrow(per_batch(score), f"doc_id {ids}, held_out boolean, score double, predicted int"))
