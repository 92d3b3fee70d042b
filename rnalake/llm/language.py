"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its letter n-grams (two to four letters,
with word ends marked), followed by a linear softmax over the languages, both trained
by stochastic gradient descent in NumPy on a bounded sample.  As the last layer is
linear, each n-gram's embedding is multiplied out to one value per language once, and
scoring a text is an average of table rows.  A temperature fitted on rows kept aside
calibrates the scores, and a rejection bound marks predictions that aren't safe.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.llm.texts import fit_in_one_task, held_out, in_part, per_batch

BITS = 16
DIMENSIONS = 16
#: Documents that the model is fitted on, at most (about).
TRAINING_ROWS = 6_000
UNKNOWN = "und"
#: Share of accepted predictions that should be right, which sets the rejection bound.
ACCEPTED_PRECISION = 0.99

MODEL = "langs array<string>, table binary, offset array<double>, temperature double, reject_below double"
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)


def letter_codes(text: str | None, _table: list = []) -> np.ndarray:
    """Code points of the lower-cased text with each run of other characters as one 0."""
    if not _table:
        _table.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_table[0][codes], codes, np.uint32(0))
    kept = np.ones(len(codes) + 2, bool)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    return codes[kept]


def ngrams(codes: np.ndarray) -> np.ndarray:
    """Hashed n-grams of two to four letters within the marked text."""
    h = codes * MULTIPLIERS[0]
    found = []
    for k in range(1, 4):
        h = (h[:-1] ^ (h[:-1] >> np.uint32(15))) * MULTIPLIERS[k] + codes[k:]
        found.append((h * MULTIPLIERS[0]) >> np.uint32(32 - BITS))
    return np.concatenate(found)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: pa.Table, epochs: int = 6, rate: float = 0.5, seed: int = 3) -> dict:
    """Train on nine tenths of the rows, calibrate on the rest."""
    rng = np.random.default_rng(seed)
    langs = sorted(set(sample["label"].to_pylist()))
    target = np.array([langs.index(x) for x in sample["label"].to_pylist()])
    rows = []
    for text in sample["text"].to_pylist():
        codes = letter_codes(text)
        rows.append(np.unique(ngrams(codes), return_counts=True) if codes.any() else None)
    usable = [k for k in rng.permutation(len(rows)) if rows[k] is not None]
    aside, learned = usable[: len(usable) // 10], usable[len(usable) // 10:] or usable
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, offset = np.zeros((DIMENSIONS, len(langs))), np.zeros(len(langs))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(learned):
            ids, counts = rows[k]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ vectors[ids]
            error = softmax(mean @ layer + offset)
            error[target[k]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            offset -= 0.1 * step * error
            # An n-gram's share of a text is tiny, so its embedding takes a longer step.
            vectors[ids] -= (20 * step * share)[:, None] * back.astype(np.float32)
    table = (vectors @ layer).astype(np.float32)
    checked = aside or learned
    logits = np.array([(rows[k][1] / rows[k][1].sum()) @ table[rows[k][0]] + offset for k in checked])
    truth = target[checked]
    grid = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    p = softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum((p.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
    safe = np.flatnonzero(right >= ACCEPTED_PRECISION)
    bound = float(p.max(axis=1)[order[safe[-1]]]) if len(safe) else 1.0
    return {"langs": langs, "table": table.tobytes(), "offset": offset.tolist(), "temperature": temperature,
            "reject_below": min(bound, 0.999)}


def identify_language(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score in [0, 1] and rejected.

    ``docs`` needs doc_id, text and lang; the model learns from text and non-null lang
    outside the hold-out fold.  A null text or one without a letter is ``und`` with
    score 0, as is every text when no row has a language.  ``rejected`` marks
    predictions under the calibrated bound; their best guess stays in lang_pred.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    part = min(1.0, training_rows / max(1, known.count()))
    sample = known.where(in_part(F.col("doc_id"), part)).select("text", F.col("lang").alias("label"))
    model = fit_in_one_task(sample, fit, MODEL)
    langs = np.array([*model.get("langs", []), UNKNOWN], object)
    table = np.frombuffer(model["table"], np.float32).reshape(1 << BITS, -1) if model else None
    offset, temperature, bound = (np.array(model["offset"]), model["temperature"], model["reject_below"]) if model else (0, 1, 1)

    def predict(batch: pa.RecordBatch) -> dict:
        best, score = np.full(batch.num_rows, len(langs) - 1), np.zeros(batch.num_rows)
        for k, text in enumerate(batch["text"]):
            codes = letter_codes(text.as_py())
            if table is not None and codes.any():
                counts = np.bincount(ngrams(codes), minlength=1 << BITS) if len(codes) > 1 << BITS else None
                mean = (counts @ table / counts.sum() if counts is not None
                        else np.take(table, ngrams(codes), axis=0).mean(axis=0, dtype=np.float64))
                p = softmax((mean + offset) / temperature)
                best[k], score[k] = p.argmax(), p.max()
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": pa.array(langs[best], pa.string()),
                "score": score, "rejected": score < bound}

    ids = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
            .mapInArrow(per_batch(predict), f"doc_id {ids}, held_out boolean, lang_pred string, score double, rejected boolean"))
