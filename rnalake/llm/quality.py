"""Document quality from two classifiers that teach each other (co-training).

One classifier sees a text's content (its words, punctuation runs and how much it
repeats itself), the other its page metadata (source, language, length, line layout
and the mix of character classes).  Both start from the same labelled documents; in
each round, each labels the unlabelled documents it is sure about for the other.  Rows
kept aside calibrate both views, and their average log-odds score every document.
Fitting uses bounded samples; scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.llm.ftrl import FtrlModel, fit_platt, logit, sigmoid
from rnalake.llm.texts import fit_in_one_task, held_out, in_part, labelled_sample, per_batch, scrambled, word_hashes

BITS = 18
#: Labelled and unlabelled documents that the classifiers are fitted on, at most (about).
TRAINING_ROWS = 5_000
UNLABELLED_ROWS = 3_000
ROUNDS = 3
#: A view passes a pseudo-label on when its probability is this far from 0 and from 1 at most.
DOUBT = 0.03
#: Documents with a score below this are rejected.
REJECT_BELOW = 0.3

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Bytes by class: 0 other, 1 white space, 2 lower case, 3 upper case, 4 digits, 5 punctuation, 6 beyond ASCII.
CLASSES = np.array([6 if b > 127 else 1 if chr(b).isspace() else 2 if chr(b).islower() else 3 if chr(b).isupper()
                    else 4 if chr(b).isdigit() else 5 if chr(b).isprintable() else 0 for b in range(256)], np.uint8)
METADATA = ("source", "lang")


def numbers(hashes: np.ndarray) -> np.ndarray:
    return (scrambled(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


def level(share: float, steps: int = 12) -> int:
    """A coarse level of a share in [0, 1], finer near 0."""
    return round(steps * share ** 0.5)


def content_features(text: str | None) -> np.ndarray:
    tokens = TOKEN.findall(text or "")
    h = word_hashes(tokens)
    distinct = len(np.unique(h)) / max(1, len(h))
    repeats = float((h[1:] == h[:-1]).mean()) if len(h) > 1 else 0.0
    marks = sum(not t[0].isalnum() for t in tokens) / max(1, len(tokens))
    facts = [f"distinct {level(distinct)} of {len(h).bit_length()}", f"repeats {level(repeats)}", f"marks {level(marks)}"]
    return numbers(np.concatenate((h, word_hashes(facts))))


def metadata_features(text: str | None, fields: tuple) -> np.ndarray:
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(CLASSES[raw], minlength=7) / max(1, len(raw))
    lines = (text or "").count("\n") + 1
    facts = [f"class {k} {level(s)}" for k, s in enumerate(shares)]
    facts += [f"length {len(raw).bit_length()}", f"line {(len(raw) // lines).bit_length()}"]
    facts += [f"{name} {value}" for name, value in zip(METADATA, fields, strict=True) if value is not None]
    return numbers(word_hashes(facts))


def fit(sample: pa.Table) -> dict:
    """Co-train both views; rows with a null label are the unlabelled ones."""
    fields = list(zip(*(sample[c].to_pylist() for c in METADATA), strict=True))
    texts = sample["text"].to_pylist()
    views = [[content_features(t) for t in texts],
             [metadata_features(t, f) for t, f in zip(texts, fields, strict=True)]]
    label = np.array([np.nan if x is None else float(x) for x in sample["label"].to_pylist()])
    known = np.random.default_rng(5).permutation(np.flatnonzero(~np.isnan(label)))
    aside, learned = known[: len(known) // 5], known[len(known) // 5:]
    free = np.flatnonzero(np.isnan(label))
    taught = [dict(zip(learned, label[learned], strict=True)) for _ in views]
    for r in range(ROUNDS):
        models = []
        for rows, own in zip(views, taught, strict=True):
            keys = list(own)
            models.append(FtrlModel(BITS).fit([rows[k] for k in keys], np.array([own[k] for k in keys])).table())
        if r == ROUNDS - 1 or not len(free):
            break
        for k, other in ((0, 1), (1, 0)):
            p = sigmoid(np.array([logit(models[k], views[k][i]) for i in free]))
            taught[other].update({i: float(q > 0.5) for i, q in zip(free, p, strict=True) if min(q, 1 - q) <= DOUBT})
    checked = aside if len(aside) else learned
    scales = [fit_platt(np.array([logit(m, rows[i]) for i in checked]), label[checked])
              for m, rows in zip(models, views, strict=True)]
    return {"content": models[0].tobytes(), "metadata": models[1].tobytes(), "scales": [x for s in scales for x in s]}


def scorer(docs: DataFrame, labels: DataFrame, training_rows: int, unlabelled_rows: int):
    """Fit both views and return a function from a batch to its content, metadata and combined scores."""
    fields = ["text", *METADATA]
    labelled = labelled_sample(docs, labels, "quality", fields, training_rows)
    part = min(1.0, unlabelled_rows / max(1, docs.count()))
    free = (docs.where(~held_out(F.col("doc_id")) & in_part(F.concat(F.lit("free"), F.col("doc_id").cast("string")), part))
            .select("doc_id", *fields, F.lit(None).cast("int").alias("label")))
    model = {}
    if labelled.limit(1).count():
        model = fit_in_one_task(labelled.unionByName(free), fit, "content binary, metadata binary, scales array<double>")
    tables = [np.frombuffer(model[v], np.float32) for v in ("content", "metadata")] if model else []
    scales = model.get("scales")

    def score(batch: pa.RecordBatch) -> np.ndarray:
        out = np.full((3, batch.num_rows), 30.0)
        if tables:
            columns = [batch[c].to_pylist() for c in METADATA]
            for i, text in enumerate(batch["text"]):
                text = text.as_py()
                out[0, i] = scales[0] * logit(tables[0], content_features(text)) + scales[1]
                out[1, i] = scales[2] * logit(tables[1], metadata_features(text, tuple(c[i] for c in columns))) + scales[3]
            out[2] = (out[0] + out[1]) / 2
        return sigmoid(out)

    return score


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                  unlabelled_rows: int = UNLABELLED_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, content_score, metadata_score, score and accepted.

    ``docs`` needs doc_id, text, source and lang; ``labels`` holds doc_id and quality (1 is
    good).  Scores lie in [0, 1]; ``score`` combines both views.  Null fields are left out
    of the metadata; a null text counts as an empty one.  Without labelled rows every
    document scores 1.
    """
    score = scorer(docs, labels, training_rows, unlabelled_rows)

    def columns(batch: pa.RecordBatch) -> dict:
        content, metadata, both = score(batch)
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "content_score": content,
                "metadata_score": metadata, "score": both, "accepted": both >= REJECT_BELOW}

    return (docs.select("doc_id", "text", *METADATA, held_out(F.col("doc_id")).alias("held_out"))
            .mapInArrow(per_batch(columns), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                        "content_score double, metadata_score double, score double, accepted boolean"))


def accepted_documents(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                       unlabelled_rows: int = UNLABELLED_ROWS) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` accepts, with all their columns."""
    score = scorer(docs, labels, training_rows, unlabelled_rows)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch)[2] >= REJECT_BELOW))

    return docs.mapInArrow(accepted, docs.schema)
