"""Shared helpers: word hashing in tasks, hold-out folds, bounded training samples and vectors of whole numbers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multipliers that combine the hashes of neighbouring words.
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def word_hashes(words: list) -> np.ndarray:
    """64-bit hashes of words (str or bytes)."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread the bits of combined hashes (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from; a null id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, columns: list[str], limit: int) -> DataFrame:
    """About ``limit`` labelled rows of ``docs`` outside the hold-out fold, chosen by a hash of the id.

    ``labels`` holds doc_id and ``label``; rows with a null id or label are not learned
    from, and a document labelled twice counts once, with its larger label.
    """
    known = (labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isNotNull() & F.col("label_id").isNotNull() & ~held_out(F.col("label_id"))))
    part = min(1.0, limit / max(1, known.count()))
    known = known.where(in_part(F.col("label_id"), part)).groupBy("label_id").agg(F.max("label").alias("label"))
    chosen = docs.select("doc_id", *columns).where(in_part(F.col("doc_id"), part))
    return chosen.join(known, chosen.doc_id == known.label_id).select("doc_id", *columns, "label")


def in_part(doc_id: Column, part: float) -> Column:
    """True for about that part of all ids, the same ones in every table."""
    return F.pmod(F.xxhash64(doc_id.cast("string"), F.lit("sample")), F.lit(1_000_000)) < int(part * 1_000_000)


def fit_in_one_task(sample: DataFrame, fit: Callable[[pa.Table], dict], schema: str) -> dict:
    """Run ``fit`` on a bounded sample in a single task and return the model it yields.

    The sample must be bounded by its caller; only the model comes to the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            model = fit(pa.Table.from_batches(held))
            yield pa.RecordBatch.from_pylist([model], schema=arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))
    rows = sample.repartition(1).mapInArrow(run, schema).collect()
    return rows[0].asDict() if rows else {}


def per_batch(columns: Callable[[pa.RecordBatch], dict]) -> Callable:
    """A function for ``mapInArrow`` that makes a dict of columns from each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(columns(batch))
    return run


def small_batches(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, for work that needs more memory per row than the row itself."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def finite_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None = None) -> DataFrame:
    """vec_id and ``x``, the vector in whole 256ths, rounded down; with a label column also ``label``.

    Leaves out vectors that are null, empty, hold a null or non-finite number, or have
    another length than most of the others (of equally common lengths, the longest stays).
    """
    v = F.col(vector_column)
    infinite = F.lit(float("inf"))
    fine = vectors.where((F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite)))
    length = fine.groupBy(F.size(v).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    label = [F.col(label_column).alias("label")] if label_column else []
    return (fine.where(F.size(v) == (length.d if length else 0))
            .select(F.col(id_column).cast("long").alias("vec_id"), *label,
                    F.transform(v, lambda c: F.floor(c.cast("double") * 256).cast("long")).alias("x")))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A matrix with a row per list of an Arrow column; all lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
