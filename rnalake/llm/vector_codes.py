"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on whole numbers (256ths), so codes and errors don't depend on the order
of sums.  Distances are taken after an integer Walsh-Hadamard transform, which multiplies
every squared distance by the padded part's length.  Its coefficients are compared in
order of sequency, slow patterns first, since these tend to hold most of the difference;
an entry leaves the comparison once its sum so far exceeds what another entry needs in all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.llm.texts import finite_vectors, matrix_of
from rnalake.operators.sizing import bounded_broadcast, checkpointed

#: Equal parts of a vector, entries in the codebook of each, and rounds of moving the entries.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vectors compared at once with the entries of a part.
STRIP = 4_096


def walsh(length: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for the next power of two from ``length``, rows by their number of sign changes."""
    h = np.ones((1, 1), np.int64)
    while len(h) < length:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((np.diff(h, axis=1) != 0).sum(1))]


def transformed(part: np.ndarray) -> np.ndarray:
    """Coefficients of each row, padded with zeros; Python's unbounded numbers where 64 bits might not hold a distance."""
    h = walsh(part.shape[1])
    largest = int(np.abs(part).max(initial=0))
    if (2 * largest * len(h)) ** 2 * len(h) >= 1 << 63:
        part, h = part.astype(object), h.astype(object)
    return part @ h[:, :part.shape[1]].T


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first of equally near ones, and their squared distance."""
    x, y = transformed(part), transformed(entries)
    if object in (x.dtype, y.dtype):
        x, y = x.astype(object), y.astype(object)
    # The entry nearest by the slowest pattern alone gives every row a bound.
    sums = (x[:, :1] - y[:, 0]) ** 2
    first = sums.argmin(1)
    bound = ((x - y[first]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    left = sums[row, entry]
    for k in range(1, x.shape[1]):
        left = left + (x[row, k] - y[entry, k]) ** 2
        stays = left <= bound[row]
        row, entry, left = row[stays], entry[stays], left[stays]
    order = np.lexsort((entry, left, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return entry[best], left[best] // x.shape[1]


def assigned(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, a row per vector and a column per part."""
    width = codebooks.shape[2]
    codes = np.zeros((len(x), len(codebooks)), np.int64)
    errors = np.zeros((len(x), len(codebooks)), object)
    for at in range(0, len(x), STRIP):
        for p, entries in enumerate(codebooks):
            rows = slice(at, at + STRIP)
            codes[rows, p], errors[rows, p] = nearest_entries(x[rows, p * width:(p + 1) * width], entries)
    return codes, errors


def moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch["x"])
                cell = assigned(x, codebooks)[0] + np.arange(parts) * entries
                np.add.at(sums, cell.ravel(), x.reshape(-1, width))
                counts += np.bincount(cell.ravel(), minlength=len(counts))
        used = np.nonzero(counts)[0]
        if len(used):
            yield pa.RecordBatch.from_pydict({"cell": used, "sums": list(sums[used]), "n": counts[used]})

    found = vectors.select("x").mapInArrow(partial, "cell long, sums array<long>, n long")
    means = found.groupBy("cell").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", i)) for i in range(width)]).alias("sums"))
    flat = codebooks.reshape(-1, width).copy()
    for r in means.collect():
        flat[r.cell] = [s // r.n for s in r.sums]
    return flat.reshape(codebooks.shape)


def compress(vectors: DataFrame, id_column: str, vector_column: str, label_column: str,
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    ``code`` holds two hex digits per part (``entries`` may be 256 at most), ``error`` the
    squared distance between the vector and what its code stands for, in 256ths squared,
    and ``label_error`` the sum of errors over all vectors with the same label, null being
    one label.  The digest covers all codebooks' numbers, separated by commas.

    The codebooks start from the vectors with the smallest ids.  Vectors that are null,
    empty or hold a null or non-finite number have no rows, and neither have those of
    another length than most vectors.  A length that doesn't divide into equal parts is
    padded with zeros.  Repeated rows are all returned; null ids come last in the order.
    """
    usable = finite_vectors(vectors, id_column, vector_column, label_column)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    if not first:
        return usable.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                         (("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))])
    length = len(first[0].x)
    width = -(-length // parts)
    padding = F.array_repeat(F.lit(0).cast("long"), width * parts - length)
    usable = usable.withColumn("x", F.concat("x", padding)) if width * parts > length else usable
    start = np.zeros((len(first), width * parts), np.int64)
    start[:, :length] = [r.x for r in first]
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = moved(usable, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = assigned(matrix_of(batch["x"]), codebooks)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "label": batch["label"], "code": [bytes(c).hex() for c in codes.astype(np.uint8)],
                    "error": pa.array(errors.sum(1).tolist(), pa.int64())})

    label = usable.schema["label"].dataType.simpleString()
    coded = checkpointed(usable.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"))
    by_label = bounded_broadcast(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
