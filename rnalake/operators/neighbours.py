"""Feature vectors and nearest-neighbour search between samples.

Distances need every sample compared with every other, so the search is laid
out as a block-pair join: samples are hashed into ``B`` blocks, every sample is
sent to the ``B`` cells ``(min(b, j), max(b, j))`` that involve its block, and
each cell compares its two blocks with one NumPy matrix product inside
``applyInPandas``.  A cell holds at most two blocks, whose size is chosen from
the vector length, so no task ever holds more than a bounded slice of the
matrix; the driver only learns the sample count and vector length.

For the neighbour lists each cell keeps only the best candidates per sample;
the final top ``k`` is a rank filter over at most ``B`` short lists per sample.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rnalake.operators.profiles import GENE_LIST, HOT_ID_ROWS, common_gene_lists, pack_profiles, with_validity
from rnalake.operators.sizing import bounded_broadcast, checkpointed, leaves_only_result

# The distance kernels run in Python workers; shipping them by value means the
# workers need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of feature values one block may hold; a cell holds two blocks.
BLOCK_BYTES = 64 * 1024 * 1024

#: Length of the projections on which the approximate search compares samples, and samples per bucket of its first search.
SKETCH = 256
BUCKET_ROWS = 1_000
#: Rows compared at once, and the share of list entries that may still change when the search ends.
STRIP = 1_024
SETTLED = 0.005

KNN_DDL = "src string, dst string, dist double"


# --------------------------------------------------------------------------- features

def feature_matrix(profiles: DataFrame, annotations: DataFrame, strict: bool = False) -> DataFrame:
    """``id, features``: one NULL-free, equally ordered z-score vector per annotated file.

    Ids are those of the gold table (profiles with at least one annotation row),
    each once.  Profiles whose gene list differs from the reference list or
    that hold a NULL z-score are skipped; with ``strict`` the job fails instead.
    Only ids travel through the annotation join, never the vectors.
    """
    annotated = annotations.select(F.col("file_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    checked = with_validity(profiles).join(bounded_broadcast(annotated), "id", "left_semi")
    if strict:
        bad = checked.where(F.col("reason").isNotNull()).select("id", "reason").limit(5).collect()
        if bad:
            raise ValueError(f"profiles unfit for embedding: {[tuple(r) for r in bad]}")
    return (checked.where(F.col("reason").isNull())
            .select("id", F.col("norm_counts_arr").alias("features")))


def embeddable_profiles(counts: DataFrame, annotations: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """The profiles behind :func:`feature_matrix`, from long ``gene_id, counts, id`` rows.

    Aggregates per file decide first which files can take part: their genes, as a
    fingerprint free of order, are the most common ones, and no z-score will be NULL.
    Only those are packed, so a directory of replicate runs never is.  The packed gene
    lists are then compared exactly with the reference list.  Without ``annotations``
    all valid files take part, annotated or not.
    """
    files, common = common_gene_lists(counts)
    annotated = files.select("id")
    if annotations is not None:
        annotated = checkpointed(annotations.select(F.col("file_id").alias("id")).where("id IS NOT NULL").distinct())
    fit = files.where("complete").join(common, list(GENE_LIST), "left_semi").join(annotated, "id", "left_semi").select("id", "n_genes")
    examples = common.select(F.col("example").alias("id"))
    chosen = checkpointed(fit.union(files.join(examples, "id", "left_semi").select("id", "n_genes")).distinct())
    packed = checkpointed(pack_profiles(counts.join(bounded_broadcast(chosen.select("id"), materialize=False), "id", "left_semi"),
                                        hot_ids=chosen.where(F.col("n_genes") > HOT_ID_ROWS)))
    reference = packed.join(examples, "id", "left_semi").agg(F.min("gene_id").alias("reference_genes"))
    valid = with_validity(packed, reference).where("reason IS NULL").drop("reason").join(annotated, "id", "left_semi")
    if strict:
        bad = files.join(annotated, "id", "left_semi").join(valid, "id", "left_anti").select("id").limit(5).collect()
        if bad:
            raise ValueError(f"profiles unfit for embedding: {[r.id for r in bad]}")
    return valid


def matrix_shape(features: DataFrame) -> tuple[int, int]:
    """(number of samples, vector length) of a feature table."""
    row = features.agg(F.count("*").alias("m"), F.max(F.size("features")).alias("n")).first()
    return int(row["m"]), int(row["n"] or 0)


def block_count(m: int, n: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed so that a block's ``n``-long double vectors, and the distances within it, fit ``block_bytes``."""
    rows_per_block = max(1, min(block_bytes // max(1, n * 8), math.isqrt(block_bytes // 8)))
    return max(1, math.ceil(m / rows_per_block))


def _cells(features: DataFrame, n_blocks: int) -> DataFrame:
    """Each sample copied to every cell ``(lo, hi)`` that involves its block."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    b = features.select("id", "features", block.alias("block"))
    paired = b.select("id", "features", "block", other.alias("other"))
    return paired.select("id", "features", "block",
                         F.least("block", "other").alias("lo"),
                         F.greatest("block", "other").alias("hi"))


def _split(pdf: pd.DataFrame):
    lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
    left = pdf[pdf["block"] == lo]
    right = left if lo == hi else pdf[pdf["block"] == hi]
    return lo == hi, left, right


def _matrix(part: pd.DataFrame) -> np.ndarray:
    if len(part) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in part["features"].to_numpy()])


def _exact(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances of matching rows, from differences (exact zero for equal rows)."""
    d = x - y
    return np.sqrt(np.einsum("ij,ij->i", d, d))


def _sq_dist(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of every row pair by the matrix-product expansion."""
    xx = np.einsum("ij,ij->i", x, x)[:, None]
    yy = np.einsum("ij,ij->i", y, y)[None, :]
    return np.maximum(xx + yy - 2.0 * (x @ y.T), 0.0)


def _all_pairs_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    same, left, right = _split(pdf)
    x, y = _matrix(left), _matrix(right)
    lid = left["id"].to_numpy().astype(object)
    rid = right["id"].to_numpy().astype(object)
    parts = []
    for i in range(len(lid)):
        cols = np.arange(i + 1, len(rid)) if same else np.arange(len(rid))
        if len(cols) == 0:
            continue
        d = _exact(np.broadcast_to(x[i], (len(cols), x.shape[1])), y[cols])
        other = rid[cols]
        keep = other != lid[i]
        src = np.where(lid[i] < other, lid[i], other)[keep]
        dst = np.where(lid[i] < other, other, lid[i])[keep]
        parts.append(pd.DataFrame({"src": src, "dst": dst, "dist": d[keep]}))
    if not parts:
        return pd.DataFrame({"src": [], "dst": [], "dist": []})
    return pd.concat(parts, ignore_index=True)


def pairwise_distances(features: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """``src, dst, dist`` for every unordered pair of samples (``src < dst``)."""
    if n_blocks is None:
        m, n = matrix_shape(features)
        n_blocks = block_count(m, n)
    cells = _cells(features, n_blocks)
    return cells.groupBy("lo", "hi").applyInPandas(_all_pairs_kernel, KNN_DDL)


def _top_candidates(ids_src, x, ids_dst, y, k: int, exclude_same_ids: bool):
    """Per source row, the k nearest target rows (plus ties), with exact distances."""
    if len(ids_src) == 0 or len(ids_dst) == 0:
        return [], [], []
    sq = _sq_dist(x, y)
    if exclude_same_ids:
        same = ids_src[:, None] == ids_dst[None, :]
        sq = np.where(same, np.inf, sq)
    norms = np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", y, y).max()
    kk = min(k, len(ids_dst))
    out_src, out_dst, out_d = [], [], []
    for i in range(len(ids_src)):
        row = sq[i]
        finite = np.isfinite(row)
        if not finite.any():
            continue
        kth = np.partition(row[finite], min(kk, finite.sum()) - 1)[min(kk, finite.sum()) - 1]
        tol = 1e-9 * norms[i, 0] + 1e-12
        cand = np.nonzero(finite & (row <= kth + tol))[0]
        exact = _exact(np.broadcast_to(x[i], (len(cand), x.shape[1])), y[cand])
        order = np.lexsort((ids_dst[cand], np.round(exact, 9)))
        keep = order[:kk] if len(order) > kk else order
        # keep rows tied with the last kept one on the rounded distance as well
        if len(order) > kk:
            last = np.round(exact[order[kk - 1]], 9)
            extra = [o for o in order[kk:] if np.round(exact[o], 9) == last]
            keep = np.concatenate([keep, np.asarray(extra, dtype=int)])
        for j in keep:
            out_src.append(ids_src[i])
            out_dst.append(ids_dst[cand[j]])
            out_d.append(float(exact[j]))
    return out_src, out_dst, out_d


def _knn_kernel(k: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        same, left, right = _split(pdf)
        x, y = _matrix(left), _matrix(right)
        lid, rid = left["id"].to_numpy().astype(str), right["id"].to_numpy().astype(str)
        s1, d1, v1 = _top_candidates(lid, x, rid, y, k, exclude_same_ids=True)
        if same:
            s2 = d2 = v2 = []
        else:
            s2, d2, v2 = _top_candidates(rid, y, lid, x, k, exclude_same_ids=True)
        return pd.DataFrame({"src": list(s1) + list(s2), "dst": list(d1) + list(d2),
                             "dist": list(v1) + list(v2)})
    return kernel


def rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` best of distinct candidates per ``src`` by rounded distance, then ``dst``.

    The rank filter becomes a window group limit, applied per partition
    before the shuffle as well as after it.
    """
    order = Window.partitionBy("src").orderBy(F.round("dist", 9), F.asc("dst"))
    return (candidates.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))


def knn_graph(features: DataFrame, n_neighbors: int = 15, n_blocks: int | None = None) -> DataFrame:
    """``src, dst, dist, rank``: each sample's ``min(n_neighbors, m - 1)`` nearest other samples.

    Ordered by distance rounded to 9 decimals, then ``dst``; self-pairs never
    appear, identical vectors of different ids have distance 0.
    """
    m, n = matrix_shape(features)
    k = min(n_neighbors, m - 1)
    if k < 1:
        return features.sparkSession.createDataFrame([], KNN_DDL + ", rank int")
    if n_blocks is None:
        n_blocks = block_count(m, n)
    cells = _cells(features, n_blocks)
    candidates = cells.groupBy("lo", "hi").applyInPandas(_knn_kernel(k), KNN_DDL)
    return rank_neighbours(candidates, k)


def sketches(features: DataFrame, m: int, n: int, seed: int = 7) -> DataFrame:
    """``id, v``: each vector's random projection to at most ``SKETCH`` values, which roughly keeps distances.

    Vectors that are short already are only rotated, which keeps distances exactly.
    """
    width = min(n, SKETCH)

    def project(pdf: pd.DataFrame) -> pd.DataFrame:
        r = np.random.default_rng(seed).standard_normal((n, width))
        r = np.linalg.qr(r)[0] if width == n else r / math.sqrt(width)
        return pd.DataFrame({"id": pdf["id"], "v": list(_matrix(pdf) @ r)})

    blocks = block_count(m, n)
    return (features.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .applyInPandas(project, "id string, v array<double>"))


def _closest(ids: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray, c: int) -> pd.DataFrame:
    """The ``c`` closest other rows of each row, by squared distance, in strips of bounded size."""
    c = min(c + 1, len(others))
    parts = [pd.DataFrame({"src": [], "dst": [], "dist": []})]
    for at in range(0, len(ids), STRIP):
        sq = _sq_dist(x[at:at + STRIP], y)
        best = np.argpartition(sq, c - 1, axis=1)[:, :c]
        src, dst = np.repeat(ids[at:at + STRIP], c), others[best.ravel()]
        other = src != dst
        dist = np.take_along_axis(sq, best, axis=1).ravel()
        parts.append(pd.DataFrame({"src": src[other], "dst": dst[other], "dist": dist[other]}))
    return pd.concat(parts[1:] or parts, ignore_index=True)


def _first_lists(vectors: DataFrame, m: int, k: int, c: int, bucket_rows: int) -> DataFrame:
    """Candidates from buckets of samples that lie next to each other along one direction.

    Range partitioning cuts the buckets, with ties spread by a hash of the id, so that a
    large group of copies fills several buckets.  Every sample is also compared with the
    same few samples, which gives even one that is alone in its bucket ``k`` neighbours.
    """
    common = vectors.orderBy(F.xxhash64("id"), "id").limit(k + 1).toPandas()
    common_ids, common_rows = common["id"].to_numpy(object), np.stack(common["v"].to_numpy())

    def search(batches):
        held = [b for b in batches if len(b)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            ids, x = rows["id"].to_numpy(object), np.stack(rows["v"].to_numpy())
            yield _closest(ids, x, ids, x, c)
            yield _closest(ids, x, common_ids, common_rows, k + 1)

    parts = []
    for place in range(min(2, len(common_rows[0]))):
        near = vectors.repartitionByRange(math.ceil(m / bucket_rows), F.col("v")[place], F.xxhash64("id"))
        parts.append(near.mapInPandas(search, KNN_DDL))
    return reduce(DataFrame.unionByName, parts)


def _neighbours_of_neighbours(lists: DataFrame, vectors: DataFrame, m: int, c: int) -> DataFrame:
    """Candidates among samples that meet in some sample's list or hold it in theirs."""
    order = Window.partitionBy("dst").orderBy("dist", "src")
    back = lists.withColumn("place", F.row_number().over(order)).where(F.col("place") <= c)
    around = (lists.select(F.col("src").alias("centre"), F.col("dst").alias("id"))
              .union(back.select("dst", "src")).union(vectors.select("id", "id")).distinct())
    width = 8 * SKETCH * (2 * c + 1)
    cell = F.pmod(F.xxhash64("centre"), F.lit(max(1, math.ceil(m * width / BLOCK_BYTES))))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, x = pdf["id"].to_numpy(object), np.stack(pdf["v"].to_numpy())
        found = [_closest(ids[rows], x[rows], ids[rows], x[rows], c // 2)
                 for rows in pdf.groupby("centre").indices.values()]
        return pd.concat(found, ignore_index=True).drop_duplicates(["src", "dst"])

    return (around.join(vectors, "id").groupBy(cell.alias("cell"))
            .applyInPandas(search, KNN_DDL))


def _true_distances(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """``src, dst, dist`` in both directions, each pair's distance worked out once from the whole vectors."""
    a, b = (features.select(F.col("id").alias(s), F.col("features").alias(f"f{s}")) for s in "ab")
    once = pairs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    squares = F.zip_with("fa", "fb", lambda x, y: (x - y) * (x - y))
    dist = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    known = once.join(a, "a").join(b, "b").select("a", "b", dist.alias("dist"))
    return known.select(F.inline(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), "dist"),
                                         F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), "dist"))))


@leaves_only_result
def approx_knn_graph(features: DataFrame, n_neighbors: int = 15, bucket_rows: int = BUCKET_ROWS,
                     seed: int = 7) -> DataFrame:
    """Approximate neighbour lists for cohorts too large for the all-pairs search.

    Candidates are found on short projections of the vectors: first within buckets
    of about ``bucket_rows`` samples, then among neighbours of neighbours, round after
    round until hardly any list changes.  The best candidates, twice as many as asked
    for, get their true distances from the whole vectors.  The work grows with the
    number of samples, not with its square.  Same shape as :func:`knn_graph`:
    exactly ``min(n_neighbors, m - 1)`` rows per sample.
    """
    m, n = matrix_shape(features)
    k = min(n_neighbors, m - 1)
    if k < 1:
        return features.sparkSession.createDataFrame([], KNN_DDL + ", rank int")
    c = 2 * k
    vectors = checkpointed(sketches(features, m, n, seed))

    def best(candidates: DataFrame) -> DataFrame:
        return checkpointed(rank_neighbours(candidates.dropDuplicates(["src", "dst"]), c).drop("rank"))

    lists = best(_first_lists(vectors, m, k, c, bucket_rows))
    changed = m * c
    while changed > SETTLED * m * c:
        refined = best(lists.unionByName(_neighbours_of_neighbours(lists, vectors, m, c)))
        changed = refined.join(lists, ["src", "dst"], "left_anti").count()
        lists = refined
    return rank_neighbours(_true_distances(lists, features), k)


# --------------------------------------------------------------------------- components

@leaves_only_result
def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, size``: the smallest id of each node's connected component.

    Min-label propagation with pointer jumping: each round takes the smallest
    label among a node and its neighbours, then replaces every label by its
    own label, which halves path lengths.  Rounds repeat until no label
    changes; each round's labels are stored in the shared folder until the result is.
    """
    undirected = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                  .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
                  .where(F.col("a") != F.col("b")).distinct())
    undirected = checkpointed(undirected)
    labels = checkpointed(nodes.select("id", F.col("id").alias("label")).distinct())
    while True:
        from_nbrs = (undirected.join(labels.withColumnRenamed("id", "b"), "b")
                     .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("nbr")))
        step = (labels.join(from_nbrs, "id", "left")
                .select("id", F.least("label", F.coalesce("nbr", "label")).alias("label")))
        jumped = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.id"), "left")
                  .select(F.col("s.id").alias("id"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
                          .alias("label")))
        jumped = checkpointed(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "size")
