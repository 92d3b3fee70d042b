"""Approximate nearest neighbours with a hierarchical navigable small-world graph per shard.

Vectors are dealt to shards of a bounded size.  Each shard becomes one row of an index
table: its vectors and, for every layer, a flat array of neighbour numbers.  Layer 0 holds
every vector, each further layer a sixteenth of the one below; a search walks from the
sparse layers down and keeps a beam of the nearest vectors found.  Shard results carry
exact distances and are merged into the nearest overall.  Equal vectors share a node, so
that a heap of copies can't cut the graph into islands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rnalake.operators.sizing import checkpointed

SHARD_ROWS = 8192
#: Links per node that a layer's own choice makes; as many links back may join them.
LINKS = 16
#: Nearest vectors that links are chosen from.
CANDIDATES = 48
BEAM = 96
#: Queries searched together on a shard.
QUERY_BLOCK = 1024

INDEX = "dim int, shard int, vectors binary, ids binary, first binary, layers array<binary>, members array<binary>"


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def linked(vectors: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each vector, -1 where there are fewer.

    Of a node's nearest vectors, those are linked first that are nearer to the node than
    to any vector linked before; what room is left takes the nearest others.
    """
    n = len(vectors)
    c = min(CANDIDATES, n - 1)
    out = np.full((n, 2 * LINKS), -1, np.int32)
    if c < 1:
        return out
    chosen = np.full((n, LINKS), -1, np.int64)
    for start in range(0, n, 512):
        own = np.arange(start, min(n, start + 512))
        d = squared(vectors[own], vectors)
        d[np.arange(len(own)), own] = np.inf
        near = np.argpartition(d, c - 1, axis=1)[:, :c]
        order = np.argsort(np.take_along_axis(d, near, 1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        near_d = np.take_along_axis(d, near, 1)
        v = vectors[near]
        norms = (v * v).sum(2)
        between = norms[:, :, None] + norms[:, None] - 2 * v @ v.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for j in range(c):
            hidden = (taken & (between[:, :, j] < near_d[:, [j]])).any(1)
            taken[:, j] = ~hidden & (taken.sum(1) < LINKS)
        first = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        chosen[own, :first.shape[1]] = np.take_along_axis(near, first, 1)
    out[:, :LINKS] = chosen
    source, slot = np.nonzero(chosen >= 0)
    target = chosen[source, slot]
    back = ~(chosen[target] == source[:, None]).any(1)
    source, slot, target = source[back], slot[back], target[back]
    order = np.lexsort((slot, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < LINKS
    out[target[fits], LINKS + place[fits]] = source[fits]
    return out


def build(rows: pa.Table, k: int) -> dict:
    """The index row of a shard; ``first`` and ``ids`` hold the smallest k + 1 ids of each vector."""
    ids = rows["vec_id"].to_numpy()
    flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    ids, unique = np.unique(ids, return_index=True)
    vectors = flat.reshape(rows.num_rows, -1)[unique]
    vectors, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, node.ravel()))
    ids, node = ids[order], node.ravel()[order]
    kept = np.arange(len(node)) - np.searchsorted(node, node) <= k
    ids, node = ids[kept], node[kept]
    layers, members = [], []
    ranked = np.random.default_rng(len(vectors)).permutation(len(vectors)).astype(np.int32)
    size = len(vectors)
    while True:
        own = np.arange(len(vectors), dtype=np.int32) if not layers else np.sort(ranked[:size])
        layers.append(linked(vectors[own]).tobytes())
        members.append(own.tobytes())
        if size <= 2 * LINKS:
            break
        size = max(1, size // LINKS)
    first = np.searchsorted(node, np.arange(len(vectors) + 1)).astype(np.int32)
    return {"vectors": vectors.tobytes(), "ids": ids.astype(np.int64).tobytes(), "first": first.tobytes(),
            "layers": layers, "members": members}


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> np.ndarray:
    """The nodes nearest to each query that a search from ``start`` meets, the nearest first and repeated if there are few."""
    q, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((q, len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows, start] = True

    def distance(nodes: np.ndarray) -> np.ndarray:
        diff = vectors[nodes] - queries[:, None]
        return np.einsum("qnd,qnd->qn", diff, diff)

    nodes, d = start.astype(np.int64), distance(start)
    done = np.zeros(nodes.shape, bool)
    while True:
        width = min(4, nodes.shape[1])
        open_d = np.where(done, np.inf, d)
        if not np.isfinite(open_d).any():
            order = np.argsort(d, axis=1, kind="stable")
            nodes, met = np.take_along_axis(nodes, order, 1), np.isfinite(np.take_along_axis(d, order, 1))
            return np.where(met, nodes, nodes[:, :1])
        pick = np.argpartition(open_d, width - 1, axis=1)[:, :width]
        useful = np.isfinite(np.take_along_axis(open_d, pick, 1))
        np.put_along_axis(done, pick, True, 1)
        fresh = np.where(useful[:, :, None], links[np.take_along_axis(nodes, pick, 1)], -1).reshape(q, -1)
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        known = seen[rows, fresh]
        seen[rows, fresh] = True
        fresh_d = np.where(known, np.inf, distance(fresh))
        nodes, d = np.hstack((nodes, fresh)), np.hstack((d, fresh_d))
        done = np.hstack((done, known))
        if nodes.shape[1] > beam:
            best = np.argpartition(d, beam - 1, axis=1)[:, :beam]
            nodes, d, done = (np.take_along_axis(x, best, 1) for x in (nodes, d, done))


def search(index: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> tuple:
    """(query id, found id, distance) arrays: the nearest k of the shard for each query."""
    vectors = np.frombuffer(index["vectors"], np.float32).reshape(-1, queries.shape[1])
    ids, first = np.frombuffer(index["ids"], np.int64), np.frombuffer(index["first"], np.int32)
    nodes = None
    for layer, own in zip(reversed(index["layers"]), reversed(index["members"]), strict=True):
        links = np.frombuffer(layer, np.int32).reshape(-1, 2 * LINKS)
        own = np.frombuffer(own, np.int32)
        if nodes is None:
            start = np.tile(np.arange(len(own)), (len(queries), 1))
        else:
            start = np.searchsorted(own, nodes)
        found = walk(vectors[own], links, queries, start, beam if len(own) == len(vectors) else LINKS)
        nodes = own[found]
    asked, found, distances = [], [], []
    exact = queries.astype(np.float64)
    for i, own in enumerate(nodes):
        own = np.unique(own)
        d = np.sqrt(((vectors[own].astype(np.float64) - exact[i]) ** 2).sum(1))
        size = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
        d, candidates = np.repeat(d, size), ids[at]
        other = candidates != query_ids[i]
        d, candidates = d[other], candidates[other]
        best = np.lexsort((candidates, d))[:k]
        asked.append(np.full(len(best), query_ids[i]))
        found.append(candidates[best])
        distances.append(d[best])
    return np.concatenate(asked), np.concatenate(found), np.concatenate(distances)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """dim, vec_id and vector of rows with an id and a vector that is neither null, empty, zero nor holds a null or non-finite number."""
    v = F.col(vector_column)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col(id_column).isNotNull() & (F.size(v) > 0) & fine & F.exists(v, lambda x: x != 0))
            .select(F.size(v).alias("dim"), F.col(id_column).cast("long").alias("vec_id"), v.cast("array<float>").alias("vector")))


def build_index(vectors: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The index table: a row per shard of about ``shard_rows`` rows of :func:`usable`, stored."""
    shards = max(1, -(-vectors.count() // shard_rows))

    def one(key: tuple, table: pa.Table) -> pa.Table:
        row = {"dim": key[0].as_py(), "shard": key[1].as_py()} | build(table, k)
        return pa.Table.from_pylist([row], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    schema = to_arrow_schema(_parse_datatype_string(INDEX))
    return checkpointed(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                        .groupBy("dim", "shard").applyInArrow(one, INDEX))


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The k nearest rows of the index for each query (a row of :func:`usable`), its own id left out.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id.  Queries meet each shard in blocks; only
    vectors of the query's length can be found.  Repeated ids count once.
    """
    queries = queries.dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int"))
    asked = asked.join(F.broadcast(index.groupBy("dim").agg(F.collect_list("shard").alias("shards"))), "dim")
    asked = asked.select("dim", F.explode("shards").alias("shard"), "block", "vec_id", "vector")
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def one(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if shard.num_rows and wanted.num_rows:
            flat = wanted["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            found = search(shard.to_pylist()[0], wanted["vec_id"].to_numpy(),
                           flat.reshape(wanted.num_rows, -1).astype(np.float32), k, max(beam, 2 * k))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("dim", "shard", "block")
    found = shards.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(one, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
