"""Documents joined by the Jaccard similarity of their word n-gram sets, without losing a link.

Two sets can only be similar enough if their sizes are close and they share one of their
first few n-grams in an order common to all sets.  That order puts frequent n-grams
last, so that a passage found in countless documents doesn't bring them all together.
A tile therefore holds the sets of one size band with such an n-gram in common, and is compared
with itself and with the tile of the next band; bands are so wide that no link reaches further.
Within a tile, parity bitmaps of the hashed sets bound the overlap from above; the pairs
that remain are decided by intersecting the sorted n-gram arrays.

Equal sets are joined once.  Each tile is first compared with two of its own members.
Afterwards only pairs whose sets still belong to different groups are compared, so that
a large heap of near copies doesn't need all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnalake.llm.texts import MIX, per_batch, scrambled, word_hashes
from rnalake.operators.neighbours import connected_components
from rnalake.operators.sizing import bounded_broadcast, checkpointed, intermediates, leaves_only_result

#: Frequent n-grams that the common order knows, at most, and how many of them a task counts at a time.
FREQUENT = 1 << 18
COUNTED = 1 << 20
#: Occurrences within that many n-grams that make one frequent.
OFTEN = 4

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SET = "doc_id long, n long, digest binary, first binary, parity binary, marks array<long>"
#: Width of the small bitmap that the members of a tile carry.
MARKS = 256


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct n-grams of a text as 64-bit hashes; a shorter text is one n-gram.

    Words are runs of characters other than ASCII white space; A to Z count as lower case.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    h = word_hashes(found)
    size = min(words, len(h))
    grams = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        grams = (grams ^ h[k:len(h) - size + 1 + k]) * MIX[0]
        grams ^= grams >> np.uint64(32)
    grams = np.sort(scrambled(grams))
    return grams[np.concatenate(([True], grams[1:] != grams[:-1]))]


def frequent_ngrams(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all documents, sorted, and how often each was counted: at most ``FREQUENT``.

    They only set the order in which tiles are formed; no result depends on them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"gram": grams[n >= OFTEN].view(np.int64), "n": n[n >= OFTEN].astype(np.int64)})

        for batch in batches:
            for text in batch["text"]:
                held.append(ngram_set(text.as_py(), words))
                size += len(held[-1])
                if size >= COUNTED:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    found = (docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "gram").limit(FREQUENT)).toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["n"].to_numpy()[order]


def set_bits(n: int) -> int:
    """Width of a set's parity bitmap: the next power of two, 64 at least."""
    return max(64, 1 << (n - 1).bit_length())


def parity(grams: np.ndarray, bits: int = 0) -> np.ndarray:
    """For each bit, whether an odd number of n-grams hash to it; by default as wide as the set needs."""
    bits = bits or set_bits(len(grams))
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1 != 0)


def most_overlap(a: np.ndarray, b: np.ndarray, sizes: int) -> int:
    """An upper bound of two sets' overlap: each differing parity bit needs an n-gram of only one of them."""
    while len(a) > len(b):
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return (sizes - int(np.bitwise_count(a ^ b).sum())) // 2


def leading(grams: np.ndarray, count: int, frequent: np.ndarray, often: np.ndarray) -> np.ndarray:
    """The first ``count`` n-grams in the common order: by frequency, then by hash."""
    if not len(frequent):
        return grams[:count]
    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    common = frequent[at] == grams
    first = grams[~common][:count]
    if len(first) < count:
        rest, n = grams[common], often[at[common]]
        first = np.concatenate((first, rest[np.argsort(n, kind="stable")][:count - len(first)]))
    return first


def described(docs: DataFrame, words: int, percent: int, frequent: np.ndarray, often: np.ndarray) -> DataFrame:
    """Size, digest, leading n-grams and parity bitmap of each document's set."""
    def describe(batch: pa.RecordBatch) -> dict:
        rows = []
        for text in batch["text"]:
            grams = ngram_set(text.as_py(), words)
            n = len(grams)
            if not n:
                rows.append((0, None, None, None, None))
                continue
            first = leading(grams, n + (-percent * n // 100) + 1, frequent, often)
            rows.append((n, xxhash.xxh3_128_digest(grams.tobytes()), first.tobytes(), parity(grams).tobytes(),
                         parity(grams, MARKS).view(np.int64)))
        n, digests, first, bitmaps, marks = zip(*rows, strict=True) if rows else ((),) * 5
        return {"doc_id": batch["doc_id"].cast(pa.int64()), "n": pa.array(n, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "first": pa.array(first, pa.binary()), "parity": pa.array(bitmaps, pa.binary()),
                "marks": pa.array(marks, pa.list_(pa.int64()))}

    return docs.select("doc_id", "text").mapInArrow(per_batch(describe), SET)


def tiles(sets: DataFrame) -> DataFrame:
    """gram, id and at: each set's leading n-grams and their places, for those that some other set has, too."""
    def explode(batch: pa.RecordBatch) -> dict:
        each = [np.frombuffer(x, np.int64) for x in batch["first"].to_pylist()]
        repeats = np.array([len(x) for x in each], np.int64)
        return {"gram": np.concatenate([np.zeros(0, np.int64), *each]), "id": np.repeat(batch["doc_id"].to_numpy(), repeats),
                "at": np.concatenate([np.zeros(0, np.int64), *(np.arange(1, k + 1) for k in repeats)]).astype(np.int32)}

    each = sets.select("doc_id", "first").mapInArrow(per_batch(explode), "gram long, id long, at int")
    shared = each.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return each.join(shared, "gram")


def size_band(n: str, percent: int) -> Column:
    """The number of a size's band; sets of sizes more than one band apart can't be similar enough."""
    width = math.log(100 / percent) + 1e-9
    return F.floor(F.log(F.col(n).cast("double")) / width)


@leaves_only_result
def links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose sets are similar enough."""
    def bounded(batch: pa.RecordBatch) -> dict:
        a, b, na, nb, pa_, pb = (batch[c].to_pylist() for c in ("a", "b", "na", "nb", "pa", "pb"))
        kept = [100 * (o := most_overlap(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8), m + n)) >= percent * (m + n - o)
                for m, n, x, y in zip(na, nb, pa_, pb, strict=True)]
        return {"a": pa.array(a, pa.int64()).filter(pa.array(kept, pa.bool_())), "b": pa.array(b, pa.int64()).filter(pa.array(kept, pa.bool_()))}

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"n{name}"), F.col("parity").alias(f"p{name}"))

    close = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    possible = checkpointed(pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b", "na", "nb", "pa", "pb")
                            .mapInArrow(per_batch(bounded), "a long, b long"))
    needed = possible.select(F.col("a").alias("id")).union(possible.select("b")).distinct()

    def sorted_arrays(batch: pa.RecordBatch) -> dict:
        return {"id": batch["doc_id"].cast(pa.int64()), "grams": pa.array([ngram_set(t.as_py(), words).tobytes() for t in batch["text"]], pa.binary())}

    arrays = checkpointed(docs.join(bounded_broadcast(needed), docs.doc_id == F.col("id"), "left_semi").select("doc_id", "text")
                          .mapInArrow(per_batch(sorted_arrays), "id long, grams binary"))

    def similar(batch: pa.RecordBatch) -> dict:
        kept = []
        for x, y in zip(batch["ga"].to_pylist(), batch["gb"].to_pylist(), strict=True):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(100 * both >= percent * (len(x) + len(y) - both))
        mask = pa.array(kept, pa.bool_())
        return {"a": batch["a"].filter(mask), "b": batch["b"].filter(mask)}

    return (possible.join(arrays.select(F.col("id").alias("a"), F.col("grams").alias("ga")), "a")
            .join(arrays.select(F.col("id").alias("b"), F.col("grams").alias("gb")), "b").select("a", "b", "ga", "gb")
            .mapInArrow(per_batch(similar), "a long, b long"))


def grouped(found: DataFrame) -> DataFrame:
    """id and component of every id in a table of links."""
    ids = found.select(F.col("a").alias("id")).union(found.select("b")).distinct()
    return connected_components(ids, found.select(F.col("a").alias("src"), F.col("b").alias("dst"))).select("id", "component")


@leaves_only_result
def unsettled(tiled: DataFrame, group: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of a tile that may be similar enough and still belong to different groups."""
    member = tiled.select("gram", "id", "at").join(group, "id", "left").select("gram", "id", "at", F.coalesce("component", "id").alias("c"))
    member = checkpointed(member)
    open_tiles = member.groupBy("gram").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("gram")
    marks = sets.select(F.col("doc_id").alias("id"), "n", *(F.col("marks")[k].alias(f"m{k}_") for k in range(MARKS // 64)))
    member = member.join(open_tiles, "gram").join(marks, "id").withColumn("band", size_band("n", percent))
    a, b = (member.select("gram", F.col("id").alias(s), *(F.col(c).alias(c + s) for c in member.columns if c not in ("gram", "id"))) for s in "ab")
    both = F.col("na") + F.col("nb")
    # At the first n-gram that two sets share, only what follows it in both can be shared as well.
    follows = 1 + F.least(F.col("na") - F.col("ata"), F.col("nb") - F.col("atb"))
    differing = sum(F.bit_count(F.col(f"m{k}_a").bitwiseXOR(F.col(f"m{k}_b"))) for k in range(MARKS // 64))
    enough = (follows * (100 + percent) >= both * percent) & ((both - differing) * (100 + percent) >= both * 2 * percent)
    a = a.withColumn("band", F.col("banda"))
    b = b.withColumn("band", F.explode(F.array("bandb", F.col("bandb") - 1)))
    once = (F.col("banda") < F.col("bandb")) | (F.col("a") < F.col("b"))
    rest = a.join(b, ["gram", "band"]).where(once & (F.col("ca") != F.col("cb")) & enough)
    return rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


@leaves_only_result
def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    ``docs`` needs an integer doc_id, which tells documents apart, and text.  Two documents
    are linked when the intersection of their sets of ``words``-word n-grams makes up
    ``percent`` or more of the union.  A document without words has an empty set and is
    linked with nothing.  Rows with a null doc_id are returned with a null component_id.
    """
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    with intermediates() as kept:
        whole = checkpointed(described(docs, words, percent, *frequent_ngrams(docs, words)))
        every = kept(whole.drop("first"))
        same = kept(every.where("doc_id IS NOT NULL AND n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("id")))
        tiled = kept(tiles(whole.join(same.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")))
    sets = every.join(same.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")

    star = tiled.select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    star = checkpointed(star.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    first = links(star, sets, rows, words, percent)
    rest = unsettled(tiled, grouped(first), sets, percent).join(star, ["a", "b"], "left_anti")
    group = grouped(first.union(links(rest, sets, rows, words, percent)))

    members = every.select("doc_id", "n", "digest").join(same, ["n", "digest"], "left")
    return members.join(group, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))
