"""Benchmark passages in documents, found with SimHash fingerprints of item-sized windows.

1.  Stretches of a document that hold any five-word shingle of the benchmark are cut out;
    a window without one has similarity 0.  Equal stretches of different documents are
    searched once, so a passage that millions of documents share costs no more than one.
2.  In every distinct stretch, each window with as many shingles as some item, repeats
    included, gets a 64-bit SimHash of its distinct weighted shingles.
3.  Fingerprints are split into blocks.  Two that differ in at most ``RADIUS`` bits differ
    in at most two bits of some block, so that looking up every item under all such
    variants of its blocks finds all pairs within the radius.
4.  The exact weighted Jaccard similarity of the shingles decides.

A shingle's weight is higher the fewer items have it.  Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnalake.llm.line_templates import bound, identified
from rnalake.operators.sizing import bounded_broadcast, checkpointed

WORDS = 5
SIMILARITY = 0.8
#: First bit and width of each block of a fingerprint.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: Three differing bits in each block need 18 in all; fewer leave a block with at most two.
RADIUS = 3 * len(BLOCKS) - 1
#: Low bits of a shingle's code that say in how many items it occurs (the highest value: or more).
LEVELS = 64


def shingles(text: Column) -> Column:
    """Hashes of all runs of five lower-cased words; a shorter text is one run."""
    def runs(words: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(words) - WORDS),
                           lambda i: F.xxhash64(*[words[i + k] for k in range(WORDS)]))
        return F.when(F.size(words) >= WORDS, each).when(F.size(words) > 0, F.array(F.xxhash64(words)))
    return bound(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), runs)


def weight(code: Column, items: int) -> Column:
    return F.log1p(F.lit(float(items)) / F.greatest(F.lit(1), code.bitwiseAND(F.lit(LEVELS - 1))))


def total_weight(codes: Column, items: int) -> Column:
    return F.aggregate(codes, F.lit(0.0), lambda total, code: total + weight(code, items))


def coded(found: Column, level: Column) -> Column:
    return found.bitwiseAND(F.lit(-LEVELS)).bitwiseOR(F.coalesce(level, F.lit(0)).cast("long"))


def with_fingerprint(windows: DataFrame, key: str, items: int) -> DataFrame:
    """``key`` and the SimHash of its ``codes``: each bit is the sign of a weighted vote."""
    votes = windows.select(key, F.explode("codes").alias("code")).withColumn("w", weight(F.col("code"), items))
    # The code's low bits hold its level, so the votes come from a hash of it.
    votes = votes.withColumn("h", F.xxhash64("code"))
    sums = [F.sum(F.when(F.getbit("h", F.lit(b)) == 1, F.col("w")).otherwise(-F.col("w"))).alias(f"b{b}") for b in range(64)]
    bits = [F.shiftleft((F.col(f"b{b}") > 0).cast("long"), b) for b in range(64)]
    return votes.groupBy(key).agg(*sums).select(key, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def block(fingerprint: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1))


def near_values(fingerprint: Column, first: int, width: int) -> Column:
    """All values of a block that differ from the fingerprint's in at most two bits."""
    flips = [0, *(1 << b for b in range(width)), *(1 << a | 1 << b for a, b in combinations(range(width), 2))]
    own = block(fingerprint, first, width)
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: own.bitwiseXOR(flip.cast("long")))


def stretches(docs: DataFrame, known: DataFrame, gap: int) -> DataFrame:
    """doc_id, first shingle and hashes of each stretch of a document that holds benchmark shingles.

    Between two benchmark shingles of a stretch lie at most ``gap`` others.
    """
    rows = identified(docs).where("doc_id IS NOT NULL")
    hits = (rows.select("doc_id", "version", F.posexplode(shingles(F.col("text"))).alias("place", "shingle"))
            .join(bounded_broadcast(known.select("shingle")), "shingle", "left_semi")
            .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list("place")).alias("p")))
    hits = bounded_broadcast(hits.select(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version"), "p"), 200_000)

    def bounds(places: Column) -> Column:
        n = F.size(places)
        starts = F.filter(places, lambda x, i: (i == 0) | (x - F.get(places, i - 1) > gap))
        ends = F.filter(places, lambda x, i: (i == n - 1) | (F.get(places, i + 1) - x > gap))
        return F.arrays_zip(starts.alias("first"), ends.alias("last"))

    found = rows.join(hits, (F.col("doc_id") == F.col("hit_id")) & (F.col("version") == F.col("hit_version")))
    found = found.select("doc_id", shingles(F.col("text")).alias("all"), bound(F.col("p"), bounds).alias("bounds"))
    cut = F.transform("bounds", lambda b: F.struct(b["first"].alias("start"),
                                                   F.slice("all", b["first"] + 1, b["last"] - b["first"] + 1).alias("run")))
    return found.select("doc_id", F.inline(cut))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity and start (word number) of each item found in each document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  An item is found where
    a window of its size has at least that weighted Jaccard similarity; of several places
    the most similar one is returned, then the first.  Null or wordless texts, null ids and
    empty tables find nothing; repeated rows of an item or document count once.
    """
    texts = checkpointed(benchmark.where("item_id IS NOT NULL").select("item_id", shingles(F.col("text")).alias("s"))
                         .where(F.size("s") > 0).distinct())
    own = checkpointed(texts.select("item_id", F.explode("s").alias("shingle")).distinct())
    # An item that repeats itself is longer than its distinct shingles.
    lengths = texts.groupBy("item_id").agg(F.sum(F.size("s")).cast("int").alias("size"))
    items = own.select("item_id").distinct().count()
    known = checkpointed(own.groupBy("shingle").agg(F.least(F.count("*"), F.lit(LEVELS - 1)).alias("level")))
    targets = (own.join(known, "shingle").groupBy("item_id")
               .agg(F.collect_list(coded(F.col("shingle"), F.col("level"))).alias("codes")))
    targets = checkpointed(targets.join(lengths, "item_id"))
    sizes = targets.agg(F.coalesce(F.max("size"), F.lit(1)).alias("most")).first()

    runs = stretches(docs, known, gap=max(WORDS, sizes.most // 4))
    runs = checkpointed(runs.withColumn("run_id", F.xxhash64("run")))
    distinct = runs.groupBy("run_id").agg(F.first("run").alias("run"))
    codes = (distinct.select("run_id", F.posexplode("run").alias("place", "shingle"))
             .join(bounded_broadcast(known), "shingle", "left")
             .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("place", coded(F.col("shingle"), F.col("level")).alias("code")))).alias("c"))
             .select("run_id", F.col("c.code").alias("run")))
    by_size = targets.select("size").distinct().agg(F.collect_list("size").alias("sizes"))
    windows = (codes.join(F.broadcast(by_size)).select("run_id", "run", F.explode("sizes").alias("size"))
               .select("run_id", "run", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("run") - F.col("size")))).alias("at"))
               .select("run_id", "size", "at", F.array_distinct(F.slice("run", F.col("at") + 1, F.col("size"))).alias("codes"))
               .withColumn("window", F.xxhash64("codes")))
    windows = checkpointed(windows)
    prints = with_fingerprint(windows.dropDuplicates(["window"]), "window", items)
    probes = (windows.join(prints, "window").select("run_id", "size", "at", "codes", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), block(F.col("fingerprint"), *b).alias("value")) for k, b in enumerate(BLOCKS)])).alias("b")))
    index = (targets.join(with_fingerprint(targets, "item_id", items), "item_id")
             .select("item_id", "size", F.col("codes").alias("item"), F.col("fingerprint").alias("own"), F.explode(F.array(*[
                 F.struct(F.lit(k).alias("block"), near_values(F.col("fingerprint"), *b).alias("values"))
                 for k, b in enumerate(BLOCKS)])).alias("v"))
             .select("item_id", "size", "item", "own", F.col("v.block").alias("block"), F.explode("v.values").alias("value")))
    pairs = (probes.select("run_id", "size", "at", "codes", "fingerprint", "b.block", "b.value")
             .join(index, ["size", "block", "value"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("own"))) <= RADIUS))
    shared = total_weight(F.array_intersect("codes", "item"), items)
    union = total_weight(F.array_union("codes", "item"), items)
    matches = (pairs.withColumn("similarity", shared / union).where(F.col("similarity") >= similarity)
               .groupBy("run_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("at")).alias("back"))).alias("best")))
    return (runs.join(matches, "run_id").groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("best.similarity", (F.col("best.back") - F.col("start")).alias("back"))).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start")))
