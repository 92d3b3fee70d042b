"""How likely each document's text is under a language model of word pairs with Katz backoff.

A pair of neighbouring words that recurs in the training texts gets its share of what
followed the first word, less a Good-Turing discount.  The mass taken off, and that of
pairs seen only once, goes to all other words in proportion to their own probability, with a
weight per first word that makes its probabilities add up to exactly one.  Single words
are discounted in the same way in favour of words never seen.

Backing off from a pair to a word means adding the first word's weight to the second
word's log probability.  The model is therefore stored as one table of terms: a word's gain is
its log probability plus its weight as a first word, and a pair's gain is what it adds
beyond that.  A text's score is the sum of the gains of its words and pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnalake.operators.sizing import checkpointed

#: Counts up to which Good-Turing's discount applies; a pair needs to be seen ``LEAST`` times to have its own probability.
DISCOUNTED, LEAST = 5, 2
#: Terms that are sent to every task; the others are looked up through a shuffle.
FREQUENT = 1_000_000

#: Tokens that a task counts or looks up at once, and bytes of a text that are split at once.
PORTION, PART_BYTES = 2_000_000, 4 << 20
BLANK = re.compile(rb"[\x20\x09-\x0D]")
#: The hash of a text's end, which no word has.
END = np.array([xxhash.xxh3_64_intdigest(b"")], np.uint64)
#: What is found for a text: either its sums, or one term that has to be looked up elsewhere.
FOUND = "term long, word boolean, copies long, n_tokens long, n_known long, counts double, gains double"


def token_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text, A to Z in lower case, and of one end; a null text has only the end.

    Long texts are cut at white space, so that only a part of their words is held as objects.
    """
    parts, at = [], 0
    while text and at < len(text):
        blank = BLANK.search(text, at + PART_BYTES)
        cut = blank.start() if blank else len(text)
        words = text[at:cut].lower().split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        at = cut
    return np.concatenate([*parts, END]).view(np.int64)


def pair_term(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two hashes in their order; :func:`pair_column` gives the same."""
    f = first.view(np.uint64)
    return (f << np.uint64(1) | f >> np.uint64(63)).view(np.int64) ^ second


def pair_column(first: str, second: str) -> Column:
    turned = F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63))
    return turned.bitwiseXOR(F.col(second))


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with a bounded number of tokens, or a single row: the rows, and each token's row, the token before it and itself.

    The first token of a text follows the end of another one.
    """
    def joined(rows: pa.RecordBatch, held: list[np.ndarray]) -> tuple:
        second = np.concatenate(held)
        first = np.concatenate([END.view(np.int64), second[:-1]])
        return rows, np.repeat(np.arange(len(held)), [len(h) for h in held]), first, second

    for batch in batches:
        start, held, size = 0, [], 0
        for at, text in enumerate(batch.column("text").cast(pa.large_binary())):
            held.append(token_hashes(text.as_py()))
            size += len(held[-1])
            if size >= PORTION or at + 1 == batch.num_rows:
                yield joined(batch.slice(start, len(held)), held)
                start, held, size = at + 1, [], 0


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (without a first one) and pairs of each portion, every one once with its count."""
    for _, _, first, second in portions(batches):
        words, n = np.unique(second, return_counts=True)
        yield from counted(pa.nulls(len(words), pa.int64()), words, n)
        _, at, n = np.unique(pair_term(first, second), return_index=True, return_counts=True)
        yield from counted(first[at], second[at], n)


def counted(first, second: np.ndarray, n: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table({"first": first, "second": second, "n": n}).to_batches(max_chunksize=100_000)


def discounts(seen: dict[int, int]) -> list[float]:
    """Good-Turing's factors for counts from 1 to ``DISCOUNTED``, given how many terms have each count.

    A factor is 1 where too few terms have the counts it rests on.
    """
    factors = []
    rest = (DISCOUNTED + 1) * seen.get(DISCOUNTED + 1, 0) / max(1, seen.get(1, 0))
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / (r * max(1, seen.get(r, 0)))
        factor = (turing - rest) / (1 - rest) if rest < 1 else 1.0
        factors.append(factor if 0 < factor < 1 else 1.0)
    return factors


def discounted(count: Column, factors: list[float]) -> Column:
    factor = F.get(F.array(*[F.lit(f) for f in factors]), (count - 1).cast("int"))
    return count * F.when(count <= len(factors), factor).otherwise(1.0)


def counts_of_counts(counts: DataFrame) -> dict[int, int]:
    return {r.n: r["count"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}


def fit(docs: DataFrame) -> tuple[DataFrame, dict]:
    """The stored table of terms, and the totals that scores need besides, from all rows of ``docs``.

    The table's rows are ``term``, a hash of a word or pair, whether it is a ``word``, its
    count ``n`` and its ``gain``.  Whatever follows a word, the mass of one occurrence at
    least stays for other words, so that none is impossible.
    """
    # One pass counts both; a row without a first word counts a word wherever it stands.
    counts = docs.select("text").mapInArrow(count_terms, "first long, second long, n long")
    counts = counts.groupBy("first", "second").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts.where(F.col("first").isNull() | (F.col("n") >= LEAST)))
    words = counts.where("first IS NULL").select(F.col("second").alias("word"), "n")
    pairs = counts.where("first IS NOT NULL")

    size = words.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    seen = counts_of_counts(words)
    factors = discounts(seen)
    kept = words.agg(F.sum(discounted(F.col("n"), factors))).first()[0] or 0.0
    total = max(float(size.tokens), kept + 1)
    # As many words are taken to be unseen as were seen once, and they share what is left.
    unseen = (1 - kept / total) / max(1, seen.get(1, 0))
    words = words.select("word", "n", (discounted(F.col("n"), factors) / total).alias("p"))

    recurring = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    factors = discounts(counts_of_counts(pairs) | {1: size.tokens - recurring})
    pairs = pairs.select("first", "second", "n", discounted(F.col("n"), factors).alias("kept"))
    pairs = checkpointed(pairs.join(words.select(F.col("word").alias("second"), "p"), "second"))
    first = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("kept").alias("kept"), F.sum("p").alias("covered"))
    room = F.greatest(F.col("n").cast("double"), F.col("kept") + 1)
    weight = (1 - F.col("kept") / F.col("room")) / (1 - F.col("covered"))
    words = checkpointed(words.join(first, "word", "left").withColumn("room", room)
                         .select("word", "n", "p", "room", F.coalesce(F.log10(weight), F.lit(0.0)).alias("weight")))
    pairs = pairs.join(words.select(F.col("word").alias("first"), "room", "weight"), "first")
    gain = F.log10(F.col("kept") / F.col("room")) - F.col("weight") - F.log10("p")
    terms = (words.select(F.col("word").alias("term"), F.lit(True).alias("word"), "n", (F.log10("p") + F.col("weight")).alias("gain"))
             .unionByName(pairs.select(pair_column("first", "second").alias("term"), F.lit(False).alias("word"), "n", gain.alias("gain"))))
    return checkpointed(terms), {"tokens": size.tokens, "words": size.words, "unseen": math.log10(unseen)}


def score(docs: DataFrame, train: Column) -> DataFrame:
    """The log10 probability of every text, by a model of the rows of ``docs`` for which ``train`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training rows
    hold), train_tokens, base_score (by single words with one added to each count, words never seen being
    one more word) and score.  A null text is an empty one; without training rows every word is as likely.
    Rows that repeat an id and text come back once; a null id is one id.
    """
    terms, totals = fit(docs.where(train))
    often, rest = frequent(terms)
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    found = docs.mapInArrow(look_up(often.toArrow(), rest is not None), f"doc_id {doc_id}, version long, {FOUND}")
    if rest is not None:
        known = F.when(F.col("word") & F.col("n").isNotNull(), 1)
        found = found.join(rest, ["term", "word"], "left").select(
            "doc_id", "version", "copies", "n_tokens", F.coalesce("n_known", known).alias("n_known"),
            F.coalesce("counts", known * F.log10(F.col("n") + 1)).alias("counts"),
            F.coalesce("gains", "gain").alias("gains"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("copies", "n_tokens", "n_known", "counts", "gains")]
    whole = found.groupBy("doc_id", "version").agg(*sums)
    each = {c: F.col(c) / F.col("copies") for c in ("counts", "gains")} | {c: F.expr(f"{c} div copies") for c in ("n_tokens", "n_known")}
    n, v = totals["tokens"], totals["words"]
    return whole.select("doc_id", *[each[c].alias(c) for c in each]).select(
        "doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (F.col("gains") + (F.col("n_tokens") - F.col("n_known")) * totals["unseen"]).alias("score"))


def look_up(terms: pa.Table, others: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that sums up, for each text, what ``terms`` say about its words and pairs.

    Where ``others`` exist, each term that isn't among these follows in a row of its own.
    """
    order = np.argsort(terms["term"].to_numpy(), kind="stable")
    term, word, n, gain = (terms[c].to_numpy()[order] for c in ("term", "word", "n", "gain"))
    tables = [(term[w], np.log10(n[w] + 1.0), gain[w]) for w in (word, ~word)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, row, first, second in portions(batches):
            m = rows.num_rows
            sums = {"n_tokens": np.bincount(row, minlength=m), "gains": np.zeros(m)}
            missing = []
            for is_word, wanted, (known, counts, gains) in zip((True, False), (second, pair_term(first, second)), tables):
                at = np.searchsorted(known, wanted)
                hit = np.append(known, 0)[at] == wanted
                hit &= at < len(known)
                sums["gains"] += np.bincount(row[hit], gains[at[hit]], m)
                if is_word:
                    sums |= {"n_known": np.bincount(row[hit], minlength=m), "counts": np.bincount(row[hit], counts[at[hit]], m)}
                if others:
                    missing.append((is_word, row[~hit], wanted[~hit]))
            # The row of sums takes the text's hash as its term, which spreads these rows; without ``word`` it meets none.
            yield found_rows(rows, np.arange(m), rows.column("version"), copies=np.ones(m, np.int64), **sums)
            for is_word, of, wanted in missing:
                for at in range(0, len(of), 100_000):
                    part = slice(at, at + 100_000)
                    yield found_rows(rows, of[part], wanted[part], word=np.full(len(of[part]), is_word))
    return run


def found_rows(rows: pa.RecordBatch, at: np.ndarray, term, **given: np.ndarray) -> pa.RecordBatch:
    columns = [rows.column(c).take(pa.array(at)) for c in ("doc_id", "version")] + [pa.array(term)]
    names = ["doc_id", "version"] + [c.split()[0] for c in FOUND.split(", ")]
    types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    for name, kind in (c.split() for c in FOUND.split(", ")[1:]):
        columns.append(pa.array(given[name], types[kind]) if name in given else pa.nulls(len(at), types[kind]))
    return pa.RecordBatch.from_arrays(columns, names)


def frequent(terms: DataFrame, limit: int = FREQUENT) -> tuple[DataFrame, DataFrame | None]:
    """The commonest terms, at most ``limit`` of them, and the others, if any.

    The first are those from the lowest class of counts on that keeps to the limit.
    """
    step = F.floor(F.log2("n") * 4)
    held = 0
    for r in terms.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += r["count"]
        if held > limit:
            return terms.where(step > r.step), terms.where(step <= r.step)
    return terms, None
