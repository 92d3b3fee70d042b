"""Removal of lines that recur across documents, by a fixed-depth tree of line templates.

The tree has two levels above its leaves: the number of tokens in a line and its first
tokens.  Tokens that hold a digit are variable fields from the start.  A leaf can hold
several templates: words that many of its forms share in the same position are fixed,
any other position is a variable field.  A line that agrees with a template of its leaf in
enough positions belongs to it; any other line is a template of its own.  Everything
is DataFrame functions: lines travel as hashes, and text is only moved for leaves that
hold several forms, and once to rewrite the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rnalake.operators.sizing import bounded_broadcast, checkpointed

#: Leading tokens that select a leaf.
LEAD = 3
#: Documents that a template occurs in before it counts as recurring.
MIN_DOCS = 3
#: Characters of scripts that put no spaces between words, and of their punctuation.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF"
#: Lines with fewer tokens are never dropped, because they coincide by chance, unless they are LONG.
MIN_TOKENS = 3
#: Many characters, of which those of unspaced scripts say more.
LONG = rf".{{30}}|(?:[{UNSPACED}][^{UNSPACED}]*){{6}}"
#: Fixed tokens that a line shares with its template, as a share and at least.
SIMILAR = 0.7
MIN_FIXED = 6

FIELD = "<*>"


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it occurs in there."""
    return F.transform(F.array(value), use)[0]


def masked(line: Column) -> Column:
    """The line without outer white space, with a mark in place of each token that holds a digit.

    Tabs separate tokens like spaces.  In a script without spaces, only the number itself is replaced.
    """
    line = F.btrim(line, F.lit(" \t\r"))
    line = F.when(line.contains("\t"), F.regexp_replace(line, r"[ \t]+", " ")).otherwise(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, rf"[^\s0-9{UNSPACED}]*[0-9][^\s{UNSPACED}]*", FIELD)).otherwise(line)


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``version``, which tells rows apart that share an id but not a text."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("version"))


def parsed_lines(docs: DataFrame) -> DataFrame:
    """One row per line with its place, its leaf in the tree and a hash of its form."""
    # Masked inside the array, and exploded without a filter on its size, each line is masked once.
    forms = F.transform(F.split("text", "\n"), masked)
    lines = (identified(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
             .select("doc_id", "version", F.posexplode_outer(forms).alias("line", "form")))
    tokens = F.length("form") - F.length(F.replace("form", F.lit(" "), F.lit(""))) + 1
    return (lines.withColumn("tokens", tokens).where((F.col("tokens") >= MIN_TOKENS) | F.col("form").rlike(LONG))
            .withColumn("leaf", F.xxhash64("tokens", F.substring_index("form", " ", LEAD)))
            .withColumn("hash", F.xxhash64("form")))


def generalised(docs: DataFrame, by_form: DataFrame, min_docs: int) -> DataFrame:
    """hash and template of the forms that agree with a template of their leaf, once for each such template."""
    varied = (by_form.where(F.col("tokens") >= MIN_FIXED).groupBy("leaf")
              .agg(F.count("*").alias("forms"), F.sum("docs").alias("docs"))
              .where((F.col("forms") > 1) & (F.col("docs") >= min_docs)).select("leaf", "forms"))
    # Each form is read from the one place that stands for it.
    wanted = (by_form.join(varied, "leaf").groupBy("doc_id", "version")
              .agg(F.collect_list(F.struct("line", "leaf", "hash", "forms", "docs")).alias("wanted")))
    wanted = bounded_broadcast(wanted.select(F.col("doc_id").alias("w_id"), F.col("version").alias("w_version"), "wanted"), 200_000)
    found = identified(docs).join(wanted, (F.col("doc_id") == F.col("w_id")) & (F.col("version") == F.col("w_version")))
    found = found.dropDuplicates(["doc_id", "version"])
    texts = found.select(F.inline(bound(F.split("text", "\n"), lambda lines: F.transform("wanted", lambda w: F.struct(
        w["leaf"].alias("leaf"), w["hash"].alias("hash"), w["forms"].alias("forms"), w["docs"].alias("docs"),
        lines[w["line"]].alias("content"))))))
    texts = checkpointed(texts.select("leaf", "hash", "forms", "docs", F.split(masked(F.col("content")), " ").alias("words")))
    # A word in its place is a number from here on.  The leading words are the same throughout a leaf.
    rest = F.slice("words", LEAD + 1, F.size("words"))
    words = texts.select("leaf", "hash", "forms", "docs", F.size("words").alias("tokens"),
                         F.explode(F.transform(rest, lambda word, place: F.xxhash64("leaf", place, word))).alias("word"))
    common = bounded_broadcast(words.groupBy("word").count().where("count > 1"))
    known = (words.join(common, "word").groupBy("leaf", "hash", "forms", "docs", "tokens")
             .agg(F.sort_array(F.collect_list(F.struct("word", "count"))).alias("shared")))
    known = checkpointed(known.where(enough(F.size("shared"))))
    templates = bounded_broadcast(leaf_templates(known, min_docs))
    return (known.join(templates, "leaf").where(enough(F.size(F.array_intersect("shared.word", "fixed"))))
            .select("hash", F.xxhash64("leaf", "fixed").alias("general")))


def enough(agreeing: Column) -> Column:
    """Whether a form of ``tokens`` words belongs to a template that it shares so many words after the leading ones with."""
    return (agreeing + LEAD >= MIN_FIXED) & (agreeing + LEAD >= SIMILAR * F.col("tokens"))


def leaf_templates(known: DataFrame, min_docs: int) -> DataFrame:
    """leaf and ``fixed``, the words of each template after the leading ones.

    The fixed words of a template are in all its forms, those in its fields in fewer.  So
    its forms are left with the same words when all rarer ones are taken away.  How rare
    that is differs, so each form tries every count among its words and proposes what is
    left in the most documents.  The words that most forms of a leaf share are a template, too.
    """
    def at_least(count: Column) -> Column:
        return F.transform(F.filter("shared", lambda s: s["count"] >= count), lambda s: s["word"])

    left = F.transform(F.array_distinct("shared.count"), at_least)
    tried = known.select("leaf", "hash", "docs", "tokens", F.explode(left).alias("fixed")).where(enough(F.size("fixed")))
    tried = tried.withColumn("key", F.xxhash64("leaf", "fixed"))
    support = (tried.groupBy("key").agg(F.count("*").alias("forms"), F.sum("docs").alias("support"))
               .where((F.col("forms") > 1) & (F.col("support") >= min_docs)).select("key", "support"))
    proposed = (tried.join(support, "key").groupBy("leaf", "hash")
                .agg(F.max(F.struct("support", F.size("fixed").alias("size"), "fixed")).alias("best")).select("leaf", "best.fixed"))
    most = (known.select("leaf", "forms", F.explode("shared").alias("s")).where(F.col("s.count") * 2 > F.col("forms"))
            .groupBy("leaf").agg(F.sort_array(F.collect_set("s.word")).alias("fixed")))
    return proposed.union(most).distinct()


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """doc_id, version and the sorted numbers of the lines to drop, for documents that have any.

    A template recurs when it occurs in ``min_docs`` documents; its lines stay in the
    document with the smallest id and go from all others.  For a line of several templates,
    that in the most documents decides.
    """
    places = checkpointed(parsed_lines(docs).select("doc_id", "version", "line", "tokens", "leaf", "hash"))
    # Lines that tie for a place have the same form, so any of them can stand for it.
    by_form = (places.groupBy("leaf", "hash", "tokens", "doc_id").agg(F.min("version").alias("version"), F.min_by("line", "version").alias("line"))
               .groupBy("leaf", "hash", "tokens")
               .agg(F.count("*").alias("docs"), F.min("doc_id").alias("doc_id"), F.min_by("version", "doc_id").alias("version"),
                    F.min_by("line", "doc_id").alias("line")))
    general = generalised(docs, by_form, min_docs)
    template = F.coalesce(F.col("general"), F.col("hash"))
    placed = places.join(general, "hash", "left").select(
        "doc_id", "version", "line", template.alias("template"))
    recurring = (placed.groupBy("template", "doc_id").agg(F.lit(1).alias("one"))
                 .groupBy("template").agg(F.count("*").alias("docs"), F.min("doc_id").alias("kept_in"))
                 .where(F.col("docs") >= min_docs))
    return (placed.join(recurring, "template").groupBy("doc_id", "version", "line")
            .agg(F.max(F.struct("docs", "template", "kept_in")).alias("largest")).where("doc_id <> largest.kept_in")
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_list("line")).alias("dropped")))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with recurring lines removed from ``text``, and column ``dropped_lines`` with their number.

    All other columns stay as they are; a column named ``dropped_lines`` is replaced.  A
    document whose every line recurs is left with an empty text.  A null text stays null,
    and a row with a null doc_id keeps all its lines.  Rows that repeat an id are one
    document.  An empty table gives an empty one.
    """
    columns = [c for c in docs.columns if c != "dropped_lines"]
    found = recurring_lines(docs, min_docs).select(
        F.col("doc_id").alias("found_id"), F.col("version").alias("found_version"), "dropped")
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("version"))
    rows = rows.join(found, (F.col("doc.doc_id") == F.col("found_id")) & (F.col("version") == F.col("found_version")), "left")

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(
        bound(F.split("doc.text", "\n"), without_dropped))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in columns],
                       F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"))
