"""The stages that turn raw documents into training sequences, each a Spark job on the table before it.

``run`` applies them in order.  Every stage's result is written to the shared folder
and read again, so that a lost executor never sends the pipeline back to its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake.llm import decontamination, line_templates, ngram_join, packing, quality
from rnalake.llm.queries import table, tokenizer_file
from rnalake.operators.sizing import bounded_broadcast, checkpointed, intermediates


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``ids``."""
    return docs.join(bounded_broadcast(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def told_apart(docs: DataFrame) -> DataFrame:
    """One row per doc_id and text, with an id of its own in doc_id and the given one in ``given_id``.

    Rows without an id, and further texts under the same id, get a temporary one above 2^62.
    """
    repeated = bounded_broadcast(docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
                                 .select(F.col("doc_id").alias("repeated_id")))
    same = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    single = docs.join(repeated, same, "left_anti").withColumn("given_id", F.col("doc_id"))
    rest = checkpointed(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
                        .withColumn("given_id", F.col("doc_id")).withColumn("version", F.xxhash64("text")))
    first = rest.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("first_id")).agg(F.min("version").alias("first"))
    temporary = F.shiftrightunsigned(F.xxhash64("given_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    rest = rest.join(first, (F.col("doc_id") == F.col("first_id")) & (F.col("version") == F.col("first")), "left")
    rest = rest.withColumn("doc_id", F.when(F.col("first_id").isNull(), temporary).otherwise(F.col("doc_id")))
    return single.unionByName(checkpointed(rest.select(*single.columns)))


def with_given_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumn("doc_id", F.col("given_id")).select(*columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted_documents(docs, table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those that held nothing else go, and so do repeated rows."""
    rest = line_templates.drop_recurring_lines(told_apart(docs)).where("dropped_lines = 0 OR text <> ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        rest = rest.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return with_given_ids(rest, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, or any if none has one."""
    rows = told_apart(docs)
    return with_given_ids(without(rows, ngram_join.join_similar(rows).where("doc_id <> component_id")), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = told_apart(docs)
    return with_given_ids(without(rows, decontamination.find_benchmark_passages(rows, table(spark, sf_dir, "benchmark"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in sequences of equal length."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with intermediates() as kept:
            docs = kept(stage(spark, docs, sf_dir))
    return docs
