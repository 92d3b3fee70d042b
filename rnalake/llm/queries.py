"""Each operator of this package applied to a folder of tables, as functions of (spark, source_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake.llm import decontamination, language, language_model, line_templates, ngram_join, packing, quality, token_counts, toxicity, vector_codes, vector_search, warc, whitening


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, the ten nearest of all others."""
    vectors = vector_search.usable(table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.nearest(vector_search.build_index(vectors), vectors.where("vec_id % 100 = 0"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under a 32,000-piece vocabulary."""
    return token_counts.count_tokens(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_pages(table(spark, source_dir, "pages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_language(table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is accepted."""
    return quality.score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = line_templates.drop_recurring_lines(table(spark, source_dir, "documents"))
    return docs.select("doc_id", "text", "dropped_lines")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return decontamination.find_benchmark_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by links of at least 85 % similarity between their four-word n-grams."""
    return ngram_join.join_similar(table(spark, source_dir, "documents"), words=4, percent=85)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's coordinates along the four main directions of all vectors, scaled to unit variance."""
    return whitening.whiten(table(spark, source_dir, "embeddings"), "vec_id", "embedding")


def compressed_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, with its error."""
    return vector_codes.compress(table(spark, source_dir, "embeddings"), "vec_id", "embedding", "label")


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document's text is; a seventh of the documents teaches the model nothing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = language_model.score(table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
