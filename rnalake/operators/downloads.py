"""Checks around fetching: manifest validation, gaps and per-file status, count-file footers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake import schemas
from rnalake.functions.parsing import DIGITS
from rnalake.functions import file_name, parent_name, parse_bigint, parse_digits, path_suffixes

#: A lower-case hexadecimal MD5 digest.
MD5_PATTERN = r"^[0-9a-f]{32}\z"


def _unsafe(c):
    return c.contains("/") | c.contains("\\") | c.contains("..")


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Every manifest row with ``accepted`` and the first failing ``reason``.

    Checks in order: 'unsafe_path' (id or filename holds '/', a backslash or
    '..'), 'bad_md5' (not 32 lower-case hex digits), 'bad_size' (not digits
    only), 'conflicting_id' (another row has the same id with other values;
    exact repeats do not conflict).  The conflict test is a grouped aggregate
    of the smallest and largest row per id, so a much-repeated id costs no
    more than others; its result is joined back on id.
    """
    values = F.struct("filename", "md5", "size", "state")
    conflicts = (manifest.groupBy("id")
                 .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
                 .select(F.col("id").alias("_cid"),
                         (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict")))
    joined = manifest.join(conflicts, F.col("id").eqNullSafe(F.col("_cid")), "left")
    reason = (F.when(_unsafe(F.col("id")) | _unsafe(F.col("filename")), "unsafe_path")
              .when(F.col("md5").isNull() | ~F.col("md5").rlike(MD5_PATTERN), "bad_md5")
              .when(F.col("size").isNull() | ~F.col("size").rlike(DIGITS), "bad_size")
              .when(F.col("_conflict"), "conflicting_id"))
    return (joined.withColumn("reason", reason)
            .select("id", "filename", "md5", "size", "state",
                    F.col("reason").isNull().alias("accepted"), "reason"))


def missing_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct manifest ids with no non-empty downloaded file in a directory of that name."""
    return (manifest.select("id").distinct()
            .join(listing.select("id"), "id", "left_anti"))


def download_status(manifest: DataFrame, downloads: DataFrame) -> DataFrame:
    """Status of each distinct requested ``(id, filename, size)``.

    'ok', 'size_mismatch', 'empty', 'partial' or 'missing', with the length of
    the file found (or of its ``.partial`` remains).  Matching "path ends with
    '/' + id + '/' + filename" is an equi-join on the exploded path suffixes,
    so both sides are hash-partitioned instead of compared pair by pair.
    """
    wanted = (manifest.select("id", "filename", "size").distinct()
              .withColumn("_key", F.concat(F.lit("/"), "id", F.lit("/"), "filename")))
    suffixes = downloads.select(F.explode(path_suffixes("path")).alias("_suffix"), "path", "length")
    found = (suffixes.groupBy("_suffix")
             .agg(F.min_by("length", "path").alias("_len")))
    exact = found.select(F.col("_suffix").alias("_key"), F.col("_len").alias("_f_len"))
    partial = found.select(F.col("_suffix").alias("_pkey"), F.col("_len").alias("_p_len"))
    joined = (wanted.join(exact, "_key", "left")
              .join(partial, F.concat(F.col("_key"), F.lit(".partial")) == F.col("_pkey"), "left"))
    expected = parse_digits("size")
    status = (F.when(F.col("_f_len").isNotNull() & (F.col("_f_len") > 0)
                     & expected.isNotNull() & (F.col("_f_len") == expected), "ok")
              .when(F.col("_f_len") > 0, "size_mismatch")
              .when(F.col("_f_len") == 0, "empty")
              .when(F.col("_p_len").isNotNull(), "partial")
              .otherwise("missing"))
    return joined.select("id", "filename", "size", status.alias("status"),
                         F.coalesce("_f_len", "_p_len").alias("length"))


def count_file_summaries(count_lines: DataFrame) -> DataFrame:
    """Per count file: gene lines, total assigned reads and the five summary-line values.

    These are the numbers the profile load discards.  One grouped aggregate
    over the lines, combined map-side.
    """
    parsed = parse_bigint("count_text")
    gene_line = ~F.col("gene_id").startswith("_")
    aggs = [F.count(F.when(gene_line, 1)).alias("n_genes"),
            F.coalesce(F.try_sum(F.when(gene_line, parsed)), F.lit(0).cast("bigint")).alias("assigned")]
    aggs += [F.max(F.when(F.col("gene_id") == line, parsed)).alias(name)
             for line, name in schemas.SUMMARY_LINES.items()]
    return (count_lines.where(file_name("path").endswith(".counts.gz"))
            .groupBy("path").agg(*aggs)
            .select(parent_name("path").alias("id"), "path", "n_genes", "assigned",
                    *schemas.SUMMARY_LINES.values()))
