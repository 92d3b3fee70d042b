"""Fetching the files of a manifest onto shared storage, in parallel on the executors.

``fetch_files`` spreads the accepted manifest rows over ``parallelism`` tasks
(a round-robin repartition) and runs a user-supplied ``fetcher(id, filename)``
for each row inside ``mapInPandas``.  Each file is written piece by piece next to the tree, in
``<dest>.incoming``, checked against the manifest's size and MD5 on the way, and only then moved to
``<dest>/<id>/<filename>``; a file already present and valid is skipped.  A broken
connection or a task that Spark retries therefore leaves no partial file in the tree, and
re-running the job fetches only what is missing.  ``dest`` is the address of storage that every
executor reaches, such as ``s3://...`` or ``hdfs://...``, or a folder mounted everywhere.

``acquire`` is the whole step: validate the manifest, fetch, list what landed,
and fetch the missing ids again.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rnalake.operators import downloads as dl
from rnalake.operators.sizing import checkpointed
from rnalake.sources import raw, storage

# The per-row fetch runs in Python workers; shipping it by value means the
# workers do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_DDL = "id string, filename string, status string, bytes bigint, error string"

#: Returns a file's content whole or as an iterable of pieces, so that a large file never has to fit in memory.
Fetcher = Callable[[str, str], bytes | Iterable[bytes]]


def _measured(pieces: Iterable[bytes], write: Callable[[bytes], object] = len) -> tuple[int, str]:
    """Length and MD5 of the pieces, each passed to ``write``."""
    size, digest = 0, hashlib.md5()
    for piece in pieces:
        size += len(piece)
        digest.update(piece)
        write(piece)
    return size, digest.hexdigest()


def _fetch_one(fetcher: Fetcher, dest: str, file_id: str, filename: str, md5: str | None,
               size: int | None) -> tuple[str, int, str | None]:
    store, top = storage.opened(dest)
    final = f"{top}/{file_id}/{filename}"
    present = store.get_file_info(final)
    if present.is_file and size in (None, present.size):
        if md5 is None or _measured(storage.chunks(store, final))[1] == md5:
            return "present", present.size, None
    content = fetcher(file_id, filename)
    store.create_dir(f"{top}.incoming", recursive=True)
    incoming = f"{top}.incoming/{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(incoming, compression=None) as out:
            got, digest = _measured([content] if isinstance(content, bytes) else content, out.write)
        if size not in (None, got):
            return "size_mismatch", got, f"expected {size} bytes"
        if md5 not in (None, digest):
            return "md5_mismatch", got, "checksum differs"
        store.create_dir(f"{top}/{file_id}", recursive=True)
        store.move(incoming, final)
        return "fetched", got, None
    finally:
        if store.get_file_info(incoming).is_file:
            store.delete_file(incoming)


def _fetch_partition(fetcher: Fetcher, dest: str):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                size = None if pd.isna(row.size) else int(row.size)
                md5 = None if row.md5 is None or (isinstance(row.md5, float) and pd.isna(row.md5)) else row.md5
                try:
                    status, n, err = _fetch_one(fetcher, dest, row.id, row.filename, md5, size)
                except Exception as exc:
                    status, n, err = "failed", None, f"{type(exc).__name__}: {exc}"[:500]
                out.append((row.id, row.filename, status, n, err))
            yield pd.DataFrame(out, columns=["id", "filename", "status", "bytes", "error"])
    return run


def fetch_files(manifest: DataFrame, dest: str, fetcher: Fetcher, parallelism: int = 64) -> DataFrame:
    """Fetch each distinct ``(id, filename, md5, size)`` row into ``dest``; one status row each.

    ``manifest`` must be typed (``size`` as bigint) and already validated:
    ids and file names containing path separators or ``..`` are rejected
    here as well.  Statuses: 'fetched', 'present', 'size_mismatch',
    'md5_mismatch', 'failed' or 'unsafe'.  The result is lazy; writing or
    counting it performs the downloads.
    """
    rows = manifest.select("id", "filename", "md5", "size").distinct()
    unsafe = (F.col("id").contains("/") | F.col("id").contains("\\") | F.col("id").contains("..")
              | F.col("filename").contains("/") | F.col("filename").contains("\\")
              | F.col("filename").contains(".."))
    rejected = rows.where(unsafe).select(
        "id", "filename", F.lit("unsafe").alias("status"), F.lit(None).cast("bigint").alias("bytes"),
        F.lit("path separator or '..' in id or filename").alias("error"))
    fetched = (rows.where(~unsafe).repartition(parallelism)
               .mapInPandas(_fetch_partition(fetcher, dest), STATUS_DDL))
    return fetched.unionByName(rejected)


def acquire(spark: SparkSession, manifest_raw: DataFrame, dest: str, fetcher: Fetcher,
            parallelism: int = 64, retries: int = 1, mirror: Fetcher | None = None) -> DataFrame:
    """Validate, fetch, and fetch the ids without a verified file again, from ``mirror`` if there is one.

    Returns the status rows of every attempt with an ``attempt`` column.  Each
    attempt's status rows are written to the shared folder (which performs
    the downloads) before the next one begins.
    """
    validated = dl.validate_manifest(manifest_raw)
    accepted = raw.read_manifest(validated.where("accepted").select(*manifest_raw.columns)).distinct()
    # An accepted size is a number; one too large for its type fits no file.
    accepted = accepted.withColumn("size", F.coalesce("size", F.lit(-1)))
    attempts = []
    todo = accepted
    for attempt in range(retries + 1):
        status = fetch_files(todo, dest, mirror if attempt and mirror else fetcher, parallelism).withColumn("attempt", F.lit(attempt))
        attempts.append(checkpointed(status))
        verified = attempts[-1].where(F.col("status").isin("fetched", "present")).select("id")
        todo = checkpointed(todo.join(verified, "id", "left_anti"))
        if todo.limit(1).count() == 0:
            break
    out = attempts[0]
    for extra in attempts[1:]:
        out = out.unionByName(extra)
    return out


def outcomes(manifest_raw: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per manifest id from the status rows of :func:`acquire`: ``id, status, attempts, path, bytes``.

    'rejected' when the id was never requested, 'ok' when a verified file is in the tree,
    else 'failed'.  A file that was there already takes no request.
    """
    kept = F.when(F.col("status").isin("fetched", "present"), F.struct("filename", "bytes"))
    tried = attempts.groupBy("id").agg(F.max(kept).alias("file"),
                                       F.count_if(F.col("status") != "present").cast("int").alias("attempts"))
    status = (F.when(F.col("attempts").isNull(), "rejected").when(F.col("file").isNotNull(), "ok").otherwise("failed"))
    return (manifest_raw.select("id").distinct().join(tried, "id", "left")
            .select("id", status.alias("status"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.concat("id", F.lit("/"), "file.filename").alias("path"), F.col("file.bytes").alias("bytes")))
