"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a sequential reader.

Each record is a gzip member of its own.  The reader decompresses an archive piece by
piece, frames records by their content length and checks their digests, so it needs
memory for one record, however large the archive is.  Archives are opened with
``pyarrow.fs``, which knows local paths and the common object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.operators.sizing import checkpointed
from rnalake.session import fresh_dir

#: Bytes after which a task begins another archive.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
#: Tasks that read archives, at most; with fewer archives, each has its own.
READERS = 10_000
VERSION = b"WARC/1.1"
PAGE_ID = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, verified boolean, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id, url: str | None, payload: bytes, original) -> bytes:
    """A response, or a revisit without payload if ``original`` names the page that has it."""
    revisit = original is not None
    block = HTTP % len(payload) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE_ID}{original}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns path and records of each archive.

    Of equal payloads of at least ``min_revisit_bytes``, that of the largest page_id is
    written, and the others refer to it.  A null html is an empty payload.  The returned
    table is stored: it lists the archives of successful tasks only, so that what a
    repeated task left behind is never read.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    originals = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1 AND original IS NOT NULL").drop("copies"))
    rows = rows.join(originals, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, size, n = "", None, 0, 0
        for batch in batches:
            for page_id, url, data, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name, size, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member = gzip.compress(record(page_id, url, data, original), 3, mtime=0)
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    return checkpointed(rows.mapInArrow(write, "path string, records long"))


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream; the last is cut short if the stream is."""
    data = stream.read(READ_BYTES)
    while data:
        unzip, parts = zlib.decompressobj(31), []
        while data and not unzip.eof:
            parts.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def parsed(content: bytes) -> dict:
    """Fields and payload of one record; ``verified`` is whether its length and digests hold."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = fields.get("content-length", "")
    block = rest[:int(length)] if length.isdecimal() else rest
    kind = fields.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    own_digest, size = (stated, None) if kind == "revisit" else (digest(payload), len(payload))
    if kind == "revisit":
        sizes = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    block_digest = fields.get("warc-block-digest", "").removeprefix("sha1:")
    whole = version.startswith("WARC/") and length.isdecimal() and len(block) == int(length)
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": own_digest, "payload_bytes": size,
            "verified": whole and block_digest in ("", digest(block)) and stated in ("", own_digest),
            "payload": None if kind == "revisit" else payload}


def read_archives(archives: DataFrame, with_payload: bool = True, batch_bytes: int = 8 << 20) -> DataFrame:
    """The records of all archives listed in column ``path``, in the columns of ``RECORD``.

    A record that is cut short, isn't framed by its content length or fails a digest has
    ``verified`` false.  A revisit has no payload, but the digest and length of the payload
    it stands for.  Without ``with_payload`` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(spark_schema)
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for content in members(stream):
                        row = parsed(content)
                        rows.append(row if with_payload else row | {"payload": None})
                        size += 500 + len(rows[-1]["payload"] or b"")
                        if size > batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    from pyspark.sql.types import _parse_datatype_string
    spark_schema = _parse_datatype_string(RECORD)
    return archives.select("path").repartition(max(1, min(archives.count(), READERS))).mapInArrow(read, spark_schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read them back, one row per page.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and verified.
    """
    archives = write_archives(pages, fresh_dir(pages.sparkSession, "warc"))

    def page(c: str):
        return F.nullif(F.regexp_extract(c, PAGE_ID + "([^>]*)", 1), F.lit("")).cast(pages.schema["page_id"].dataType)

    return read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "verified")
