"""Packing tokenized documents into fixed-length training sequences (harmonic packing).

A piece that is longer than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens
belongs to class k, and a sequence of class k takes exactly k such pieces.  Documents are
cut so that nearly every piece fills its share: whole sequences first, then the largest
``capacity / k`` that still fits, until less than ``SMALL`` tokens remain.  Every worker
fills its own sequences, so the job needs no shuffle; the few pieces in sequences that
are not full when a worker ends are packed together, longest first.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rnalake.llm.texts import small_batches

CAPACITY = 1024
#: Tokens below which the rest of a document isn't cut any further.
SMALL = 32
#: Bytes that a known chunk takes besides its text and ids.
CHUNK_BYTES = 150
#: Bytes of token ids in one batch of results.
BATCH_BYTES = 4 << 20

#: How byte-level vocabularies of this kind divide a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the file of a byte-level vocabulary."""
    own = [b for b in range(33, 256) if b not in (*range(127, 161), 173)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ChunkEncoder:
    """Token ids of texts, encoding each distinct space-separated chunk once.

    For byte-level vocabularies whose ids follow the order of their merges.  Such a
    vocabulary starts a new token at a single space between two other characters, so the
    ids of a text are those of its chunks in a row.  The memory of known chunks is emptied
    when it holds ``limit`` bytes.
    """

    def __init__(self, path: str, limit: int = 64 << 20):
        import tiktoken
        from tokenizers import Tokenizer
        bytes_of = byte_characters()
        tokens = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
        ranks = {bytes(map(bytes_of.__getitem__, t)): i for t, i in tokens.items()}
        self.encode_chunk = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.known: dict = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [t.split(" ") for t in texts]
        odd = {c for c in set(chain.from_iterable(split)).difference(self.known) if not c or c[0].isspace() or c[-1].isspace()}
        for i, found in enumerate(split):
            if odd and not odd.isdisjoint(found):
                split[i] = found = SINGLE_SPACE.split(texts[i])
            found[0] = (found[0],)  # has no space before it
        if self.held > self.limit:
            self.forget()
        for c in set(chain.from_iterable(split)).difference(self.known):
            ids = self.encode_chunk(c[0] if isinstance(c, tuple) else " " + c)
            self.known[c] = array("I", ids).tobytes()
            self.held += CHUNK_BYTES + 4 * len(ids) + len(c[0] if isinstance(c, tuple) else c)
        return [b"".join(map(self.known.__getitem__, c)) for c in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document with ``length`` tokens."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest >= SMALL:
        share = capacity // -(-capacity // rest)
        pieces.append(share)
        rest -= share
    return pieces + [rest] * (rest > 0)


class Packer:
    """The open sequence of each class; a piece gets its place once its sequence is full."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list] = {}

    def place(self, pieces: list) -> Iterator[tuple]:
        """``pieces`` with the number of a new sequence and their offsets in it."""
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[2]
        self.next_id += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take (document, start, length, ids, document's length); yields what a full sequence holds."""
        k = self.capacity // piece[2]
        held = self.open.setdefault(k, [])
        held.append(piece)
        if len(held) == k:
            yield from self.place(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Pack the pieces of unfinished sequences, longest first, each where it first fits."""
        sequences, room = [], []
        for piece in sorted(chain.from_iterable(self.open.values()), key=lambda p: -p[2]):
            for i, free in enumerate(room):
                if piece[2] <= free:
                    break
            else:
                i = len(room)
                sequences.append([])
                room.append(self.capacity)
            sequences[i].append(piece)
            room[i] -= piece[2]
        for pieces in sequences:
            yield from self.place(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    Each document is its token ids followed by ``end_id``; a null text is an empty one.
    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers.  Every id of a
    document lies in exactly one piece, and the pieces of a sequence follow each other
    from offset 0 without a gap, at most ``capacity`` ids in all.  ``tokenizer_file`` is
    the path of a byte-level vocabulary that every worker can open.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        rows, held, id_type = [], 0, None

        def batch_of(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        try:
            for batch in chain.from_iterable(map(small_batches, batches)):
                id_type = batch.schema.field("doc_id").type
                encoded = encoder(tokenizer_file).encode([t or "" for t in batch["text"].to_pylist()])
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for length in cut(total, capacity):
                        piece = (doc_id, start, length, ids[4 * start:4 * (start + length)], total)
                        for row in packer.add(piece):
                            rows.append(row)
                            held += 4 * row[2]
                        start += length
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            rows.extend(packer.finish())
            if rows:
                yield batch_of(rows)
        finally:
            # Spark keeps the worker for other tasks, which need the memory.
            encoder(tokenizer_file).forget()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
