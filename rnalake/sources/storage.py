"""Files on any storage that an address names: a mounted folder, an object store or HDFS."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase

from pyarrow import fs
from pyspark import cloudpickle

# Used in Python workers; shipping it by value means the workers do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8 << 20


def opened(root: str) -> tuple[fs.FileSystem, str]:
    """The file system behind an address or an absolute path, and the folder's path in it."""
    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root.removeprefix("file:")
    if "://" not in root:
        return fs.LocalFileSystem(), root.rstrip("/")
    store, path = fs.FileSystem.from_uri(root)
    return store, path.rstrip("/")


def chunks(store: fs.FileSystem, path: str, compression: str | None = None) -> Iterator[bytes]:
    """A file's content in pieces of bounded size, decompressed if ``compression`` is named."""
    with store.open_input_stream(path, compression=compression) as stream:
        while piece := stream.read(CHUNK_BYTES):
            yield piece


def files_below(store: fs.FileSystem, path: str, pattern: str) -> Iterator[fs.FileInfo]:
    """The non-empty files below a folder whose names match; ``path`` may also be such a file itself."""
    found = store.get_file_info(path)
    entries = store.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
    return (f for f in entries if f.is_file and f.size and fnmatchcase(f.base_name, pattern))


def text_lines(pieces: Iterator[bytes]) -> Iterator[list[str]]:
    """The lines of UTF-8 text in lists of bounded size; only a line feed ends a line."""
    rest = []
    for piece in pieces:
        end = piece.rfind(b"\n") + 1
        rest.append(piece[:end] if end else piece)
        if end:
            yield b"".join(rest)[:-1].decode("utf-8", "replace").split("\n")
            rest = [piece[end:]]
    if any(rest):
        yield [b"".join(rest).decode("utf-8", "replace")]
