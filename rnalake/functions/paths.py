"""Parts of slash-separated file paths.

A downloaded file lives at ``<root>/<file id>/<name>``: the file id is only
present as the name of the parent directory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parent_name(path: Column | str) -> Column:
    """Name of the directory that directly holds the file (the segment before the last '/').

    NULL for a path without any '/'.  Built from ``substring_index``, which
    allocates no array per row.
    """
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def file_name(path: Column | str) -> Column:
    """Last segment of the path."""
    return F.substring_index(_col(path), "/", -1)


def path_suffixes(path: Column | str) -> Column:
    """Every suffix of the path that starts at a '/', longest first.

    ``/a/b/c`` gives ``['/a/b/c', '/b/c', '/c']``.  Exploding it turns "path ends
    with '/' + id + '/' + name" into an equi-join on the suffix, which Spark can
    run as a hash join instead of a nested loop.
    """
    parts = F.split(_col(path), "/")
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(2), n),
        lambda i: F.concat(F.lit("/"), F.array_join(F.slice(parts, i, n - i + 1), "/")),
    )
