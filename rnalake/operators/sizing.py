"""Size-checked broadcasts and lineage cuts.

A side is broadcast only after its row count has been measured against a
bound; beyond the bound the join stays a shuffle join, where adaptive execution
can still split skewed partitions.  Measuring happens on a copy written to the
session's shared folder, so the small side is computed once and
survives the loss of an executor.

Copies stay until the ``intermediates`` scope around them ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rnalake.session import fresh_dir

#: Rows and bytes up to which a side table is broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20

#: Size of a row group of rows with arrays.
WIDE_GROUP_BYTES = 8 << 20

#: Spark's setting that removes an execution's shuffle files when it ends, not when the driver's memory is next cleaned.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Settings under which Spark reads and joins stored rows one at a time, with fewer copies of each.
#: Generated code for a join copies every joined row, and a batch reader lets each row be copied once more.
ONE_BY_ONE = {"spark.sql.parquet.enableVectorizedReader": "false", "spark.sql.codegen.wholeStage": "false"}

#: What each open scope owns, the innermost scope last: sessions and folders.
_scopes: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("scopes", default=())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """A scope in which the session has other settings."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def intermediates() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A scope that deletes the tables :func:`checkpointed` stored within it when it ends.

    Yields a function that stores a frame for longer: its table belongs to the scope around
    this one, or stays if there is none.  A frame that reads tables of the scope can't be
    used after it, so a job stores its result with that function or in a table store.
    """
    outer, own = _scopes.get(), []

    def kept(df: DataFrame) -> DataFrame:
        inside = _scopes.set(outer)
        try:
            return checkpointed(df)
        finally:
            _scopes.reset(inside)

    entered = _scopes.set((*outer, own))
    try:
        yield kept
    finally:
        _scopes.reset(entered)
        for spark, folder in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job`` with its result stored and the other tables that it stored deleted."""
    @wraps(job)
    def run(*args, **kwargs) -> DataFrame:
        with intermediates() as kept:
            return kept(job(*args, **kwargs))
    return run


def array_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]


def sized_groups(df: DataFrame) -> DataFrameWriter:
    """A writer for ``df`` that keeps row groups small if any column holds arrays.

    Spark reads up to 4,096 rows of a group at once.  Rows with long arrays pack so well that as many
    fit into a group of the usual size, and then fill gigabytes in every task that reads them.
    """
    return df.write.options(**{"parquet.block.size": WIDE_GROUP_BYTES} if array_columns(df) else {})


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a new folder under the shared folder and cut its lineage.

    Stored as a written table rather than an RDD checkpoint: the returned plan
    is a plain file scan, so long-running sessions and iterative jobs do not
    accumulate references to earlier plans.  Once the rows are stored, nothing needs the
    shuffle files behind them, so they go at once.
    """
    folder = fresh_dir(df.sparkSession, "cut")
    if _scopes.get():
        _scopes.get()[-1].append((df.sparkSession, folder))
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        sized_groups(df).mode("errorifexists").parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(folder)


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = True) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows and ``BROADCAST_BYTES`` as text.

    With ``materialize`` the frame is checkpointed first, so the count and the
    join read the same stored rows instead of computing them twice.
    """
    if materialize:
        df = checkpointed(df)
    size = df.limit(max_rows + 1).agg(F.count("*").alias("n"), F.sum(F.length(F.to_json(F.struct("*")))).alias("b")).first()
    return F.broadcast(df) if size.n <= max_rows and (size.b or 0) <= BROADCAST_BYTES else df
