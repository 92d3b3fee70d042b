"""A layered table store on shared storage, with a catalog and a write history.

One writer per store is assumed.  Tables live under ``<root>/<layer>/<name>/v<k>``: every write, merge or
compaction produces a new version directory, and an append-only history table
(``<root>/_history``) records each event with its location, row count and
note.  The newest event names the table's current location.  This gives the
guarantees the jobs need on plain Parquet:

* a job never overwrites the files it is reading (a rewrite goes to a new
  version directory, so readers of the old one are unaffected);
* a failed write leaves the previous version current, because the history row
  is appended only after the data is written;
* earlier versions stay readable by path.

A merge replaces part of a table.  It deals the rows to partitions by a hash of their key,
writes only the partitions that hold a replaced or new key, and leaves the files of
all others where earlier events put them; the history row lists every partition's folder.

Registered catalog entries are external tables pointing at a version
directory, or views over the folders of a partitioned table; dropping an entry keeps its files.  ``fmt`` can name another file
format (for example a lakehouse format installed on the cluster).
"""

from __future__ import annotations

import json
import math
import time
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rnalake.operators.sizing import ONE_BY_ONE, array_columns, bounded_broadcast, checkpointed, intermediates, settings, sized_groups

HISTORY_DDL = ("table_name string, version int, ts timestamp, seq bigint, operation string, "
               "note string, num_rows bigint, location string, columns string, key string, partitions int, "
               "parts map<int, struct<location: string, num_rows: bigint>>")

#: Partitions of a table from its first merge on.  More of them make small merges cheaper and files smaller.
DEFAULT_PARTITIONS = 64

#: Target size of one data file after compaction.
DEFAULT_TARGET_FILE_BYTES = 512 * 1024 * 1024

#: Array entries above which a merge writes a row without moving it between tasks.
LONG_ARRAY = 1_000_000

#: Spark's setting that reads columns with arrays in batches of rows.
ARRAY_BATCHES = "spark.sql.parquet.enableNestedColumnVectorizedReader"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def partition_of(key: str, partitions: int) -> Column:
    """The number of the partition that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


class TableStore:
    """Tables of one store root, its history and its catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "rnalake",
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.fmt = fmt
        self._last_seq = 0
        # Appending no rows creates the history table when it is absent and
        # leaves an existing one untouched.
        (spark.createDataFrame([], HISTORY_DDL).coalesce(1)
         .write.mode("append").parquet(self.history_path))
        latest = (self._events().groupBy("table_name")
                  .agg(F.max_by(F.struct("version", "seq", "location", "columns", "key", "partitions", "parts"), "seq").alias("e"))
                  .collect())
        self._latest = {r["table_name"]: r["e"].asDict() for r in latest}
        if self._latest:
            self._last_seq = max(e["seq"] for e in self._latest.values())

    # ------------------------------------------------------------------ history
    @property
    def history_path(self) -> str:
        return f"{self.root}/_history"

    def _events(self) -> DataFrame:
        return self.spark.read.schema(HISTORY_DDL).parquet(self.history_path)

    def _record(self, table: str, operation: str, note: str | None, num_rows: int,
                location: str, columns: str | None = None, key: str | None = None,
                partitions: int | None = None, parts: dict | None = None) -> None:
        last = self._latest.get(table)
        version = 0 if last is None else last["version"] + 1
        seq = max(time.time_ns() // 1000, self._last_seq + 1)
        self._last_seq = seq
        ts = datetime.fromtimestamp(seq / 1_000_000, tz=timezone.utc)
        row = [(table, version, ts, seq, operation, note, int(num_rows), location, columns, key, partitions, parts)]
        (self.spark.createDataFrame(row, HISTORY_DDL).coalesce(1)
         .write.mode("append").parquet(self.history_path))
        self._latest[table] = {"version": version, "location": location, "seq": seq, "columns": columns,
                               "key": key, "partitions": partitions, "parts": parts}

    def history(self) -> DataFrame:
        """``table_name, version, ts, operation, note, num_rows``, newest first per table."""
        return (self._events().select("table_name", "version", "ts", "operation", "note", "num_rows")
                .orderBy("table_name", F.desc("version")))

    # ------------------------------------------------------------------ tables
    @staticmethod
    def table_key(layer: str, name: str) -> str:
        return f"{layer}/{name}"

    def location(self, layer: str, name: str) -> str | None:
        """Where a table was last written to, or None if it was never written.

        A merged table has further partitions elsewhere, see :meth:`partition_locations`.
        """
        last = self._latest.get(self.table_key(layer, name))
        return None if last is None else last["location"]

    def exists(self, layer: str, name: str) -> bool:
        return self.location(layer, name) is not None

    def partition_locations(self, layer: str, name: str) -> dict[int, str]:
        """The folder of each partition that holds rows; empty for a table that was never merged."""
        parts = (self._latest.get(self.table_key(layer, name)) or {}).get("parts") or {}
        return {p: f["location"] for p, f in sorted(parts.items())}

    def read(self, layer: str, name: str, keys: DataFrame | None = None) -> DataFrame:
        """The current version of a table.

        With ``keys``, a frame whose columns name columns of the table and include its key, only
        matching rows are returned, from those partitions alone that can hold them.
        """
        last = self._latest.get(self.table_key(layer, name))
        if last is None:
            raise FileNotFoundError(f"table {layer}/{name} has not been written to {self.root}")
        rows = self._read_parts(last, None if keys is None else self._touched(last, keys))
        return rows if keys is None else rows.join(keys.distinct(), keys.columns, "left_semi").select(*rows.columns)

    def _touched(self, last: dict, keys: DataFrame) -> list[int] | None:
        """The partitions that can hold any of ``keys``; None if the table has no partitions."""
        if last["partitions"] is None:
            return None
        return [r.p for r in keys.select(partition_of(last["key"], last["partitions"]).alias("p")).distinct().collect()]

    def _read_parts(self, last: dict, only: list[int] | None = None) -> DataFrame:
        if last["partitions"] is None:
            return self.spark.read.format(self.fmt).load(last["location"])
        schema = StructType.fromJson(json.loads(last["columns"]))
        folders = [f["location"] for p, f in sorted(last["parts"].items()) if only is None or p in only]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load(folders)

    def _new_location(self, layer: str, name: str) -> str:
        last = self._latest.get(self.table_key(layer, name))
        version = 0 if last is None else last["version"] + 1
        return f"{self.root}/{layer}/{name}/v{version}-{time.time_ns()}"

    def _save(self, writer: DataFrameWriter, loc: str, mode: str = "errorifexists") -> None:
        """Write rows to a folder, by default a new one; stored arrays behind them are read row by row.

        A batch holds every array entry with its position and nesting beside the finished row, which
        adds up for a profile of tens of millions of entries.
        """
        before = self.spark.conf.get(ARRAY_BATCHES, "true")
        self.spark.conf.set(ARRAY_BATCHES, "false")
        try:
            writer.format(self.fmt).mode(mode).save(loc)
        finally:
            self.spark.conf.set(ARRAY_BATCHES, before)

    def write(self, df: DataFrame, layer: str, name: str, note: str | None = None,
              operation: str = "write") -> int:
        """Store ``df`` as the new version of ``layer/name``; returns its row count.

        The rows are written first and counted back from storage; only then
        does the history row make the new version current.
        """
        loc = self._new_location(layer, name)
        self._save(sized_groups(df), loc)
        n = self.spark.read.format(self.fmt).load(loc).count()
        self._record(self.table_key(layer, name), operation, note, n, loc)
        return n

    @intermediates()
    def merge(self, rows: DataFrame, layer: str, name: str, key: str, replaced: DataFrame | None = None,
              note: str | None = None, partitions: int = DEFAULT_PARTITIONS) -> int:
        """Replace part of a table; returns the number of partitions written.

        Stored rows that match a row of ``replaced`` in all of its columns, ``key`` among them,
        give way to ``rows``; by default these are the rows with the keys of ``rows``.  Only
        partitions with such keys are written.  The first merge into a table deals all of its
        rows to ``partitions`` partitions, or creates the table.  Merging the same rows again
        leaves the same rows.  Keys are not null.
        """
        table = self.table_key(layer, name)
        last = self._latest.get(table)
        rows = checkpointed(rows)
        replaced = checkpointed((rows.select(key) if replaced is None else replaced).distinct())
        touched = None
        if last is not None:
            if last["partitions"] is not None:
                if last["key"] != key:
                    raise ValueError(f"{table} is partitioned by {last['key']}, not {key}")
                partitions = last["partitions"]
                touched = self._touched(last, rows.select(key).union(replaced.select(key)))
                if not touched:
                    return 0
            stored = self._read_parts(last, touched)
            replaced = bounded_broadcast(replaced, materialize=False)
            rows = stored.join(replaced, replaced.columns, "left_anti").select(*stored.columns).unionByName(rows)
        return self._write_parts(rows, layer, name, key, partitions, touched, "merge", note)

    def _write_parts(self, rows: DataFrame, layer: str, name: str, key: str, partitions: int,
                     touched: list[int] | None, operation: str, note: str | None = None) -> int:
        """Store ``rows`` as the new content of the ``touched`` partitions, or of all.

        Rows with very long arrays are written straight to their partition's folder, since a shuffle
        and a sort would each hold such a row several times.
        """
        table = self.table_key(layer, name)
        loc = self._new_location(layer, name)
        part = partition_of(key, partitions)
        long = self._long_rows(rows, key, part)
        usual = rows.where(~F.coalesce(F.col(key).isin([k for keys in long.values() for k in keys]), F.lit(False))) if long else rows
        dealt = usual.withColumn("_part", part)
        # Adaptive execution splits a partition with a hot key over several files; compaction makes one of small ones.
        dealt = dealt.repartition(len(touched), "_part") if operation == "compact" else dealt.hint("rebalance", "_part")
        self._save(sized_groups(dealt).partitionBy("_part"), loc)
        for p, keys in long.items():
            with settings(self.spark, ONE_BY_ONE):
                self._save(sized_groups(rows.where(F.col(key).isin(keys))), f"{loc}/_part={p}", "append")
        counts = (self.spark.read.format(self.fmt).schema(dealt.schema).load(loc).groupBy("_part").count().collect())
        written = {r["_part"]: {"location": f"{loc}/_part={r['_part']}", "num_rows": r["count"]} for r in counts}
        kept = {} if touched is None else {p: f for p, f in self._latest[table]["parts"].items() if p not in touched}
        parts = {p: {"location": f["location"], "num_rows": f["num_rows"]} for p, f in kept.items()} | written
        self._record(table, operation, note, sum(f["num_rows"] for f in parts.values()), loc, rows.schema.json(),
                     key, partitions, parts)
        return partitions if touched is None else len(touched)

    @staticmethod
    def _long_rows(rows: DataFrame, key: str, part: Column) -> dict[int, list]:
        """The keys of rows with very long arrays, by partition; a row is judged by its last array."""
        arrays = array_columns(rows)
        if not arrays:
            return {}
        found = rows.where((F.size(arrays[-1]) > LONG_ARRAY) & F.col(key).isNotNull()).select(part.alias("p"), F.col(key).alias("k"))
        return {r.p: r.ks for r in found.groupBy("p").agg(F.collect_set("k").alias("ks")).collect()}

    # ------------------------------------------------------------------ catalog
    def create_database(self, comment: str = "RNA-seq cohort tables") -> None:
        """Create the catalog database if it is absent, with a comment and a location."""
        safe_comment = comment.replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} "
            f"COMMENT '{safe_comment}' LOCATION '{self.root}/_catalog'")

    def qualified(self, table_name: str) -> str:
        return f"{_quote(self.database)}.{_quote(table_name)}"

    def register(self, table_name: str, layer: str, name: str) -> None:
        """Drop and re-create the external catalog entry for the table's current version.

        Dropping an external entry leaves its files in place.
        """
        loc = self.location(layer, name)
        if loc is None:
            raise FileNotFoundError(f"table {layer}/{name} has not been written to {self.root}")
        self.create_database()
        qualified = self.qualified(table_name)
        if self.spark.catalog.tableExists(qualified):
            kind = "VIEW" if self.spark.catalog.getTable(qualified).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} {qualified}")
        folders = self.partition_locations(layer, name).values()
        if folders:
            rows = " UNION ALL ".join(f"SELECT * FROM {self.fmt}.{_quote(f)}" for f in folders)
            self.spark.sql(f"CREATE VIEW {qualified} AS {rows}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING {self.fmt} LOCATION '{loc}'")

    def table(self, table_name: str) -> DataFrame:
        """A registered table, read by its catalog name."""
        return self.spark.table(self.qualified(table_name))

    # ------------------------------------------------------------------ maintenance
    def _data_files(self, loc: str | list[str]) -> DataFrame:
        return (self.spark.read.format("binaryFile")
                .option("pathGlobFilter", f"*.{self.fmt}" if self.fmt == "parquet" else "*")
                .load(loc).select("path", "length"))

    def compact(self, table_name: str, layer: str, name: str,
                target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> dict:
        """Rewrite a table's files into few large ones, re-point its entry, collect statistics.

        The copy goes to a new version directory; the old location keeps its
        rows.  The file count is chosen from the measured data size, never
        more than before, so rows are neither dropped nor duplicated.  Of a merged table, only
        partitions with several files that fit into one are written; the others keep their files.
        """
        if self.partition_locations(layer, name):
            return self._compact_parts(table_name, layer, name, target_bytes)
        loc = self.location(layer, name)
        files = self._data_files(loc).agg(F.count("*").alias("n"), F.sum("length").alias("b")).first()
        files_before, size = int(files["n"]), int(files["b"] or 0)
        current = self.spark.read.format(self.fmt).load(loc)
        rows_before = current.count()
        n_files = max(1, min(files_before, math.ceil(size / target_bytes)))
        new_loc = self._new_location(layer, name)
        with settings(self.spark, ONE_BY_ONE if array_columns(current) else {}):
            self._save(sized_groups(current.coalesce(n_files)), new_loc)
        rows_after = self.spark.read.format(self.fmt).load(new_loc).count()
        if rows_after != rows_before:
            raise RuntimeError(f"compaction of {layer}/{name} changed the row count")
        self._record(self.table_key(layer, name), "compact", None, rows_after, new_loc)
        self.register(table_name, layer, name)
        self.spark.sql(f"ANALYZE TABLE {self.qualified(table_name)} COMPUTE STATISTICS")
        files_after = int(self._data_files(new_loc).count())
        return {"table_name": table_name, "files_before": files_before, "files_after": files_after,
                "rows_before": rows_before, "rows_after": rows_after}

    def _compact_parts(self, table_name: str, layer: str, name: str, target_bytes: int) -> dict:
        table = self.table_key(layer, name)

        def files() -> dict[str, tuple[int, int]]:
            folder = F.substring_index("path", "/_part=", -1)
            found = self._data_files(list(self.partition_locations(layer, name).values()))
            sizes = found.groupBy(F.substring_index(folder, "/", 1).cast("int").alias("p"))
            return {r.p: (r.n, r.b) for r in sizes.agg(F.count("*").alias("n"), F.sum("length").alias("b")).collect()}

        before, last = files(), self._latest[table]
        small = [p for p, (n, size) in before.items() if n > 1 and size <= target_bytes]
        if small:
            self._write_parts(self._read_parts(last, small), layer, name, last["key"], last["partitions"], small, "compact")
        self.register(table_name, layer, name)
        rows = [sum(f["num_rows"] for f in e["parts"].values()) for e in (last, self._latest[table])]
        return {"table_name": table_name, "files_before": sum(n for n, _ in before.values()),
                "files_after": sum(n for n, _ in files().values()), "rows_before": rows[0], "rows_after": rows[1]}
