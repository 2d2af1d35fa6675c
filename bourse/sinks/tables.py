"""Table writes on a Parquet lake.

Plain Parquet has no MERGE and a job must not overwrite the path it reads, so:

- loads stage their rows, then replace whole partitions (dynamic partition
  overwrite) of the target table; untouched partitions stay as they were;
- a table that is not laid out by those partitions is first copied into a
  version that is; a pointer beside the table then names the version that all
  readers follow;
- a merge must show all its changes or none, so its partitions are written
  apart, shown by the pointer in one step, and only then moved into the table;
- the load log (``latest_updated_date``) is append-only and is appended only
  after the data write has committed;
- rejected bodies and quarantined rows go to their own tables.

Every writer returns what it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from bourse.session import run_dir
from bourse.sources.tables import POINTER_SCHEMA, WATERMARK_SCHEMA, current_pointer, stored_table, versions_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back: what is derived from
    it stays the same, whatever happens to the tables it was made from."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_dir(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}.parquet"


def point_to(
    spark: SparkSession, target: str, name: str, version: str | None, schema: StructType, pending: tuple = (None, None, None)
) -> None:
    """Make a complete version the one that readers of the table see (None:
    the table's own files), with ``pending`` partitions (folder, column,
    values) in place of its own."""
    row = spark.createDataFrame([(version, schema.json(), *pending)], POINTER_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(f"{versions_path(target, name)}/current")


def settle(spark: SparkSession, target: str, name: str) -> None:
    """Move partitions that a merge has left ready into the table. Readers
    see them before, during and after it, so a stopped move is just repeated."""
    pointer = current_pointer(spark, target, name)
    if pointer is None or pointer.pending is None:
        return
    schema = StructType.fromJson(json.loads(pointer.schema))
    versions = versions_path(target, name)
    ready = spark.read.schema(schema).parquet(f"{versions}/{pointer.pending}")
    place = f"{versions}/{pointer.version}" if pointer.version else table_dir(target, name)
    _overwrite_partitions(ready, place, [pointer.column])
    point_to(spark, target, name, pointer.version, schema)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def place_for_writes(spark: SparkSession, target: str, name: str, partition_by: Sequence[str] = ()) -> tuple[str, Callable[[], None]]:
    """A folder to change the stored table in, and what makes it current.

    A table that is one file, or not laid out by ``partition_by``, is copied
    whole into a new version first, so a write to a slice leaves every other
    row readable.
    """
    settle(spark, target, name)
    try:
        stored = stored_table(spark, target, name)
        files = stored.inputFiles()
    except AnalysisException:
        return table_dir(target, name), lambda: None
    if files and all(f"/{c}=" in files[0] for c in partition_by) and not files[0].endswith(f"/{name}.parquet"):
        versioned = f"/{name}.versions/"
        if versioned not in files[0]:
            return table_dir(target, name), lambda: None
        return f"{versions_path(target, name)}/{files[0].split(versioned)[1].split('/')[0]}", lambda: None
    version = uuid.uuid4().hex[:12]
    path = f"{versions_path(target, name)}/{version}"
    rows = stored.hint("rebalance", *partition_by) if partition_by else stored
    rows.write.partitionBy(*partition_by).parquet(path)
    return path, lambda: point_to(spark, target, name, version, stored.schema)


def replace_partitions(df: DataFrame, target: str, name: str, partition_by: Sequence[str]) -> DataFrame:
    """Overwrite exactly the partitions present in ``df``; others are untouched.

    Rows are gathered by the partition columns first, so few tasks write into
    each partition; a large one is split.
    """
    path, make_current = place_for_writes(df.sparkSession, target, name, partition_by)
    _overwrite_partitions(df, path, partition_by)
    make_current()
    # Read back with the written schema: partition values are not re-inferred
    # (a year stays text, an id like 00063 keeps its zeros).
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def swap_partitions(df: DataFrame, target: str, name: str, column: str) -> None:
    """Replace the partitions of ``df``'s values of ``column`` in one step.

    A run stopped before the step leaves the old table, one stopped after it
    the new one. ``df`` may read the table itself.
    """
    spark, versions = df.sparkSession, versions_path(target, name)
    pending = f"pending-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{versions}/{pending}")
    path, make_current = place_for_writes(spark, target, name, [column])
    make_current()
    ready = spark.read.schema(df.schema).parquet(f"{versions}/{pending}").select(F.col(column).cast("string")).distinct()
    values = [r[0] for r in ready.collect()]  # one for each partition
    version = path.removeprefix(f"{versions}/") if path.startswith(versions) else None
    if values:
        point_to(spark, target, name, version, df.schema, (pending, column, values))
        settle(spark, target, name)


def append_rows(df: DataFrame, target: str, name: str) -> DataFrame:
    """Add rows to a table, in the partitions that it has."""
    path, make_current = place_for_writes(df.sparkSession, target, name)
    try:
        files = df.sparkSession.read.parquet(path).inputFiles()
    except AnalysisException:
        files = []
    folders = files[0].split(path.rstrip("/") + "/", 1)[-1].split("/")[:-1] if files else []
    df.write.mode("append").partitionBy(*[f.split("=")[0] for f in folders if "=" in f]).parquet(path)
    make_current()
    return df.sparkSession.read.parquet(path)


def write_new(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write ``df`` as a new table (overwriting a previous run's copy)."""
    if current_pointer(df.sparkSession, target, name):
        return write_versioned(df, target, name)
    path = table_dir(target, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_watermark(
    spark: SparkSession, target: str, table_name: str, latest_date: dt.date | str | None, frequency: str
) -> None:
    """Log one successful load; call only after the data write committed."""
    if latest_date is None:
        return
    row = spark.createDataFrame(
        [(table_name, dt.date.fromisoformat(str(latest_date)), frequency)], WATERMARK_SCHEMA
    )
    append_rows(row, target, "latest_updated_date")


def write_versioned(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write a full new version of a table and make it current in one step.

    The pointer that names the current version is written last, so readers
    see the old or the new table, never a half-written one.
    """
    version = uuid.uuid4().hex[:12]
    path = f"{versions_path(target, name)}/{version}"
    df.write.parquet(path)
    point_to(df.sparkSession, target, name, version, df.schema)
    return df.sparkSession.read.parquet(path)


def read_current(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame | None:
    """The stored table with the given columns, or None if never written."""
    try:
        return stored_table(spark, target, name).select(*[F.col(c.split()[0]).cast(c.split(None, 1)[1]) for c in _split_schema(schema)])
    except AnalysisException:
        return None


def write_report_csv(df: DataFrame, path: str, sep: str = ",", null_value: str = "None") -> None:
    """Delimited report with a header, NULL written as ``null_value``."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep).option(
        "nullValue", null_value
    ).csv(path)


class Lake:
    """A lake read from ``root`` and written to ``target``.

    In production both are the same folder. When the stored tables are
    read-only (a published snapshot), ``target`` is a separate folder and
    every read of a table is the union of the root's copy and the target's
    partitions, so loads see what earlier loads wrote.
    """

    def __init__(self, spark: SparkSession, root: str, target: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = (target or root).rstrip("/")

    def _read(self, base: str, name: str, schema: str | None) -> DataFrame | None:
        try:
            df = stored_table(self.spark, base, name)
        except AnalysisException:
            return None
        if schema is not None:
            cols = [c.strip().split(" ", 1) for c in _split_schema(schema)]
            df = df.select(*[F.col(n).cast(t) for n, t in cols])
        return df

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        parts = [p for p in (self._read(b, name, schema) for b in dict.fromkeys([self.root, self.target])) if p is not None]
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"table {name} is absent from the lake")
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def watermark(self, table_name: str):
        """The largest latest_date logged for ``table_name`` (None if never)."""
        log = self.read("latest_updated_date", WATERMARK_SCHEMA)
        return log.where(F.col("table_name") == table_name).agg(F.max("latest_date")).first()[0]


def _split_schema(schema: str) -> list[str]:
    """Split a DDL column list on top-level commas."""
    out, depth, cur = [], 0, []
    for ch in schema:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return [c for c in out if c.strip()]


def quarantine(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rows set aside by a check to ``{folder}/{name}.parquet`` and
    return them as stored."""
    return write_new(df, folder, name)


def create_table(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """Create an empty table with ``schema`` unless it already exists;
    returns the table."""
    found = read_current(spark, target, name, schema)
    return found if found is not None else write_new(spark.createDataFrame([], schema), target, name)


def insert_rows(df: DataFrame, target: str, name: str) -> DataFrame:
    """Append ``df`` to a table and return the inserted rows as written (a
    separate copy, so the result does not re-read the whole table)."""
    inserted = staged(df, "insert")
    append_rows(inserted, target, name)
    return inserted


def update_where(current: DataFrame, keys: DataFrame, column: str, value, target: str, name: str) -> DataFrame:
    """Set ``column`` to ``value`` on the rows whose key columns match a row of
    ``keys``, writing the result as a new version of the table."""
    on = keys.columns
    marked = current.join(keys.distinct().withColumn("_hit", F.lit(True)), on, "left")
    updated = marked.withColumn(column, F.when(F.col("_hit"), F.lit(value)).otherwise(F.col(column))).drop("_hit")
    return write_versioned(updated.select(*current.columns), target, name)


def delete_where(current: DataFrame, cond, target: str, name: str) -> DataFrame:
    """Remove the rows where ``cond`` holds (NULL counts as false), write the
    rest as a new version of the table and return the removed rows."""
    hit = F.coalesce(cond, F.lit(False))
    removed = current.where(hit)
    stage = f"{table_dir(target, name)}/_deleted-{uuid.uuid4().hex[:12]}"
    removed.write.mode("overwrite").parquet(stage)
    write_versioned(current.where(~hit), target, name)
    return current.sparkSession.read.parquet(stage)
