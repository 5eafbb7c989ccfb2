"""Table writers for Parquet locations.

Parquet has no transaction log, so writers that replace data whose inputs overlap the
target either refuse (``write_merge_schema``) or write a new version and switch to it
(``VersionedTable``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal_rows(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A small DataFrame of literal rows, built in the JVM (no Python workers): for state
    rows such as pointers, marks and log entries."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def timestamp_text(v):
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


class SelfOverwriteError(RuntimeError):
    """The write would replace files the same plan reads."""


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when nothing is there yet."""
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _plain_path(path: str) -> str:
    """A path without scheme and host, ending with a slash."""
    if "://" in path:
        path = "/" + path.split("://", 1)[1].partition("/")[2]
    return "/" + path.removeprefix("file:").strip("/") + "/"


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise when ``df`` reads ``path``, or a folder in it or around it. Only the folders that the
    plan names are compared, so it doesn't matter how many files they hold."""
    target = _plain_path(path)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation" or "HadoopFsRelation" not in leaf.relation().getClass().getName():
            continue
        roots = leaf.relation().location().rootPaths()
        for root in map(roots.apply, range(roots.size())):
            source = _plain_path(root.toString())
            if source.startswith(target) or target.startswith(source):
                raise SelfOverwriteError(f"{path} is read by the frame being written to it")


def align_to_schema(df: DataFrame, old: StructType | None) -> DataFrame:
    """Columns of ``old`` in their order (NULL where ``df`` lacks them), then ``df``'s new
    columns. A shared column with another type is an error. Names compare
    case-insensitively."""
    if old is None:
        return df
    new_types = {f.name.lower(): f for f in df.schema.fields}
    conflicts = [
        f.name
        for f in old.fields
        if f.name.lower() in new_types and new_types[f.name.lower()].dataType != f.dataType
    ]
    if conflicts:
        raise TypeError(f"type conflict on shared columns {conflicts}")
    old_names = {f.name.lower() for f in old.fields}
    cols = [
        F.col(new_types[f.name.lower()].name).alias(f.name)
        if f.name.lower() in new_types
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in old.fields
    ]
    cols += [F.col(f.name) for f in df.schema.fields if f.name.lower() not in old_names]
    return df.select(*cols)


def write_merge_schema(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace all rows at ``path``; the columns become the old ones, then the new ones.

    Only the old *schema* is read, never its rows, and a frame that reads the target is
    refused, so the overwrite cannot destroy its own input. Returns the frame written.
    """
    refuse_self_overwrite(df, path)
    aligned = align_to_schema(df, existing_schema(df.sparkSession, path, fmt))
    aligned.write.mode("overwrite").format(fmt).save(path)
    return aligned


def write_unless_empty(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """``write_merge_schema`` unless ``df`` has no rows; an empty extract leaves the previous
    table in place. Returns whether a write happened."""
    if df.isEmpty():
        return False
    write_merge_schema(df, path, fmt)
    return True


def write_partitioned(
    df: DataFrame, path: str, parts: Sequence[str], fmt: str = "parquet", dealt: bool = False
) -> None:
    """Replace the whole table (rows and schema), laid out in ``parts`` folders. Rows are dealt by
    folder first, large folders to several tasks, so that no task writes a file to every folder;
    ``dealt`` rows already are."""
    refuse_self_overwrite(df, path)
    rows = df if dealt else df.hint("rebalance", *parts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *parts
    ).format(fmt).save(path)


def replace_partitions(
    df: DataFrame, path: str, parts: Sequence[str], fmt: str = "parquet"
) -> None:
    """Replace only the partitions ``df`` holds rows for; other partitions stay. A rerun of
    the same batch therefore replaces its own output instead of adding to it."""
    refuse_self_overwrite(df, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *parts
    ).format(fmt).save(path)


def replace_partition(df: DataFrame, path: str, part: str, value: str) -> None:
    """Replace the one partition ``part=value`` by ``df``, also when ``df`` has no rows."""
    folder = f"{path}/{part}={value}"
    refuse_self_overwrite(df, folder)
    df.drop(part).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _swap(spark: SparkSession, merge: str, target: str, part: str, schema: StructType | None = None) -> None:
    """Replace the partitions that ``merge`` holds and mark it as swapped in."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    replace_partitions(reader.parquet(merge), target, [part])
    files, mark = _file_system(spark, f"{merge}/_swapped")
    files.createNewFile(mark)


def finish_swaps(spark: SparkSession, staging: str, target: str, part: str) -> None:
    """Swap in the merges below ``staging`` that a stopped run wrote but didn't swap in.

    Overwriting a partition deletes the old folder before the new one takes its place, so a
    stop in between leaves the rows in ``staging`` alone. Every writer of ``target`` calls this
    before reading it, whatever its batch is, and all use the one ``staging`` folder. What an
    earlier run staged stays there, marked as swapped in.
    """
    files, root = _file_system(spark, staging)
    if not files.exists(root):
        return
    for entry in files.listStatus(root):
        merge = entry.getPath().toString()
        written, swapped = (_file_system(spark, f"{merge}/{name}")[1] for name in ("_SUCCESS", "_swapped"))
        if files.exists(written) and not files.exists(swapped):
            _swap(spark, merge, target, part)


def swap_in(merged: DataFrame, staging: str, target: str, part: str) -> None:
    """Write a merge that may read ``target`` to a new folder below ``staging``, replace the
    partitions it holds from there, and remove that folder."""
    spark = merged.sparkSession
    merge = f"{staging}/merge-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(merge)
    _swap(spark, merge, target, part, merged.schema)
    # The sign of a whole merge goes first: a stop while the rest is removed leaves no folder
    # that looks whole.
    for name in (f"{merge}/_SUCCESS", merge):
        files, made_here = _file_system(spark, name)
        files.delete(made_here, True)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read a partitioned table back with its declared schema and column order (partition
    values are not type-inferred)."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def stage_external_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    location: str,
    parts: Sequence[str],
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` partitioned at ``location``, register ``name`` over it and discover its
    partitions, so the table reads every folder (an undiscovered partition reads as empty).
    """
    write_partitioned(df, location, parts, fmt)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        for f in df.schema.fields
        if f.name not in parts
    )
    part_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in parts)
    spark.sql(
        f"CREATE TABLE {name} ({cols}, {part_cols}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def register_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Give the files at ``location`` the catalog name ``database.table``. A table of that name
    over other files makes way and its files stay; one that owns its files is an error."""
    database = name.split(".")[0]
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table")
        spark.sql(f"DROP TABLE {quoted}")
    spark.sql(f"CREATE TABLE {quoted} USING {fmt} LOCATION '{location}'")


POINTER = "version bigint, path string, note string, written_at timestamp_ntz"


class VersionedTable:
    """A table whose every write goes to a new folder, switched to by appending a pointer.

    ``root/v-<n>-<id>`` holds the versions and ``root/_pointer`` is an append-only log of
    (version, path, note, written_at). Readers open the newest pointed-to version, so a
    failed write never disturbs the current one and the next version may read the current
    one freely.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/_pointer"

    def pointers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(POINTER).parquet(self.pointer_path)
        except AnalysisException:
            return None

    def current(self) -> tuple[int, str, str | None] | None:
        """(version, path, note) of the current version, or None."""
        p = self.pointers()
        if p is None:
            return None
        row = p.orderBy(F.col("version").desc()).select("version", "path", "note").first()
        return None if row is None else (row["version"], row["path"], row["note"])

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        cur = self.current()
        if cur is None:
            return None
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(cur[1])

    def write(self, df: DataFrame, note: str | None = None, parts: Sequence[str] = ()) -> str:
        """Write ``df`` as the next version and switch to it; returns its path."""
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        path = f"{self.root}/v-{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").format(self.fmt)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.save(path)
        literal_rows(
            self.spark,
            [(version, path, note, timestamp_text(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))],
            POINTER,
        ).write.mode("append").parquet(self.pointer_path)
        return path
