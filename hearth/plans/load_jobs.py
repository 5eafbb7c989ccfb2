"""Bronze landing, partition-level reloads, range-split extracts and incremental
loads."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.functions.parse import as_timestamp
from hearth.operators.cleanse import cast_columns, require_not_null
from hearth.operators.dedup import dedup_any, dedup_latest
from hearth.operators.incremental import MarkStore, advance_watermark, incremental_extract
from hearth.plans.layout import (
    DEFAULT_AS_OF,
    DEFAULT_EXTRACT_WINDOW,
    DEFAULT_LOAD_DATE,
    DEFAULT_MARK,
    DEFAULT_RELOAD_DATE,
    DEFAULT_RELOAD_WINDOW,
    HISTORY_START,
    LANDING_KEYS,
    Lakehouse,
)
from hearth.plans.silver import landing_silver, warehouse_silver
from hearth.sinks.runlog import observe_counts
from hearth.sinks.tables import (
    timestamp_text,
    read_partitioned,
    existing_schema,
    finish_swaps,
    replace_partition,
    replace_partitions,
    swap_in,
    stage_external_table,
    write_partitioned,
)
from hearth.sources.files import scan_landing
from hearth.sources.warehouse import read_in_ranges


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# --------------------------------------------------------------------------- Bronze


def land_bronze(df: DataFrame, path: str, load_date: str) -> None:
    """Copy rows unchanged under ``load_date=<date>``; a rerun replaces only that date, and
    empties it when it has no rows."""
    replace_partition(df, path, "load_date", load_date)


def land_bronze_snapshot(spark, source_dir, load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Land the transactions extract in Bronze under a load date, twice (a rerun), and
    return that date's rows."""
    lake = Lakehouse.for_run(spark, source_dir, "bronze-snapshot")
    target = lake.bronze_path("financial_transactions")
    raw = lake.raw("financial_transactions")
    land_bronze(raw, target, load_date)
    land_bronze(raw, target, load_date)
    schema = StructType([*raw.schema.fields, *StructType.fromDDL("load_date date").fields])
    return read_partitioned(spark, target, schema).where(F.col("load_date") == F.lit(load_date).cast("date"))


def bronze_date_range_read(
    spark, source_dir, from_date=DEFAULT_RELOAD_WINDOW[0], to_date=DEFAULT_RELOAD_WINDOW[1]
) -> DataFrame:
    """Operational-history landing rows of the given landing dates (inclusive)."""
    return scan_landing(
        spark, f"{source_dir.rstrip('/')}/operational_history.parquet", "landing_date", from_date, to_date
    )


def typed_tenancy(raw: DataFrame, as_of) -> DataFrame:
    """Legacy tenancy rows typed: NULL ids dropped, dates parsed strictly, one row per
    tenancy, stamped with the ingestion time and date."""
    ts = as_timestamp(as_of)
    typed = cast_columns(require_not_null(raw, ["tenancy_id"]), {"start_date": "date", "end_date": "date"})
    return dedup_any(typed, ["tenancy_id"]).withColumns(
        {"ingested_at": ts, "ingested_date": F.to_date(ts)}
    )


def typed_tenancy_from_landing(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed tenancy table from the legacy landing files, partitioned by ingestion date."""
    lake = Lakehouse.for_run(spark, source_dir, "typed-tenancy")
    out = typed_tenancy(lake.raw("tenancy_landing"), as_of)
    target = lake.silver_path("tenancy_typed")
    write_partitioned(out, target, ["ingested_date"])
    return read_partitioned(spark, target, out.schema)


def partition_rerun_idempotent(spark, source_dir, load_date=DEFAULT_RELOAD_DATE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load one landing date of document uploads into the date-partitioned Silver table
    twice; the second run replaces the first and other dates stay untouched."""
    lake = Lakehouse.for_run(spark, source_dir, "partition-rerun")
    target = lake.silver_path("document_uploads_by_date")
    day = scan_landing(spark, lake.raw_path("document_uploads"), "landing_date", load_date, load_date)
    silver = landing_silver(day, LANDING_KEYS["document_uploads"], as_of_column(as_of))
    for _ in range(2):
        replace_partition(silver, target, "landing_date", load_date)
    return read_partitioned(spark, target, silver.schema).where(
        F.col("landing_date") == F.lit(load_date).cast("date")
    )


def stage_for_comparison(spark, source_dir, name: str | None = None) -> DataFrame:
    """Stage the legacy tenancy extract as a table over partitioned files, with its
    partitions discovered, and read it back through the table."""
    lake = Lakehouse.for_run(spark, source_dir, "stage")
    table = name or f"staged_tenancy_landing_{uuid.uuid4().hex[:8]}"
    raw = lake.raw("tenancy_landing")
    staged = stage_external_table(spark, raw, table, lake.path("staging", "tenancy_landing"), ["landing_date"])
    return staged.select(*raw.columns)


# ---------------------------------------------------------------- range-split extracts


def warehouse_query_extract(
    spark, source_dir, window=DEFAULT_EXTRACT_WINDOW, num_ranges: int = 8
) -> DataFrame:
    """Tenancy versions updated within ``window`` ([start, end)), read as parallel
    tenancy-id ranges; each range carries the query's predicate to the source."""
    tenancies = _raw(spark, source_dir, "tenancy_records")
    query = tenancies.where(
        (F.col("updated_at") >= as_timestamp(window[0])) & (F.col("updated_at") < as_timestamp(window[1]))
    )
    return read_in_ranges(query, "tenancy_id", num_ranges)


def warehouse_parallel_snapshot(spark, source_dir, num_ranges: int = 8) -> DataFrame:
    """The whole transactions table read as transaction-id ranges into raw Bronze files."""
    lake = Lakehouse.for_run(spark, source_dir, "parallel-snapshot")
    target = lake.bronze_path("financial_transactions_snapshot")
    read_in_ranges(lake.raw("financial_transactions"), "transaction_id", num_ranges).write.mode(
        "overwrite"
    ).parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------- incremental loads


def incremental_extract_rows(spark, source_dir, mark=DEFAULT_MARK) -> DataFrame:
    """Operational-history rows that landed strictly after the mark."""
    return incremental_extract(_raw(spark, source_dir, "operational_history"), "ingested_at", as_timestamp(mark))


def advance_operational_mark(spark, source_dir, old_mark=DEFAULT_MARK) -> DataFrame:
    """Land the batch above the old mark, then record and return the new mark."""
    lake = Lakehouse.for_run(spark, source_dir, "watermark")
    store = MarkStore(spark, lake.state_path("marks"))
    old = as_timestamp(store.read("operational_history", old_mark))
    batch = incremental_extract(lake.raw("operational_history"), "ingested_at", old)
    target = lake.bronze_path("operational_history_increment")
    batch.write.mode("overwrite").parquet(target)
    store.append("operational_history", advance_watermark(spark.read.parquet(target), "ingested_at", old))
    return spark.read.parquet(store.path).where(F.col("source") == "operational_history").select("source", "mark")


def upsert_partitions(
    new_rows: DataFrame,
    target: str,
    keys: list[str],
    order_cols: list[str],
    partition_col: str,
    staging: str,
    touched: list | None = None,
) -> None:
    """Merge ``new_rows`` into the partitioned table at ``target``, keeping the newest row
    per key. Only the partitions the new rows touch are read and rewritten: the merge is
    first written to ``staging`` (so the target is never overwritten by a plan that reads
    it), then swapped in by dynamic partition overwrite. Rerunning the same rows is a
    no-op. A run that was stopped during the swap is finished first, from ``staging``, which
    must therefore be the same folder for all batches of a table. Keys must not move between
    partitions. ``touched`` may name the partition values up front to save a pass over the new
    rows."""
    spark = new_rows.sparkSession
    finish_swaps(spark, staging, target, partition_col)
    if touched is None:
        touched = [r[0] for r in new_rows.select(partition_col).distinct().collect()]
    existing = _partitions_if_any(spark, target, partition_col, touched, new_rows.schema)
    if existing is None:
        replace_partitions(dedup_latest(new_rows, keys, order_cols), target, [partition_col])
        return
    merged = dedup_latest(existing.unionByName(new_rows), keys, order_cols)
    swap_in(merged, staging, target, partition_col)


def _partitions_if_any(
    spark: SparkSession, target: str, partition_col: str, values: list, schema: StructType
) -> DataFrame | None:
    """The rows of the named partitions, or None when none of them exists. Only their folders are
    listed (partition values print as their folder names, as dates and integers do)."""
    folders = f"{target}/{partition_col}={{{','.join(str(v) for v in values)}}}"
    try:
        found = (
            spark.read.option("basePath", target).schema(schema).parquet(folders)
            .select(*schema.fieldNames())
        )
        return found if found.inputFiles() else None
    except AnalysisException:
        return None


@dataclass
class IncrementalTable:
    """How one source moves through an incremental load.

    ``column`` carries the high-water mark, ``keys`` identify a row in Silver,
    ``partition_col`` / ``partition_expr`` lay Silver out so a batch rewrites only the
    partitions it touches, and ``to_silver`` cleanses a landed batch. Without ``start_mark``
    the first load takes all rows. With ``keys_stay``, the partition expression may give a
    later version of a row another partition; the row then stays where its key already is, and
    ``to_silver`` gives one row per key.
    """

    name: str
    column: str
    keys: list[str]
    partition_col: str
    partition_expr: Callable[[], Column]
    to_silver: Callable[[DataFrame], DataFrame]
    start_mark: str | None
    lookback: str | None = None
    keys_stay: bool = False


def _where_keys_are(new_rows: DataFrame, silver: str, table: IncrementalTable) -> DataFrame:
    """``new_rows`` with the partition in which Silver already holds their key, if it does. The
    lookup reads the key and partition columns only."""
    spark, part = new_rows.sparkSession, table.partition_col
    if existing_schema(spark, silver) is None:
        return new_rows
    placed = spark.read.schema(new_rows.schema).parquet(silver).select(*table.keys, F.col(part).alias("__held"))
    placed = placed.join(new_rows.select(*table.keys), table.keys, "left_semi")
    return (
        new_rows.join(placed, table.keys, "left")
        .withColumn(part, F.coalesce("__held", part))
        .select(*new_rows.columns)
    )


def incremental_load(
    lake: Lakehouse,
    table: IncrementalTable,
    arrivals: DataFrame,
    load_date: str,
    refresh: Callable[[list], None] | None = None,
) -> int:
    """One batch: finish a swap that an earlier run was stopped in, read the stored mark, select
    arrivals above it (less the lookback), land them in Bronze under ``load_date``, cleanse and
    upsert them into Silver, let ``refresh`` bring derived tables up to date with the Silver
    partitions that it is given, and only then advance the mark.

    A run stopped anywhere is made good by the next one, of the same batch or a later one: the
    mark hasn't moved, so that run selects the same rows again besides its own, upserts them to
    the same result and refreshes at least the same partitions. Returns the rows landed."""
    spark = lake.spark
    silver, staging = lake.silver_path(table.name), lake.path("staging", table.name)
    finish_swaps(spark, staging, silver, table.partition_col)
    store = MarkStore(spark, lake.state_path("marks"))
    old_mark = store.read(table.name, table.start_mark)
    if old_mark is not None:
        arrivals = incremental_extract(arrivals, table.column, as_timestamp(old_mark), table.lookback)
    selected, seen = observe_counts(
        arrivals,
        f"{table.name}-{load_date}",
        newest=F.max(table.column),
        touched=F.collect_set(table.partition_expr()),
    )
    bronze = lake.bronze_path(table.name)
    land_bronze(selected, bronze, load_date)
    landed_rows = seen.get["rows"]
    if not landed_rows:
        return 0
    landed = spark.read.schema(arrivals.schema).parquet(f"{bronze}/load_date={load_date}")
    new_rows = table.to_silver(landed).withColumn(table.partition_col, table.partition_expr())
    # Partitions of the landed rows, gathered while landing (a superset of the Silver rows'
    # partitions; bounded by the partitions one batch spans).
    touched = list(seen.get["touched"])
    if table.keys_stay:
        placed = lake.path("staging", f"{table.name}-batch")
        new_rows, found = observe_counts(
            _where_keys_are(new_rows, silver, table), f"{table.name}-placed",
            touched=F.collect_set(table.partition_col),
        )
        new_rows.write.mode("overwrite").parquet(placed)
        new_rows, touched = spark.read.schema(new_rows.schema).parquet(placed), list(found.get["touched"])
    upsert_partitions(new_rows, silver, table.keys, [table.column], table.partition_col, staging, touched)
    if refresh is not None:
        refresh(touched)
    newest = F.lit(timestamp_text(seen.get["newest"])).cast("timestamp_ntz")
    if old_mark is not None:
        newest = F.greatest(as_timestamp(old_mark), newest)
    store.append(table.name, spark.range(1).select(newest.alias("mark")))
    return landed_rows


def transactions_increment(start_mark: str = HISTORY_START, lookback: str = "2 days") -> IncrementalTable:
    """Financial transactions: marked by posted_at, keyed by transaction_id, Silver laid
    out by posting month, booked statuses only."""
    cols = ["transaction_id", "tenancy_id", "txn_type", "status", "amount", "currency", "posted_at"]
    return IncrementalTable(
        name="financial_transactions",
        column="posted_at",
        keys=["transaction_id"],
        partition_col="posted_month",
        partition_expr=lambda: F.trunc("posted_at", "MM"),
        to_silver=lambda df: warehouse_silver(df, "financial_transactions", F.lit(None)).select(*cols),
        start_mark=start_mark,
        lookback=lookback,
    )


def incremental_transactions_load(spark, source_dir, start_mark=HISTORY_START, lookback="2 days") -> DataFrame:
    """Backfill transactions month by month through the incremental path: each calendar
    month of posted_at arrives as one batch, in ascending order."""
    lake = Lakehouse.for_run(spark, source_dir, "incremental-transactions")
    table = transactions_increment(start_mark, lookback)
    source = lake.raw("financial_transactions").where(F.col("posted_at").isNotNull())
    # The months to replay are few (one per calendar month): safe to collect.
    months = [r["m"] for r in source.select(F.trunc("posted_at", "MM").alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        arrivals = source.where(F.trunc("posted_at", "MM") == F.lit(month))
        incremental_load(lake, table, arrivals, month.isoformat())
    return spark.read.parquet(lake.silver_path(table.name)).select(*source.columns)


def as_of_column(as_of):
    return as_timestamp(as_of)
