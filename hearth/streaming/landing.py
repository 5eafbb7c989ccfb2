"""Landing folders as a Structured Streaming source, upserted into Silver.

The stream reads new files under a landing folder; every micro-batch is cleansed and
reduced to the newest row per key with the same rules as the batch load, then merged into a
Silver table laid out in blocks of the key (``key_block``). A micro-batch rewrites only the
blocks its keys fall in: new ids land in the newest blocks and late corrections touch a
few old ones, so the work per batch follows the batch, not the table. The merge keeps the
newest row per key whatever order files arrive in, so replaying a micro-batch after a
failure changes nothing: a stop and restart at any point neither loses nor doubles a file.
``trigger(availableNow=True)`` processes what is present, then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.functions.parse import as_timestamp
from hearth.operators.dedup import dedup_latest
from hearth.plans.silver import landing_silver
from hearth.sinks.tables import VersionedTable, finish_swaps, replace_partitions, swap_in

BLOCK_COLUMN = "key_block"


def key_blocks(key: str, block_size: int = 1_000_000) -> Callable[[], Column]:
    """Blocks of consecutive integral key values; a key never changes block."""
    return lambda: F.floor(F.col(key) / F.lit(block_size)).cast("bigint")


def merge_into_blocks(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    keys: list[str],
    order_cols: list[str],
    block: Callable[[], Column],
    staging: str,
) -> None:
    """Upsert ``incoming`` (one row per key) into the block-partitioned table at ``target``,
    keeping the newest row per key. ``staging`` belongs to this batch: a run that was stopped
    while blocks were swapped is finished from there first."""
    finish_swaps(spark, f"{staging}/merged", target, BLOCK_COLUMN)
    staged_in = incoming.withColumn(BLOCK_COLUMN, block())
    staged_in.write.mode("overwrite").parquet(f"{staging}/incoming")
    batch = spark.read.schema(staged_in.schema).parquet(f"{staging}/incoming")
    blocks = [r[0] for r in batch.select(BLOCK_COLUMN).distinct().collect()]
    # list only the touched block folders, read with the batch's schema so the block
    # column keeps its declared type
    schema = staged_in.schema
    folders = f"{target}/{BLOCK_COLUMN}={{{','.join(str(b) for b in blocks)}}}"
    try:
        current = spark.read.option("basePath", target).schema(schema).parquet(folders)
        fresh = not current.inputFiles()
    except AnalysisException:
        fresh = True
    if fresh:
        replace_partitions(batch, target, [BLOCK_COLUMN])
        return
    merged = dedup_latest(current.unionByName(batch), keys, order_cols)
    swap_in(merged, f"{staging}/merged", target, BLOCK_COLUMN)


def stream_landing_to_silver(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    silver_path: str,
    checkpoint: str,
    keys: list[str],
    as_of: str | None,
    block: Callable[[], Column] | None = None,
    max_files_per_trigger: int | None = None,
    before_merge: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run the landing stream until the files present are processed; returns the Silver
    table (without its block column). ``before_merge(batch_silver, silver_path, batch_id)``
    runs before each merge, for tables derived from the changes."""
    stamp = as_timestamp(as_of)
    block = block or key_blocks(keys[0])

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = landing_silver(batch, keys, stamp)
        if before_merge is not None:
            before_merge(incoming, silver_path, batch_id)
        merge_into_blocks(
            spark, incoming, silver_path, keys, ["ingested_at"], block,
            f"{checkpoint}/_staging/{batch_id}",
        )

    reader = spark.readStream.schema(schema).option("basePath", landing_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_silver(spark, silver_path)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The streamed Silver table without its block column."""
    return spark.read.parquet(silver_path).drop(BLOCK_COLUMN)


def daily_request_counts(change_requests: DataFrame) -> DataFrame:
    """Distinct change requests per request day and type (NULLs grouped)."""
    return change_requests.groupBy(
        F.to_date("requested_at").alias("request_day"), "request_type"
    ).agg(F.count_distinct("change_request_id").alias("requests"))


def _count_delta(new_rows: DataFrame, old_rows: DataFrame) -> DataFrame:
    """+1 per key for its new (day, type), -1 for the (day, type) of the version it
    replaces. Keys are unique on each side, so counts add up to distinct keys."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.to_date("requested_at").alias("request_day"), "request_type", F.lit(sign).alias("d")
        )

    return (
        signed(new_rows, 1).unionByName(signed(old_rows, -1))
        .groupBy("request_day", "request_type")
        .agg(F.sum("d").alias("d"))
    )


def stream_change_requests_daily(
    spark: SparkSession,
    landing_path: str,
    schema: StructType,
    root: str,
    as_of: str | None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep Silver change requests and their daily counts current as landing files arrive.

    Counts are maintained by deltas: each micro-batch adds its winning rows and subtracts
    the versions they replace, so a late or corrected file moves a request between days
    without recounting the table. The counts version records the micro-batch id and is
    written before the Silver merge, so a replayed batch is never counted twice.
    """
    counts = VersionedTable(spark, f"{root}/request_counts_daily")
    keys = ["change_request_id"]

    def apply_delta(incoming: DataFrame, silver_path: str, batch_id: int) -> None:
        cur = counts.current()
        if cur is not None and cur[2] is not None and int(cur[2]) >= batch_id:
            return
        try:
            silver = read_silver(spark, silver_path)
            old = silver.join(incoming.select(*keys), on=keys, how="left_semi")
            winners = dedup_latest(old.unionByName(incoming), keys, ["ingested_at"])
        except AnalysisException:  # first batch: nothing replaced yet
            old = incoming.limit(0)
            winners = incoming
        delta = _count_delta(winners, old)
        previous = counts.read()
        base = (
            previous.withColumnRenamed("requests", "d")
            if previous is not None
            else delta.limit(0)
        )
        total = (
            base.unionByName(delta)
            .groupBy("request_day", "request_type")
            .agg(F.sum("d").cast("bigint").alias("requests"))
            .where(F.col("requests") != 0)
        )
        counts.write(total, note=str(batch_id))

    stream_landing_to_silver(
        spark, landing_path, schema, f"{root}/tenant_change_requests", f"{root}/_checkpoint",
        keys, as_of, max_files_per_trigger=max_files_per_trigger, before_merge=apply_delta,
    )
    return counts.read()
