"""Type-2 property and tenancy histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.parse import as_timestamp
from hearth.operators.cleanse import cleanse_strings, require_not_null
from hearth.operators.dedup import dedup_latest
from hearth.operators.enrich import join_anti_new_keys
from hearth.operators.history import (
    detect_changed_rows,
    open_history,
    scd2_apply,
    scd2_expire,
)
from hearth.plans.layout import DEFAULT_AS_OF, HISTORY_START, Lakehouse
from hearth.plans.silver_jobs import silver_frame
from hearth.sinks.tables import VersionedTable

PROPERTY_KEYS = ["property_id"]
PROPERTY_TRACKED = ["address_line", "postcode", "property_type", "bedrooms", "available_units"]

TENANCY_TRACKED = ["status", "weekly_rent"]


def property_start_table(properties: DataFrame) -> DataFrame:
    """One open row per property from its newest Silver row."""
    latest = dedup_latest(properties.where(F.col("property_id").isNotNull()), PROPERTY_KEYS, ["updated_at"])
    return open_history(latest, PROPERTY_KEYS, PROPERTY_TRACKED, as_timestamp(HISTORY_START))


def property_batch(updates: DataFrame) -> DataFrame:
    """Silver property updates reduced to each property's latest update."""
    latest = dedup_latest(updates, PROPERTY_KEYS, ["update_ts", "ingested_at"])
    return latest.select(*PROPERTY_KEYS, *PROPERTY_TRACKED, "update_ts")


def _inputs(spark, source_dir, as_of):
    start = property_start_table(silver_frame(spark, source_dir, "property_details", as_of))
    batch = property_batch(silver_frame(spark, source_dir, "property_updates", as_of))
    return start, batch


def property_scd2_upsert(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the latest property updates to the property history at as_of; the next table
    is written as a new version and then switched to. The first run begins the history with the
    property master, later ones on a lasting lake carry it on."""
    lake = Lakehouse.for_run(spark, source_dir, "property-history")
    table = VersionedTable(spark, lake.silver_path("property_history"))
    start, batch = _inputs(spark, source_dir, as_of)
    if table.current() is None:
        table.write(start, note="start")
    current = table.read()
    applied = batch.withColumn("__batch_time", as_timestamp(as_of))
    table.write(scd2_apply(current, applied, PROPERTY_KEYS, PROPERTY_TRACKED, "__batch_time"), note=str(as_of))
    return table.read()


def scd2_expired_rows(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current property history rows the batch closes."""
    start, batch = _inputs(spark, source_dir, as_of)
    return scd2_expire(start, batch, PROPERTY_KEYS, PROPERTY_TRACKED, as_timestamp(as_of)).select(
        *PROPERTY_KEYS, *PROPERTY_TRACKED, "valid_from", "valid_to", "is_current"
    )


def changed_property_rows(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batch updates whose tracked values differ from the property's current row."""
    start, batch = _inputs(spark, source_dir, as_of)
    return detect_changed_rows(start, batch, PROPERTY_KEYS, PROPERTY_TRACKED)


def new_property_keys(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batch updates for properties with no row at all in the property history."""
    start, batch = _inputs(spark, source_dir, as_of)
    return join_anti_new_keys(batch, start, PROPERTY_KEYS)


# ---------------------------------------------------------------------- replayed history


def landing_batches(updates: DataFrame) -> DataFrame:
    """Property updates as dated batches: cleansed, rows without a key or update time
    dropped, and per (property, landing date) the latest update, batch time = the landing
    date at midnight."""
    clean = require_not_null(cleanse_strings(updates), ["property_id", "update_ts"])
    latest = dedup_latest(clean, ["property_id", "landing_date"], ["update_ts", "ingested_at"])
    return latest.select(
        *PROPERTY_KEYS, *PROPERTY_TRACKED, "landing_date",
        F.col("landing_date").cast("timestamp_ntz").alias("batch_time"),
    )


def replay_property_history(
    table: VersionedTable, batches: DataFrame, commit_every: str = "year"
) -> DataFrame:
    """Apply dated batches in landing order, committing a new table version after each
    ``commit_every`` ('year', 'month' or 'day') of landing dates. Each version notes the
    last landing date it includes, so a stopped run resumes after it."""
    current = table.current()
    done = current[2] if current is not None and current[2] not in (None, "start") else None
    pending = batches if done is None else batches.where(F.col("landing_date") > F.lit(done).cast("date"))
    unit = {"year": "YEAR", "month": "MM", "day": "DD"}[commit_every]
    # Distinct commit periods are few (one per period of the calendar): safe to collect.
    periods = [
        r["p"]
        for r in pending.select(F.trunc("landing_date", unit).alias("p")).distinct().orderBy("p").collect()
    ]
    for start in periods:
        chunk = pending.where(F.trunc("landing_date", unit) == F.lit(start))
        last = chunk.agg(F.max("landing_date").alias("d")).first()["d"]
        history = table.read() if table.current() is not None else None
        nxt = scd2_apply(history, chunk, PROPERTY_KEYS, PROPERTY_TRACKED, "batch_time")
        table.write(nxt, note=last.isoformat())
    return table.read()


def property_scd2_replay(spark, source_dir) -> DataFrame:
    """Rebuild the property history by applying every landing date of updates in order."""
    lake = Lakehouse.for_run(spark, source_dir, "property-replay")
    table = VersionedTable(spark, lake.silver_path("property_history"))
    updates = spark.read.parquet(f"{source_dir.rstrip('/')}/property_updates.parquet")
    # Stage the batches once; each commit period then reads its slice by a pushed filter.
    staged = lake.state_path("property_update_batches")
    landing_batches(updates).write.mode("overwrite").parquet(staged)
    return replay_property_history(table, spark.read.parquet(staged))


def tenancy_versions(tenancies: DataFrame) -> DataFrame:
    """Warehouse tenancy versions: cleansed, NULL update times dropped, one row per
    (tenancy, update time) -- the greatest by the other columns."""
    clean = require_not_null(cleanse_strings(tenancies), ["updated_at"])
    return dedup_latest(clean, ["tenancy_id", "updated_at"], [])


def tenancy_scd2_history(spark, source_dir) -> DataFrame:
    """Type-2 history of tenancy status and rent from the warehouse's versions."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/tenancy_records.parquet")
    return scd2_apply(None, tenancy_versions(raw), ["tenancy_id"], TENANCY_TRACKED, "updated_at")
