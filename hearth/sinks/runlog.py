"""Run logs: per-load counts taken from the write itself through ``DataFrame.observe``."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearth.sinks.tables import literal_rows

RUN_LOG_SCHEMA = (
    "pipeline_id string, run_id string, as_of timestamp_ntz, status string, "
    "rows_in bigint, rows_rejected bigint, rows_out bigint"
)


def observe_counts(df: DataFrame, name: str, **extra: Column) -> tuple[DataFrame, Observation]:
    """Attach a row counter (plus ``extra`` aggregates) that fills in when the frame's
    action runs -- no second read of the data."""
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in extra.items()]), obs


@dataclass
class LoadMetrics:
    pipeline_id: str
    rows_in: int | None = None
    rows_rejected: int | None = None
    rows_out: int | None = None
    status: str = "SUCCEEDED"
    written: bool = True
    details: dict = field(default_factory=dict)


def new_run_id() -> str:
    return uuid.uuid4().hex


def append_run_log(
    spark: SparkSession, path: str, run_id: str, as_of_text: str, metrics: list[LoadMetrics]
) -> DataFrame:
    """Append one row per load to the run-log table at ``path``; returns the appended rows."""
    rows = [
        (m.pipeline_id, run_id, m.status, m.rows_in, m.rows_rejected, m.rows_out)
        for m in metrics
    ]
    df = literal_rows(
        spark,
        rows,
        "pipeline_id string, run_id string, status string, rows_in bigint, "
        "rows_rejected bigint, rows_out bigint",
    ).select(
        "pipeline_id",
        "run_id",
        F.lit(as_of_text).cast("timestamp_ntz").alias("as_of"),
        "status",
        "rows_in",
        "rows_rejected",
        "rows_out",
    )
    df.write.mode("append").parquet(path)
    return df
