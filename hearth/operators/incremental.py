"""High-water-mark loads: select what arrived after a stored mark, then advance it."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def incremental_extract(df: DataFrame, col: str, mark: Column, lookback: str | None = None) -> DataFrame:
    """Rows with ``col`` strictly above ``mark`` (minus an optional lookback interval such as
    ``'2 days'``, to re-read late rows; the overlap is absorbed by the keyed upsert). The
    predicate reaches the Parquet scan as a pushed filter."""
    bound = mark if lookback is None else mark - F.expr(f"INTERVAL {lookback}")
    return df.where(F.col(col) > bound)


def advance_watermark(batch: DataFrame, col: str, old_mark: Column) -> DataFrame:
    """One row ``mark``: the greater of ``old_mark`` and the batch's greatest ``col``; an
    empty batch keeps the old mark, so the mark never moves backwards."""
    return batch.agg(F.max(col).alias("__max")).select(
        F.greatest(old_mark, F.coalesce(F.col("__max"), old_mark)).alias("mark")
    )


MARK_SCHEMA = "source string, mark timestamp_ntz, recorded_at timestamp_ntz"


class MarkStore:
    """Append-only table of (source, mark, recorded_at); the latest row per source wins."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, source: str, default: str | None = None) -> str | None:
        try:
            marks = self.spark.read.schema(MARK_SCHEMA).parquet(self.path)
        except AnalysisException:
            return default
        row = (
            marks.where(F.col("source") == source)
            .orderBy(F.col("recorded_at").desc(), F.col("mark").desc())
            .select(F.date_format("mark", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("m"))
            .first()
        )
        return default if row is None else row["m"]

    def append(self, source: str, mark_row: DataFrame) -> None:
        """Record the mark computed by ``advance_watermark``; call only after the batch's
        own write has succeeded."""
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        mark_row.select(
            F.lit(source).alias("source"),
            F.col("mark").cast("timestamp_ntz").alias("mark"),
            F.lit(now).cast("timestamp_ntz").alias("recorded_at"),
        ).write.mode("append").parquet(self.path)
