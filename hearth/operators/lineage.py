"""Lineage columns stamped on every Silver and Gold table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("source_system", "silver_ingested_at")


def stamp_lineage(df: DataFrame, source_system: str, as_of: Column) -> DataFrame:
    """Add ``source_system`` and ``silver_ingested_at`` (the run's as-of time)."""
    return df.withColumns(
        {"source_system": F.lit(source_system), "silver_ingested_at": as_of}
    )
