"""Reconciliation of the legacy tenancy extract against Silver tenancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.fingerprint import row_fingerprint
from hearth.functions.parse import strict_date
from hearth.operators import reconcile
from hearth.plans.layout import DEFAULT_AS_OF
from hearth.plans.silver_jobs import silver_frame

COMPARED = ["property_id", "tenant_id", "start_date", "end_date"]
KEYS = ["tenancy_id"]


def legacy_tenancies(spark, source_dir) -> DataFrame:
    """The legacy extract as comparable rows: dates parsed strictly, NULL ids left out and
    exact repeats collapsed."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/tenancy_landing.parquet")
    typed = raw.withColumns({"start_date": strict_date("start_date"), "end_date": strict_date("end_date")})
    return typed.where(F.col("tenancy_id").isNotNull()).distinct()


def _target(spark, source_dir, as_of) -> DataFrame:
    return silver_frame(spark, source_dir, "tenancy_records", as_of)


def _start_year(df: DataFrame) -> DataFrame:
    return df.withColumn("start_year", F.year("start_date"))


def reconcile_counts(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenancy rows per start year: every legacy row against Silver."""
    raw = spark.read.parquet(f"{source_dir.rstrip('/')}/tenancy_landing.parquet")
    src = raw.select(F.year(strict_date("start_date")).alias("start_year"))
    tgt = _start_year(_target(spark, source_dir, as_of)).select("start_year")
    return reconcile.reconcile_counts(src, tgt, ["start_year"])


def row_fingerprints(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fingerprint of each Silver tenancy's compared columns."""
    return _target(spark, source_dir, as_of).select(
        "tenancy_id", row_fingerprint(*COMPARED).alias("fingerprint")
    )


def reconcile_checksums(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order-independent checksums of (tenancy, compared columns) per start year."""
    src = _start_year(legacy_tenancies(spark, source_dir)).select("start_year", *KEYS, *COMPARED)
    tgt = _start_year(_target(spark, source_dir, as_of)).select("start_year", *KEYS, *COMPARED)
    return reconcile.reconcile_checksums(src, tgt, ["start_year"], [*KEYS, *COMPARED]).select(
        "start_year", "source_rows", "target_rows", "source_checksum", "target_checksum", "matches"
    )


def reconcile_tenancy_rows(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenancies that differ between the legacy extract and Silver, with the defect."""
    return reconcile.reconcile_rows(
        legacy_tenancies(spark, source_dir), _target(spark, source_dir, as_of), KEYS, COMPARED
    )


def reconciliation_report(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Defect counts by type and the share of matching tenancies."""
    return reconcile.reconcile_report(
        legacy_tenancies(spark, source_dir), _target(spark, source_dir, as_of), KEYS, COMPARED
    )
