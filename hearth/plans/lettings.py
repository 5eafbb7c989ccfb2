"""Lettings over time: empty periods, occupancy checks, month-end snapshots, rent statements, charges
and arrears, and certificate coverage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.parse import as_timestamp
from hearth.functions.rules import expiry_status
from hearth.operators.cleanse import require_not_null
from hearth.operators.dedup import dedup_latest
from hearth.operators.timelines import (
    carried_forward,
    dates_before,
    running_balance,
    running_on_dates,
    uncovered_periods,
    value_in_force,
)
from hearth.plans.history_jobs import tenancy_scd2_history
from hearth.plans.layout import DEFAULT_AS_OF, Lakehouse
from hearth.plans.reports import property_regions
from hearth.plans.silver_jobs import build_silver, silver_frame
from hearth.sinks.tables import read_partitioned, write_partitioned

# Certificates that a property is checked for.
CERTIFICATE_TYPES = ("GAS_SAFETY", "EICR", "FIRE_RISK", "EPC", "LEGIONELLA", "ASBESTOS")
# Best status first.
COVERAGE_ORDER = ("VALID", "EXPIRING_SOON", "EXPIRED")
# Months whose ends the packaged snapshot job covers.
SNAPSHOT_MONTHS = ("2021-01", "2024-12")


def void_periods(tenancies: DataFrame, as_of: Column) -> DataFrame:
    """Every period in which a property stood without a tenancy, since its first one."""
    today = F.to_date(as_of)
    gaps = uncovered_periods(require_not_null(tenancies, ["property_id"]), "property_id", "start_date", "end_date", today)
    return gaps.select(
        "property_id", F.col("first_day").alias("void_from"), F.col("last_day").alias("void_to"),
        (F.datediff("last_day", "first_day") + 1).alias("void_days"), (F.col("last_day") == today).alias("still_void"),
    )


def occupancy_check(occupancy: DataFrame, tenancies: DataFrame) -> DataFrame:
    """Reported occupancy beside the number of tenancies running on each reported day."""
    reported = require_not_null(occupancy, ["property_id", "as_of_date"]).select(
        "property_id", "as_of_date", "occupied_units", F.lit(True).alias("reported")
    )
    # One value per reported day: safe to collect.
    days = [r[0] for r in reported.select("as_of_date").distinct().orderBy("as_of_date").collect()]
    running = running_on_dates(
        require_not_null(tenancies, ["property_id"]), "property_id", "start_date", "end_date", days, "as_of_date", "running"
    )
    n = F.coalesce(F.col("running"), F.lit(0))
    return reported.join(running, ["property_id", "as_of_date"], "full").select(
        "property_id", "as_of_date", F.coalesce("reported", F.lit(False)).alias("reported"), "occupied_units",
        n.alias("running_tenancies"), (F.col("occupied_units") - n).alias("difference"),
    )


def month_ends(first: str, last: str) -> list[dt.date]:
    """The last days of the months from ``first`` to ``last`` (both ``yyyy-MM``)."""
    (y, m), (until_y, until_m) = (map(int, month.split("-")) for month in (first, last))
    starts = [dt.date(k // 12, k % 12 + 1, 1) for k in range(12 * y + m, 12 * until_y + until_m + 1)]
    return [start - dt.timedelta(days=1) for start in starts]


def property_snapshots(updates: DataFrame, properties: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Each property as its last update before the end of every date leaves it, from the first
    update on."""
    placed = updates.withColumn("__place", dates_before(dates, F.to_date("update_ts"))).where(F.col("__place") < len(dates))
    last = dedup_latest(placed, ["property_id", "__place"], ["update_ts"]).select(
        "property_id", "__place", "update_ts", "property_type", "bedrooms", "available_units", "letting_status"
    )
    held = last.join(property_regions(properties), "property_id", "left")
    return carried_forward(held, ["property_id"], "__place", dates, "snapshot_date").select(
        "region", "snapshot_date", "property_id", "update_ts", "property_type", "bedrooms", "available_units", "letting_status"
    )


def rent_statement(transactions: DataFrame) -> DataFrame:
    """Booked transactions of each tenancy in order, with the balance after each. Repeats of a
    transaction count once."""
    booked = transactions.dropDuplicates(["transaction_id"]).select(
        "tenancy_id", "transaction_id", "posted_at", "txn_type", "amount"
    )
    return running_balance(booked, "tenancy_id", "posted_at", "transaction_id", "amount").select(
        "tenancy_id", "entry_no", "transaction_id", "posted_at", "txn_type", "amount", "balance_after"
    )


def charge_audit(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Every rent charge beside the weekly rent in force when it was posted. ``history`` is the type-2
    history of tenancies; repeats of a transaction count once."""
    charges = transactions.where(F.col("txn_type") == "RENT_CHARGE").dropDuplicates(["transaction_id"]).select(
        "transaction_id", "tenancy_id", "posted_at", "amount"
    )
    due = value_in_force(charges, history, "tenancy_id", "posted_at", "valid_from", "weekly_rent", "rent_due")
    return due.withColumn("difference", (F.col("amount") - F.col("rent_due")).cast("decimal(19,2)"))


def arrears(transactions: DataFrame, as_of: Column) -> DataFrame:
    """Tenancies that owe money at ``as_of``, by the days since their last payment. Transactions
    without a date count towards the balance; repeats of a transaction count once."""
    booked = transactions.where(
        F.col("tenancy_id").isNotNull() & (F.col("posted_at").isNull() | (F.col("posted_at") <= as_of))
    ).dropDuplicates(["transaction_id"])
    owed = booked.groupBy("tenancy_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("balance"),
        F.to_date(F.max(F.when(F.col("txn_type") == "PAYMENT", F.col("posted_at")))).alias("last_payment_date"),
    ).where(F.col("balance") > 0)
    days = F.col("days_since_payment")
    bucket = F.when(days.isNull(), "NO_PAYMENT").when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90")
    return owed.withColumn("days_since_payment", F.datediff(F.to_date(as_of), "last_payment_date")).withColumn(
        "bucket", bucket.otherwise("OVER_90")
    )


def certificate_coverage(
    properties: DataFrame, certificates: DataFrame, as_of: Column, types: Sequence[str] = CERTIFICATE_TYPES
) -> DataFrame:
    """Every property and certificate type with the best status among its certificates that didn't
    fail, or MISSING."""
    listed = F.array(*map(F.lit, types))
    grid = properties.select("property_id").where(F.col("property_id").isNotNull()).distinct().select(
        "property_id", F.explode(listed).alias("certificate_type")
    )
    order = F.array(*map(F.lit, COVERAGE_ORDER))
    held = certificates.where(
        F.col("certificate_type").isin(list(types)) & (F.col("outcome").isNull() | (F.col("outcome") != "FAIL"))
    ).groupBy("property_id", "certificate_type").agg(
        F.min(F.array_position(order, expiry_status(F.col("expiry_date"), F.to_date(as_of)))).alias("best"),
        F.max("expiry_date").alias("latest_expiry_date"),
    )
    return grid.join(held, ["property_id", "certificate_type"], "left").select(
        "property_id", "certificate_type",
        F.coalesce(F.get(order, F.col("best").cast("int") - 1), F.lit("MISSING")).alias("coverage"), "latest_expiry_date",
    )


def property_void_periods(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Empty periods of every property up to as_of, to measure how long re-letting takes."""
    return void_periods(silver_frame(spark, source_dir, "tenancy_records", as_of), as_timestamp(as_of))


def occupancy_against_tenancies(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Occupancy that the API reports against the tenancies of the warehouse, to find either wrong."""
    return occupancy_check(
        silver_frame(spark, source_dir, "occupancy_api", as_of), silver_frame(spark, source_dir, "tenancy_records", as_of)
    )


def gold_property_snapshots(spark, source_dir, as_of=DEFAULT_AS_OF, months=SNAPSHOT_MONTHS) -> DataFrame:
    """Gold table of every property's letting state at each month end, in folders by region and date."""
    lake = Lakehouse.for_run(spark, source_dir, "gold-snapshots")
    build_silver(lake, ["property_updates", "property_details"], as_of)
    view = property_snapshots(lake.silver("property_updates"), lake.silver("property_details"), month_ends(*months))
    write_partitioned(view, lake.gold_path("property_snapshots"), ["region", "snapshot_date"])
    return read_partitioned(spark, lake.gold_path("property_snapshots"), view.schema)


def tenancy_rent_statement(spark, source_dir) -> DataFrame:
    """Rent statement of every tenancy."""
    return rent_statement(silver_frame(spark, source_dir, "financial_transactions", None))


def rent_charge_audit(spark, source_dir) -> DataFrame:
    """Rent charges against the rent that was due, to find tenants charged wrongly. The tenancy
    history is written first, as the audit reads it twice."""
    path = Lakehouse.for_run(spark, source_dir, "rent-audit").state_path("rent_history")
    tenancy_scd2_history(spark, source_dir).write.mode("overwrite").parquet(path)
    return charge_audit(silver_frame(spark, source_dir, "financial_transactions", None), spark.read.parquet(path))


def rent_arrears_ageing(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenancies in arrears with their balance and how long ago they last paid."""
    return arrears(silver_frame(spark, source_dir, "financial_transactions", as_of), as_timestamp(as_of))


def compliance_coverage(spark, source_dir, as_of=DEFAULT_AS_OF, types=CERTIFICATE_TYPES) -> DataFrame:
    """Certificates that each property has, needs soon or never had, by type."""
    return certificate_coverage(
        silver_frame(spark, source_dir, "property_details", as_of),
        silver_frame(spark, source_dir, "compliance_records", as_of), as_timestamp(as_of), types,
    )
