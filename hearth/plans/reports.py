"""Operational reports over Silver tables.

Each report is a pure function of Silver DataFrames; the ``(spark, source_dir)`` runners
below compute the Silver inputs in the same plan from the raw extracts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.fingerprint import row_fingerprint
from hearth.functions.parse import as_timestamp
from hearth.functions.rules import expiry_status
from hearth.operators.aggregates import monthly_occupancy_kpi, quantile_sketch, ratio_of_sums
from hearth.operators.cleanse import require_not_null
from hearth.operators.dedup import dedup_latest
from hearth.plans.gold import latest_tenancy_by_update
from hearth.plans.layout import DEFAULT_AS_OF, LANDING_KEYS
from hearth.plans.silver_jobs import silver_frame


def property_regions(properties: DataFrame) -> DataFrame:
    """(property_id, region) from each property's newest Silver row: greatest updated_at,
    NULL lowest, then the greatest other columns. NULL ids are left out."""
    latest = dedup_latest(
        properties.where(F.col("property_id").isNotNull()), ["property_id"], ["updated_at"]
    )
    return latest.select("property_id", "region")


def with_region(df: DataFrame, properties: DataFrame) -> DataFrame:
    """Attach the property's region; unknown or NULL properties get NULL."""
    return df.join(property_regions(properties), on="property_id", how="left")


def repair_summary(repairs: DataFrame) -> DataFrame:
    return repairs.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("repair_count"), F.max("repair_date").alias("last_repair_date")
    )


def occupancy_kpi(occupancy: DataFrame, properties: DataFrame) -> DataFrame:
    return monthly_occupancy_kpi(with_region(occupancy, properties)).select(
        "region", "month", "occupied", "available", "occupancy_rate"
    )


def latest_tenancies(tenancies: DataFrame) -> DataFrame:
    return latest_tenancy_by_update(tenancies).select(
        "property_id", "tenancy_id", "tenant_id", "status", "start_date", "end_date", "updated_at"
    )


def sla_breach_rates(requests: DataFrame, as_of: Column) -> DataFrame:
    return (
        requests.groupBy("contractor_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("due_date") < as_of).alias("breached"),
        )
        .withColumn("breach_rate", ratio_of_sums(F.col("breached"), F.col("requests")))
    )


def compliance_by_region(compliance: DataFrame, properties: DataFrame, as_of: Column) -> DataFrame:
    status = expiry_status(F.col("expiry_date"), F.to_date(as_of))
    per_property = compliance.groupBy("property_id", status.alias("compliance_status")).agg(F.count(F.lit(1)).alias("n"))
    return (
        with_region(per_property, properties)
        .groupBy("region", "compliance_status")
        .agg(F.sum("n").alias("certificates"))
    )


def repeat_rates(repairs: DataFrame, days: int) -> DataFrame:
    """Per contractor, the repairs that another of the same trade followed at the same property 1 to
    ``days`` days later, whoever did that one. Equal rows are one repair.

    Repairs are counted by day before a property's timeline is put in order, so that a property
    with most of the repairs brings one row per trade, day and contractor.
    """
    place = ["property_id", "trade", "repair_date"]
    distinct = require_not_null(repairs, place).groupBy(*place, "contractor_id", row_fingerprint(*repairs.columns)).agg(F.lit(1))
    daily = distinct.groupBy(*place, "contractor_id").agg(F.count("*").alias("n"))
    later = Window.partitionBy("property_id", "trade").orderBy(F.unix_date("repair_date")).rangeBetween(1, days)
    followed = F.when(F.count("*").over(later) > 0, F.col("n")).otherwise(0)
    return (
        daily.withColumn("followed", followed)
        .groupBy("contractor_id")
        .agg(F.sum("n").alias("repairs"), F.sum("followed").alias("repeated"))
        .withColumn("repeat_rate", F.col("repeated") / F.col("repairs"))
    )


def transaction_totals(transactions: DataFrame) -> DataFrame:
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(28,2)")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c).cast("decimal(28,2)"), zero)

    return transactions.groupBy("tenancy_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        total(F.when(amount > 0, amount)).alias("charges"),
        total(F.when(amount < 0, amount)).alias("payments"),
        total(amount).alias("balance"),
    )


def void_property_list(properties: DataFrame, tenancies: DataFrame, as_of: Column) -> DataFrame:
    """Properties whose latest tenancy is not live on the date of as_of (or that have none).
    Live: status other than 'ENDED' and no end date before that day."""
    today = F.to_date(as_of)
    latest = latest_tenancy_by_update(tenancies).select(
        "property_id",
        ((F.col("status") != "ENDED") & (F.col("end_date").isNull() | (F.col("end_date") >= today))).alias("live"),
    )
    last_end = tenancies.groupBy("property_id").agg(F.max("end_date").alias("last_end_date"))
    return (
        property_regions(properties)
        .join(latest, on="property_id", how="left")
        .join(last_end, on="property_id", how="left")
        .where(~F.coalesce(F.col("live"), F.lit(False)))
        .select("property_id", "region", "last_end_date")
    )


def document_counts(documents: DataFrame) -> DataFrame:
    return documents.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("doc_type").alias("doc_types"),
        F.max("uploaded_at").alias("last_uploaded_at"),
    )


def cost_by_trade_month(repairs: DataFrame) -> DataFrame:
    return repairs.groupBy("trade", F.trunc("repair_date", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("repairs"),
        F.count("cost").alias("costed"),
        F.sum("cost").alias("total_cost"),
    )


def distinct_uploaders_by_month(uploads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL tenants per landing month; a relative
    standard deviation of 1% keeps estimates well inside 5%."""
    return uploads.groupBy(F.trunc("landing_date", "MM").alias("month")).agg(
        F.approx_count_distinct("tenant_id", rsd).alias("uploaders")
    )


def repair_cost_quantiles(repairs: DataFrame) -> DataFrame:
    return quantile_sketch(repairs, "trade", "cost", (0.5, 0.9, 0.99)).select(
        "trade", "p50", "p90", "p99"
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per landing date: rows, rows whose event date is more than a day before it, and the
    greatest lateness in days."""
    late_days = F.datediff(F.col("landing_date"), F.to_date("event_ts"))
    return events.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late_days > 1).alias("late_rows"),
        F.max(late_days).alias("max_late_days"),
    )


# ------------------------------------------------------------------------------ runners


def _silver(spark, source_dir, name, as_of=DEFAULT_AS_OF) -> DataFrame:
    return silver_frame(spark, source_dir, name, as_of)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repair_summary_by_property(spark, source_dir) -> DataFrame:
    """Lifetime repair count and last repair date per property."""
    return repair_summary(_silver(spark, source_dir, "repair_history"))


def monthly_occupancy_by_region(spark, source_dir) -> DataFrame:
    """Occupied and available units and the occupancy rate per region and month."""
    return occupancy_kpi(
        _silver(spark, source_dir, "occupancy_api"), _silver(spark, source_dir, "property_details")
    )


def latest_tenancy_per_property(spark, source_dir) -> DataFrame:
    """Each property's latest Silver tenancy."""
    return latest_tenancies(_silver(spark, source_dir, "tenancy_records"))


def contractor_sla_breach_rates(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each contractor's maintenance requests past due at as_of."""
    return sla_breach_rates(
        _silver(spark, source_dir, "maintenance_requests_api", as_of), as_timestamp(as_of)
    )


def compliance_status_by_region(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Certificates per region and expiry status at as_of."""
    return compliance_by_region(
        _silver(spark, source_dir, "compliance_records", as_of),
        _silver(spark, source_dir, "property_details", as_of),
        as_timestamp(as_of),
    )


def tenancy_transaction_totals(spark, source_dir) -> DataFrame:
    """Charges, payments and balance of booked money per tenancy."""
    return transaction_totals(_silver(spark, source_dir, "financial_transactions"))


def void_properties(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Properties with no live tenancy on the run date."""
    return void_property_list(
        _silver(spark, source_dir, "property_details", as_of),
        _silver(spark, source_dir, "tenancy_records", as_of),
        as_timestamp(as_of),
    )


def tenant_document_counts(spark, source_dir) -> DataFrame:
    """Documents, document types and last upload per tenant."""
    return document_counts(_silver(spark, source_dir, "document_uploads"))


def repair_cost_by_trade_month(spark, source_dir) -> DataFrame:
    """Repair count, costed count and total cost per trade and month."""
    return cost_by_trade_month(_silver(spark, source_dir, "repair_history"))


def repeat_repair_rates(spark, source_dir, days: int = 28) -> DataFrame:
    """How often a contractor's repairs had to be followed by another within ``days``."""
    return repeat_rates(_silver(spark, source_dir, "repair_history").drop("repair_count_lifetime"), days)


def approx_distinct_uploaders_by_month(spark, source_dir) -> DataFrame:
    """Estimated distinct uploading tenants per landing month."""
    return distinct_uploaders_by_month(_raw(spark, source_dir, "document_uploads"))


def approx_repair_cost_quantiles(spark, source_dir) -> DataFrame:
    """Estimated median, 90th and 99th percentile repair cost per trade (1% value error)."""
    return repair_cost_quantiles(_silver(spark, source_dir, "repair_history"))


def late_arrival_report(spark, source_dir) -> DataFrame:
    """Late-landing operational events per landing date, to size reload lookbacks."""
    return late_arrivals(_raw(spark, source_dir, "operational_history"))


# Maintenance-request statuses that still need work.
OPEN_STATUSES = ("OPEN", "ASSIGNED", "IN_PROGRESS")


def open_workload(requests: DataFrame, as_of: Column) -> DataFrame:
    """Per contractor and priority (NULLs grouped): requests still open, how many of them
    are past due at as_of, and when the oldest was raised."""
    open_rows = requests.where(F.col("status").isin(list(OPEN_STATUSES)))
    return open_rows.groupBy("contractor_id", "priority").agg(
        F.count(F.lit(1)).alias("open_requests"),
        F.count_if(F.col("due_date") < as_of).alias("overdue"),
        F.min("raised_at").alias("oldest_raised_at"),
    )


def landing_lag(landing: DataFrame, as_of: Column) -> DataFrame:
    """One row: rows landed, the last landing date and ingestion time, and whole days from
    the last landing date to the date of as_of."""
    return landing.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("landing_date").alias("last_landing_date"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).withColumn("days_since_last_landing", F.datediff(F.to_date(as_of), F.col("last_landing_date")))


def open_requests_by_contractor(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open maintenance workload per contractor and priority, with overdue counts."""
    return open_workload(
        _silver(spark, source_dir, "maintenance_requests_api", as_of), as_timestamp(as_of)
    )


def landing_freshness(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far behind the run date each landing source is."""
    frames = [
        landing_lag(_raw(spark, source_dir, name), as_timestamp(as_of)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in LANDING_KEYS
    ]
    return reduce(DataFrame.unionByName, frames)
