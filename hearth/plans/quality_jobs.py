"""Quality reports over the raw extracts and Silver tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearth.operators import quality
from hearth.operators.cleanse import null_key_counts
from hearth.plans.layout import DEFAULT_AS_OF, LANDING_KEYS
from hearth.plans.silver_jobs import silver_frame

# Rules the property master is held to.
PROPERTY_RULES = {
    "not_null": ["property_id", "region", "postcode"],
    "unique": ["property_id", "uprn"],
    "ranges": {"bedrooms": (0, 10), "available_units": (1, 20)},
}

# Accepted bounds of money columns (inclusive).
MONEY_BOUNDS = {
    "range.amount": ("financial_transactions", "amount", "-5000.00", "5000.00"),
    "range.cost": ("repair_history", "cost", "0.00", "20000.00"),
}

# The shape the legacy tenancy extract is expected to have.
TENANCY_EXTRACT_SCHEMA = (
    "tenancy_id bigint, property_id bigint, tenant_id bigint, start_date date, "
    "end_date date, weekly_rent decimal(10,2), move_in_reason string"
)

# References between warehouse tables: check name -> (child, column, parent, parent column).
REFERENCES = {
    "repair_history.property_id": ("repair_history", "property_id", "property_details", "property_id"),
    "compliance_records.property_id": ("compliance_records", "property_id", "property_details", "property_id"),
    "tenancy_records.property_id": ("tenancy_records", "property_id", "property_details", "property_id"),
    "financial_transactions.tenancy_id": ("financial_transactions", "tenancy_id", "tenancy_records", "tenancy_id"),
    "repair_history.contractor_id": ("repair_history", "contractor_id", "contractor_info", "contractor_id"),
}

# Business rules every Silver tenancy should satisfy.
TENANCY_STATUSES = ("PENDING", "ACTIVE", "NOTICE_GIVEN", "ENDED")


def tenancy_rules():
    return {
        "end_after_start": F.col("end_date") >= F.col("start_date"),
        "rent_positive": F.col("weekly_rent") > 0,
        "known_status": F.col("status").isin(list(TENANCY_STATUSES)),
        "ended_has_end": (F.col("status") != "ENDED") | F.col("end_date").isNotNull(),
    }


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _per_source(spark, source_dir, build) -> DataFrame:
    frames = [
        build(_raw(spark, source_dir, name), keys).select(F.lit(name).alias("source"), "*")
        for name, keys in LANDING_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def null_key_rejects(spark, source_dir) -> DataFrame:
    """Rows the not-null key gate rejects (any key NULL) and keeps, per landing source."""
    return _per_source(spark, source_dir, null_key_counts)


def quality_scorecard(spark, source_dir) -> DataFrame:
    """NULL keys, multi-row keys and exact repeats per landing source."""
    return _per_source(spark, source_dir, quality.scorecard)


def quality_rules_report(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failure counts of the property master's null, uniqueness and range rules."""
    props = silver_frame(spark, source_dir, "property_details", as_of)
    return quality.run_rules(props, **PROPERTY_RULES)


def null_counts(spark, source_dir) -> DataFrame:
    """NULLs per column of the raw repair history."""
    return quality.null_counts(_raw(spark, source_dir, "repair_history"))


def duplicate_value_counts(spark, source_dir) -> DataFrame:
    """Duplicated values and surplus rows of repair_ref and property_id in raw repairs."""
    return quality.duplicate_value_counts(
        _raw(spark, source_dir, "repair_history"), ["repair_ref", "property_id"]
    )


def range_violations(spark, source_dir) -> DataFrame:
    """Transaction amounts and repair costs outside their accepted bounds."""
    frames = []
    for rule, (table, column, lo, hi) in MONEY_BOUNDS.items():
        c = F.col(column)
        frames.append(
            _raw(spark, source_dir, table).agg(
                F.lit(rule).alias("rule"),
                F.count(c).alias("checked"),
                F.count_if(quality.out_of_range(c, F.lit(lo).cast("decimal(18,2)"), F.lit(hi).cast("decimal(18,2)"))).alias("violations"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def schema_check(spark, source_dir) -> DataFrame:
    """Missing, extra and mistyped columns of the legacy tenancy extract."""
    expected = StructType.fromDDL(TENANCY_EXTRACT_SCHEMA)
    return quality.check_schema(_raw(spark, source_dir, "tenancy_landing"), expected)


def orphan_references(spark, source_dir) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, per warehouse reference."""
    frames = [
        quality.check_references(
            _raw(spark, source_dir, child), col, _raw(spark, source_dir, parent), pcol
        ).select(F.lit(name).alias("check_name"), "orphan_rows", "orphan_keys")
        for name, (child, col, parent, pcol) in REFERENCES.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def business_rule_violations(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Silver tenancies breaking each named business rule."""
    tenancies = silver_frame(spark, source_dir, "tenancy_records", as_of)
    return quality.check_business_rules(tenancies, tenancy_rules())


def null_ratio_profile(spark, source_dir) -> DataFrame:
    """Share of NULLs in every column of the raw property master."""
    return quality.null_ratios(_raw(spark, source_dir, "property_details"))


def duplicate_key_groups(spark, source_dir) -> DataFrame:
    """Transaction ids on more than one row."""
    from hearth.operators.aggregates import duplicate_groups

    return duplicate_groups(_raw(spark, source_dir, "financial_transactions"), ["transaction_id"])
