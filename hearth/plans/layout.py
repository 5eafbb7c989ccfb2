"""The housing lakehouse: its sources, keys, record shapes and folder layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearth.session import new_run_dir

# Session setting that names the root folder of a lasting lakehouse.
LAKE_SETTING = "spark.hearth.lake"

# Run time of the daily batch that the packaged jobs reproduce when no as-of is given: the
# source snapshot's API pages were fetched on 2025-01-06 and the refresh runs at 09:00 UTC.
DEFAULT_AS_OF = "2025-01-06 09:00:00"

# Other parameters the packaged jobs use when none are given: Bronze lands under the run's
# date; a reload repairs one past landing date or month; the stored high-water mark of
# operational history is the start of the month before the run.
DEFAULT_LOAD_DATE = DEFAULT_AS_OF[:10]
DEFAULT_RELOAD_DATE = "2024-06-15"
DEFAULT_RELOAD_WINDOW = ("2024-06-01", "2024-06-30")
DEFAULT_MARK = "2024-12-01 00:00:00"
# The warehouse extract of versions changed in the last full month before the run.
DEFAULT_EXTRACT_WINDOW = ("2024-12-01 00:00:00", "2025-01-01 00:00:00")
# Start of the period the source systems cover.
HISTORY_START = "2021-01-01 00:00:00"

# Landing-file sources (Bronze folders dated by landing_date) and their business keys.
LANDING_KEYS = {
    "tenant_change_requests": ["change_request_id"],
    "document_uploads": ["document_id"],
    "property_updates": ["property_id", "update_ts"],
    "operational_history": ["event_id"],
}
LANDING_SOURCE_SYSTEM = "adls"

# Warehouse tables and the database each comes from (lineage value "snowflake:<db>").
WAREHOUSE_DATABASES = {
    "property_details": "PROPERTY_DB",
    "tenancy_records": "TENANCY_DB",
    "repair_history": "REPAIR_DB",
    "contractor_info": "CONTRACTOR_DB",
    "compliance_records": "COMPLIANCE_DB",
    "financial_transactions": "FINANCE_DB",
}

# Web-API endpoints: record fields with their kinds, and the key one row is kept per.
API_ENDPOINTS = {
    "tenants": {
        "fields": [
            ("tenant_id", "long"), ("full_name", "string"), ("email", "string"),
            ("region", "string"), ("date_of_birth", "date"), ("vulnerable", "bool"),
            ("updated_at", "timestamp"),
        ],
        "keys": ["tenant_id"],
    },
    "occupancy": {
        "fields": [
            ("property_id", "long"), ("as_of_date", "date"), ("occupied_units", "int"),
            ("available_units", "int"),
        ],
        "keys": ["property_id", "as_of_date"],
    },
    "maintenance_requests": {
        "fields": [
            ("request_id", "long"), ("property_id", "long"), ("contractor_id", "long"),
            ("priority", "string"), ("raised_at", "timestamp"), ("due_date", "timestamp"),
            ("status", "string"), ("description", "string"),
        ],
        "keys": ["request_id"],
    },
    "contractor_status": {
        "fields": [
            ("contractor_id", "long"), ("status", "string"), ("rating", "double"),
            ("updated_at", "timestamp"),
        ],
        "keys": ["contractor_id"],
    },
}

# Silver table name of each API endpoint.
API_SILVER_TABLES = {
    "tenants": "tenants_api",
    "occupancy": "occupancy_api",
    "maintenance_requests": "maintenance_requests_api",
    "contractor_status": "contractor_status_api",
}

# Statuses of financial transactions that reach Silver.
BOOKED_STATUSES = ("POSTED", "SETTLED")


@dataclass
class Lakehouse:
    """Where one deployment keeps its layers.

    ``raw_dir`` holds the received extracts, one Parquet dataset per source named
    ``<source>.parquet`` (warehouse extracts, landing files, landed API pages); ``root``
    holds bronze/, silver/, gold/ and state/ and must be visible to every executor.
    """

    spark: SparkSession
    raw_dir: str
    root: str

    @classmethod
    def for_run(cls, spark: SparkSession, raw_dir: str, job: str) -> "Lakehouse":
        """The lasting lakehouse that the session names in ``spark.hearth.lake``, with the
        tables, marks and logs of earlier runs; without that setting, one in a fresh folder
        below the session's shared folder."""
        root = spark.conf.get(LAKE_SETTING, None)
        return cls(spark, raw_dir.rstrip("/"), root.rstrip("/") if root else new_run_dir(spark, job))

    def raw_path(self, source: str) -> str:
        return f"{self.raw_dir}/{source}.parquet"

    def raw(self, source: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(source))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def silver_path(self, name: str) -> str:
        return self.path("silver", name)

    def gold_path(self, name: str) -> str:
        return self.path("gold", name)

    def bronze_path(self, name: str) -> str:
        return self.path("bronze", name)

    def state_path(self, name: str) -> str:
        return self.path("state", name)

    def silver(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.silver_path(name))
