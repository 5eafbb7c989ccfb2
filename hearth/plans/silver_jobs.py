"""Runnable Silver loads: each builds its table in a fresh lakehouse under the session's
shared folder from the extracts in ``source_dir`` and returns the written table."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from hearth.plans.layout import (
    API_SILVER_TABLES,
    DEFAULT_AS_OF,
    LANDING_KEYS,
    WAREHOUSE_DATABASES,
    Lakehouse,
)
from hearth.functions.parse import as_timestamp
from hearth.plans.silver import (
    api_silver,
    endpoint_records,
    landing_silver,
    load_api_endpoint,
    load_landing_source,
    load_warehouse_table,
    warehouse_silver,
)
from hearth.sinks.runlog import LoadMetrics, append_run_log, new_run_id

ENDPOINT_OF_TABLE = {table: endpoint for endpoint, table in API_SILVER_TABLES.items()}


def build_silver_table(lake: Lakehouse, name: str, as_of: str | None) -> LoadMetrics:
    """Load one Silver table by name from its raw source."""
    if name in LANDING_KEYS:
        return load_landing_source(lake, name, as_of)
    if name in WAREHOUSE_DATABASES:
        return load_warehouse_table(lake, name, as_of)
    if name in ENDPOINT_OF_TABLE:
        return load_api_endpoint(lake, ENDPOINT_OF_TABLE[name], as_of)
    raise KeyError(f"no Silver load named {name}")


def build_silver(lake: Lakehouse, names: Iterable[str], as_of: str | None) -> list[LoadMetrics]:
    """Load several Silver tables; independent loads are submitted together so Spark runs
    their jobs side by side on the cluster."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return list(pool.map(lambda n: build_silver_table(lake, n, as_of), names))


def _silver(spark: SparkSession, source_dir: str, name: str, as_of: str | None) -> DataFrame:
    lake = Lakehouse.for_run(spark, source_dir, f"silver-{name}")
    log_loads(lake, [build_silver_table(lake, name, as_of)], as_of)
    return lake.silver(name)


def log_loads(lake: Lakehouse, metrics: list[LoadMetrics], as_of: str | None) -> None:
    """Add the rows read, rejected and written by each load of a run to the lake's run log."""
    append_run_log(lake.spark, lake.state_path("run_log"), new_run_id(), as_of, metrics)


def files_to_silver_change_requests(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Landing folders of tenant change requests -> Silver, newest row per request."""
    return _silver(spark, source_dir, "tenant_change_requests", as_of)


def files_to_silver_document_uploads(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Landing folders of document uploads -> Silver, newest row per document."""
    return _silver(spark, source_dir, "document_uploads", as_of)


def files_to_silver_property_updates(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Landing folders of property updates -> Silver, newest row per (property, update time)."""
    return _silver(spark, source_dir, "property_updates", as_of)


def files_to_silver_operational_history(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Landing folders of operational events -> Silver, newest row per event."""
    return _silver(spark, source_dir, "operational_history", as_of)


def warehouse_to_silver_property_details(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse properties -> cleansed Silver, every row kept."""
    return _silver(spark, source_dir, "property_details", as_of)


def warehouse_to_silver_tenancy_records(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse tenancies -> Silver, newest version with a start date per tenancy."""
    return _silver(spark, source_dir, "tenancy_records", as_of)


def warehouse_to_silver_repair_history(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse repairs -> Silver, each row with its property's lifetime repair count."""
    return _silver(spark, source_dir, "repair_history", as_of)


def warehouse_to_silver_contractor_info(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse contractors -> cleansed Silver."""
    return _silver(spark, source_dir, "contractor_info", as_of)


def warehouse_to_silver_compliance_records(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse compliance certificates -> cleansed Silver."""
    return _silver(spark, source_dir, "compliance_records", as_of)


def warehouse_to_silver_financial_transactions(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Warehouse transactions -> Silver, POSTED and SETTLED only."""
    return _silver(spark, source_dir, "financial_transactions", as_of)


def api_to_silver_tenants(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenants API pages -> Silver, latest record per tenant."""
    return _silver(spark, source_dir, "tenants_api", as_of)


def api_to_silver_occupancy(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Occupancy API pages -> Silver, latest record per (property, month end)."""
    return _silver(spark, source_dir, "occupancy_api", as_of)


def api_to_silver_maintenance_requests(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Maintenance-request API pages -> Silver, latest record per request."""
    return _silver(spark, source_dir, "maintenance_requests_api", as_of)


def api_to_silver_contractor_status(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Contractor-status API pages -> Silver, latest record per contractor."""
    return _silver(spark, source_dir, "contractor_status_api", as_of)


def api_page_records(spark, source_dir) -> DataFrame:
    """Raw maintenance-request pages as typed rows, one per record occurrence."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/api_pages.parquet")
    return endpoint_records(pages, "maintenance_requests")


def silver_frame(spark: SparkSession, source_dir: str, name: str, as_of: str | None) -> DataFrame:
    """A Silver table computed in the plan of the caller, without writing it.

    Reports use this so that Catalyst prunes the Silver transform to the columns and rows
    the report needs; scheduled pipelines read the written tables instead.
    """
    raw_dir = source_dir.rstrip("/")
    ts = as_timestamp(as_of)
    if name in LANDING_KEYS:
        return landing_silver(spark.read.parquet(f"{raw_dir}/{name}.parquet"), LANDING_KEYS[name], ts)
    if name in WAREHOUSE_DATABASES:
        return warehouse_silver(spark.read.parquet(f"{raw_dir}/{name}.parquet"), name, ts)
    if name in ENDPOINT_OF_TABLE:
        endpoint = ENDPOINT_OF_TABLE[name]
        pages = spark.read.parquet(f"{raw_dir}/api_pages.parquet")
        return api_silver(endpoint_records(pages, endpoint), endpoint, ts)
    raise KeyError(f"no Silver table named {name}")
