"""Silver loads: landing files, warehouse tables and web-API pages into cleansed tables.

Each ``*_silver`` function is a pure transform (raw DataFrame -> Silver DataFrame). The
``load_*`` functions run one load: read, transform, overwrite the Silver table with merged
columns, and return counts observed during the write itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.parse import as_timestamp
from hearth.operators.cleanse import (
    any_null,
    cleanse_strings,
    filter_allowed_values,
    require_not_null,
)
from hearth.operators.dedup import dedup_latest
from hearth.operators.enrich import attach_group_count
from hearth.operators.lineage import stamp_lineage
from hearth.plans.layout import (
    API_ENDPOINTS,
    API_SILVER_TABLES,
    BOOKED_STATUSES,
    LANDING_KEYS,
    LANDING_SOURCE_SYSTEM,
    WAREHOUSE_DATABASES,
    Lakehouse,
)
from hearth.sinks.runlog import LoadMetrics, observe_counts
from hearth.sinks.tables import write_merge_schema
from hearth.sources.api import page_records

# ----------------------------------------------------------------------------- landing


def landing_silver(raw: DataFrame, keys: list[str], as_of: Column) -> DataFrame:
    """Cleanse, drop rows with any NULL key, keep the newest row per key (greatest
    ingested_at, NULL lowest, then the greatest other columns) and stamp lineage."""
    kept = require_not_null(cleanse_strings(raw), keys)
    return stamp_lineage(dedup_latest(kept, keys, ["ingested_at"]), LANDING_SOURCE_SYSTEM, as_of)


def load_landing_source(
    lake: Lakehouse, source: str, as_of: str | None, raw: DataFrame | None = None
) -> LoadMetrics:
    """One landing source to Silver, reporting rows read, rejected and written."""
    keys = LANDING_KEYS[source]
    raw = lake.raw(source) if raw is None else raw
    cleansed, obs_in = observe_counts(
        cleanse_strings(raw), f"{source}-in", rejected=F.count_if(any_null(keys))
    )
    kept = require_not_null(cleansed, keys)
    silver = stamp_lineage(
        dedup_latest(kept, keys, ["ingested_at"]), LANDING_SOURCE_SYSTEM, as_of_column(as_of)
    )
    silver, obs_out = observe_counts(silver, f"{source}-out")
    write_merge_schema(silver, lake.silver_path(source))
    seen, written = obs_in.get, obs_out.get
    return LoadMetrics(source, seen["rows"], seen["rejected"], written["rows"])


# --------------------------------------------------------------------------- warehouse


def warehouse_silver(raw: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Cleanse, apply the table's business rules and stamp lineage.

    - tenancy_records: drop rows without a start date, then the newest version per tenancy
      (so an older version with a start date can win);
    - repair_history: every row kept, each carrying its property's lifetime repair count;
    - financial_transactions: only POSTED and SETTLED rows (exact, after trimming);
    - other tables pass through with every row kept.
    """
    df = cleanse_strings(raw)
    if table == "tenancy_records":
        df = dedup_latest(require_not_null(df, ["start_date"]), ["tenancy_id"], ["updated_at"])
    elif table == "repair_history":
        df = attach_group_count(df, ["property_id"], "repair_count_lifetime")
    elif table == "financial_transactions":
        df = filter_allowed_values(df, "status", BOOKED_STATUSES)
    return stamp_lineage(df, f"snowflake:{WAREHOUSE_DATABASES[table]}", as_of)


def load_warehouse_table(
    lake: Lakehouse, table: str, as_of: str | None, raw: DataFrame | None = None
) -> LoadMetrics:
    raw = lake.raw(table) if raw is None else raw
    counted, obs_in = observe_counts(raw, f"{table}-in")
    silver, obs_out = observe_counts(
        warehouse_silver(counted, table, as_of_column(as_of)), f"{table}-out"
    )
    write_merge_schema(silver, lake.silver_path(table))
    return LoadMetrics(table, obs_in.get["rows"], 0, obs_out.get["rows"])


# ------------------------------------------------------------------------------- web API


def endpoint_records(pages: DataFrame, endpoint: str) -> DataFrame:
    """Typed records of one endpoint's landed pages, with page and position."""
    fields = API_ENDPOINTS[endpoint]["fields"]
    return page_records(pages.where(F.col("endpoint") == endpoint), fields)


def api_silver(records: DataFrame, endpoint: str, as_of: Column) -> DataFrame:
    """One row per endpoint key (NULL keys group together): the record on the greatest
    page, then the greatest position. No cleansing."""
    spec = API_ENDPOINTS[endpoint]
    fields = [n for n, _ in spec["fields"]]
    latest = dedup_latest(records, spec["keys"], ["page", "position"], tie_break=[])
    return stamp_lineage(latest.select(*fields), f"webapi:{endpoint}", as_of)


def load_api_records(lake: Lakehouse, endpoint: str, as_of: str | None, records: DataFrame) -> LoadMetrics:
    """Typed records of one endpoint to Silver; an extract without records keeps the previous
    table untouched."""
    name = API_SILVER_TABLES[endpoint]
    if records.isEmpty():
        return LoadMetrics(name, 0, 0, 0, "SKIPPED_EMPTY", written=False)
    counted, obs_in = observe_counts(records, f"{endpoint}-in")
    silver, obs_out = observe_counts(api_silver(counted, endpoint, as_of_column(as_of)), f"{endpoint}-out")
    write_merge_schema(silver, lake.silver_path(name))
    return LoadMetrics(name, obs_in.get["rows"], 0, obs_out.get["rows"])


def load_api_endpoint(
    lake: Lakehouse, endpoint: str, as_of: str | None, pages: DataFrame | None = None
) -> LoadMetrics:
    """Landed pages of one endpoint to Silver, as ``load_api_records`` does."""
    pages = lake.raw("api_pages") if pages is None else pages
    return load_api_records(lake, endpoint, as_of, endpoint_records(pages, endpoint))


def as_of_column(as_of: str | None) -> Column:
    return as_timestamp(as_of)
