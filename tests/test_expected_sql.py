"""Every query with expected-result SQL returns the rows its SQL states (sf0.01)."""

import pytest

from hearth.plans import (
    history_jobs,
    lettings,
    load_jobs,
    quality_jobs,
    reconcile_jobs,
    reports,
    silver_jobs,
)
from hearth.plans.sql import expected_sql
from tests.compare import compare

QUERIES = {
    "repair_summary_by_property": reports.repair_summary_by_property,
    "monthly_occupancy_kpi": reports.monthly_occupancy_by_region,
    "latest_tenancy_per_property": reports.latest_tenancy_per_property,
    "contractor_sla_breach_rates": reports.contractor_sla_breach_rates,
    "compliance_status_by_region": reports.compliance_status_by_region,
    "tenancy_transaction_totals": reports.tenancy_transaction_totals,
    "void_properties": reports.void_properties,
    "tenant_document_counts": reports.tenant_document_counts,
    "repair_cost_by_trade_month": reports.repair_cost_by_trade_month,
    "late_arrival_report": reports.late_arrival_report,
    "open_requests_by_contractor": reports.open_requests_by_contractor,
    "landing_freshness": reports.landing_freshness,
    "property_scd2_upsert": history_jobs.property_scd2_upsert,
    "scd2_expired_rows": history_jobs.scd2_expired_rows,
    "changed_property_rows": history_jobs.changed_property_rows,
    "new_property_keys": history_jobs.new_property_keys,
    "property_scd2_replay": history_jobs.property_scd2_replay,
    "tenancy_scd2_history": history_jobs.tenancy_scd2_history,
    "api_page_records": silver_jobs.api_page_records,
    "files_to_silver_change_requests": silver_jobs.files_to_silver_change_requests,
    "files_to_silver_document_uploads": silver_jobs.files_to_silver_document_uploads,
    "files_to_silver_property_updates": silver_jobs.files_to_silver_property_updates,
    "files_to_silver_operational_history": silver_jobs.files_to_silver_operational_history,
    "warehouse_to_silver_property_details": silver_jobs.warehouse_to_silver_property_details,
    "warehouse_to_silver_tenancy_records": silver_jobs.warehouse_to_silver_tenancy_records,
    "warehouse_to_silver_repair_history": silver_jobs.warehouse_to_silver_repair_history,
    "warehouse_to_silver_contractor_info": silver_jobs.warehouse_to_silver_contractor_info,
    "warehouse_to_silver_compliance_records": silver_jobs.warehouse_to_silver_compliance_records,
    "warehouse_to_silver_financial_transactions": silver_jobs.warehouse_to_silver_financial_transactions,
    "land_bronze_snapshot": load_jobs.land_bronze_snapshot,
    "bronze_date_range_read": load_jobs.bronze_date_range_read,
    "warehouse_query_extract": load_jobs.warehouse_query_extract,
    "warehouse_parallel_snapshot": load_jobs.warehouse_parallel_snapshot,
    "incremental_transactions_load": load_jobs.incremental_transactions_load,
    "property_void_periods": lettings.property_void_periods,
    "occupancy_against_tenancies": lettings.occupancy_against_tenancies,
    "gold_property_snapshots": lettings.gold_property_snapshots,
    "tenancy_rent_statement": lettings.tenancy_rent_statement,
    "compliance_coverage": lettings.compliance_coverage,
    "rent_charge_audit": lettings.rent_charge_audit,
    "rent_arrears_ageing": lettings.rent_arrears_ageing,
    "repeat_repair_rates": reports.repeat_repair_rates,
    "incremental_extract": load_jobs.incremental_extract_rows,
    "advance_watermark": load_jobs.advance_operational_mark,
    "partition_rerun_idempotent": load_jobs.partition_rerun_idempotent,
    "stage_for_comparison": load_jobs.stage_for_comparison,
    "null_key_rejects": quality_jobs.null_key_rejects,
    "quality_rules_report": quality_jobs.quality_rules_report,
    "null_counts": quality_jobs.null_counts,
    "duplicate_value_counts": quality_jobs.duplicate_value_counts,
    "range_violations": quality_jobs.range_violations,
    "schema_check": quality_jobs.schema_check,
    "orphan_references": quality_jobs.orphan_references,
    "business_rule_violations": quality_jobs.business_rule_violations,
    "null_ratio_profile": quality_jobs.null_ratio_profile,
    "duplicate_key_groups": quality_jobs.duplicate_key_groups,
    "quality_scorecard": quality_jobs.quality_scorecard,
    "reconcile_counts": reconcile_jobs.reconcile_counts,
    "row_fingerprints": reconcile_jobs.row_fingerprints,
    "reconcile_checksums": reconcile_jobs.reconcile_checksums,
    "reconcile_tenancy_rows": reconcile_jobs.reconcile_tenancy_rows,
    "reconciliation_report": reconcile_jobs.reconciliation_report,
}


# Queries cheap enough to check again on the odd tables (NULLs, repeated rows and keys).
ODD_CHECKED = [
    "files_to_silver_change_requests", "files_to_silver_document_uploads",
    "files_to_silver_property_updates", "files_to_silver_operational_history",
    "warehouse_to_silver_tenancy_records", "warehouse_to_silver_repair_history",
    "warehouse_to_silver_financial_transactions",
    "null_key_rejects", "quality_scorecard", "duplicate_value_counts", "orphan_references",
    "reconcile_tenancy_rows", "reconciliation_report", "tenancy_scd2_history",
    "property_void_periods", "occupancy_against_tenancies", "gold_property_snapshots", "tenancy_rent_statement",
    "compliance_coverage", "rent_charge_audit", "rent_arrears_ageing", "repeat_repair_rates", "changed_property_rows", "void_properties", "monthly_occupancy_kpi",
]


@pytest.mark.parametrize("name", ["late_arrival_report"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ok, message = compare(QUERIES[name](spark, sf001), expected_sql()[name], sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ok, f"{name}: {message}"
