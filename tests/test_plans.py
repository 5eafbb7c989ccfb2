"""Physical-plan shape: top-1 dedup limits on both sides of the shuffle, filters and column
pruning reach the Parquet scan, and no Python evaluation sits in the row path."""

import contextlib
import io

from hearth.functions.parse import as_timestamp
from hearth.operators.dedup import dedup_latest
from hearth.plans.silver import landing_silver
from hearth.plans.silver_jobs import silver_frame

AS_OF = "2025-01-06 09:00:00"


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_dedup_limits_rows_before_and_after_the_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/operational_history.parquet")
    text = plan(dedup_latest(raw, ["event_id"], ["ingested_at"]))
    assert "WindowGroupLimit" in text
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text and "Final" in text


def test_silver_and_reports_stay_in_the_jvm(spark, sf001):
    frames = [
        landing_silver(spark.read.parquet(f"{sf001}/document_uploads.parquet"), ["document_id"], as_timestamp(AS_OF)),
        silver_frame(spark, sf001, "maintenance_requests_api", AS_OF),
        silver_frame(spark, sf001, "repair_history", AS_OF),
    ]
    for df in frames:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_reads_only_needed_columns(spark, sf001):
    from hearth.plans.reports import repair_summary

    text = plan(repair_summary(silver_frame(spark, sf001, "repair_history", AS_OF)))
    assert "ReadSchema: struct<property_id:bigint,repair_date:date>" in text
