"""Incremental Gold summary of events: equal to one full load, whatever step a run stops in."""

import datetime as dt
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from hearth.plans import activity, load_jobs
from hearth.plans.layout import Lakehouse
from hearth.plans.sql import expected_sql
from hearth.sinks import tables
from tests.compare import compare

EVENTS = (
    "event_id bigint, property_id bigint, event_type string, event_ts timestamp_ntz, actor string, "
    "details string, ingested_at timestamp_ntz, landing_date date"
)


def event(i, prop, kind, month, day):
    when = dt.datetime(2024, month, day, 6)
    return (i, prop, kind, dt.datetime(2024, 1, min(i, 28)), None, None, when, when.date())


# Made up. Event 2 lands again in February as another type and leaves its old group empty; event 4
# has neither a property nor a type; event 1 is repeated as it was.
LANDED = [
    event(1, 10, "VISIT", 1, 3), event(1, 10, "VISIT", 1, 3), event(2, 10, "ALARM", 1, 4), event(3, 11, "VISIT ", 1, 30),
    event(2, 10, "CALL", 2, 2), event(4, None, "", 2, 5), event(5, 11, "VISIT", 2, 6),
    event(3, 11, "CALL", 3, 1), event(6, 12, "ALARM", 3, 9),
]


class Stopped(RuntimeError):
    pass


def stop_in_swap(monkeypatch, lake):
    """The old partition is deleted and the merged one not yet in its place."""
    def swap(spark, merge, target, part, schema=None):
        shutil.rmtree(f"{target}/{activity.MONTH}=2024-01-01")
        raise Stopped
    monkeypatch.setattr(tables, "_swap", swap)


def stop_before_summary(monkeypatch, lake):
    monkeypatch.setattr(activity, "summarise_months", lambda *a: (_ for _ in ()).throw(Stopped()))


def stop_before_gold(monkeypatch, lake):
    monkeypatch.setattr(tables.VersionedTable, "write", lambda *a, **k: (_ for _ in ()).throw(Stopped()))


def stop_before_mark(monkeypatch, lake):
    monkeypatch.setattr(load_jobs.MarkStore, "append", lambda *a: (_ for _ in ()).throw(Stopped()))


@pytest.mark.parametrize("stop", [stop_in_swap, stop_before_summary, stop_before_gold, stop_before_mark])
def test_next_run_makes_a_stopped_one_good(spark, scratch, monkeypatch, stop):
    spark.createDataFrame(LANDED, EVENTS).write.parquet(f"{scratch}/operational_history.parquet")
    lake = Lakehouse(spark, scratch, f"{scratch}/lake")
    landed = lake.raw("operational_history")

    def run(month):
        activity.load_activity(lake, landed.where(F.month("ingested_at") <= month), f"2024-0{month}-28", None)
        return activity.activity_gold(lake).read()

    run(1)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop(patched, lake)
        run(2)
    gold = run(3)
    ok, message = compare(gold, expected_sql()["property_activity_gold_incremental"], scratch)
    assert ok, message
    assert lake.silver("operational_history").count() == 6
    # Nothing new: the same table again.
    assert run(3).count() == gold.count()


def test_runs_over_years_of_events_equal_one_full_load(spark, sf001, scratch):
    lake = Lakehouse(spark, sf001, f"{scratch}/lake")
    landed = lake.raw("operational_history")
    for until in ("2022-07-01", "2023-12-15", "2026-01-01"):
        activity.load_activity(lake, landed.where(F.col("ingested_at") < F.lit(until).cast("timestamp_ntz")), until[:10], None)
    sql = expected_sql()["property_activity_gold_incremental"]
    ok, message = compare(activity.activity_gold(lake).read(), sql, sf001)
    assert ok, message


def test_no_events_give_an_empty_summary(spark, scratch):
    spark.createDataFrame([], EVENTS).write.parquet(f"{scratch}/operational_history.parquet")
    assert activity.property_activity_gold_incremental(spark, scratch).isEmpty()


def test_each_month_is_summarised_in_one_small_file(spark, scratch):
    """Every run reads the summaries of all months, so their files must not add up."""
    # Made up: 40 properties with a visit in January and in February.
    rows = [event(100 * month + i, i, "VISIT", month, 5) for month in (1, 2) for i in range(40)]
    spark.createDataFrame(rows, EVENTS).write.parquet(f"{scratch}/operational_history.parquet")
    lake = Lakehouse(spark, scratch, f"{scratch}/lake")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        activity.load_activity(lake, lake.raw("operational_history"), "2024-02-28", None)
    finally:
        spark.conf.set(merging, before)
    for month in ("2024-01-01", "2024-02-01"):
        assert len(glob.glob(f"{lake.state_path('property_activity_by_month')}/{activity.MONTH}={month}/*.parquet")) == 1
    assert activity.activity_gold(lake).read().where("events = 2").count() == 40
