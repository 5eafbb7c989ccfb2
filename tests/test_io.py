"""Readers and writers: round trips in a fresh folder, schema drift, reruns, paging."""

import json
import os

import pytest
from pyspark.sql import functions as F

from hearth.sinks.tables import (
    SelfOverwriteError,
    VersionedTable,
    replace_partitions,
    write_merge_schema,
    write_unless_empty,
)
from hearth.sources.api import PagedApiDataSource, RetryableError, page_records, register_paged_api
from hearth.streaming.landing import key_blocks, stream_landing_to_silver


def test_merge_schema_overwrite_keeps_old_columns(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1, "x")], "id int, a string").write.parquet(path)
    write_merge_schema(spark.createDataFrame([(2, "y")], "id int, b string"), path)
    out = spark.read.parquet(path)
    assert out.columns == ["id", "a", "b"]
    assert [tuple(r) for r in out.collect()] == [(2, None, "y")]
    with pytest.raises(TypeError):
        write_merge_schema(spark.createDataFrame([(3, 1)], "id int, a int"), path)


def test_refuses_to_overwrite_own_input(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1,)], "id int").write.parquet(path)
    with pytest.raises(SelfOverwriteError):
        write_merge_schema(spark.read.parquet(path).withColumn("x", F.lit(1)), path)
    assert spark.read.parquet(path).count() == 1


def test_empty_extract_leaves_table(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1,)], "id int").write.parquet(path)
    assert not write_unless_empty(spark.createDataFrame([], "id int"), path)
    assert spark.read.parquet(path).count() == 1


def test_partition_replace_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    day1 = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-01")], "id int, d string")
    day2 = spark.createDataFrame([(3, "2024-01-02")], "id int, d string")
    replace_partitions(day1, path, ["d"])
    replace_partitions(day2, path, ["d"])
    replace_partitions(day2, path, ["d"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_versioned_table_switches(spark, scratch):
    t = VersionedTable(spark, os.path.join(scratch, "v"))
    assert t.read() is None
    t.write(spark.createDataFrame([(1,)], "id int"), note="a")
    t.write(t.read().withColumn("id", F.col("id") + 1), note="b")
    assert t.current()[2] == "b" and t.read().first().id == 2


class ListPages:
    """Three made-up pages; page 2 fails twice before answering, key 1 is on pages 1 and 3."""

    def __init__(self):
        self.calls = {}

    def __call__(self, endpoint, page, size):
        self.calls[page] = self.calls.get(page, 0) + 1
        if page == 2 and self.calls[page] <= 2:
            raise RetryableError("timeout")
        bodies = {
            1: {"items": [{"id": 1, "v": "old"}, {"id": 2, "v": "x"}], "next": True},
            2: {"items": [{"id": 3, "v": "y"}], "next": True},
            3: {"items": [{"id": 1, "v": "new"}], "next": False},
        }
        return json.dumps(bodies.get(page, {"items": [], "next": False}))


def test_paged_source_reads_every_page_once_with_retries(spark):
    fmt = register_paged_api(spark, ListPages(), "list_pages")
    for parts in (1, 2, 4):
        pages = spark.read.format(fmt).option("endpoint", "e").option("numPartitions", parts).option("baseDelay", 0.01).load()
        assert sorted(r.page for r in pages.collect()) == [1, 2, 3]
    recs = page_records(pages, [("id", "long"), ("v", "string")])
    latest = {r.id: r.v for r in recs.orderBy("page", "position").collect()}
    assert latest == {1: "new", 2: "x", 3: "y"}


class AlwaysFails:
    def __call__(self, endpoint, page, size):
        raise RetryableError("down")


def test_paged_source_fails_after_retries(spark):
    fmt = register_paged_api(spark, AlwaysFails(), "failing_pages")
    with pytest.raises(Exception):
        spark.read.format(fmt).option("endpoint", "e").option("numPartitions", 1).option("baseDelay", 0.01).load().collect()


def test_page_records_ignore_bad_bodies(spark):
    pages = spark.createDataFrame(
        [(1, '{"items": null, "next": true}'), (2, '{"error": "x"}'), (3, "not json"),
         (4, '{"items": [{"id": 3.0}, {"id": 3.5}, {"id": "7"}]}')],
        "page bigint, body string",
    )
    got = [(r.page, r.position, r.id) for r in page_records(pages, [("id", "long")]).collect()]
    assert got == [(4, 1, 3), (4, 2, None), (4, 3, 7)]


def test_stream_restart_neither_loses_nor_doubles(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = [(i % 7, f"v{i}", f"2024-01-{1 + i % 5:02d} 00:00:{i:02d}", f"2024-01-{1 + i % 5:02d}") for i in range(40)]
    df = spark.createDataFrame(rows, "event_id bigint, event_type string, ingested_at string, landing_date string").select(
        "event_id", "event_type", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("landing_date").cast("date").alias("landing_date"),
    )
    schema = df.schema
    args = (os.path.join(scratch, "silver"), os.path.join(scratch, "ckpt"), ["event_id"], "2025-01-06 09:00:00")
    blocks = key_blocks("event_id", 3)
    df.where("landing_date <= '2024-01-02'").write.partitionBy("landing_date").parquet(landing)
    stream_landing_to_silver(spark, landing, schema, *args, block=blocks, max_files_per_trigger=2)
    df.where("landing_date > '2024-01-02'").write.mode("append").partitionBy("landing_date").parquet(landing)
    silver = stream_landing_to_silver(spark, landing, schema, *args, block=blocks)
    got = sorted((r.event_id, r.event_type) for r in silver.collect())
    expect = {}
    for r in sorted(df.collect(), key=lambda r: (r.ingested_at, r.event_type)):
        expect[r.event_id] = r.event_type
    assert got == sorted(expect.items())


def test_incremental_batches_equal_one_full_load(spark, scratch):
    import datetime as dt

    from hearth.plans.layout import Lakehouse
    from hearth.plans.load_jobs import IncrementalTable, incremental_load

    # made-up postings over three months, one id posted twice (a copy)
    rows = [(i, f"2024-0{1 + i % 3}-{10 + i % 15} 12:00:00") for i in range(30)] + [(5, "2024-03-24 12:00:00")]
    src = spark.createDataFrame(rows, "id bigint, ts string").select("id", F.col("ts").cast("timestamp_ntz").alias("ts"))
    table = IncrementalTable(
        name="postings", column="ts", keys=["id"], partition_col="month",
        partition_expr=lambda: F.trunc("ts", "MM"), to_silver=lambda df: df,
        start_mark="2020-01-01 00:00:00", lookback="40 days",
    )
    lake = Lakehouse(spark, scratch, os.path.join(scratch, "lake"))
    # one batch spanning all three months, then monthly batches replayed over it
    incremental_load(lake, table, src, "2024-04-01")
    for m in (1, 2, 3):
        incremental_load(lake, table, src.where(F.month("ts") == m), f"2024-0{m}-28")
    got = spark.read.parquet(lake.silver_path("postings"))
    assert got.count() == src.select("id").distinct().count() == 30
    assert dt.datetime(2024, 3, 24, 12) in [r.ts for r in got.where("id = 5").collect()]


def test_unreadable_page_is_retried_then_fails():
    from hearth.sources.api import fetch_with_retry

    asked = []

    def cut_short(endpoint, page, page_size):
        asked.append(page)
        return '{"items": [{"tenant_id": 1}' if len(asked) < 3 else '{"items": [], "next": false}'

    assert fetch_with_retry(cut_short, "tenants", 2, 10, attempts=3, base_delay=0) == '{"items": [], "next": false}'
    asked.clear()
    with pytest.raises(RetryableError):
        fetch_with_retry(cut_short, "tenants", 2, 10, attempts=2, base_delay=0)


def test_empty_rerun_empties_its_date(spark, scratch):
    from hearth.plans.load_jobs import land_bronze

    rows = spark.range(5)
    for date in ("2024-01-01", "2024-01-02"):
        land_bronze(rows, f"{scratch}/bronze", date)
    land_bronze(rows.limit(0), f"{scratch}/bronze", "2024-01-01")
    left = spark.read.parquet(f"{scratch}/bronze").groupBy("load_date").count().collect()
    assert [(str(r["load_date"]), r["count"]) for r in left] == [("2024-01-02", 5)]


def test_stop_during_swap_loses_no_rows(spark, scratch):
    import shutil

    from hearth.plans.load_jobs import upsert_partitions
    from hearth.streaming.landing import merge_into_blocks

    old = spark.range(9).selectExpr("id", "0 AS v", "0 AS p")
    new = spark.range(8, 10).selectExpr("id", "1 AS v", "0 AS p")
    merged = old.where("id < 8").unionByName(new)
    for name in ("table", "stream"):
        target, staging = f"{scratch}/{name}", f"{scratch}/staging-{name}"
        part = "p" if name == "table" else "key_block"
        block = lambda: F.lit(0).cast("bigint")
        laid = (lambda df: df) if name == "table" else (lambda df: df.withColumn("key_block", block()))
        replace_partitions(laid(old), target, [part])
        # The stop: the merge is staged and the old partition deleted, nothing else.
        laid(merged).write.parquet(f"{staging}/merge-1" if name == "table" else f"{staging}/merged/merge-1")
        shutil.rmtree(f"{target}/{part}=0")
        if name == "table":
            upsert_partitions(new, target, ["id"], ["v"], "p", staging)
        else:
            merge_into_blocks(spark, new, target, ["id"], ["v"], block, staging)
        assert spark.read.parquet(target).count() == 10
