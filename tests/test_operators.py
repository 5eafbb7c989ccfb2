"""Edge cases of the operators on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearth.functions.fingerprint import row_fingerprint
from hearth.functions.parse import as_timestamp, json_whole_number, strict_date
from hearth.operators.cleanse import (
    cleanse_strings,
    filter_allowed_values,
    null_key_counts,
    require_not_null,
)
from hearth.operators.dedup import dedup_latest
from hearth.operators.enrich import attach_group_count, join_left_enrich
from hearth.operators.incremental import advance_watermark, incremental_extract
from hearth.operators.reconcile import reconcile_report, reconcile_rows

AS_OF = "2024-06-15 09:00:00"


def test_cleanse_trims_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("",), ("  ",), (None,), ("\ta",), ("b ",)], "s string")
    got = [r.s for r in cleanse_strings(df).collect()]
    assert got == ["a", None, None, None, "\ta", "b "]


def test_not_null_gate_counts_any_null_key(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, 1), (None, None)], "a int, b int")
    row = null_key_counts(df, ["a", "b"]).first()
    assert (row.rows_in, row.rows_rejected, row.rows_kept) == (4, 3, 1)
    assert require_not_null(df, ["a", "b"]).count() == 1


def test_status_filter_after_cleansing(spark):
    df = spark.createDataFrame([("POSTED",), (" SETTLED ",), ("posted",), ("REVERSED",), (None,)], "status string")
    got = [r.status for r in filter_allowed_values(cleanse_strings(df), "status", ["POSTED", "SETTLED"]).collect()]
    assert sorted(got) == ["POSTED", "SETTLED"]


def test_strict_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("soon",), ("02/03/2024",), ("2024-2-3",)], "s string")
    got = [r.d for r in df.select(strict_date("s").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


def test_json_whole_numbers(spark):
    df = spark.createDataFrame([("3.0",), ("3",), ("3.5",), ("abc",), (None,), ("99999999999999999999",)], "s string")
    got = [r.v for r in df.select(json_whole_number("s", "bigint").alias("v")).collect()]
    assert got == [3, 3, None, None, None, None]


def test_dedup_latest_nulls_lowest_then_tie_break(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (1, 2, 3), (1, None, 4)], "k int, t int, tie int")
    row = dedup_latest(df, ["k"], ["t"]).first()
    assert (row.t, row.tie) == (2, 3)


def test_latest_valid_version_prefers_older_with_start(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1), (1, None, 2)], "tenancy_id int, start_date date, updated_at int"
    )
    row = dedup_latest(require_not_null(df, ["start_date"]), ["tenancy_id"], ["updated_at"]).first()
    assert row.updated_at == 1


def test_group_count_null_key_gets_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "property_id int")
    got = sorted(
        (r.property_id or 0, r.n) for r in attach_group_count(df, ["property_id"], "n").collect()
    )
    assert got == [(0, None), (1, 2), (1, 2), (2, 1)]


def test_reconcile_rows_and_accuracy(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, "x"), (4, "d")], "id int, v string")
    got = {r.id: r.defect_type for r in reconcile_rows(src, tgt, ["id"], ["v"]).collect()}
    assert got == {2: "HASH_MISMATCH", 3: "MISSING_IN_TARGET", 4: "MISSING_IN_SOURCE"}
    assert reconcile_report(src, tgt, ["id"], ["v"]).first().accuracy == pytest.approx(0.25)


def test_moving_a_null_changes_the_fingerprint(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a|", "b", None)], "x string, y string, z string")
    fps = [r.f for r in df.select(row_fingerprint("x", "y", "z").alias("f")).collect()]
    assert len(set(fps)) == 3 and all(len(f) == 32 for f in fps)
    src = spark.createDataFrame([(1, "a", None, "b")], "id int, x string, y string, z string")
    tgt = spark.createDataFrame([(1, "a", "b", None)], "id int, x string, y string, z string")
    assert reconcile_rows(src, tgt, ["id"], ["x", "y", "z"]).first().defect_type == "HASH_MISMATCH"


def test_incremental_mark(spark):
    df = spark.createDataFrame([(9,), (10,), (11,)], "v int")
    mark = F.lit(10)
    assert [r.v for r in incremental_extract(df, "v", mark).collect()] == [11]
    assert advance_watermark(incremental_extract(df, "v", mark), "v", mark).first().mark == 11
    empty = incremental_extract(df, "v", F.lit(11))
    assert advance_watermark(empty, "v", F.lit(11)).first().mark == 11


def test_left_enrich_fan_out_and_clash(spark):
    base = spark.createDataFrame([(1, "p1"), (2, "p2")], "property_id int, name string")
    comp = spark.createDataFrame([(1, "c1"), (1, "c2")], "property_id int, cert string")
    occ = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "property_id int, name int")
    out = join_left_enrich(join_left_enrich(base, comp, ["property_id"]), occ, ["property_id"], {"name": "o_name"})
    assert out.columns == ["property_id", "name", "cert", "o_name"]
    rows = out.collect()
    assert sum(r.property_id == 1 for r in rows) == 6 and sum(r.property_id == 2 for r in rows) == 1
    with pytest.raises(ValueError):
        join_left_enrich(base, occ, ["property_id"])


def test_silver_rerun_changes_nothing_but_the_stamp(spark, sf001):
    from hearth.plans.silver import landing_silver

    raw = spark.read.parquet(f"{sf001}/tenant_change_requests.parquet")
    once = landing_silver(raw, ["change_request_id"], as_timestamp(AS_OF)).drop("source_system", "silver_ingested_at")
    twice = landing_silver(once, ["change_request_id"], as_timestamp("2025-02-01 00:00:00")).drop(
        "source_system", "silver_ingested_at"
    )
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.count() == raw.where("change_request_id IS NOT NULL").select("change_request_id").distinct().count()


def test_reconcile_a_table_with_itself(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id int, v string")
    assert reconcile_rows(df, df, ["id"], ["v"]).isEmpty()
    assert reconcile_report(df, df, ["id"], ["v"]).first().accuracy == 1.0


def test_scale_conf_sizes_partitions():
    from hearth.session import scale_conf

    small = scale_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 << 40, 4000)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert int(scale_conf(1 << 40, 100)["spark.sql.shuffle.partitions"]) == 4096


def test_silver_laws_on_odd_rows(spark):
    """NULLs, repeated rows and repeated keys: every distinct non-NULL key is kept once, and
    rows in = rejected + written + older versions dropped."""
    import os

    from hearth.plans.layout import LANDING_KEYS
    from hearth.plans.silver import landing_silver

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for source, keys in LANDING_KEYS.items():
        raw = spark.read.parquet(f"{odd}/{source}.parquet")
        silver = landing_silver(raw, keys, as_timestamp(AS_OF))
        counts = null_key_counts(cleanse_strings(raw), keys).first()
        distinct_keys = cleanse_strings(raw).dropna(subset=keys).select(*keys).distinct().count()
        written = silver.count()
        assert written == distinct_keys == silver.select(*keys).distinct().count()
        assert counts.rows_in == counts.rows_rejected + counts.rows_kept
        assert counts.rows_kept >= written
