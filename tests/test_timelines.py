"""Timelines on hand-made rows, and keys with most of the rows spread over tasks."""

import contextlib
import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators.enrich import attach_group_count, join_left_enrich
from hearth.operators.timelines import carried_forward, running_balance, running_on_dates, uncovered_periods, value_in_force
from hearth.plans.lettings import certificate_coverage, month_ends
from hearth.sinks.tables import write_partitioned


def day(text):
    return dt.date.fromisoformat(f"2024-{text}") if text else None


STAYS = "p bigint, s date, e date"


def stays(spark, rows):
    return spark.createDataFrame([(p, day(s), day(e)) for p, s, e in rows], STAYS)


# Overlapping, nested, repeated, open, touching, backward and future stays.
ROWS = [
    (1, "01-01", "01-10"), (1, "01-05", "01-07"), (1, "01-05", "01-07"), (1, "01-11", "01-12"), (1, "01-20", "01-21"),
    (2, "01-03", None), (2, "01-05", "01-06"),
    (3, "01-08", "01-01"), (3, "03-01", "03-05"),
    (4, "01-30", "02-20"), (5, "01-01", "01-31"), (6, "01-01", "01-30"),
]


def test_uncovered_periods(spark):
    gaps = uncovered_periods(stays(spark, ROWS), "p", "s", "e", F.lit(day("01-31")))
    found = {(r.p, r.first_day, r.last_day) for r in gaps.collect()}
    assert found == {
        (1, day("01-13"), day("01-19")), (1, day("01-22"), day("01-31")), (6, day("01-31"), day("01-31")),
    }


def test_running_counts_without_a_row_per_day(spark):
    dates = [day(d) for d in ("01-05", "01-12", "01-20", "02-20")]
    found = {(r.p, r.d, r.n) for r in running_on_dates(stays(spark, ROWS), "p", "s", "e", dates, "d", "n").collect()}
    expected = set()
    for p in {r[0] for r in ROWS}:
        for d in dates:
            n = sum(q == p and day(s) <= d and (e is None or day(e) >= d) for q, s, e in ROWS)
            expected |= {(p, d, n)} if n else set()
    assert found == expected


def test_carried_forward_to_the_next_row(spark):
    rows = spark.createDataFrame([(1, 0, "a"), (1, 2, "b"), (2, 3, "c"), (2, 4, "late")], "k int, place int, v string")
    dates = [day("01-31"), day("02-29"), day("03-31"), day("04-30")]
    found = carried_forward(rows, ["k"], "place", dates, "d").collect()
    assert {(r.k, r.d.month, r.v) for r in found} == {(1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 4, "b"), (2, 4, "c")}
    assert month_ends("2023-12", "2024-02") == [dt.date(2023, 12, 31), day("01-31"), day("02-29")]


def test_running_balance_of_null_accounts_times_and_amounts(spark):
    at = lambda month: dt.datetime(2024, month, 2)
    rows = [(0, 3, at(2), 5), (0, 1, None, 2), (0, 2, at(1), None), (None, 4, at(1), 7), (None, 5, at(1), 1), (0, 6, at(2), -3)]
    df = spark.createDataFrame(rows, "a bigint, id bigint, t timestamp_ntz, x int").withColumn("x", F.col("x").cast("decimal(18,2)"))
    found = {r.id: (r.entry_no, int(r.balance_after)) for r in running_balance(df, "a", "t", "id", "x").collect()}
    assert found == {1: (1, 2), 2: (2, 2), 3: (3, 7), 6: (4, 4), 4: (1, 7), 5: (2, 8)}


def test_certificates_that_a_property_never_had(spark):
    as_of = F.lit("2024-06-01 09:00:00").cast("timestamp_ntz")
    properties = spark.createDataFrame([(1,), (1,), (None,), (2,)], "property_id bigint")
    held = [(1, "EPC", "2024-01-01", "PASS"), (1, "EPC", "2024-06-20", None), (1, "EICR", "2030-01-01", "FAIL"), (2, "epc", None, "PASS")]
    certificates = spark.createDataFrame(held, "property_id bigint, certificate_type string, expiry_date string, outcome string")
    certificates = certificates.withColumn("expiry_date", F.col("expiry_date").cast("date"))
    found = {tuple(r) for r in certificate_coverage(properties, certificates, as_of, ["EPC", "EICR"]).collect()}
    assert found == {
        (1, "EPC", "EXPIRING_SOON", day("06-20")), (1, "EICR", "MISSING", None),
        (2, "EPC", "MISSING", None), (2, "EICR", "MISSING", None),
    }


# Settings under which a few thousand rows count as much.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def hot(spark, scratch):
    """20,000 rows, half of them with one key."""
    rows = spark.range(0, 20_000, 1, 10).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"))
    rows.write.parquet(f"{scratch}/rows")
    return spark.read.parquet(f"{scratch}/rows")


def largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_value_in_force_is_that_of_the_last_version(spark):
    versions = [(1, "01-10", 5), (1, "01-20", None), (1, "03-05", 7), (2, "02-01", 9), (None, "01-01", 1), (3, None, 2)]
    events = [
        (k, day(d)) for k in (1, 2, 3, None) for d in ("01-09", "01-10", "01-19", "01-20", "02-15", "03-04", "03-05", "04-01", None)
    ]
    expected = set()
    for k, d in events:
        held = [(day(since), v) for q, since, v in versions if q == k is not None and since and d and day(since) <= d]
        expected.add((k, d, max(held, key=lambda h: h[0])[1] if held else None))
    found = value_in_force(
        spark.createDataFrame(events + events[:3], "k bigint, d date"),
        spark.createDataFrame([(k, day(d), v) for k, d, v in versions], "k bigint, since date, v int"), "k", "d", "since", "v", "due",
    ).collect()
    assert len(found) == len(events) + 3 and {(r.k, r.d, r.due) for r in found} == expected


def test_group_count_spreads_a_hot_key(spark, hot):
    with settings(spark, SMALL):
        counted = attach_group_count(hot, ["k"], "n")
        assert largest_task(counted) < 6_000
        assert counted.where("k = 7").select("n").distinct().collect()[0][0] == 10_001


def test_chained_joins_split_a_hot_key(spark, hot):
    side = hot.select("k").distinct()
    with settings(spark, SMALL):
        joined = join_left_enrich(hot, side.withColumn("a", F.lit(1)), ["k"])
        joined = join_left_enrich(joined, side.withColumn("b", F.lit(2)), ["k"])
        assert largest_task(joined) < 6_000
        assert joined.where("a = 1 AND b = 2").count() == 20_000


def test_filters_skip_folders(spark, scratch):
    rows = spark.range(40).selectExpr("id", "concat('r', id % 4) AS region", "date_add(DATE'2024-01-01', CAST(id % 2 AS INT)) AS d")
    write_partitioned(rows, f"{scratch}/t", ["region", "d"])
    read = spark.read.parquet(f"{scratch}/t").where("region = 'r2' AND d = DATE'2024-01-01'")
    assert read.select(F.input_file_name()).distinct().count() == 1 and read.count() == 10
