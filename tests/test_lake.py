"""Runs that share a lasting lakehouse, and times in sessions of other zones."""

import datetime as dt

from pyspark.sql import functions as F

from hearth.functions.parse import as_timestamp, utc_wall_time
from hearth.plans.layout import LAKE_SETTING
from hearth.plans.load_jobs import incremental_transactions_load

TRANSACTIONS = (
    "transaction_id bigint, tenancy_id bigint, txn_type string, status string, amount decimal(12,2), "
    "currency string, posted_at timestamp_ntz"
)


def transactions(spark, days):
    rows = [(i, 1, "RENT", "POSTED", None, "GBP", dt.datetime(2024, month, day)) for i, month, day in days]
    return spark.createDataFrame(rows, TRANSACTIONS)


def test_second_run_starts_at_the_stored_mark(spark, scratch):
    raw, lake = f"{scratch}/raw", f"{scratch}/lake"
    spark.conf.set(LAKE_SETTING, lake)
    try:
        path = f"{raw}/financial_transactions.parquet"
        transactions(spark, [(1, 1, 5), (2, 1, 20), (3, 2, 10)]).write.parquet(path)
        assert incremental_transactions_load(spark, raw).count() == 3
        transactions(spark, [(4, 3, 15)]).write.mode("append").parquet(path)
        assert incremental_transactions_load(spark, raw).count() == 4
        marks = spark.read.parquet(f"{lake}/state/marks")
        assert marks.agg(F.max("mark")).first()[0] == dt.datetime(2024, 3, 15)
        # The second run lands the rows of the lookback and the new one, nothing older.
        landed = spark.read.parquet(f"{lake}/bronze/financial_transactions")
        assert {r[0] for r in landed.select("transaction_id").collect()} >= {3, 4}
        assert landed.where("transaction_id = 1").count() <= 1
    finally:
        spark.conf.unset(LAKE_SETTING)


def test_utc_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = {
        "2024-11-03T05:30:00Z": dt.datetime(2024, 11, 3, 5, 30),
        "2024-11-03T06:30:00Z": dt.datetime(2024, 11, 3, 6, 30),
        "2024-11-03T01:30:00-05:00": dt.datetime(2024, 11, 3, 6, 30),
        "2024-03-10T02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00.25": dt.datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-03-10": dt.datetime(2024, 3, 10),
        "soon": None,
        None: None,
    }
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        found = {r[0]: r[1] for r in df.select("t", utc_wall_time("t")).collect()}
        now = spark.range(1).select(as_timestamp(None)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == texts
    assert abs(now - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(minutes=5)
