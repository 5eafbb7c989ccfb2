"""Property activity: a Gold summary of operational events that follows what lands.

Each run carries the newly landed events through Bronze into Silver, which is laid out by the
month in which an event first landed. Per month there is a summary of its Silver events; a run
renews those of the months it changed, and Gold adds up the summaries. The work of a run thus
follows its batch, but for the sum over the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.parse import as_timestamp
from hearth.operators.incremental import MarkStore
from hearth.plans.layout import DEFAULT_AS_OF, LANDING_KEYS, Lakehouse
from hearth.plans.load_jobs import IncrementalTable, incremental_load
from hearth.plans.silver import landing_silver
from hearth.sinks.tables import VersionedTable, replace_partitions

SOURCE = "operational_history"
MONTH = "first_landed_month"
GROUP = ["property_id", "event_type"]


def activity_table(as_of: str | None) -> IncrementalTable:
    """Operational events: marked by ingested_at, keyed by event_id. A correction stays in the
    month of the event it replaces, so a batch changes the latest months only."""
    return IncrementalTable(
        name=SOURCE,
        column="ingested_at",
        keys=LANDING_KEYS[SOURCE],
        partition_col=MONTH,
        partition_expr=lambda: F.trunc("ingested_at", "MM"),
        to_silver=lambda df: landing_silver(df, LANDING_KEYS[SOURCE], as_timestamp(as_of)),
        start_mark=None,
        keys_stay=True,
    )


def summarise_months(lake: Lakehouse, months: list) -> None:
    """Renew the event counts per month, property and event type of the given months. A month's
    rows are dealt to few files, as each run reads those of all months."""
    events = lake.silver(SOURCE).where(F.col(MONTH).isin(months))
    counts = events.groupBy(MONTH, *GROUP).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    replace_partitions(counts.hint("rebalance", MONTH), lake.state_path("property_activity_by_month"), [MONTH])


def property_activity(by_month: DataFrame) -> DataFrame:
    """Events per property and event type (NULL is a group in both), with the first and last
    event time, from the counts per month. Few counts of a group lie in one task before they are
    dealt by property, so they are added up only then."""
    return by_month.repartition("property_id").groupBy(*GROUP).agg(
        F.sum("events").alias("events"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def activity_gold(lake: Lakehouse) -> VersionedTable:
    return VersionedTable(lake.spark, lake.gold_path("property_activity"))


def load_activity(lake: Lakehouse, arrivals: DataFrame, load_date: str, as_of: str | None) -> int:
    """One run over the events landed so far: those above the stored mark reach Bronze and
    Silver, then a new version of Gold takes the place of the last, then the mark moves. Whatever
    step a run is stopped in, the next one leaves Gold equal to one built from all rows. Returns
    the rows landed."""
    def refresh(months: list) -> None:
        summarise_months(lake, months)
        activity_gold(lake).write(property_activity(lake.spark.read.parquet(lake.state_path("property_activity_by_month"))), load_date)

    return incremental_load(lake, activity_table(as_of), arrivals, load_date, refresh)


def property_activity_gold_incremental(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events per property and type, loaded month by month of landing as the months would have
    arrived; on a lasting lake only the months since the stored mark."""
    lake = Lakehouse.for_run(spark, source_dir, "property-activity")
    landed = lake.raw(SOURCE)
    mark = MarkStore(spark, lake.state_path("marks")).read(SOURCE)
    pending = landed if mark is None else landed.where(F.col("ingested_at") > as_timestamp(mark))
    # One value per calendar month: safe to collect.
    months = [r[0] for r in pending.select(F.trunc("ingested_at", "MM").alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        seen = landed.where(F.col("ingested_at") < F.add_months(F.lit(month), 1))
        load_activity(lake, seen, month.isoformat(), as_of)
    gold = activity_gold(lake).read()
    return gold if gold is not None else property_activity(
        landed.select(*GROUP, F.lit(0).alias("events"), F.col("event_ts").alias("first_event_ts"), F.col("event_ts").alias("last_event_ts")).limit(0)
    )
