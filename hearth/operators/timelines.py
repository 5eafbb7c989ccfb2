"""Timelines of dated rows per key: gaps between intervals, rows carried to later dates, running
totals. A key with most of the rows is reduced to one row per date, or cut into pieces, before
its rows meet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uncovered_periods(intervals: DataFrame, key: str, start: str, end: str, last_day: Column) -> DataFrame:
    """The days that none of a key's intervals covers, from its first covered day to ``last_day``.

    Both ends of an interval belong to it; without an end it goes on, and one that ends before it
    starts covers nothing. One row per longest unbroken run of days: ``key``, ``first_day`` and
    ``last_day``.
    """
    until = F.least(F.coalesce(end, last_day), last_day)
    # Of the intervals that start on one day only the longest matters.
    covered = (
        intervals.where((F.col(start) <= last_day) & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
        .groupBy(key, F.col(start).alias("__from"))
        .agg(F.max(until).alias("__until"))
    )
    by_start = Window.partitionBy(key).orderBy("__from")
    first = F.date_add(F.max("__until").over(by_start.rowsBetween(Window.unboundedPreceding, 0)), 1)
    last = F.coalesce(F.date_sub(F.lead("__from").over(by_start), 1), last_day)
    return covered.select(key, first.alias("first_day"), last.alias("last_day")).where("first_day <= last_day")


def dates_before(dates: Sequence[dt.date], day: Column, inclusive: bool = False) -> Column:
    """How many of the ascending ``dates`` lie before ``day`` (or on it): the position of the next."""
    listed = F.array(*map(F.lit, dates)).cast("array<date>")
    return F.size(F.filter(listed, lambda d: d <= day if inclusive else d < day))


def carried_forward(rows: DataFrame, keys: Sequence[str], place: str, dates: Sequence[dt.date], name: str) -> DataFrame:
    """Repeat each row at every date from the one at its position ``place`` to the last before the
    key's next row; the date is added as ``name``. A key has one row per place."""
    following = F.lead(place, 1, len(dates)).over(Window.partitionBy(*keys).orderBy(place))
    listed = F.array(*map(F.lit, dates)).cast("array<date>")
    held = rows.withColumn("__n", following - F.col(place)).where(F.col(place) < len(dates))
    return held.select(*rows.columns, F.explode(F.slice(listed, F.col(place) + 1, F.col("__n"))).alias(name)).drop(place)


def running_on_dates(
    intervals: DataFrame, key: str, start: str, end: str, dates: Sequence[dt.date], date_name: str, count_name: str
) -> DataFrame:
    """How many of a key's intervals (as in ``uncovered_periods``) run on each of the ascending
    ``dates``; only keys and dates with one. Starts and ends are counted, not days."""
    ended = F.when(F.col(end).isNull(), len(dates)).otherwise(dates_before(dates, F.col(end), inclusive=True))
    changes = F.array(
        F.struct(dates_before(dates, F.col(start)).alias("place"), F.lit(1).alias("by")),
        F.struct(ended.alias("place"), F.lit(-1).alias("by")),
    )
    counted = (
        intervals.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
        .select(key, F.explode(changes).alias("c"))
        .groupBy(key, F.col("c.place").alias("__place"))
        .agg(F.sum("c.by").alias("__by"))
    )
    running = F.sum("__by").over(Window.partitionBy(key).orderBy("__place"))
    # The count is carried to dates without a change; places from len(dates) on are after them all.
    inside = counted.where(F.col("__place") < len(dates)).select(key, "__place", running.alias(count_name))
    return carried_forward(inside, [key], "__place", dates, date_name).where(F.col(count_name) > 0)


def running_balance(
    rows: DataFrame, account: str, time: str, tie: str, amount: str, piece: str = "MM"
) -> DataFrame:
    """Number an account's rows from 1 by ``time`` (NULL first), then ``tie``, and add up ``amount``
    (NULL adds nothing): columns ``entry_no`` and ``balance_after``. A NULL account is one of its own.

    An account's timeline is cut into ``piece`` units of time (as in ``trunc``). Rows are numbered
    and added up inside a piece, and what came before it is taken from one total per piece, so the
    rows of a large account spread over as many tasks as it has pieces.
    """
    keys = {
        "__account": F.coalesce(F.col(account), F.lit(0)), "__no_account": F.col(account).isNull(),
        "__piece": F.coalesce(F.trunc(time, piece), F.lit("0001-01-01").cast("date")),
    }
    cut = rows.withColumns(keys)
    added = F.coalesce(F.col(amount), F.lit(0)).cast(rows.schema[amount].dataType)
    before = Window.partitionBy("__account", "__no_account").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.groupBy(*keys).agg(F.count("*").alias("__n"), F.sum(added).alias("__sum")).select(
        *keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n"), F.sum("__sum").over(before).alias("__sum")
    )
    inside = Window.partitionBy(*keys).orderBy(F.col(time).asc_nulls_first(), tie)
    total = F.sum(added).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    numbered = cut.withColumns({"__row": F.row_number().over(inside), "__total": total})
    return numbered.join(pieces, list(keys)).select(
        *rows.columns,
        (F.col("__n") + F.col("__row")).cast("bigint").alias("entry_no"),
        (F.coalesce("__sum", F.lit(0)) + F.col("__total")).cast("decimal(28,2)").alias("balance_after"),
    )


def value_in_force(
    events: DataFrame, versions: DataFrame, key: str, time: str, valid_from: str, value: str, name: str, piece: str = "MM"
) -> DataFrame:
    """Add to each event, as ``name``, the ``value`` of its key's last version that began at or before
    ``time``. It is NULL where there is none, and where key or time is.

    Events and versions are put in one order and cut into ``piece`` units of time (as in ``trunc``);
    the version that a piece begins with comes from one row per piece. A key with most of the rows
    spreads over its pieces, and no event meets every version of its key.
    """
    began = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(key).alias("__key"), F.col(valid_from).alias("__time"), F.struct(F.col(value).alias("v")).alias("__held")
    )
    asked = events.select(F.col(key).alias("__key"), F.col(time).alias("__time"), F.struct(*events.columns).alias("__event"))
    first_day = F.lit("0001-01-01").cast("date")
    rows = began.unionByName(asked, allowMissingColumns=True).withColumn(
        "__piece", F.coalesce(F.trunc("__time", piece), first_day)
    )
    part = ["__key", "__piece"]
    in_order = Window.partitionBy(*part).orderBy(F.col("__time").asc_nulls_first(), F.col("__event").isNotNull())
    before = Window.partitionBy("__key").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    last_of_piece = F.max_by("__held", F.when(F.col("__held").isNotNull(), F.col("__time")))
    carried = rows.groupBy(*part).agg(last_of_piece.alias("__last")).select(
        *part, F.last("__last", ignorenulls=True).over(before).alias("__carried")
    )
    inside = F.last("__held", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.withColumn("__inside", inside).where(F.col("__event").isNotNull()).join(carried, part, "left")
    return found.select("__event.*", F.coalesce("__inside", "__carried")["v"].alias(name))
