"""Typed conversion of text values: strict ISO dates, JSON numbers, UTC timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: ColumnOrName) -> Column:
    """Text of the form yyyy-MM-dd naming a real day, as a date; anything else is NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def json_whole_number(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """Raw JSON number text as an integral type.

    A whole number written with a fraction (``3.0``) counts; a real fraction, a value out of
    range or non-numeric text gives NULL.
    """
    raw = _col(c)
    as_decimal = raw.try_cast("decimal(38,9)")
    return F.coalesce(
        raw.try_cast(type_name),
        F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast(type_name)),
    )


def json_double(c: ColumnOrName) -> Column:
    return _col(c).try_cast("double")


def json_bool(c: ColumnOrName) -> Column:
    raw = _col(c)
    return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))


def _utc_of(instant: Column) -> Column:
    """An instant as UTC wall-clock time, counted from the epoch: local times of the session's
    zone would be ambiguous in the hour that clocks are set back."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_wall_time(c: ColumnOrName) -> Column:
    """ISO-8601 text as a UTC wall-clock ``timestamp_ntz``, whatever the session's time zone;
    text without an offset is UTC."""
    text = _col(c)
    has_offset = text.rlike(r":\d\d.*[A-Za-z+-]")
    return F.when(has_offset, _utc_of(F.try_to_timestamp(text))).otherwise(text.try_cast("timestamp_ntz"))


def as_timestamp(value: dt.datetime | dt.date | str | None) -> Column:
    """A run-time parameter (``as_of`` and friends) as a ``timestamp_ntz`` literal.

    ``None`` means the query's start time, read once per query.
    """
    if value is None:
        return _utc_of(F.current_timestamp())
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
