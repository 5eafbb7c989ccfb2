"""Cleansing and not-null gating."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hearth.operators.dedup import dedup_any, dedup_latest


def cleanse_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) of every top-level string column and
    turn the empty result into NULL. Tabs and no-break spaces are kept. One projection."""
    cols = [
        F.nullif(F.trim(F.col(f.name)), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows in which every listed column is non-NULL (NaN is a value, not NULL)."""
    return df.where(~any_null(cols))


def reject_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows ``require_not_null`` refuses: any listed column NULL."""
    return df.where(any_null(cols))


def null_key_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: rows_in, rows_rejected (any key NULL) and rows_kept."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(any_null(cols)).alias("rows_rejected"),
    ).select(
        "rows_in",
        "rows_rejected",
        (F.col("rows_in") - F.col("rows_rejected")).alias("rows_kept"),
    )


def filter_allowed_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is exactly one of ``values`` (case-sensitive, NULL dropped)."""
    return df.where(F.col(column).isin(list(values)))


def cast_columns(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Convert columns to declared types; values that do not convert become NULL.

    Dates are strict: only yyyy-MM-dd text naming a real day converts.
    """
    from hearth.functions.parse import strict_date

    def convert(name: str, type_name: str) -> Column:
        if type_name.lower() == "date" and isinstance(df.schema[name].dataType, StringType):
            return strict_date(name)
        return F.col(name).try_cast(type_name)

    return df.withColumns({name: convert(name, t) for name, t in casts.items()})


def apply_transform_rules(df: DataFrame, rules: dict) -> DataFrame:
    """Configured rules in a fixed order: ``casts`` ({column: type}), ``filters`` (Spark SQL
    predicates), ``not_null`` (columns), then ``dedup_keys``: one row per key, the greatest by
    the columns ``order_by`` if given (NULL lowest), else an arbitrary one."""
    out = cast_columns(df, rules.get("casts", {}))
    for predicate in rules.get("filters", []):
        out = out.where(F.expr(predicate))
    if rules.get("not_null"):
        out = require_not_null(out, rules["not_null"])
    if rules.get("dedup_keys"):
        keys, order = list(rules["dedup_keys"]), rules.get("order_by")
        out = dedup_latest(out, keys, order) if order else dedup_any(out, keys)
    return out
