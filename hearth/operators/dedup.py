"""Newest-row-per-key selection.

``row_number() = 1`` over a key window plans as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it, so a hot key reaches its reducer as at most one row per
map task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> list[Column]:
    """Ordering for "greatest ``order_cols``, NULL lowest, then the greatest other columns in
    table order, NULL lowest" -- a total order on distinct rows."""
    first = [F.col(c).desc_nulls_last() for c in order_cols]
    rest = [
        F.col(c).desc_nulls_last()
        for c in df.columns
        if c not in set(keys) and c not in set(order_cols)
    ]
    return first + rest


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tie_break: Sequence[Column] | None = None,
) -> DataFrame:
    """One row per ``keys`` (NULL keys form a group): the greatest by ``order_cols`` (NULL
    lowest). Ties go to the row greatest by the remaining columns in table order, unless
    ``tie_break`` gives the ordering explicitly."""
    ordering = (
        [F.col(c).desc_nulls_last() for c in order_cols] + list(tie_break)
        if tie_break is not None
        else newest_first(df, keys, order_cols)
    )
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (
        df.withColumn("__rank", F.row_number().over(window))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def latest_per_parent(
    df: DataFrame, parent: str, order_cols: Sequence[str], tie_cols: Sequence[str]
) -> DataFrame:
    """Newest child row per non-NULL ``parent`` by ``order_cols`` then ``tie_cols``, all
    descending with NULL lowest."""
    return dedup_latest(
        df.where(F.col(parent).isNotNull()),
        [parent],
        order_cols,
        tie_break=[F.col(c).desc_nulls_last() for c in tie_cols],
    )


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key."""
    return df.dropDuplicates(list(keys))
