"""Joins that enrich a base table, and group counts attached to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.lineage import LINEAGE_COLUMNS
from hearth.operators.skew import join_many, join_spread


def join_left_enrich(
    base: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    rename: dict[str, str] | None = None,
    drop: Sequence[str] = LINEAGE_COLUMNS,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``other`` on same-named ``keys``; NULL keys never match, one-to-many
    matches multiply rows, unmatched rows keep NULLs.

    ``drop`` removes right-side columns (lineage by default) and ``rename`` gives the
    right side's clashing columns their prefixed names. A name clash left unresolved raises,
    so every output column name is unique. ``deal_by`` is for sides that both have many rows per
    key: the rows come dealt by these columns, ready to be written (see ``join_many``).
    """
    rename = rename or {}
    right_cols = [c for c in other.columns if c not in set(drop)]
    right = other.select(
        *[F.col(c).alias(rename.get(c, c)) for c in right_cols]
    )
    clashes = (set(right.columns) - set(keys)) & set(base.columns)
    if clashes:
        raise ValueError(f"columns {sorted(clashes)} exist on both sides; rename them")
    joined = join_many(base, right, keys, deal_by) if deal_by else base.join(right, on=list(keys), how="left")
    return joined.select(
        *base.columns, *[c for c in right.columns if c not in set(keys)]
    )


def attach_group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Put the number of rows sharing each row's key on the row; a NULL key gets NULL.

    Counting is a partial/final aggregate (a hot key costs one row per map task). The counts are
    joined back without gathering the rows of a hot key.
    """
    keep = ~F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull()
    counts = df.where(keep).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return join_spread(df, counts, keys, name)


def join_anti_new_keys(src: DataFrame, tgt: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no row in the target."""
    return src.join(tgt.select(*keys).distinct(), on=list(keys), how="left_anti")
