"""Joins that don't gather the rows of a frequent key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Most frequent keys that are joined apart. Each other key then has less than a thousandth of the rows.
HOT_KEYS = 1000

# Rows of a key on each side that one task multiplies where both sides have many: it makes about a
# quarter of a million rows, few enough to be sorted in memory.
BLOCK_ROWS = 512


def join_spread(df: DataFrame, values: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Left join ``values``, which has one row per key, to ``df``; NULL keys match nothing.

    ``weight`` is a column of ``values`` that grows with the number of rows that have the key. The
    ``HOT_KEYS`` heaviest keys are broadcast, and their rows go to tasks by their content instead
    of by the key; all others are joined as usual.
    """
    added = [c for c in values.columns if c not in set(keys)]
    hot = values.orderBy(F.col(weight).desc()).limit(HOT_KEYS).select(
        *keys, F.struct(*added).alias("__hot")
    )
    cold = values.select(*keys, F.lit(0).cast("bigint").alias("__spread"), F.struct(*added).alias("__cold"))
    # A row that needs no partner anywhere, because of its hot or NULL key, gets a number that no
    # row of ``cold`` has.
    apart = F.col("__hot").isNotNull()
    for key in keys:
        apart |= F.col(key).isNull()
    marked = df.join(F.broadcast(hot), on=list(keys), how="left").withColumn(
        "__spread", F.when(apart, F.pmod(F.xxhash64(*df.columns), F.lit(1 << 30)) + 1).otherwise(0)
    )
    return marked.join(cold, on=[*keys, "__spread"], how="left").select(
        *df.columns, *[F.coalesce(F.col("__hot")[c], F.col("__cold")[c]).alias(c) for c in added]
    )


def join_many(df: DataFrame, other: DataFrame, keys: Sequence[str], deal_by: Sequence[str]) -> DataFrame:
    """Left join of sides that may both have many rows per key, for a table laid out by ``deal_by``.

    The rows that a key makes grow with the product of its rows on both sides. Up to ``HOT_KEYS`` keys
    that make the most are cut into blocks on each side, and a task for each pair of blocks makes the
    rows where they are written from: only the rows before the join are shuffled. The rows of all other
    keys are joined as usual and dealt by ``deal_by``. NULL keys match nothing.
    """
    keys = list(keys)
    pairs = _many_on_both_sides(df, other, keys)
    if not pairs:
        return df.join(other, on=keys, how="left").hint("rebalance", *deal_by)
    types = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
    many = F.broadcast(
        df.sparkSession.createDataFrame(pairs, ", ".join([*types, "__down bigint", "__across bigint"]))
    )

    def blocks(side: DataFrame, own: str, others: str) -> DataFrame:
        # Every row goes to one block of its own side, and once to each block of the other side.
        for at, key in enumerate(keys):
            side = side.where(F.col(key).isin([pair[at] for pair in pairs]))
        numbered = side.withColumn("__hash", F.xxhash64(*side.columns)).join(many, on=keys)
        return numbered.withColumns({
            f"{own}_block": F.pmod("__hash", own),
            f"{others}_block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)),
        }).drop("__hash", "__down", "__across")

    # With fewer tasks than other joins have, Spark would deal the rows once more.
    tasks = max(
        sum(pair["__down"] * pair["__across"] for pair in pairs),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    by = [*keys, "__down_block", "__across_block"]
    crossed = blocks(df, "__down", "__across").repartition(tasks, *by).join(
        blocks(other, "__across", "__down"), on=by
    )
    rest = df.join(many, on=keys, how="left_anti").join(other, on=keys, how="left")
    return rest.hint("rebalance", *deal_by).unionByName(crossed.drop("__down_block", "__across_block"))


def _many_on_both_sides(df: DataFrame, other: DataFrame, keys: list[str]) -> list[Row]:
    """The keys that make more rows than one task should, at most ``HOT_KEYS``, with the number of
    blocks of each side."""
    left = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__left"))
    right = other.groupBy(*keys).agg(F.count(F.lit(1)).alias("__right"))
    made = F.col("__left") * F.col("__right")
    return (
        left.join(right, on=keys).where(made > BLOCK_ROWS * BLOCK_ROWS).orderBy(made.desc()).limit(HOT_KEYS)
        .select(*keys, F.ceil(F.col("__left") / BLOCK_ROWS).alias("__down"), F.ceil(F.col("__right") / BLOCK_ROWS).alias("__across"))
        .collect()
    )
