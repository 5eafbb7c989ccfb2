"""Source-to-target reconciliation: counts, checksums and row-level differences."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.fingerprint import fingerprint_number, row_fingerprint

MATCHED = "MATCHED"
DUPLICATE_KEY = "DUPLICATE_KEY"
MISSING_IN_SOURCE = "MISSING_IN_SOURCE"
MISSING_IN_TARGET = "MISSING_IN_TARGET"
HASH_MISMATCH = "HASH_MISMATCH"


def _null_safe_on(cols: Sequence[str], left: str = "s", right: str = "t") -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols],
    )


def reconcile_counts(src: DataFrame, tgt: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row counts per group on both sides (NULL is a group; a missing side counts 0)."""
    s = src.groupBy(*by).agg(F.count(F.lit(1)).alias("source_rows")).alias("s")
    t = tgt.groupBy(*by).agg(F.count(F.lit(1)).alias("target_rows")).alias("t")
    j = s.join(t, _null_safe_on(by), "full")
    return j.select(
        *[F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c) for c in by],
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    ).withColumn("difference", F.col("source_rows") - F.col("target_rows"))


def reconcile_checksums(
    src: DataFrame, tgt: DataFrame, by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Per group: row counts, an order-independent checksum of each side (the sum of the
    first 60 bits of every row's fingerprint, as decimal(38,0), so repeats count), and
    ``matches``: whether the two multisets of rows are exactly equal.

    Exactness comes from comparing (row, multiplicity) pairs across sides rather than the
    checksums alone; both sides are first reduced to distinct rows with counts.
    """

    def side(df: DataFrame, label: str) -> DataFrame:
        return (
            df.groupBy(*by, *cols)
            .agg(F.count(F.lit(1)).alias(f"{label}_n"))
            .withColumn(f"{label}_h", fingerprint_number(row_fingerprint(*cols)))
        )

    s, t = side(src, "s").alias("s"), side(tgt, "t").alias("t")
    rows = s.join(t, _null_safe_on([*by, *cols]), "full").select(
        *[F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c) for c in by],
        F.coalesce("s_n", F.lit(0)).alias("s_n"),
        F.coalesce("t_n", F.lit(0)).alias("t_n"),
        F.coalesce("s_h", "t_h").alias("h"),
    )
    weighted = lambda n: F.sum(F.col("h") * F.col(n).cast("decimal(38,0)")).cast("decimal(38,0)")
    return rows.groupBy(*by).agg(
        F.sum("s_n").cast("bigint").alias("source_rows"),
        F.sum("t_n").cast("bigint").alias("target_rows"),
        weighted("s_n").alias("source_checksum"),
        weighted("t_n").alias("target_checksum"),
        F.bool_and(F.col("s_n") == F.col("t_n")).alias("matches"),
    )


def classify_keys(
    src: DataFrame, tgt: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """(keys..., defect_type) for every key on either side.

    DUPLICATE_KEY when the source holds two or more rows for the key; else
    MISSING_IN_SOURCE / MISSING_IN_TARGET when one side lacks it; else HASH_MISMATCH when
    the compared columns differ NULL-safely; else MATCHED. The source is reduced to one row
    per key (row count and its values) before the join, and the target is one row per key.
    """
    s = src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__src_rows"),
        F.min(F.struct(*cols)).alias("__sv"),
    ).alias("s")
    t = tgt.select(*keys, F.struct(*cols).alias("__tv"), F.lit(True).alias("__in_tgt")).alias("t")
    j = s.join(t, _null_safe_on(keys), "full")
    same = reduce(
        lambda a, b: a & b,
        [F.col("__sv").getField(c).eqNullSafe(F.col("__tv").getField(c)) for c in cols],
    )
    defect = (
        F.when(F.col("__src_rows") >= 2, F.lit(DUPLICATE_KEY))
        .when(F.col("__src_rows").isNull(), F.lit(MISSING_IN_SOURCE))
        .when(F.col("__in_tgt").isNull(), F.lit(MISSING_IN_TARGET))
        .when(~same, F.lit(HASH_MISMATCH))
        .otherwise(F.lit(MATCHED))
    )
    return j.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        defect.alias("defect_type"),
    )


def reconcile_rows(src: DataFrame, tgt: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Only the differing keys, with their defect type."""
    return classify_keys(src, tgt, keys, cols).where(F.col("defect_type") != MATCHED)


def reconcile_report(src: DataFrame, tgt: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Key counts per defect type and accuracy = matched keys / all keys of both sides."""
    c = classify_keys(src, tgt, keys, cols)
    n = lambda kind: F.count_if(F.col("defect_type") == kind)
    return c.agg(
        n(MATCHED).alias("matched"),
        n(MISSING_IN_SOURCE).alias("missing_in_source"),
        n(MISSING_IN_TARGET).alias("missing_in_target"),
        n(HASH_MISMATCH).alias("hash_mismatch"),
        n(DUPLICATE_KEY).alias("duplicate_key"),
        F.count(F.lit(1)).alias("__keys"),
    ).select(
        "matched", "missing_in_source", "missing_in_target", "hash_mismatch", "duplicate_key",
        F.when(F.col("__keys") > 0, F.col("matched") / F.col("__keys")).alias("accuracy"),
    )
