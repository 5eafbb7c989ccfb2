"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.session import new_run_dir


def _stored(edges: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    """The edges written to the shared folder and read back, with a checksum of them."""
    path = f"{folder}/step-{step:03d}"
    edges.write.parquet(path)
    stored = edges.sparkSession.read.parquet(path)
    sums = stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return stored, tuple(sums)


def _pull_to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node next to it (or itself): its larger
    neighbours (``both_ways``), or itself and its smaller neighbours."""
    if both_ways:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(smallest, "a")
    if both_ways:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b"))
        )
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two columns of node ids (bigint); rows with a null or with equal ends are
    ignored. Returns ``node`` and ``component`` for every node that has an edge and isn't the
    smallest of its component. Edges are pulled to ever smaller neighbours until nothing
    changes, which takes a number of rounds that grows with the logarithm of the longest path.
    Every round's edges are written to the shared folder, so no lineage builds up.
    """
    a, b = edges.columns
    folder = new_run_dir(edges.sparkSession, "components")
    current, seen = _stored(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), folder, 0
    )
    step = 0
    while seen[0]:
        step += 1
        current, sums = _stored(_pull_to_smallest(_pull_to_smallest(current, True), False), folder, step)
        if sums == seen:
            break
        seen = sums
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
