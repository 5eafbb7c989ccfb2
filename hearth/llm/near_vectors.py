"""Near-duplicate embeddings by randomised-rotation binary codes.

Vectors are normalised and turned by a random rotation; the signs of their coordinates are a
binary code, and the cosine between code and vector is stored as its correction factor. The
code's product with another vector, divided by the factor, is an unbiased estimate of the
cosine with a known error bound. Only pairs that the bound doesn't rule out are computed in
double precision. Large groups are first split into cells around some of their vectors; a vector
near the border of a cell is a guest in it, so that no near pair is parted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.session import new_run_dir

# Standard deviations of the estimate's error that a pair is allowed.
CONFIDENCE = 5.0
# Vectors per block, and per group before cells split it.
BLOCK = 2048
WHOLE_GROUP = 16_384
# Most cells of a group.
CELLS = 256
_ROWS = 256


def rotation(dimensions: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    largest = np.abs(x).max(axis=1, keepdims=True)
    x = x / largest
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(least: float):
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def deal(vectors: pa.Table, centres: pa.Table) -> pa.Table:
        """The cell of each vector, and the cells in which it is a guest. A vector that is nearest to
        one centre has no partner farther than ``reach`` on the other side of the border to another,
        and a border is the plane between two centres."""
        x, c = _unit(vectors.column("vector")), _unit(centres.column("vector"))
        near = x @ c.T
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0))
        row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart[home] + 1e-9)
        # Equal centres have the same distance to everything; the first one is the home.
        dealt = vectors.select(["group", "length", "id", "copies", "vector"]).take(pa.array(row))
        return dealt.append_column("cell", pa.array(cell, pa.int32())).append_column("home", pa.array(cell == home[row]))

    return deal


def _link_block(least: float):
    def link(table: pa.Table) -> pa.Table:
        """Links between the two blocks of a pair (or within one): their number per vector, and
        the smallest id each vector reaches in the pair."""
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        blocks, home = table.column("block").to_numpy(), table.column("home").to_numpy()
        x = _unit(table.column("vector"))
        n, size = x.shape
        turned = (x @ rotation(size, 0)).astype(np.float32)
        code = np.where(turned > 0, 1, -1).astype(np.float32) / np.float32(np.sqrt(size))
        factor = (code * turned).sum(1)
        error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor * np.sqrt((1 - least**2) / max(size - 1, 1))
        within = blocks.min() == blocks.max()
        links, smallest = np.zeros(n, np.int64), np.arange(n)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        found_a, found_b = [], []
        for start in range(0, n, _ROWS):
            rows = slice(start, start + _ROWS)
            estimate = (code[rows] @ turned.T) / factor[rows, None]
            a, b = np.nonzero(estimate >= least - error[rows, None] - 1e-5)
            a += start
            keep = a != b if within else blocks[a] != blocks[b]
            a, b = a[keep], b[keep]
            for part in range(0, len(a), 100_000):
                i, j = a[part : part + 100_000], b[part : part + 100_000]
                near = np.einsum("ij,ij->i", x[i], x[j]) >= least
                near &= home[i]  # a vector's links are counted in its own cell
                i, j = i[near], j[near]
                links += np.bincount(i, weights=copies[j], minlength=n).astype(np.int64)
                found_a.append(i)
                found_b.append(j)
        a, b = (np.concatenate(f or [np.zeros(0, np.int64)]) for f in (found_a, found_b))
        smallest = rank.copy()
        while len(a):
            pulled = smallest.copy()
            np.minimum.at(pulled, a, smallest[b])
            np.minimum.at(pulled, b, smallest[a])
            pulled = np.minimum(pulled, pulled[order][pulled])
            if (pulled == smallest).all():
                break
            smallest = pulled
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": ids[order][smallest[some]]})

    return link


def near_vector_groups(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
) -> DataFrame:
    """Link vectors of one group whose cosine is ``least`` or more.

    Returns one row per row of ``vectors``: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own included) and ``kept``
    (whether that is its own). Vectors that are null, empty, zero or hold null or non-finite
    components, and rows with a null group or id, have no links. Vectors of different lengths
    are never compared. Equal vectors are compared once, as one with a number of copies.

    Groups of up to ``WHOLE_GROUP`` distinct vectors of one length are compared in full, larger ones
    cell by cell. That loses no pair either; how much it saves depends on how well the vectors
    cluster, and the work in a group grows with the square of its size.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"))
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    valid = (
        F.col("id").isNotNull() & F.col("group").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", number) & F.exists("vector", lambda v: v != 0)
    )
    marked = rows.select(
        "id", "group", "vector", F.coalesce(valid, F.lit(False)).alias("valid"),
        F.struct(F.size("vector"), F.xxhash64("vector"), F.hash("vector")).alias("mark"),
    )
    first = marked.where("valid").groupBy("group", "mark").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.min("vector").alias("vector")
    )
    first.write.parquet(f"{path}/distinct")
    first = spark.read.parquet(f"{path}/distinct")

    whole = ["group", "length"]
    groups = first.groupBy("group", F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    sized = first.withColumn("length", F.size("vector")).join(groups, whole).withColumnRenamed("first", "id")
    columns = "group", "length", "id", "copies", "vector"
    small = sized.where(F.col("n") <= WHOLE_GROUP).select(*columns, F.lit(0).alias("cell"), F.lit(True).alias("home"))
    pieces = F.ceil(F.col("n") / BLOCK).cast("int")
    large = sized.where(F.col("n") > WHOLE_GROUP).withColumn("piece", F.pmod(F.xxhash64("id"), pieces).cast("int"))
    by_hash = Window.partitionBy(*whole).orderBy(F.xxhash64("vector"), "id")
    centres = large.select(*whole, "id", "vector", pieces.alias("pieces")).withColumn("place", F.row_number().over(by_hash)).where(
        F.col("place") <= F.least(F.lit(CELLS), "pieces")
    ).select(*whole, "vector", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    centres.write.parquet(f"{path}/centres")
    centres = spark.read.schema(centres.schema).parquet(f"{path}/centres")
    parted = large.select(*columns, "piece").groupBy(*whole, "piece").cogroup(centres.groupBy(*whole, "piece")).applyInArrow(
        _cells(least), small.schema
    )
    parted.write.parquet(f"{path}/cells")
    cells = small.unionByName(spark.read.schema(small.schema).parquet(f"{path}/cells"))
    key = ["group", "length", "cell"]
    sizes = cells.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = cells.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    dealt.groupBy(*key, "low", "high").applyInArrow(_link_block(least), "id long, links long, root long").write.parquet(f"{path}/links")
    found = spark.read.parquet(f"{path}/links")

    copies = marked.where("valid").join(first.select("group", "mark", "first", "copies"), ["group", "mark"])
    edges = found.select("id", "root").unionByName(copies.select("id", F.col("first").alias("root"))).where("id <> root")
    reached = connected_components(edges)
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    direct = copies.join(links, "first", "left").groupBy("id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.select("id").join(direct, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.col("component").isNull().alias("kept"),
    )
