"""Exact near-copy groups by the Jaccard similarity of word n-gram sets.

The join is partitioned vertically. The global n-gram order (rarest first) is cut into
fragments by hash; each fragment counts, apart from the others, which of its n-grams several
documents share, and the partial counts are summed per document. A document whose shared
n-grams are too few for any partner is done after that single pass. The rest are compared
within candidate groups: documents that share an n-gram of their prefixes. There the n-gram
order is cut into fragments again, each adds its partial overlaps, and the sums per pair
decide. Only links that connect documents leave a task, never all pairs of a group, and a
group of any size is split into blocks whose pairs are separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.words import SPACED, hashed_words, ngrams
from hearth.session import new_run_dir

# N-grams gathered in a task before they are dealt out, and documents numbered with them.
BATCH_NGRAMS = 1_000_000
BATCH_DOCS = 60_000
# Columns of the overlap count held at once, and documents per block of a large group.
OVERLAP_COLUMNS = 4096
BLOCK_DOCS = 1024

_POSTINGS = "fragment int, origin long, grams binary, docs binary, ids array<bigint>, sizes array<int>"
_SHARED = "origin long, keys binary, docs binary, ids array<bigint>, sizes array<int>"
_SETS = "id long, n_shingles int, prefix array<bigint>, shared array<bigint>"


def needed_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of a set of ``size`` with any set at the similarity, both being equal."""
    return -(-size * percent // 100)


def _deal_ngrams(width: int, fragments: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, sizes, grams, docs = [], [], [], []

        def flush():
            nonlocal number, ids, sizes, grams, docs
            origin, number = (part << 32) + number, number + 1
            g, d = np.concatenate(grams), np.concatenate(docs)
            of = ((g >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(of.astype(np.uint16) if fragments <= 65536 else of, kind="stable")
            g, d = g[order].astype(np.uint32), d[order]
            ends = np.searchsorted(of[order], np.arange(fragments + 1))
            home = origin % fragments
            rows = [f for f in range(fragments) if ends[f] < ends[f + 1] or f == home]
            out = pa.RecordBatch.from_pydict(
                {
                    "fragment": pa.array(rows, pa.int32()),
                    "origin": pa.array([origin] * len(rows), pa.int64()),
                    "grams": pa.array([g[ends[f] : ends[f + 1]].tobytes() for f in rows], pa.binary()),
                    "docs": pa.array([d[ends[f] : ends[f + 1]].tobytes() for f in rows], pa.binary()),
                    "ids": pa.array([ids if f == home else None for f in rows], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes if f == home else None for f in rows], pa.list_(pa.int32())),
                }
            )
            ids, sizes, grams, docs = [], [], [], []
            return out

        held = 0
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for words in hashed_words(batch.column(1), SPACED):
                doc, _, h = ngrams(words, width)
                order = np.lexsort((h, doc))
                doc, h = doc[order], h[order]
                new = np.ones(len(h), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
                doc, h = doc[new], h[new]
                if ids and (held + len(h) > BATCH_NGRAMS or len(ids) + words.n > BATCH_DOCS):
                    yield flush()
                    held = 0
                for start in range(0, words.n, BATCH_DOCS):
                    rows = min(BATCH_DOCS, words.n - start)
                    if start:
                        yield flush()
                        held = 0
                    mine = slice(*np.searchsorted(doc, (start, start + rows)))
                    docs.append((doc[mine] - start + len(ids)).astype(np.uint16))
                    grams.append(h[mine])
                    held += len(grams[-1])
                    ids.extend(keys[words.first + start : words.first + start + rows])
                    sizes.extend(np.bincount(doc[mine] - start, minlength=rows).tolist())
        if ids:
            yield flush()

    return deal


def _count_fragment(table: pa.Table) -> pa.Table:
    """Of one fragment's n-grams, keep those that several documents hold, keyed by how many
    do (in powers of two) and then by hash: the global order, rarest first."""
    parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("grams").combine_chunks()]
    grams = np.concatenate(parts)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, np.int64)
    counts = np.empty(len(grams), np.uint32)
    counts[order] = np.repeat(np.diff(np.r_[starts, len(ranked)]), np.diff(np.r_[starts, len(ranked)]))
    fragment = np.uint64(table.column("fragment")[0].as_py())
    rarity = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.uint64)
    keys = (rarity << np.uint64(57)) | (fragment << np.uint64(32)) | grams
    keys_out, docs_out, end = [], [], 0
    for part, docs in zip(parts, table.column("docs").combine_chunks()):
        begin, end = end, end + len(part)
        several = counts[begin:end] > 1
        keys_out.append(keys[begin:end][several].tobytes())
        docs_out.append(np.frombuffer(docs.as_buffer(), np.uint16)[several].tobytes())
    return pa.table(
        {
            "origin": table.column("origin"),
            "keys": pa.array(keys_out, pa.binary()),
            "docs": pa.array(docs_out, pa.binary()),
            "ids": table.column("ids"),
            "sizes": table.column("sizes"),
        }
    )


def _sum_per_document(percent: int):
    def total(table: pa.Table) -> pa.Table:
        """Sum the fragments' counts per document; documents that may have a partner keep
        their shared n-grams in global order."""
        home = next(i for i, x in enumerate(table.column("ids")) if x.is_valid)
        ids = table.column("ids").combine_chunks()[home].values
        sizes = table.column("sizes").combine_chunks()[home].values.to_numpy(zero_copy_only=False).astype(np.int64)
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys").combine_chunks()])
        docs = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in table.column("docs").combine_chunks()])
        shared = np.bincount(docs, minlength=len(sizes))
        open_ = (shared >= needed_overlap(sizes, percent)) & (sizes > 0)
        stay = open_[docs]
        keys, docs = keys[stay], docs[stay]
        order = np.lexsort((keys, docs))
        keys = keys[order].view(np.int64)
        lengths = np.where(open_, shared, 0)
        offsets = np.r_[0, np.cumsum(lengths)]
        # N-grams that no other document holds come first in the order and take up prefix places.
        prefix = np.where(open_, shared - needed_overlap(sizes, percent) + 1, 0)
        place = np.arange(len(keys)) - np.repeat(offsets[:-1], lengths)
        first = place < np.repeat(prefix, lengths)
        closed = pa.array(~open_)
        lists = [
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n)].astype(np.int32)), pa.array(v), mask=closed)
            for n, v in ((prefix, keys[first]), (lengths, keys))
        ]
        return pa.table(
            {"id": ids, "n_shingles": pa.array(sizes.astype(np.int32)), "prefix": lists[0], "shared": lists[1]}
        )

    return total


def _link_block(percent: int):
    def link(table: pa.Table) -> pa.Table:
        """Smallest linked id of every document in a pair of blocks, over any number of steps."""
        order = np.argsort(table.column("id").to_numpy())
        ids = table.column("id").to_numpy()[order]
        sizes = table.column("n_shingles").to_numpy()[order].astype(np.int64)
        lists = table.column("shared").combine_chunks().take(pa.array(order))
        keys = lists.flatten().to_numpy()
        rows = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        by_key = np.argsort(keys, kind="stable")
        keys, rows = keys[by_key], rows[by_key]
        begins = np.r_[True, keys[1:] != keys[:-1]]
        column = np.cumsum(begins) - 1
        several = np.bincount(column)[column] > 1
        rows, column = rows[several], np.cumsum(begins[several]) - 1
        overlap = np.zeros((len(ids), len(ids)), np.int64)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, OVERLAP_COLUMNS):
            mine = slice(*np.searchsorted(column, (low, low + OVERLAP_COLUMNS)))
            fragment = np.zeros((len(ids), OVERLAP_COLUMNS), np.float32)
            fragment[rows[mine], column[mine] - low] = 1
            overlap += (fragment @ fragment.T).astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - overlap
        linked = 100 * overlap >= percent * union
        np.fill_diagonal(linked, True)
        smallest = np.arange(len(ids))
        while True:
            pulled = np.where(linked, smallest[None, :], len(ids)).min(axis=1)
            pulled = pulled[pulled]
            if (pulled == smallest).all():
                break
            smallest = pulled
        own = smallest != np.arange(len(ids))
        return pa.table({"a": ids[own], "b": ids[smallest[own]]})

    return link


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Group documents that share an n-gram of their prefixes, directly or through others."""
    grams = sets.select("id", F.explode("prefix").alias("gram"))
    first = grams.groupBy("gram").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = grams.join(first, "gram").where("id <> first").select("id", "first").distinct()
    larger = connected_components(near)
    return larger.unionByName(larger.select(F.col("component").alias("node"), "component").distinct())


def _blocks(sets: DataFrame, groups: DataFrame, block_docs: int) -> DataFrame:
    """Deal each candidate group to tasks: whole, or as pairs of blocks if it is large."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("blocks"))
    members = sets.join(groups.withColumnRenamed("node", "id"), "id").join(sizes, "component")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return members.withColumn("block", block).withColumn("other", other).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "id", "n_shingles", "shared",
    )


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75,
    fragments: int | None = None, block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams have a Jaccard similarity of at
    least ``percent`` / 100, directly or through other documents.

    Returns one row per row of ``docs``: the id column, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id reachable by links, its own included). Words end at ASCII
    white space and A-Z counts as a-z. A text with fewer words is one n-gram; a null, empty or
    blank text has an empty set and no links. Rows that share an id are linked as one document.
    A row whose id is null has no links and a null ``component_id``. Other columns aren't read.

    ``fragments`` is the number of pieces of the n-gram order, by default the session's number
    of shuffle partitions; each must fit a task's memory at six bytes per n-gram.
    """
    spark = docs.sparkSession
    fragments = fragments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    path = new_run_dir(spark, "near-copies")
    (
        source.mapInArrow(_deal_ngrams(width, fragments), _POSTINGS)
        .groupBy("fragment").applyInArrow(_count_fragment, _SHARED)
        .groupBy("origin").applyInArrow(_sum_per_document(percent), _SETS)
        .write.parquet(f"{path}/sets")
    )
    rows = spark.read.parquet(f"{path}/sets")

    # Equal sets are one set: their documents link to the smallest of them. Only a set that is
    # shared as a whole can have an equal.
    open_sets = rows.where("shared IS NOT NULL AND id IS NOT NULL")
    equal = F.when(F.size("shared") == F.col("n_shingles"), F.xxhash64("shared")).otherwise(F.xxhash64("id", F.lit("own")))
    check = F.when(F.size("shared") == F.col("n_shingles"), F.hash("shared")).otherwise(F.lit(None))
    marked = open_sets.withColumn("mark", equal).withColumn("check", check)
    first = marked.groupBy("mark", "check", "n_shingles").agg(F.min("id").alias("first"))
    copies = marked.select("id", "mark", "check", "n_shingles").join(
        first.withColumnRenamed("check", "same").withColumnRenamed("n_shingles", "size"),
        (F.col("n_shingles") == F.col("size")) & (marked["mark"] == first["mark"]) & F.col("check").eqNullSafe(F.col("same")),
    ).select("id", "first").where("id <> first").distinct()
    copies.write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    distinct_sets = open_sets.join(copies, "id", "left_anti")

    blocks = _blocks(distinct_sets, _candidate_groups(distinct_sets), block_docs)
    links = blocks.groupBy("component", "low", "high").applyInArrow(_link_block(percent), "a long, b long")
    reached = connected_components(links.union(copies))
    return rows.join(reached.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("bigint").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` but for those whose id belongs to a group with a smaller id; every
    column stays. Rows with a null id stay."""
    copies = groups.where(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias("__copy")).distinct()
    return docs.join(copies, F.col(id_col) == F.col("__copy"), "left_anti")
