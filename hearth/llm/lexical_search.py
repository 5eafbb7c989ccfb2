"""Ranked lexical search with a K2-treap over the grid of terms and documents.

A cell of the grid holds the impact of a term in a document. The treap is a quadtree over it in
which only cells with something in them exist, each with the largest impact below it, four bits for
its children and the place of the first of them. A query has one row of the grid per term. The paths
of its rows go down together over ranges of documents: the sum of their maxima bounds the score of
every document in a range, so the most promising ranges are opened first and those that can't reach
the best scores found so far never are.

Documents are dealt to tasks as they are stored. Each task builds treaps over its documents, range
by range, and keeps its best ones for each query; these few rows are ranked at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.words import ALPHANUMERIC, hashed_words
from hearth.session import new_run_dir

# Queries are searched in blocks of about this many characters, which reach every task.
QUERY_CHARS = 8 << 20
# A treap is built once this many cells, or documents, are at hand.
TREAP_CELLS = 1 << 19
TREAP_DOCUMENTS = 1 << 15
# Ranges of documents opened at once.
OPENED = 256

_CHILDREN_BEFORE = np.array([[bin(bits & (1 << q) - 1).count("1") for q in range(4)] for bits in range(16)])
_TERMS = "id bigint, length bigint, terms array<int>, times array<int>"
_FOUND = "query int, id bigint, score bigint"


class K2Treap:
    """Quadtree over a square grid with the largest value below each cell; node 0 is "nothing"."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(code)
        code, top = code[order], values[order]
        levels = [(top, np.zeros(len(top), np.int64), np.zeros(len(top), np.int64))]
        for _ in range(self.height):
            parent = code >> 2
            first = np.flatnonzero(np.r_[True, parent[1:] != parent[:-1]])
            bits = np.bitwise_or.reduceat(np.int64(1) << (code & 3), first)
            top = np.maximum.reduceat(top, first)
            levels.append((top, bits, first))
            code = parent[first]
        levels.reverse()
        # The levels are laid end to end from the root, which is node 1.
        starts = np.cumsum([1, *(len(level[0]) for level in levels)])
        nothing = np.zeros(1, np.int64)
        self.top = np.concatenate([nothing, *(level[0] for level in levels)])
        self.bits = np.concatenate([nothing, *(level[1] for level in levels)])
        self.first = np.concatenate([nothing, *(level[2] + start for level, start in zip(levels, starts[1:]))])

    def child(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """Each node's child in a quarter (row half times 2 plus column half), or 0."""
        bits = self.bits[nodes]
        return np.where(bits >> quarter & 1, self.first[nodes] + _CHILDREN_BEFORE[bits, quarter], 0)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` largest weighted sums over ``rows`` of at least ``least``, and all
        that tie with the last of them; with their sums."""
        nodes = np.ones((len(rows), 1), np.int64)
        depth, start = np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = weights @ self.top[nodes]
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            keep = bound >= least
            if not keep.all():
                nodes, depth, start, bound = nodes[:, keep], depth[keep], start[keep], bound[keep]
            if not len(bound):
                return columns, scores
            now = np.arange(len(bound)) if len(bound) <= OPENED else np.argpartition(-bound, OPENED)[:OPENED]
            rest = np.ones(len(bound), bool)
            rest[now] = False
            level = self.height - 1 - depth[now]
            half = (rows[:, None] >> level & 1) << 1
            opened = np.concatenate([self.child(nodes[:, now], half | side) for side in (0, 1)], axis=1)
            deeper = np.tile(depth[now] + 1, 2)
            begin = np.concatenate([start[now], start[now] | np.int64(1) << level])
            sums = weights @ self.top[opened]
            leaf = deeper == self.height
            if leaf.any():
                hit = leaf & (sums >= least)
                columns, scores = np.r_[columns, begin[hit]], np.r_[scores, sums[hit]]
                if len(scores) > k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                    columns, scores = columns[scores >= least], scores[scores >= least]
            inner = ~leaf
            nodes = np.concatenate([nodes[:, rest], opened[:, inner]], axis=1)
            depth, start = np.r_[depth[rest], deeper[inner]], np.r_[start[rest], begin[inner]]
            bound = np.r_[bound[rest], sums[inner]]


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of every document, and how often those of ``vocabulary`` (sorted hashes)
    occur in it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(len(vocabulary), 1)
        for batch in batches:
            for words in hashed_words(batch.column(1), ALPHANUMERIC):
                place = np.minimum(np.searchsorted(vocabulary, words.hash), size - 1)
                known = vocabulary[place] == words.hash if len(vocabulary) else np.zeros(len(words.hash), bool)
                pairs, times = np.unique(words.doc[known] * size + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(words.n + 1) * size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first, words.n),
                        pa.array(np.bincount(words.doc, minlength=words.n), pa.int64()),
                        pa.ListArray.from_arrays(ends, pa.array((pairs % size).astype(np.int32))),
                        pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                    ],
                    ["id", "length", "terms", "times"],
                )

    return docs.mapInArrow(count, _TERMS)


def _queries(items: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of the queries, in blocks that fit a task."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        if row["text"]:
            ids.append(row["id"])
            texts.append(row["text"])
            size += len(row["text"])
        if size >= QUERY_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _search_block(docs: DataFrame, ids: list[int], texts: list[str], k: int, path: str) -> DataFrame:
    spark = docs.sparkSession
    hashes, owner = [], []
    for words in hashed_words(pa.array(texts), ALPHANUMERIC):
        hashes.append(words.hash)
        owner.append(words.doc + words.first)
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs, repeats = np.unique(np.concatenate(owner) * max(len(vocabulary), 1) + term, return_counts=True)
    edges = np.searchsorted(pairs, np.arange(len(texts) + 1) * max(len(vocabulary), 1))
    rows = pairs % max(len(vocabulary), 1)

    _term_counts(docs, vocabulary).write.parquet(path)
    counted = spark.read.schema(_TERMS).parquet(path)
    n_docs, n_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for found in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[found["term"]] = found["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        for docs_here, length, document, row, times in _ranges(batches):
            norm = 100 - 25 + (25 * length * n_docs) // max(n_terms, 1)
            impact = weight[row] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[document]))
            present = np.bincount(row, minlength=len(vocabulary)) > 0
            treap = K2Treap(row, document, impact)
            for query in range(len(ids)):
                mine = slice(edges[query], edges[query + 1])
                held = present[rows[mine]]
                if not held.any():
                    continue
                known, scores = best[query]
                least = int(scores[-1]) if len(scores) == k else 1
                columns, sums = treap.best(rows[mine][held], repeats[mine][held], k, least)
                if len(columns):
                    known, scores = np.r_[known, docs_here[columns]], np.r_[scores, sums]
                    order = np.lexsort((known, -scores))[:k]
                    best[query] = known[order], scores[order]
        query = np.repeat(np.arange(len(ids), dtype=np.int32), [len(known) for known, _ in best])
        if len(query):
            known, scores = (np.concatenate(part) for part in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, known, scores)], ["query", "id", "score"])

    found = counted.mapInArrow(search, _FOUND)
    names = spark.createDataFrame(
        pa.table({"query": pa.array(range(len(ids)), pa.int32()), "item": pa.array(ids, pa.int64())})
    )
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    # One row per query of a bounded block: small enough to broadcast.
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k).join(F.broadcast(names), "query")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of documents for one treap each: ids and lengths of the documents, then document, term
    and frequency of every cell."""
    held, cells, documents = [], 0, 0

    def joined() -> tuple[np.ndarray, ...]:
        ids, length, sizes, terms, times = (np.concatenate(part) for part in zip(*held))
        return ids, length, np.repeat(np.arange(len(ids)), sizes), terms, times

    for batch in batches:
        ids, length, terms, times = batch.columns
        held.append((
            ids.to_numpy(), length.to_numpy(), np.diff(terms.offsets.to_numpy()),
            terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64),
        ))
        cells, documents = cells + len(held[-1][3]), documents + len(ids)
        if cells >= TREAP_CELLS or documents >= TREAP_DOCUMENTS:
            if cells:
                yield joined()
            held, cells, documents = [], 0, 0
    if cells:
        yield joined()


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Terms are runs of ASCII letters and digits and of any other than ASCII characters; only A-Z are
    lower-cased. They are compared by 64-bit hashes. A term weighs floor(1000 ln((2N + 2) / (2df + 1)))
    with N documents that have a term and df that hold this one. A document scores the sum over the
    item's terms, repeats included, of weight * (10^9 tf div (1000 tf + 12 m)), with m = 75 + 25 times
    its length over the mean length.

    Returns ``item_id_col``, ``rank`` from 1 (ties: smaller id first), ``id_col`` and ``score``. Rows
    with a null id are left out; null and empty texts match nothing; repeated rows count and rank as
    rows of their own. Other columns are ignored. Items are searched in blocks, each against all
    documents; term counts pass through the shared folder.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    folder = new_run_dir(spark, "search")
    docs, items = docs.where("id IS NOT NULL"), items.where("id IS NOT NULL")
    found = [
        _search_block(docs, ids, texts, k, f"{folder}/terms-{number:05d}") for number, (ids, texts) in enumerate(_queries(items))
    ]
    columns = [F.col("item").alias(item_id_col), "rank", F.col("id").alias(id_col), "score"]
    if not found:
        return spark.createDataFrame([], f"{item_id_col} bigint, rank int, {id_col} bigint, score bigint")
    return reduce(DataFrame.unionByName, found).select(*columns)
