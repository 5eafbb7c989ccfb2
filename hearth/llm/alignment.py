"""Which tokens of two tokenizers cover the same bytes, and how often two tokens meet.

Every token points to the token farthest to the right among those of the other tokenizer that
overlap it, or to itself if none ends later. Following pointers by doubling (pointer jumping) takes
all tokens of a group to its last one, which numbers the group. Groups end where a token of either
side ends at the same byte.

How often a pair of tokens overlaps in the whole corpus is counted in two steps. Tasks gather
documents in blocks with one list of distinct pairs each, so a frequent pair costs one row per
block; totals go back to the blocks the same way.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from hearth.llm.byte_pairs import SPLIT_PATTERN, TokenBytes
from hearth.session import new_run_dir

# Texts are aligned in slices of about this many characters; a longer text has a slice of its own.
SLICE_CHARS = 1 << 18
# A block of documents is closed at this many links.
BLOCK_LINKS = 400_000
# A pair of ids is one number: the first id times this, plus the second.
_SECOND = 1 << 16

_BLOCKS = (
    "block bigint, docs array<struct<id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string>>, "
    "ends array<int>, at array<int>, times array<int>, pairs array<bigint>, pair_links array<bigint>"
)


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file (JSON with ``vocab`` and ``merges``), whose ids
    must follow the order of merging. Special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable bytes stand for themselves in such files, the others for 256 and up, in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids don't follow the order of merging")
    return ranks


def piece_bytes(model: bytes) -> list[bytes]:
    """Bytes of each piece of a sentencepiece model: U+2581 is a space, byte pieces are their byte,
    and control pieces are empty."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    out = []
    for i in range(pieces.get_piece_size()):
        if pieces.is_byte(i):
            out.append(bytes([int(pieces.id_to_piece(i)[3:5], 16)]))
        elif pieces.is_control(i) or pieces.is_unknown(i):
            out.append(b"")
        else:
            out.append(pieces.id_to_piece(i).replace("▁", " ").encode())
    return out


def group_tokens(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each token, given the byte offsets at which the tokens of both sides end;
    both sides cover the same bytes."""
    n = len(end_a)
    over_b, over_a = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    itself = np.arange(n, n + len(end_b))
    to = np.concatenate([over_b + n, np.where(end_a[over_a] > end_b, over_a, itself)])
    last = to[n:] == itself
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    group = (np.cumsum(last) - 1)[to - n]
    return group[:n], group[n:]


def overlaps(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens whose bytes overlap."""
    last = np.searchsorted(end_b, end_a)
    first = np.zeros_like(last)
    first[1:] = last[:-1] + (end_b[last[:-1]] == end_a[:-1])
    count = last - first + 1
    a = np.repeat(np.arange(len(end_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count - first, count)


class _Aligner:
    """Both tokenizers, and the tables that turn their ids into bytes and decimals."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, digest: bool):
        self.first = tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        by_id = sorted(ranks, key=ranks.get)
        self.bytes_a, self.bytes_b = TokenBytes(by_id), TokenBytes(piece_bytes(model))
        self.decimals = TokenBytes([b"%d," % i for i in range(max(len(by_id), self.second.get_piece_size()))])
        self.digest = digest

    def _groups_text(self, ids_a, ids_b, group_a, group_b, ends: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` of each document; ``ends`` are the ends of its groups."""
        groups = int(ends[-1])
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        ids[np.arange(len(ids_a)) + before_b[group_a]] = ids_a
        ids[np.arange(len(ids_b)) + before_a[group_b] + in_a[group_b]] = ids_b
        text = np.frombuffer(self.decimals.of(ids), np.uint8).copy()
        stops = np.cumsum(self.decimals.length[ids])
        group_ends = np.cumsum(in_a + in_b)
        text[stops[group_ends - in_b - 1] - 1] = ord("|")
        text[stops[group_ends - 1] - 1] = ord(";")
        edges = np.r_[0, stops[group_ends[ends - 1] - 1]]
        parts = [text[a : b - 1].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        return [hashlib.sha256(p).hexdigest() if self.digest else p.decode() for p in parts]

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Per text its counts and groups, and the pair and text of every link."""
        rows, used, a, b = [(0, 0, 0, 0, "")] * len(texts), [], [], []
        for i, text in enumerate(texts):
            if not text:
                continue
            data = b" " + text.encode()
            ids_a = self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            ids_b = np.array(self.second.encode(text, num_threads=1), np.int64)
            if self.bytes_a.of(ids_a) == data and self.bytes_b.of(ids_b) == data:
                used.append(i)
                a.append(ids_a)
                b.append(ids_b)
        if not used:
            return rows, np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b = np.array([*map(len, a)]), np.array([*map(len, b)])
        ids_a, ids_b = np.concatenate(a), np.concatenate(b)
        end_a, end_b = np.cumsum(self.bytes_a.length[ids_a]), np.cumsum(self.bytes_b.length[ids_b])
        group_a, group_b = group_tokens(end_a, end_b)
        ends = group_b[np.cumsum(n_b) - 1] + 1
        link_a, link_b = overlaps(end_a, end_b)
        doc = np.repeat(np.arange(len(used)), n_a)[link_a]
        n_links, n_groups = np.bincount(doc, minlength=len(used)), np.diff(ends, prepend=0)
        texts_of_groups = self._groups_text(ids_a, ids_b, group_a, group_b, ends)
        for k, i in enumerate(used):
            rows[i] = (int(n_a[k]), int(n_b[k]), int(n_groups[k]), int(n_links[k]), texts_of_groups[k])
        return rows, ids_a[link_a] * _SECOND + ids_b[link_b], np.array(used)[doc]


def _list(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


class _Block:
    """Documents gathered by a task, and the links between their tokens."""

    def __init__(self):
        self.rows, self.pairs, self.docs, self.links = [], [], [], 0

    def add(self, ids: list[int], rows: list[tuple], pairs: np.ndarray, docs: np.ndarray) -> None:
        self.pairs.append(pairs)
        self.docs.append(docs + len(self.rows))
        self.rows += [(i, *row) for i, row in zip(ids, rows)]
        self.links += len(pairs)

    def batch(self, number: int) -> pa.RecordBatch:
        pairs, at = np.unique(np.concatenate(self.pairs), return_inverse=True)
        size = max(len(pairs), 1)
        entries, times = np.unique(np.concatenate(self.docs) * size + at, return_counts=True)
        ends = np.searchsorted(entries, np.arange(1, len(self.rows) + 1) * size)
        names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups"]
        kinds = [pa.int64()] * 5 + [pa.string()]
        docs = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.rows), kinds)], names)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()), _list(docs), _list(ends.astype(np.int32)),
                _list((entries % size).astype(np.int32)), _list(times.astype(np.int32)), _list(pairs),
                _list(np.bincount(at, minlength=len(pairs)).astype(np.int64)),
            ],
            ["block", "docs", "ends", "at", "times", "pairs", "pair_links"],
        )


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


_SUMS = ArrayType(StructType([StructField("n_best", LongType()), StructField("count_sum", LongType())]))


@F.arrow_udf(_SUMS)
def _sums(ends: pa.Array, at: pa.Array, times: pa.Array, counts: pa.Array, best: pa.Array) -> pa.Array:
    """Per document of a block: links whose pair is the best of its second token, and the sum of
    the corpus-wide counts over its links."""
    out = []
    for row in range(len(ends)):
        stop, where, n, count, top = (c[row].values.to_numpy(zero_copy_only=False) for c in (ends, at, times, counts, best))
        edges = np.r_[0, stop]
        totals = [np.diff(np.r_[0, np.cumsum(n * of[where])][edges]) for of in (top.astype(np.int64), count)]
        out.append([{"n_best": int(a), "count_sum": int(b)} for a, b in zip(*totals)])
    return pa.array(out, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))


def aligned_documents(
    docs: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False
) -> DataFrame:
    """Align the tokens of every text under two tokenizers.

    ``first_path`` names a byte-level BPE file in JSON and ``second_path`` a sentencepiece model;
    both are read here, and tasks get their contents. A text is encoded with a space before it and
    without special tokens. Returns, per row of ``docs``: the id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping tokens), ``n_best`` (links whose pair is the most
    frequent one of its second token in the corpus, ties included), ``count_sum`` (that frequency,
    summed over the links) and ``groups``, written like ``a1,a2|b1;a3|b2,b3``, or with ``digest``
    the SHA-256 of that text. A null or empty text, and one that either tokenizer doesn't give back
    byte by byte, has zeros and an empty ``groups``. Blocks and results pass through the shared
    folder. Other columns are ignored.
    """
    spark = docs.sparkSession
    ranks = byte_level_ranks(first_path)
    with open(second_path, "rb") as file:
        model = file.read()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _Aligner(ranks, model, digest), _Block()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, end in _slices(texts):
                block.add(ids[start:end], *aligner.align(texts[start:end]))
                if block.links >= BLOCK_LINKS:
                    yield block.batch(number)
                    number, block = number + 1, _Block()
        if block.rows:
            yield block.batch(number)

    path = f"{new_run_dir(spark, 'alignment')}/blocks"
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(gather, _BLOCKS).write.parquet(path)
    blocks = spark.read.schema(_BLOCKS).parquet(path)

    places = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.pair_links").alias("links")
    )
    counts = places.groupBy("pair").agg(F.sum("links").alias("count"))
    of_second = Window.partitionBy(F.col("pair").bitwiseAND(_SECOND - 1))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_second))
    known = places.join(counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("known")
    )
    found = blocks.select("block", "docs", "ends", "at", "times").join(known, "block", "left")
    none = F.array().cast("array<struct<place:int,count:bigint,best:boolean>>")
    known = F.coalesce("known", none)
    sums = _sums("ends", "at", "times", known["count"], known["best"])
    row = found.select(F.explode(F.arrays_zip("docs", sums.alias("sums"))).alias("r"))
    return row.select(
        F.col("r.docs.id").alias(id_col), *(f"r.docs.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")),
        "r.sums.n_best", "r.sums.count_sum", "r.docs.groups",
    )
