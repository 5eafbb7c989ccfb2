"""Benchmark passages in a corpus, reordered ones too, by greedy string tiling.

Rolling (Karp-Rabin) hashes of a few consecutive words are the seeds. A corpus text and a
benchmark item that share seeds are tiled: the longest common run of words that isn't covered
yet is marked again and again, wherever it stands, and the share of the item's words under tiles
decides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.words import ALPHANUMERIC, hashed_words, ngrams

# Shortest tile in words, and the share of an item's words that marks a leak.
TILE_WORDS = 5
COVERAGE = 0.6
# Bits of the filter that every task tests its seeds against: 512 KiB, whatever the benchmark.
FILTER_BITS = 22


def seeds(texts: DataFrame, width: int, known: bytes | None = None) -> DataFrame:
    """``id``, ``seed``, ``place`` (its first word) and ``n_words`` of the text, for every run of
    ``width`` words in the two columns of ``texts`` (id and text); only those that pass the
    filter ``known``, if given."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(np.frombuffer(known, np.uint8)).view(bool)
        for batch in batches:
            for words in hashed_words(batch.column(1), ALPHANUMERIC):
                doc, place, seed = ngrams(words, width, whole_if_shorter=False)
                if bits is not None:
                    hit = bits[seed & np.uint64((1 << FILTER_BITS) - 1)]
                    doc, place, seed = doc[hit], place[hit], seed[hit]
                if len(doc):
                    counts = np.bincount(words.doc, minlength=words.n)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(doc + words.first)), pa.array(seed.view(np.int64)),
                            pa.array(place.astype(np.int32)), pa.array(counts[doc].astype(np.int32)),
                        ],
                        ["id", "seed", "place", "n_words"],
                    )

    return texts.mapInArrow(scan, "id bigint, seed bigint, place int, n_words int")


def _seed_filter(items: DataFrame) -> bytes:
    """A bit for each remainder of the benchmark's seeds. At most 2**22 numbers reach the driver."""
    found = items.select(F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("bit")).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[found.column("bit").to_numpy()] = True
    return np.packbits(bits).tobytes()


def tile(text_places: np.ndarray, item_places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the text, place in the item, words) from the places of shared seeds.

    Seeds that follow each other in both make one run. The longest run whose words are all
    free becomes a tile; a run that lost words goes back with what is left of it, if that is
    still ``width`` words or more. Of equally long runs the first in the text wins.
    """
    order = np.lexsort((text_places, text_places - item_places))
    t, i = text_places[order].astype(np.int64), item_places[order].astype(np.int64)
    # Seeds of one diagonal that follow each other; repeats of a seed at one place are one.
    first = np.flatnonzero(np.r_[True, (np.diff(t - i) != 0) | (np.diff(t) > 1)][: len(t)])
    length = t[np.r_[first[1:], len(t)] - 1] - t[first] + width if len(t) else first
    runs = list(zip((-length).tolist(), t[first].tolist(), i[first].tolist()))
    heapq.heapify(runs)
    used_text, used_item = (np.zeros(int(places.max(initial=0)) + width + 1, bool) for places in (t, i))
    tiles, item_left = [], len(used_item)
    while runs and item_left >= width:
        negative, t, i = heapq.heappop(runs)
        used = used_text[t : t - negative] | used_item[i : i - negative]
        if not used.any():
            tiles.append((t, i, -negative))
            used_text[t : t - negative] = used_item[i : i - negative] = True
            item_left += negative
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, used, True]))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= width:
                heapq.heappush(runs, (start - end, t + start, i + start))
    return tiles


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, width: int = TILE_WORDS, coverage: float = COVERAGE,
    id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item, in one piece or in several in any order.

    Returns a row per document and item: the two id columns, ``coverage`` (share of the item's
    words under tiles, ``coverage`` at least), ``n_tiles`` and ``n_words`` (under tiles). Words
    are runs of ASCII letters, digits and all other characters from U+0080, and A-Z counts as
    a-z. Items of fewer than ``width`` words can't be told from chance and are never found.
    Rows that share an id count as one document; rows with a null id aren't reported.
    """
    side = lambda rows, key: rows.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint"), F.col(text_col).cast("string"))
    items = seeds(side(benchmark, item_col), width)
    found = seeds(side(docs, id_col), width, _seed_filter(items))
    shared = found.select("id", "seed", F.col("place").alias("text_place")).join(
        items.select(F.col("id").alias("item"), "seed", F.col("place").alias("item_place"), "n_words"), "seed"
    )

    @F.arrow_udf("array<int>")
    def tiled(text_places: pa.Array, item_places: pa.Array) -> pa.Array:
        out = []
        for t, i in zip(text_places, item_places):
            tiles = tile(t.values.to_numpy(), i.values.to_numpy(), width)
            out.append([len(tiles), sum(n for _, _, n in tiles)])
        return pa.array(out, pa.list_(pa.int32()))

    # One text and one item bound a group: its seeds are at most the text's words per repeat.
    places = shared.groupBy("id", "item").agg(
        F.collect_list(F.struct("text_place", "item_place")).alias("places"), F.max("n_words").alias("item_words")
    )
    result = places.select("id", "item", "item_words", tiled(F.col("places.text_place"), F.col("places.item_place")).alias("tiles"))
    return result.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("tiles")[1] / F.col("item_words")).alias("coverage"),
        F.col("tiles")[0].alias("n_tiles"), F.col("tiles")[1].alias("n_words"),
    ).where(F.col("coverage") >= coverage)


def without_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id has no leaked item; every column stays."""
    leaked = leaks.select(F.col(id_col).alias("__leaked")).distinct()
    return docs.join(leaked, F.col(id_col) == F.col("__leaked"), "left_anti")
