"""Toxic text by compression distance.

Two zstandard dictionaries share a part of common words; one adds words that recur in toxic
documents and hardly anywhere else, the other more ordinary words. Each word of a text is a
window, and its two compressed lengths tell which dictionary knows it. How much a pair of lengths says
is calibrated on documents that the dictionaries haven't seen, and so is the score.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.labelled import labelled_sample, logistic_fit

_WORD = re.compile(r"[^\s.,;:!?\"()]+")
# Every byte is written as two. A word that a dictionary knows costs one match, however long it
# is, and any other word costs more the longer it is written: short words tell apart better.
_TWICE = [bytes((b, (167 * b + 13) % 256)) for b in range(256)]
_LEVEL = 12
# Words remembered per Python worker.
MAX_WORDS = 250_000
# A toxic dictionary word occurs in this many toxic documents, and this much more often there.
LEAST_DOCS = 3
LEAST_RATIO = 10
COMMON_WORDS = 2000
# Words whose evidence is summed: the strongest ones of a text.
STRONGEST = 3


def words_of(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _written(text: str) -> bytes:
    return b"".join(map(_TWICE.__getitem__, text.encode()))


def _compressor(content: str) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(_written(content), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
    )


@dataclass
class ToxicityModel:
    """Contents of the dictionaries, the evidence of each pair of compressed lengths (by word
    length), and the weights of the score."""

    toxic: str
    ordinary: str
    evidence: dict[tuple[int, int, int], float] = field(default_factory=dict)
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


class Scorer(dict):
    """Evidence of each word met so far, and scores of texts made from it."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.toxic, self.ordinary = _compressor(model.toxic), _compressor(model.ordinary)

    def lengths(self, word: str) -> tuple[int, int, int]:
        window = _written(f" {word} ")
        return min(len(word), 12), len(self.toxic.compress(window)), len(self.ordinary.compress(window))

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self.model.evidence.get(self.lengths(word), 0.0)
        if len(word) < 64:
            self[word] = found
        return found

    def features(self, text: str) -> tuple[float, float]:
        """Summed evidence of the strongest words, and the text's logarithmic length."""
        words = words_of(text)
        return sum(heapq.nlargest(STRONGEST, map(self.__getitem__, words))), math.log1p(len(words))

    def score(self, text: str) -> float:
        strongest, length = self.features(text)
        a, b, c = self.model.weights
        return 1 / (1 + math.exp(-min(max(a * strongest + b * length + c, -30), 30)))


def _dictionaries(texts: list[str], labels: list[int]) -> tuple[str, str]:
    seen, docs = (Counter(), Counter()), Counter(labels)
    for text, label in zip(texts, labels):
        seen[label].update(words_of(text))
    ranked = [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))]
    own = sorted(
        (n, w) for w, n in seen[1].items()
        if n >= LEAST_DOCS and n * docs[0] >= LEAST_RATIO * seen[0][w] * docs[1]
    )
    common = " ".join(ranked[:COMMON_WORDS][::-1])
    toxic = " ".join(w for _, w in own)
    more = " ".join(ranked[COMMON_WORDS : COMMON_WORDS + 2 * len(own)])[: len(toxic)]
    return f" {toxic} {common} ", f" {more} {common} "


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit dictionaries on two fifths of the texts, the evidence on two more and the score's
    weights on the last. With only one label, or too few texts, every text scores the share of
    toxic ones."""
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    model = ToxicityModel(" ", " ", weights=(0.0, 0.0, math.log(share / (1 - share))))
    parts = [[(t, y) for i, (t, y) in enumerate(zip(texts, labels)) if i % 5 in keep] for keep in ((0, 1), (2, 3), (4,))]
    if any(len({y for _, y in part}) < 2 for part in parts):
        return model
    model.toxic, model.ordinary = _dictionaries(*map(list, zip(*parts[0])))
    scorer = Scorer(model)
    found: tuple[Counter, Counter] = Counter(), Counter()
    for text, label in parts[1]:
        found[label].update(map(scorer.lengths, words_of(text)))
    totals = [sum(c.values()) for c in found]
    ratio = totals[0] / max(totals[1], 1)
    for pair in found[0].keys() | found[1].keys():
        # Evidence for ordinary text says little: toxic texts consist of ordinary words too.
        more = math.log((found[1][pair] + 0.5) * ratio / (found[0][pair] + 0.5 * ratio))
        if more > 1:
            model.evidence[pair] = more
    scorer.clear()
    features = np.array([scorer.features(t) for t, _ in parts[2]])
    model.weights = tuple(logistic_fit(features, np.array([y for _, y in parts[2]])).tolist())
    return model


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", limit: int = 10_000, max_chars: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """Train on at most ``limit`` labelled documents of at most ``max_chars`` characters."""
    sample = labelled_sample(docs, labels, label_col, limit, max_chars, id_col, text_col).toArrow()
    return train(sample.column("text").to_pylist(), sample.column("label").to_pylist())


def toxicity_score(model: ToxicityModel):
    """A function from a text column to its score, 0 to 1 and higher where a text is likelier
    toxic. The whole text is read; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for texts in batches:
            yield pa.array([scorer.score(text.as_py() or "") for text in texts], pa.float64())

    return score
