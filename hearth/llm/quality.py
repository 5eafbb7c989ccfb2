"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Each passage is encoded from
what its characters and words look like; a gated attention layer, learned from the document
labels, weighs the passages; the weighted mean of their codes gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.labelled import labelled_sample
from hearth.llm.words import SPACED, hashed_words, string_bytes

PASSAGE_BYTES = 512
HIDDEN, ATTENTION = 16, 8

# Kinds of bytes whose pairs describe a passage.
_KINDS = np.full(256, 8, np.int64)
for _kind, _bytes in enumerate((
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",", b"!?;:'\"()-",
)):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 0
_N = int(_KINDS.max()) + 1
N_FEATURES = _N * _N + 3


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all passages of a slice of texts and the first passage of each text. Every
    text has at least one passage, an empty text an empty one."""
    data, offsets = string_bytes(texts)
    for words in hashed_words(texts, SPACED):
        edges = offsets[words.first : words.first + words.n + 1]
        part, edges = data[edges[0] : edges[-1]], edges - edges[0]
        sizes = np.diff(edges)
        passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
        first = np.cumsum(passages) - passages
        total = int(passages.sum())
        if len(part):
            doc = np.repeat(np.arange(words.n), sizes)
            passage = first[doc] + (np.arange(len(part)) - edges[doc]) // PASSAGE_BYTES
            kinds = _KINDS[part]
            after = np.r_[kinds[1:], 3]
            pairs = np.bincount(passage * _N * _N + kinds * _N + after, minlength=total * _N * _N)
            length = np.bincount(passage, minlength=total)
        else:
            pairs, length = np.zeros(total * _N * _N), np.zeros(total)
        pairs = pairs.reshape(total, _N * _N) / np.maximum(length, 1)[:, None]
        place = first[words.doc] + words.start // PASSAGE_BYTES
        count = np.bincount(place, minlength=total)
        again = np.zeros(len(place), bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (place[1:] == place[:-1])
        order = np.lexsort((words.hash, place))
        known = np.zeros(len(place), bool)
        known[1:] = (words.hash[order][1:] == words.hash[order][:-1]) & (place[order][1:] == place[order][:-1])
        repeats = [
            np.bincount(p, weights=flag, minlength=total) / np.maximum(count, 1)
            for p, flag in ((place, again), (place[order], known))
        ]
        yield np.c_[np.sqrt(pairs), repeats[0], repeats[1], np.log1p(length) / 6].astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and scorer, as plain arrays."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w, self.n_examples = weights, 0

    @classmethod
    def constant(cls, share: float) -> AttentionModel:
        """Gives every document the same score."""
        w = {k: np.zeros(s, np.float32) for k, s in _SHAPES.items()}
        w["scale"] += 1
        w["c"] += np.float32(np.log(share / (1 - share)))
        return cls(w)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, out = self.w, {}
        out["x"] = x = (x - w["mean"]) / w["scale"]
        out["h"] = h = np.tanh(x @ w["encode"] + w["encode_b"])
        out["t"], out["g"] = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        weight = (out["t"] * out["g"]) @ w["attend"]
        bag = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(x)]))
        weight = np.exp(weight - np.maximum.reduceat(weight, first)[bag])
        out["a"] = a = weight / np.add.reduceat(weight, first)[bag]
        out["bag"], out["z"] = bag, np.add.reduceat(a[:, None] * h, first)
        out["p"] = _sigmoid(out["z"] @ w["score"] + w["c"])
        return out

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.w, self.forward(x, first)
        error = (f["p"] - y) / len(y)
        dz = error[:, None] * w["score"]
        from_bag = (dz[f["bag"]] * f["h"]).sum(1)
        d_weight = f["a"] * (from_bag - np.add.reduceat(f["a"] * from_bag, first)[f["bag"]])
        d_t = d_weight[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        d_g = d_weight[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        d_h = f["a"][:, None] * dz[f["bag"]] + d_t @ w["value"].T + d_g @ w["gate"].T
        d_in = d_h * (1 - f["h"] ** 2)
        return {
            "score": f["z"].T @ error, "c": error.sum(keepdims=True), "attend": (f["t"] * f["g"]).T @ d_weight,
            "value": f["h"].T @ d_t, "gate": f["h"].T @ d_g, "encode": f["x"].T @ d_in, "encode_b": d_in.sum(0),
        }


_SHAPES = {
    "mean": N_FEATURES, "scale": N_FEATURES, "encode": (N_FEATURES, HIDDEN), "encode_b": HIDDEN,
    "value": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attend": ATTENTION, "score": HIDDEN, "c": 1,
}


def train(texts: pa.Array, labels: np.ndarray, steps: int = 300, batch: int = 512, rate: float = 0.01) -> AttentionModel:
    """Fit by Adam on random batches of documents. With only one label every document scores
    the share of label 1."""
    if len(set(labels.tolist())) < 2:
        return AttentionModel.constant((labels.sum() + 0.5) / (len(labels) + 1))
    parts = list(passage_features(texts))
    x = np.concatenate([p for p, _ in parts])
    counts = np.concatenate([np.diff(np.r_[first, len(p)]) for p, first in parts])
    starts = np.cumsum(counts) - counts
    rng = np.random.default_rng(7)
    w = {k: (rng.normal(size=s) * 0.2).astype(np.float32) for k, s in _SHAPES.items()}
    w["mean"], w["scale"] = x.mean(0), x.std(0) + np.float32(0.01)
    model = AttentionModel(w)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    for step in range(1, steps + 1):
        chosen = rng.choice(len(labels), min(batch, len(labels)), replace=False)
        size = counts[chosen]
        first = np.cumsum(size) - size
        rows = np.repeat(starts[chosen] - first, size) + np.arange(size.sum())
        for key, g in model.gradients(x[rows], first, labels[chosen]).items():
            m, v = moment[key]
            g = g + 1e-4 * w[key]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w[key] = (w[key] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", limit: int = 6_000, max_chars: int = 50_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> AttentionModel:
    """Train on at most ``limit`` labelled documents of at most ``max_chars`` characters. The
    model's ``n_examples`` is their number; without any, every document scores 0.5."""
    sample = labelled_sample(docs, labels, label_col, limit, max_chars, id_col, text_col).toArrow().combine_chunks()
    texts = pa.chunked_array(sample.column("text")).combine_chunks() if len(sample) else pa.array([], pa.string())
    model = train(texts, sample.column("label").to_numpy().astype(np.float64))
    model.n_examples = len(sample)
    return model


def quality_score(model: AttentionModel):
    """A function from a text column to its score, 0 to 1 and higher where label 1 is likelier.
    The whole text is read; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [model.forward(x, first)["p"] for x, first in passage_features(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score
