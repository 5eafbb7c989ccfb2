"""Ranked search against scores computed term by term."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hearth.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = {}
    for item, text in items:
        scored = []
        for i, c in counted:
            m = 75 + (25 * c.total() * n_docs) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [3, 20])
def test_ranking_equals_brute_force(spark, monkeypatch, k):
    rng = random.Random(k)
    vocabulary = ["the", "The", "of", "naïve", "ÉCOLE", "école", "x1", "42", *(f"w{i}" for i in range(60))]
    # Made-up texts, many of them equal, so that scores tie.
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(150)]
    docs = [(i * 3 % 1000, t) for i, t in enumerate(texts + texts[:60] + [None, "", "?!", "the " * 5000])]
    items = [(i, "-".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(20)] + [(90, None), (91, "absent"), (92, "the the of")]
    monkeypatch.setattr(lexical_search, "TREAP_CELLS", 300)
    monkeypatch.setattr(lexical_search, "OPENED", 4)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 200)
    found = lexical_search.ranked_documents(
        spark.createDataFrame([*docs, (None, "the")], "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"), k,
    )
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == brute_force(docs, items, k)


def test_treap_finds_the_largest_sums():
    rng = np.random.default_rng(1)
    grid = rng.integers(0, 50, (37, 200)) * (rng.random((37, 200)) < 0.2)
    rows, columns = np.nonzero(grid)
    treap = lexical_search.K2Treap(rows, columns, grid[rows, columns])
    asked, weights = np.array([0, 5, 36]), np.array([1, 2, 1])
    sums = weights @ grid[asked]
    found, scores = treap.best(asked, weights, 10)
    least = np.sort(sums)[-10]
    assert dict(zip(found.tolist(), scores.tolist())) == {i: s for i, s in enumerate(sums.tolist()) if s >= least}


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(docs, items).isEmpty()
    assert lexical_search.ranked_documents(docs, items.limit(0)).isEmpty()
