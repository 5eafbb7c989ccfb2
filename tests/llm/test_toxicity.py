"""Held-out accuracy of the toxicity classifier on texts of invented words."""

import random

from pyspark.sql import functions as F

from hearth.llm import toxicity

# Made-up words that stand for insults in these tests.
RUDE = ["zarg", "blonk", "vrixt", "mopple", "skreb", "quazzle"]


def texts_and_labels(n, seed):
    rng, vocabulary = random.Random(seed), random.Random(1)
    ordinary = ["".join(vocabulary.choices("aeiounrstlmdh", k=vocabulary.randint(2, 9))) for _ in range(800)]
    texts, labels = [], []
    for _ in range(n):
        toxic = rng.random() < 0.2
        words = rng.choices(ordinary, k=rng.randint(20, 200))
        if toxic:
            for word in rng.choices(RUDE, k=3):
                words[rng.randrange(len(words))] = word
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_short_toxic_words_are_found_and_clean_texts_left_alone():
    model = toxicity.train(*texts_and_labels(1500, 2))
    scorer = toxicity.Scorer(model)
    texts, labels = texts_and_labels(500, 3)
    marked = [scorer.score(t) >= 0.5 for t in texts]
    assert sum(m for m, y in zip(marked, labels) if y) >= 0.95 * sum(labels)
    assert sum(m for m, y in zip(marked, labels) if not y) <= 4


def test_null_and_empty_texts_score_alike_and_one_label_gives_its_share(spark):
    model = toxicity.train(*texts_and_labels(300, 4))
    df = spark.createDataFrame([(1, None), (2, ""), (3, "zarg " * 50_000)], "doc_id int, text string")
    scores = {r[0]: r[1] for r in df.select("doc_id", toxicity.toxicity_score(model)(F.col("text"))).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert toxicity.Scorer(toxicity.train(["a b"] * 9, [0] * 9)).score("a b") < 0.1
