"""Token alignment against a brute-force version."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm import alignment
from hearth.llm.queries import ALIGNED

# Made-up texts; the one with U+2581 can't be told from one with a space by its pieces.
ODD = [None, "", " ", "a", "The internationalisation of naïve 数据 🙂🙂!", "x▁y", "<s> </s> <|endoftext|>", "\n\n  two\t\r\n"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED]


def spans(tokens):
    end, out = 0, []
    for i, data in tokens:
        out.append((i, end, end + len(data)))
        end += len(data)
    return out


def brute_force(texts, paths):
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    ranks = {i: data for data, i in alignment.byte_level_ranks(paths[0]).items()}
    with open(paths[1], "rb") as file:
        pieces = alignment.piece_bytes(file.read())
    rows, links, counts = [], [], Counter()
    for text in texts:
        a = [(i, ranks[i]) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, pieces[i]) for i in second.encode(text)] if text else []
        data = f" {text}".encode()
        if not text or b"".join(t for _, t in a) != data or b"".join(t for _, t in b) != data:
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        links.append([(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e])
        counts.update(links[-1])
        rows.append((len(a), len(b), len(cuts), ";".join(groups)))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [
        (n_a, n_b, n_groups, len(found), sum(counts[x] == best[x[1]] for x in found), sum(counts[x] for x in found), groups)
        for (n_a, n_b, n_groups, groups), found in zip(rows, links)
    ]


def test_alignment_equals_brute_force(spark, paths, monkeypatch):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("abcdehinorst  TS.,'\n09éü") for _ in range(rng.randrange(300))) for _ in range(60)]
    texts += texts[:20]
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)
    monkeypatch.setattr(alignment, "SLICE_CHARS", 700)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("groups", F.lit("own column"))
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    expected = brute_force(texts, paths)
    found = {r[0]: r[1:] for r in alignment.aligned_documents(docs, *paths).select("doc_id", *columns).collect()}
    assert found == dict(enumerate(expected))
    digests = alignment.aligned_documents(docs, *paths, digest=True).select("doc_id", "groups").collect()
    assert len(digests) == len(texts)
    for i, digest in digests:
        groups = expected[i][-1]
        assert digest == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_no_documents(spark, paths):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string"), *paths).isEmpty()
