"""Near copies, benchmark leaks and vectors against brute-force versions on small rows."""

import random
import re

import numpy as np

from hearth.llm.components import connected_components
from hearth.llm.contamination import leaked_items, tile, without_leaks
from hearth.llm.near_copies import keep_one_per_group, near_copy_groups
from hearth.llm.near_vectors import near_vector_groups


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def shingles(text, width=5):
    words = [w for w in re.split(r"[ \t-\r]+", (text or "").lower()) if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{100 + i: 100 for i in range(1, 9)}}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    # Made-up texts: one much copied with edits, a shared passage, odd and repeated rows.
    base = [f"w{rng.randrange(500)}" for _ in range(80)]
    shared = " ".join(f"s{i}" for i in range(30))
    texts = []
    for _ in range(40):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(80)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [shared + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 40))) for _ in range(20)]
    texts += [None, "", " \n ", "one", "ONE", "one two", "a b c d e", "a b c d e", "ä Ä", "x " * 5000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, component_id string, id int")
    sets = [(i, shingles(t)) for i, t in rows]
    links = [
        (i, j) for i, a in sets for j, b in sets
        if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    label = smallest_reachable([i for i, _ in sets if i is not None], links)
    want = sorted((str(i), len(s), label.get(i)) for i, s in sets)
    for block_docs in (1024, 7):
        groups = near_copy_groups(docs, fragments=5, block_docs=block_docs)
        assert sorted((str(r[0]), r[1], r[2]) for r in groups.collect()) == want
    kept = keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *(i for i, low in label.items() if i == low)}
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_tiles_are_longest_first_and_never_overlap():
    text, item = "a b c d e f x g h i j k".split(), "g h i j k a b c d e f".split()
    pairs = [(t, i) for t in range(len(text) - 2) for i in range(len(item) - 2) if text[t : t + 3] == item[i : i + 3]]
    assert tile(np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]), 3) == [(0, 5, 6), (7, 0, 5)]
    same = [(t, i) for t in range(8) for i in range(4)]  # one word repeated 10 and 6 times
    found = tile(np.array([p[0] for p in same]), np.array([p[1] for p in same]), 3)
    assert sum(n for _, _, n in found) == 6


def test_tiles_of_many_repeats():
    # One word 8,000 times against the same word 300 times: every place meets every place.
    text, item = np.meshgrid(np.arange(8000), np.arange(300))
    tiles = tile(text.ravel(), item.ravel(), 5)
    assert tiles[0][2] == 304 and sum(n for *_, n in tiles) == 304


def test_leaks_found_in_any_order(spark):
    item = [f"q{i}" for i in range(30)]
    filler = " ".join(f"f{i}" for i in range(50))
    docs = spark.createDataFrame(
        [
            (1, f"{filler} {' '.join(item)} {filler}"), (2, f"{' '.join(item[15:])}. {filler}, {' '.join(item[:15]).upper()}"),
            (3, filler + " " + " ".join(item[:10])), (4, None), (5, ""), (None, " ".join(item)), (1, filler),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))], "item_id long, text string")
    leaks = leaked_items(docs, benchmark)
    assert {(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in leaks.collect()} == {(1, 7, 1.0, 1), (2, 7, 1.0, 2)}
    assert sorted(str(r.doc_id) for r in without_leaks(docs, leaks).collect()) == ["3", "4", "5", "None"]
    assert leaked_items(docs, benchmark.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    import hearth.llm.near_vectors as module

    rng = np.random.default_rng(5)
    centre = rng.normal(size=(4, 32))
    x = np.concatenate([centre[i % 4] + rng.normal(size=32) * rng.choice([0.05, 0.12, 0.2]) for i in range(120)]).reshape(120, 32)
    rows = [(i, x[i].tolist(), i % 2) for i in range(120)]
    rows += [(200, x[0].tolist(), 0), (201, None, 0), (202, [0.0] * 32, 0), (203, [float("nan")] * 32, 1), (204, [None] * 32, 1)]
    rows += [(205, x[1].tolist(), None), (None, x[1].tolist(), 1), (206, [1.0, 2.0], 1), (207, [], 1), (208, [float("inf")] * 32, 1)]
    valid = {r[0]: r for r in rows if r[0] is not None and (r[0] < 201 or r[0] == 206)}
    unit = {i: np.float32(r[1]).astype(float) / np.linalg.norm(np.float32(r[1]).astype(float)) for i, r in valid.items()}
    links = [
        (a, b) for a in valid for b in valid
        if a != b and valid[a][2] == valid[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98
    ]
    label = smallest_reachable([r[0] for r in rows if r[0] is not None], links)
    want = sorted((str(r[0]), sum(a == r[0] for a, _ in links), label.get(r[0])) for r in rows)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block, whole in ((2048, 16_384), (16, 16_384), (16, 40)):
        monkeypatch.setattr(module, "BLOCK", block)
        monkeypatch.setattr(module, "WHOLE_GROUP", whole)
        got = near_vector_groups(vectors).collect()
        assert sorted((str(r.vec_id), r.n_links, r.component_id) for r in got) == want
    assert near_vector_groups(vectors.limit(0)).count() == 0
