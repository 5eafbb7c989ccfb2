"""Operators on single texts: tokens, personal data, licences, main text, URLs, classifiers."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm import byte_pairs, licences, main_text, personal_data, quality, toxicity, url_filter
from hearth.llm.queries import VOCABULARY

# Made-up texts with odd characters, long runs and nothing at all.
ODD_TEXTS = ["", " ", "It's 12,345 words!\n\n  ok  ", "é😀 ǅ\u2028x", "a" * 2000, " " * 300, "\x1c\x85\xa0b", "don't 'll\r\n\tx", None]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_tokens_equal_the_reference_encoding(spark, ranks_path):
    tokens = byte_pairs.read_ranks(ranks_path)
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abcdehinorst  TS.,'\n09éü") for _ in range(rng.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = byte_pairs.encode_documents(docs, ranks_path)
    rows = encoded.withColumn("back", byte_pairs.decoder(ranks_path)("token_ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == plain.encode_ordinary(text)
        assert row.back == text


def test_streaming_decode_joins_split_characters(ranks_path):
    tokens = byte_pairs.read_ranks(ranks_path)
    rank = {t: i for i, t in enumerate(tokens)}
    ids = np.array([rank[bytes([b])] for b in "é😀".encode()] + [rank[b"\xff"]], np.int32)
    assert "".join(byte_pairs.stream_decode(ids, byte_pairs.TokenBytes(tokens))) == "é😀\ufffd"


# Made-up personal data; the card and account numbers are well-known test numbers.
PERSONAL = {
    "a@b.c_x@d.e": "email:0:5,email:5:11",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1": "ip:3:10,ip:11:18",
    "é 4111 1111 1111 1111, 4111 1111 1111 1112": "card:2:21",
    "é 4111 1111 1111 1111; 1234": "card:2:21",
    "+1 (499) 555-6503": "phone:0:17",
    "": "",
}


def test_personal_data_spans_and_redaction(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*PERSONAL, None])], "doc_id long, text string, spans int")
    found = personal_data.personal_data(docs).withColumn("base", personal_data.span_text(F.col("base"))).collect()
    assert {r.doc_id: r.base for r in found} == dict(enumerate([*PERSONAL.values(), ""]))
    text = "to a@b.cd, +1 (499) 555-6503 4111111111111111, GB82 WEST 1234 5698 7654 32 or 1 2 3"
    row = personal_data.redact(spark.createDataFrame([(text, None)], "text string, other string")).first()
    assert row.text == "to [EMAIL], [PHONE_NUMBER] [CARD_NUMBER], [IBAN] or 1 2 3"
    assert personal_data.redact(spark.createDataFrame([(None,)], "text string")).first().text is None


def test_many_spans_in_one_text(spark):
    # Made up: more matches than are placed together, and a secret.
    text = "é a@b.cd 4111111111111111 " * 700 + 'api_key = "0123456789abcdef0123456789abcdef01234567"'
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.personal_data(docs).first()
    emails = [(s.start, s.end) for s in row.base if s.kind == "email"]
    assert emails == [m.span() for m in re.finditer("a@b.cd", text)]
    assert [text[s.start : s.end] for s in row.spans if s.kind == "secret"] == ["0123456789abcdef0123456789abcdef01234567"]
    assert personal_data.redact(docs).first().text.endswith('api_key = "[SECRET]"')


def test_main_text_of_broken_tags_and_reader_comments():
    text = "Plain words of an ordinary paragraph. " * 4
    rest = "<p>A reader's comment that is not part of it.</p>"
    page = (
        f'<body><article><p class="x"">{text}</p><div class="stock-share">{text}</div><pre class=code-comment>{text}</pre>'
        f"<div id=comments>{rest}</div></article><section id=comments>{rest}</section></body>"
    )
    assert main_text.main_text(page) == "\n\n".join([text.strip()] * 3)
    assert main_text.main_text(f"<main><p>{text}</p><div id=sidebar>{rest}</div></main>") == text.strip()
    two = f"<body><article><p>{text}</p></article><article><p>{text * 2}</p></article></body>"
    assert main_text.main_text(two) == f"{text.strip()}\n\n{(text * 2).strip()}"
    assert main_text.main_text("<p>1 < 2 and a <b") == "1 < 2 and a <b"
    # Each is read once, however many tags stay open.
    for broken in ('<p a="', "<a ", "<!-", "<a b='c\" d=", "<i>"):
        main_text.main_text(broken * 50_000)


def test_licence_phrases_and_notices(spark):
    texts = [
        "See the MIT License; mit license.\nLicensed under CC BY-NC 4.0.", "apache-license", None, "", "the license of mit",
        "License, version 3 of the GNU General Public, under", "Kelvin \u212a mit",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert {p.label: (p.n, p.first, p.last) for p in rows[0].places} == {"mit": (2, 2, 4), "cc-by": (1, 8, 8)}
    assert [n.label for n in rows[0].notices] == ["cc-by-nc-4.0"]
    assert [p.label for p in rows[1].places] == ["apache"] and rows[2].n_words == rows[3].n_words == 0
    assert rows[4].places == [] and [n.label for n in rows[5].notices] == ["gpl-3.0"]
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_wrapped_licence_notices(spark):
    texts = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated': ["mit-text"],
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided": ["bsd-text"],
        "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL": ["mpl-2.0"],
        "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version 3 of": ["gpl-3.0"],
        "Redistribution and use\n\nin source and\nbinary forms,\nwith or without\nmodification,\nare permitted": ["bsd-text"],
        "Il a pris sa part.\nLicensed under CC BY 4.0.\nElle a pris sa part.": ["cc-by-4.0"],
        "Under the GNU General Public License, version 2.\n3 files": ["gpl-2.0"],
        "Released under a permissive scheme: the license is not MIT but BSD.": [],
        "Under the seal" + " of other words" * 9 + " gnu general public" + " and more words" * 9 + " license version 3": [],
        "Permission is hereby granted, free of charge.\n" + "other words " * 20 + "\nto any person obtaining a copy of this software": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [n.label for n in r.notices] for r in licences.scan_licences(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_main_text_leaves_the_rest_out():
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header><a href=/>Home</a></header>
    <nav><ul><li><a href=a>A</a><li><a href=b>B</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Fish &amp; chips</h1><p>One  two<br>three <a href=x>four</a>.<p>Short.<ul><li>a<li>b</ul>
    <div class=comments><p>A reader's long comment about nothing in particular at all</div></article>
    <form>Search<input></form><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "Fish & chips\n\nOne two three four.\n\nShort.\n\na\n\nb"
    assert [main_text.main_text(x) for x in (None, "", "<p></p>", "plain")] == ["", "", "", "plain"]
    assert main_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_keeps_all_parts_of_an_article():
    links = "<div><a href=a>One</a> <a href=b>Two</a> <a href=c>Three</a></div>"
    parts = ["\n\n".join([f"Part {i}"] + [f"Text {i}{j}" + " plain words" * (15 + 5 * i) for j in range(5)]) for i in range(3)]
    held = ["".join(f"<p>{b}</p>" if b[0] == "T" else f"<h2>{b}</h2>" for b in p.split("\n\n")) for p in parts]
    whole = "\n\n".join(["Headline", *parts])
    for outer, inner in (("article", "section"), ("article", "div"), ("main", "div"), ("div", "section"), ("div", "div")):
        nested = "".join(f"<{inner}>{h}</{inner}>" for h in held)
        page = f"<body>{links}<{outer}><h1>Headline</h1>{nested}</{outer}>{links}<div>&copy; us</div></body>"
        assert main_text.main_text(page) == whole, (outer, inner)
    one = f"<body>{links}<article><h1>Headline</h1><div>{held[0]}</div></article>{links}</body>"
    assert main_text.main_text(one) == "Headline\n\n" + parts[0]


def test_main_text_of_pages_in_a_form_and_parts_with_ordinary_ids():
    text = "Plain words of an ordinary paragraph. " * 8
    body = f"<h1>Headline</h1><h2 id=search class=search>Search</h2><p>{text}</p><section id='related-work'><h2>Related work</h2><p>{text}</p></section>"
    want = "\n\n".join(["Headline", "Search", text.strip(), "Related work", text.strip()])
    field = "<form class=signup>E-mail <input name=a> <input name=b></form>"
    for outer in ("form id=aspnetForm", "article", "main", "div"):
        tag = outer.split()[0]
        assert main_text.main_text(f"<body><{outer}>{body}{field}</{tag}></body>") == want, outer
    assert main_text.main_text(f"<body><div class=with-menu-and-sidebar><div class=right-sidebar><main>{body}</main></div></div></body>") == want
    assert main_text.main_text(f"<body><form><nav><a href=a>A</a></nav><div>{body}</div></form></body>") == want


def test_url_rules_and_models(spark):
    rules = (url_filter.Rule("net", "/", "block"), url_filter.Rule("good.net", "/en/", "allow"))
    urls = ["http://WWW.good.net/en/x?q", "http://good.net", "https://a.net/#f", "nothing", None, "x://good.net/en"]
    urls += [f"http://site{i}.org/page/{i}" for i in range(30)] + [f"http://casino-{i}.org/win/{i}" for i in range(5)]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(6)] == [
        ("www.good.net", "/en/x", "good.net/en/"), ("good.net", "", None), ("a.net", "/", "net/"), ("", "", None), ("", "", None),
        ("good.net", "/en", "net/"),
    ]
    assert {rows[i].verdict for i in range(6, 36)} == {"allow"} and {rows[i].verdict for i in range(36, 41)} == {"block"}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_documents_stay_without_quality_labels(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some text."), (2, "other text"), (3, None)], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).count() == 3


def test_classifiers_on_unseen_texts():
    rng = random.Random(2)
    # Made-up syllable words, with a few marker words or shouted text as the thing to learn.
    word = lambda: "".join(rng.choice(["ra", "to", "mi", "ne", "so", "lu"]) for _ in range(rng.randrange(1, 5)))
    texts, toxic, good = [], [], []
    for i in range(1500):
        words = [word() for _ in range(rng.randrange(10, 60))]
        toxic.append(i % 4 == 0)
        good.append(i % 3 != 0)
        if toxic[-1]:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["gruffwick", "blastheck", "zounderby"])
        texts.append(" ".join(words) if good[-1] else " ".join(words).upper())
    model = toxicity.train(texts[:1200], [int(t) for t in toxic[:1200]])
    scorer = toxicity.Scorer(model)
    assert np.mean([(scorer.score(t) >= 0.5) == y for t, y in zip(texts[1200:], toxic[1200:])]) > 0.95
    assert 0 <= scorer.score("") <= 1
    attention = quality.train(pa.array(texts[:1200]), np.array(good[:1200], float))
    score = lambda t: np.concatenate([attention.forward(x, first)["p"] for x, first in quality.passage_features(pa.array(t, pa.string()))])
    assert np.mean((score(texts[1200:]) >= 0.7) == good[1200:]) > 0.95
    assert len(score(["", None, "x" * 100_000])) == 3
    one = quality.train(pa.array(["a", "b"]), np.ones(2))
    assert 0.5 < one.forward(*next(quality.passage_features(pa.array(["c"]))))["p"][0] < 1
