"""The jobs over whole tables, on small tables with nulls, repeats and odd rows."""

import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm import queries


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, odd, texts):
    rows = queries.document_personal_data(spark, odd).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        spans = {k: [m.span() for m in re.finditer(p, text) if valid(m[0])] for k, (p, valid) in KINDS.items()}
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(len(spans[k]) for k in KINDS)
        ordered = sorted((start, place, end, kind) for place, kind in enumerate(KINDS) for start, end in spans[kind])
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in ordered)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_licences(spark, odd, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row in queries.document_licences(spark, odd).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (i, i + len(p.split()) - 1, label) for p, label in phrases.items()
            for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        ]
        starts = [i for i, *_ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for *_, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_url_rules(spark, odd):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    rows = queries.page_url_verdicts(spark, odd).collect()
    assert len(rows) == len(urls)
    for row in rows:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == rules[rule] if rule else row.verdict in ("allow", "block")


@pytest.mark.parametrize(("job", "folds", "fold", "least"), [(queries.document_quality, 4, 2, 0.7), (queries.document_toxicity, 5, 0, 0.5)])
def test_classifiers(spark, odd, texts, job, folds, fold, least):
    rows = job(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= least)


def test_token_digests(spark, odd, texts):
    for row in queries.document_token_digests(spark, odd).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert (row.n_tokens == 0) == (texts[row.doc_id] == "")


@pytest.mark.parametrize(("job", "table", "key"), [
    (queries.page_main_texts, "pages", "page_id"), (queries.page_archive_records, "pages", "page_id"),
    (queries.document_near_copies, "documents", "doc_id"), (queries.document_token_alignment, "documents", "doc_id"),
    (queries.embedding_near_copies, "embeddings", "vec_id"),
])
def test_one_row_for_each_row(spark, odd, job, table, key):
    ids = sorted(r[0] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(key).collect())
    assert sorted(r[0] for r in job(spark, odd).select(key).collect()) == ids


def test_rankings(spark, odd):
    found = queries.benchmark_rankings(spark, odd).groupBy("item_id").agg(F.max("rank").alias("last"), F.count("*").alias("n"))
    assert 0 < found.where("last = n AND n <= 20").count() == found.count()


def test_pipeline_from_documents_to_tokens(spark, odd, texts):
    stages = [name for name, _ in corpus_pipeline.STAGES]
    assert stages == ["quality", "near copies", "benchmark leaks", "personal data", "tokens"]
    rows = corpus_pipeline.run(spark, odd).select("doc_id", "text", "decoded", "n_tokens", "token_ids").collect()
    assert 0 < len(rows) < len(texts)
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, odd).collect()}
    for row in rows:
        assert row.decoded == (row.text or "") and row.n_tokens == len(row.token_ids)
        assert row.doc_id not in leaks and not re.search(KINDS["email"][0], row.decoded)
