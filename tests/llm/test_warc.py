"""Web archives: what is written comes back, and damage is noticed."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from hearth.llm import warc


def test_pages_come_back(spark, scratch):
    rng = random.Random(5)
    # Made-up pages: repeats, nothing, a line end in a URL, incompressible and long ones.
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "".join(map(chr, rng.choices(range(32, 900), k=200_000))), "", "<p>é</p>"]
    pages = [(i * 7 - 7, None if i == 3 else f"http://a.example/{i}\r\n", html) for i, html in enumerate(htmls)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(frame, f"{scratch}/all")
    data = [(i, (html or "").encode()) for i, _, html in pages]
    expected = {}
    for i, payload in data:
        holder = max(j for j, other in data if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = holder != i
        expected[i] = ("revisit" if revisit else "response", holder if revisit else None, len(payload), digest, None if revisit else True)
    found = warc.read_archives(archives).select("id", "record_type", "refers_to", "payload_bytes", "payload_digest", "intact")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert sum(r.records for r in archives.collect()) == len(pages)
    # Any tool can unpack an archive as a whole.
    with gzip.open(archives.first().path) as file:
        assert file.read().startswith(b"WARC/1.1\r\n")
    large_only = warc.read_archives(warc.write_archives(frame, f"{scratch}/large", least_bytes=1))
    assert large_only.where("payload_bytes = 0 AND record_type = 'response'").count() == 3


def test_no_pages(spark, scratch):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(frame, f"{scratch}/none")).isEmpty()


def test_damage_is_noticed():
    payload = b"made up" * 50
    sha1 = hashlib.sha1(payload).digest()
    good = warc.record(4, "u", payload, sha1, None, "2024-01-01T00:00:00Z")
    assert list(warc.read_records(io.BytesIO(good * 3)))[2][-1] is True
    other = warc.record(4, "u", payload[:-1] + b"!", sha1, None, "2024-01-01T00:00:00Z")
    assert next(warc.read_records(io.BytesIO(other)))[-1] is False
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good + good[:-20])))
    short = gzip.compress(gzip.decompress(good).replace(b"\r\nContent-Length: 4", b"\r\nContent-Length: 3", 1))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(short)))
