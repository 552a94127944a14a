"""Secrets: strong kinds against regular expressions, weak ones against their neighbours.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from mercato.llm.credential_links import BASE_KINDS, find_credentials, redacted

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _strong(text):
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def _spans(rows):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in rows}


def _found(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return _spans(find_credentials(docs, **options).collect())


def test_strong_kinds_equal_plain_search(spark):
    rng = random.Random(6)
    pieces = ["password", "PassWord", "api_key", "APIKEY", "token", '"', "'", " ", ":", "=", "  ", "abcd", "1234567", "AKIA", "AKIAABCDEFGH1234",
              "0123456789abcdef", "f" * 16, "é", "😀", "\n", "secret=", "x.y/z-", "ſecret=12345678", "toKen=12345678"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)]
    texts += ["", "password=" + "a" * 100_000, "é" * 50_000 + "token: 'abcdefgh'"]
    for at, spans in _found(spark, texts).items():
        assert [s for s in spans if s[0] in BASE_KINDS] == _strong(texts[at]), texts[at]


def test_weak_parts_count_only_together(spark):
    key, user, host = "Zx9Qm2Lk8Vb4Nc7Tr1Yp5", "login: maria", "endpoint=db.example.org"
    found = _found(spark, [key, user, host, f"{user} {host}", f"{user}, {key}", f"{host} {key}", f"{user} {host} {key}",
                           f"{user} {' ' * 400} {key}", f"password=hunter2hunter2 {user}", f"{user}{' ' * 190}{key}"])
    kinds = {at: [kind for kind, _, _ in spans] for at, spans in found.items()}
    assert [kinds[i] for i in range(4)] == [[], [], [], []]  # alone, or two parts that don't open anything
    assert kinds[4] == ["account", "keylike"]
    assert kinds[5] == ["endpoint", "keylike"]
    assert kinds[6] == ["account", "endpoint", "keylike"]
    assert kinds[7] == []
    assert kinds[8] == ["assign", "account"]
    assert kinds[9] == ["account", "keylike"]


def test_redacted(spark):
    texts = ["a password=hunter2hunter2, b", "no secret", "é😀 AKIAABCDEFGH12345", "token=AKIAABCDEFGH12345 x", None]
    docs = find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    clean = {r.doc_id: r.clean for r in docs.select("doc_id", redacted(F.col("text"), F.col("secrets")).alias("clean")).collect()}
    assert clean == {0: "a [secret], b", 1: "no secret", 2: "é😀 [secret]", 3: "[secret] x", 4: None}


def test_odd_rows(spark, odd_documents):
    docs = odd_documents("secrets", "_row", "_spans", "_matches")
    found = find_credentials(docs).collect()
    assert len(found) == docs.count()
    assert all(r.secrets == [] for r in found)
    assert find_credentials(odd_documents(empty=True)).collect() == []
    many = "user=abc key Zx9Qm2Lk8Vb4Nc7Tr1Yp5 " * 5000
    (row,) = find_credentials(spark.createDataFrame([(1, many)], "doc_id long, text string")).collect()
    assert len(row.secrets) == 10_000
