"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from mercato.llm import decontamination
from mercato.llm.decontamination import PassageFinder, find_benchmark_passages, hit_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def _plain(text, items, size):
    """(words, hit words, items found, spans) by comparing windows word by word."""
    found = [(m[0], m.start(), m.end()) for m in WORD.finditer(_lower(text or ""))]
    words = [w for w, _, _ in found]
    hit, owners = set(), set()
    for item, body in items:
        own = WORD.findall(_lower(body or ""))
        for at in range(max(1, len(own) - size + 1) if own else 0):
            part = own[at:at + size]
            for start in range(len(words) - len(part) + 1):
                if words[start:start + len(part)] == part:
                    hit.update(range(start, start + len(part)))
                    owners.add(item)
    spans = []
    for i in sorted(hit):
        if i - 1 in hit:
            spans[-1][1] = found[i][2]
        else:
            spans.append([found[i][1], found[i][2]])
    return len(words), len(hit), sorted(owners), [tuple(s) for s in spans]


def _corpus():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "B", "c1", "É", "中文", "dd"])
    items = [(f"i{n}", " ".join(word() for _ in range(rng.randint(1, 14)))) for n in range(30)]
    items += [("blank", " .,; "), ("twice", "a b a b a b a b a b a b a b"), ("twice2", "a b a b a b a b a b a b a b"), ("empty", "")]
    docs = [""] + [rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.randint(0, 60))) for _ in range(60)]
    docs += [f"x-{body.upper()}!" for _, body in items] + ["A b-a_b A b,a b a b  a b ab a b a b a b a b a b a b 😀 a"]
    return items, docs


@pytest.mark.parametrize("block", [400_000, 60])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)  # the small one makes several automata
    items, docs = _corpus()
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id string, text string"), window=4)
    for row in found.collect():
        got = (row.n_words, row.n_hit, row["items"], [(s.start, s.end) for s in row.spans])
        assert got == _plain(docs[row.doc_id], items, 4), docs[row.doc_id]


def test_large_benchmark_needs_one_pass(spark):
    """Several automata of real size: every item is found, and the documents are read once."""
    word = lambda item, at: f"w{(item * 7919 + at * 104729) % 1_000_003}"
    items = [(f"i{n:05}", " ".join(word(n, at) for at in range(40))) for n in range(4000)]
    assert sum(len(text) for _, text in items) > 2 * decontamination.BLOCK_BYTES
    texts = [(n, f"start {text[:200].upper()} end") for n, (_, text) in enumerate(items)] + [(-1, "start and end"), (-2, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = {r.doc_id: r["items"] for r in found.collect()}
    assert got == {n: [item] for n, (item, _) in enumerate(items)} | {-1: [], -2: []}


def test_spans_point_into_the_original():
    text = "Olá! 😀 (What is\tthe CAPITAL of France?) Paris."
    finder = PassageFinder([("q", b"what is the capital of france")])
    size, hit, items = finder.find(text.encode())
    (span,) = hit_spans(text.encode(), hit)
    assert (size, items) == (9, {"q"})
    assert text[span["start"]:span["end"]] == "What is\tthe CAPITAL of France"


def test_odd_rows(spark, odd_documents):
    docs = odd_documents("n_words", "items", "_found")
    odd_items = [(None, "a plain text"), ("none", None), ("empty", ""), ("1", "a plain text"), ("1", "a plain text"), ("2", "word " * 30)]
    found = find_benchmark_passages(docs, spark.createDataFrame(odd_items, "item_id string, text string")).collect()
    assert len(found) == docs.count()
    assert {(r.n_words, r.n_hit, tuple(r["items"])) for r in found if not (r.text or "").strip()} == {(0, 0, ())}
    assert {tuple(r["items"]) for r in found if r.text == "A plain text."} == {("1",)}
    assert {r.n_hit for r in found if r.doc_id == 6} == {200_000}
    none = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in find_benchmark_passages(docs, none).collect()} == {0}
    assert find_benchmark_passages(odd_documents(empty=True), none).collect() == []
