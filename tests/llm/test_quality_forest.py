"""Quality rules: counts against regular expressions, and the forest's verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm.quality_forest import COUNTS, IsolationForest, judge_quality, rule_counts


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = Counter(zip(words, words[1:], words[2:])), set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if seen[window] > 1:
            repeated.update((i, i + 1, i + 2))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_equal_plain_ones():
    rng = random.Random(2)
    texts = ["", " \n \n", "a b c a b c", "x y \x0b\x0c é😀", "a\r\na\r\na\na"]
    texts += ["".join(rng.choices(["a ", "b ", "c", "\n", "a b\n", "#", "é", "<p>", "\t"], k=rng.randint(1, 80))) for _ in range(300)]
    for text in texts:
        assert rule_counts(text.encode()) == _plain_counts(text), repr(text)


def test_forest_isolates_outliers():
    rng = np.random.default_rng(0)
    usual = rng.normal(size=(2000, 3))
    forest = IsolationForest(usual, trees=50, sample=256)
    scores = forest.score(np.concatenate([usual, [[9, 9, 9], [-8, 7, 0]]]))
    assert scores[-2:].min() > np.quantile(scores[:-2], 0.995)
    assert 0 < scores.min() and scores.max() < 1


@pytest.fixture()
def corpus(spark):
    """Made-up documents: plain ones, and junk full of symbols that the base rules let through."""
    rng = random.Random(4)
    letters = "etaoinshrdlu"
    word = lambda: "".join(rng.choices(letters, k=rng.randint(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(60, 200))), 1) for i in range(600)]
    rows += [(i, " ".join(word() + rng.choice(["###", "|", "$$%"]) for _ in range(100)), 0) for i in range(600, 700)]
    return (spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
            spark.createDataFrame([(i, q) for i, _, q in rows if i % 3], "doc_id long, quality int"), {i: q for i, _, q in rows})


def test_unlabelled_junk_goes_and_clean_text_stays(corpus):
    docs, labels, truth = corpus
    found = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    unlabelled = [i for i in truth if i % 3 == 0]
    assert np.mean([found[i] for i in unlabelled if truth[i]]) >= 0.97
    assert np.mean([found[i] for i in unlabelled if not truth[i]]) <= 0.1


def test_without_labels_only_base_rules_decide(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in judge_quality(corpus[0], none).collect())


def test_odd_rows(spark, odd_documents):
    docs = odd_documents("kept", "anomaly", "_counts")
    labels = spark.createDataFrame([(1, None), (None, 1), (8, 1), (8, 1), (6, 0)], "doc_id long, quality int")
    found = judge_quality(docs, labels).collect()
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row[c] for c in COUNTS) == _plain_counts(row.text or "") if len(row.text or "") < 10_000 else True
        assert not row.kept if row.base_failed else True
    assert {r.base_failed for r in found if not (r.text or "").strip()} == {True}
    assert judge_quality(odd_documents(empty=True), labels).collect() == []
