"""Toxicity: disguised words are restored, and labels are learned through the disguise."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from mercato.llm import toxicity
from mercato.llm.toxicity import decode, letter_counts, plain_words, restored_words, score_toxicity, word_counts, written_words

NASTY = ["grumbler", "blister", "snotface", "wretched"]  # made-up insults


def _sentence(rng, words):
    return " ".join(rng.choices(words, k=rng.randint(20, 40)))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(9)
    syllables = ["ta", "re", "mi", "no", "lu", "est", "ing", "or", "and", "ver"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(400)]


def _disguised(rng, word):
    kind = rng.randrange(4)
    if kind == 0:
        return word.translate(str.maketrans("aeiost", "431057"))
    if kind == 1:
        at = rng.randrange(1, len(word))
        return word[:at] + word[at - 1] * 4 + word[at:]
    return " ".join(word) if kind == 2 else word.replace(word[2], word[2] + ".", 1)


def _corpus(vocabulary, size=1500):
    rng = random.Random(10)
    rows = []
    for i in range(size):
        toxic = i % 6 == 0
        words = _sentence(rng, vocabulary)
        if toxic:
            words += " " + " ".join(_disguised(rng, rng.choice(NASTY)) if rng.random() < 0.5 else rng.choice(NASTY) for _ in range(4))
        rows.append((i, words, int(toxic)))
    return rows


def _read(spark, words, texts):
    """The plain words of each of ``texts``, in a corpus of sentences from ``words``."""
    rng = random.Random(1)
    corpus = [(_sentence(rng, words),) for _ in range(500)] + [(t,) for t in texts]
    restored = {r.seen: r.words for r in restored_words(spark.createDataFrame(corpus, "text string")).collect()}
    return {t: plain_words(written_words(t), restored) for t in texts}


def test_restores_disguised_words(spark, vocabulary):
    disguised = ("wr3tch3d", "wretcheddddd", "WRETCHED!!", "w.r.e.t.c.h.e.d", "w r e t c h e d", "wreeeetched", "wretched")
    for seen, words in _read(spark, vocabulary + 5 * NASTY, [f"ta {seen} re" for seen in disguised] + [""]).items():
        assert "wretched" in words if seen else words == set(), seen


def test_spaced_words_are_told_apart(spark, vocabulary):
    spaced = ("a w r e t c h e d", "w r e t c h e d.", "w r e t c h e d, re", "(w r 3 t c h e d)", "b l i s t e r w r e t c h e d!")
    found = _read(spark, vocabulary + ["a"] * 20 + 5 * NASTY, [f"ta {seen}" for seen in spaced])
    for seen, words in found.items():
        assert "wretched" in words, seen
    assert "blister" in found["ta b l i s t e r w r e t c h e d!"]


def test_every_unusual_word_is_decoded(spark, vocabulary):
    # Made-up insults, and ways to write them.
    written = {"mudha$$": "mudhass", "wrettched": "wretched", "snotfacce": "snotface", "wretched$$$": "wretched", "wrettched!!": "wretched",
               "".join(10 * c for c in "wretched"): "wretched", "-".join(3 * c + "--" for c in "snotface"): "snotface"}
    found = _read(spark, vocabulary + 5 * NASTY + 5 * ["mudhass"], list(written))
    for seen, word in written.items():
        assert found[seen] == {word}, seen


def test_letters_are_counted_exactly_in_any_script(spark):
    # Made-up words of two letters each: far more different sequences than a table of fixed size tells apart.
    words = [chr(0x4E00 + i) + chr(0xAC00 + j) for i in range(600) for j in range(600)]
    texts = [" ".join(words[at:at + 1000]) for at in range(0, len(words), 1000)] + ["abc abd", "ÀB", None, ""]
    counts = letter_counts(word_counts(spark.createDataFrame([(t,) for t in texts], "text string")))
    assert counts.filter("char_length(letters) = 3").groupBy("n").count().orderBy("n").collect()[0]["count"] > 2 * len(words)
    found = {r.letters: r.n for r in counts.filter("letters rlike '[a-zà]' or letters = '  '").collect()}
    assert found == {"  ": len(words) + 3, "  a": 2, " a": 2, " ab": 2, "ab": 2, "abc": 1, "abd": 1, "bc": 1, "bc ": 1, "bd": 1, "bd ": 1,
                     "  à": 1, " à": 1, " àb": 1, "àb": 1, "àb ": 1}


def test_words_are_counted_across_batches(spark):
    docs = spark.createDataFrame([("ta, re ta",), ("(TA) r e m i",), (None,), ("taaaaaaa",)], "text string").coalesce(1)
    for rows in ("1", "1000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
        found = {r.seen: r.n for r in word_counts(docs).collect()}
        assert found == {"ta": 3, "re": 1, "r": 1, "e": 1, "m": 1, "i": 1, "r e m i": 1, "taaa": 1}


def test_runs_are_those_of_a_search_through_the_whole_text():
    rng = random.Random(2)
    signs = "aabé1中 $!*.-,()\"'\n\t\u00a0\u2003    "
    seen = 0
    for _ in range(30_000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
        plain = [" ".join(toxicity._NEXT.findall(run[0])) for run in toxicity._SPACED.finditer(text)]
        plain = [run for run in plain if sum(c.isalnum() for c in run) > 1]
        assert [run for run in toxicity._runs(text) if sum(c.isalnum() for c in run) > 1] == plain, repr(text)
        seen += len(plain)
    assert seen > 1000


def test_unseen_labels_are_predicted(spark, vocabulary):
    rows = _corpus(vocabulary)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, labels).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]
    assert np.mean(right) >= 0.98


def test_disguises_beyond_what_executors_hold(spark, vocabulary, monkeypatch):
    rows = _corpus(vocabulary)
    docs = spark.createDataFrame([(*r[:2], "made up") for r in rows] + [(0, None, "made up")], "doc_id long, text string, row string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5], "doc_id long, toxic int")
    held = sorted(map(tuple, score_toxicity(docs, labels).fillna("").collect()))
    monkeypatch.setattr(toxicity, "DISGUISES", 0)
    monkeypatch.setattr(toxicity, "HELD_LETTERS", 0)
    assert sorted(map(tuple, score_toxicity(docs, labels).fillna("").collect())) == held


def test_decoding_against_every_reading():
    """The decoder's costs must be the least over all ways to read a short word."""
    rng = random.Random(4)
    letters = {}
    count = lambda of: letters.setdefault(of, rng.randint(0, 50))
    for seen in ("1d", "b@d", "$a", "aa", "a-b", "4.1", "s1l", "ee3", "x!", "*a"):
        readings = _readings(seen, count)
        assert decode(seen, count) in {text for text, cost in readings.items() if cost < min(readings.values()) + 1e-9}, seen
        asked = set()
        decode(seen, lambda of: asked.add(of) or 0)
        assert asked <= toxicity._letters_needed(seen)


def _readings(seen, count):
    """The least cost of each plain text that ``seen`` may stand for, by trying all."""
    follows = lambda state, c: math.log((count(state) + 0.1 * toxicity.LETTERS) / (count(state + c) + 0.1))
    end = len(seen.rstrip("!*+|"))
    found = {}

    def read(at, text, paid):
        state = ("  " + text)[-2:]
        if at == len(seen):
            found[text] = min(found.get(text, math.inf), paid + follows(state, " "))
            return
        c, last = seen[at], seen[at - 1] if at else ""
        for option in toxicity.LOOK_ALIKES.get(c, ""):
            read(at + 1, text + option, paid + toxicity.ALIKE_COST + follows(state, option))
        if c.isalpha():
            read(at + 1, text + c, paid + follows(state, c))
        if c == last or not c.isalpha():
            read(at + 1, text, paid + (toxicity.REPEAT_COST if c == last else
                                       toxicity.SEPARATOR_COST if c in ".-_" or at >= end else toxicity.FILLER_COST))

    read(0, "", 0.0)
    return found


def test_odd_rows(spark, odd_documents):
    docs = odd_documents("toxicity", "_id", "_toxic", "_text")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None), (8, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        found = score_toxicity(docs, known).collect()
        assert len(found) == docs.count()
        assert all(0 <= r.toxicity <= 1 for r in found)
        assert len({r.toxicity for r in found if not (r.text or "").strip()}) == 1
    assert score_toxicity(odd_documents(empty=True), labels).collect() == []
