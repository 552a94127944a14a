"""Mined phrases against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercato.llm import phrase_mining
from mercato.llm.phrase_mining import mine_phrases


def _plainly(rows, longest, least, top):
    """The same result from a dictionary of all phrases."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {x: a for x, a in f.items() if len(x[1]) > 1 and a >= least}
    held = {(lang, w[i:i + k]) for (lang, w), b in found.items() for k in range(2, len(w))
            for i in range(len(w) - k + 1) if 2 * b >= f[lang, w[i:i + k]]}
    ranked = defaultdict(list)
    for (lang, w), a in found.items():
        if (lang, w) not in held:
            score, _, l, r = min((10**6 * a * a // (f[lang, w[:k]] * f[lang, w[k:]]), k, f[lang, w[:k]], f[lang, w[k:]])
                                 for k in range(1, len(w)))
            ranked[lang].append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, all_ in ranked.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top]))


def _rows(seed):
    rng = random.Random(seed)
    words = ["a", "B", "b", "of", "the", "New", "York", "é", "中文", "x y", "'s", "\0", "😀"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"])
                           for _ in range(rng.randint(0, 60)))
    return [(rng.choice(["en", "en", "en", "de", None, "und", ""]), text()) for _ in range(300)] + [("en", None), ("fr", ""), (None, None)]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 5, 20), (2, 1, 50)])
def test_equal_to_a_plain_count(spark, monkeypatch, longest, least, top):
    monkeypatch.setattr(phrase_mining, "STEP", 500)
    rows = _rows(longest) + [("en", "new york city " * 2000)] * 3
    df = spark.createDataFrame([(*row, "made up") for row in rows], "lang string, text string, phrase string").repartition(5)
    found = sorted(tuple(r) for r in mine_phrases(df, longest=longest, least=least, top=top).collect())
    assert found == _plainly(rows, longest, least, top)


def test_colliding_fingerprints(monkeypatch):
    texts = [text for _, text in _rows(9) if text]
    exact = _counts(phrase_mining.Block(texts, ["en"] * len(texts)))
    # With this base a word's fingerprint is the sum of its letters.
    monkeypatch.setattr(phrase_mining, "_BASE", np.uint64(1))
    monkeypatch.setattr(phrase_mining, "_INVERSE", np.uint64(1))
    mixed = texts + ["ab ba ab", "ad bc cb da"]
    assert _counts(phrase_mining.Block(texts, ["en"] * len(texts))) == exact
    found = _counts(phrase_mining.Block(mixed, ["en"] * len(mixed)))
    assert found["ab"] == 2 and found["ba"] == 1 and found["ad"] == found["bc"] == found["bc cb"] == 1


def _counts(block):
    return {text: n for p in block.phrases(3) for text, n in zip(block.texts(p.first, p.words), p.counts.tolist())}


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
