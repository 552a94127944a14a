"""Byte-pair tokens against the tokenizer library with its own split pattern."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from mercato.llm import byte_pairs
from mercato.llm.text_pieces import character_classes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain():
    """Encodes with the library alone."""
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def coder():
    with open(PATH, "rb") as file:
        return byte_pairs.BytePairs(file.read(), character_classes())


@pytest.mark.parametrize("step", [7, 50, 1_000_000])
def test_random_texts(coder, plain, monkeypatch, step):
    monkeypatch.setattr(byte_pairs, "STEP", step)
    rng = random.Random(step)
    letters = "ab S's t'rveldm'' \n\t  12٣é中😀 \x1c-!.,ßñ\0 "
    for _ in range(400):
        texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(rng.randint(0, 6))]
        ids = list(coder.encode(texts))
        assert ids == [plain(text) for text in texts]
        assert [coder.decode(i, coder.ends(i)) for i in ids] == [text.encode() for text in texts]


def test_every_character(coder, plain):
    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    assert list(coder.encode([text, "x" * 300_000, None])) == [plain(text), plain("x" * 300_000), b""]


def test_columns(spark, odd_documents, plain):
    vocabulary = byte_pairs.shared_byte_pairs(spark, PATH)
    df = odd_documents("ids", "ends")
    rows = (df.select("text", byte_pairs.encoded(F.col("text"), vocabulary).alias("tokens"))
            .select("text", "tokens.*", byte_pairs.decoded(F.col("tokens.ids"), F.col("tokens.ends"), vocabulary).alias("back")).collect())
    assert len(rows) == df.count()
    for row in rows:
        assert bytes(row.ids) == plain(row.text)
        assert bytes(row.back) == (row.text or "").encode()
        ends = np.frombuffer(row.ends, "<u8")
        assert len(ends) == len(row.ids) // 4 and (not len(ends) or ends[-1] == len(row.back))
