"""Token files: blocks and whole folders come back as they were written."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mercato.llm.token_blocks import decode_block, encode_block, read_token_blocks, write_token_blocks
from mercato.llm.tokenizing import WordEncoder


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), min_size=1, max_size=300), st.sampled_from([0.0, 0.5, 0.95, 1.0]))
def test_block_round_trip(ids, share):
    data = encode_block(np.array(ids, "<u4"), share)
    assert decode_block(b"x" * 7 + data, 7).tolist() == ids


def test_outliers_do_not_widen_a_block():
    ids = np.arange(4096, dtype="<u4") % 200
    plain = len(encode_block(ids))
    ids[::100] = 4_000_000_000
    assert len(encode_block(ids)) <= plain + 8 * 41


@pytest.fixture(scope="module")
def plain_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_one_by_one_give_the_ids_of_the_whole_text(plain_tokenizer):
    texts = ["", " ", "a  b", "It's\ta test.\r\nNew line 　 x\x0b\x0cy", "don't stop—now… 3.14 #tag @me http://a.b/c?d=e",
             "é é İ ſ ß 中文字 日本語 😀👍🏽", " lead and trail ", "\n\n\n", "a\x00b \x1f c​d﻿ e", "ﬁne ½ Ⅷ"]
    texts += ["Plain WORDS, plain words. (plain) plain's, PLAIN' unbelievablyplain!?", " ".join(texts)]
    encoder = WordEncoder(plain_tokenizer.to_str(), max_words=5, step=50)
    for ids, text in zip(encoder.encode(texts), texts):
        assert np.frombuffer(ids, "<u4").tolist() == _plain_ids(plain_tokenizer, text), repr(text)
    for text in texts:  # again, after words have been forgotten
        assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == _plain_ids(plain_tokenizer, text)


def test_tokenizer_with_rules_for_plain_words_is_asked_for_each():
    from tokenizers import Regex, models, normalizers, pre_tokenizers

    whole = Tokenizer(models.WordLevel({"?": 0, "ab": 1, "b": 2, ",": 3, "a": 4}, unk_token="?"))
    assert WordEncoder(whole.to_str()).fold is None  # "ab," is one unknown word
    whole.pre_tokenizer = pre_tokenizers.Split(Regex("[a-z]+"), "isolated")
    whole.normalizer = normalizers.Replace("a", "")
    encoder = WordEncoder(whole.to_str())
    assert encoder.fold is None
    assert np.frombuffer(next(encoder.encode(["ab b"])), "<u4").tolist() == [2, 2]


def test_files_round_trip(spark, odd_documents, tokenizer, plain_tokenizer, tmp_path):
    docs = odd_documents("start", "ids")
    write_token_blocks(docs, str(tmp_path / "tokens"), tokenizer, files=4)
    found = sorted(read_token_blocks(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == [None, None, -9, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    start = 0
    texts = {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, []).append(_plain_ids(plain_tokenizer, row.text) + [1])
    for row in found:
        assert row.start == start and row.n_tokens == len(row["ids"])
        assert row.ids_crc32 == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        texts[row.id].remove(row["ids"])
        start += row.n_tokens
    assert not any(texts.values())


def test_empty_table(spark, odd_documents, tokenizer, tmp_path):
    write_token_blocks(odd_documents(empty=True), str(tmp_path / "tokens"), tokenizer, files=2)
    assert read_token_blocks(spark, str(tmp_path / "tokens")).collect() == []
