"""Rows that every text operator has to cope with."""

from __future__ import annotations

import os

import pytest

from mercato.llm.tokenizing import shared_tokenizer


@pytest.fixture(scope="session")
def odd_documents(spark):
    """A function that gives documents with NULLs, repeats and extremes, and extra columns named as told."""
    rows = [
        (1, "A plain text."), (1, "A plain text."),  # the same row twice
        (2, "A plain text."),  # the same text again
        (1, "Another text with the same id."),
        (3, None), (4, ""), (5, " \n\t "),
        (None, "A text without an id."), (None, None),
        (6, "word " * 200_000), (7, "x" * 500_000), (8, "é€😀 ñandú 中文 " * 30), (-9, "a\nb\r\nc\n\na\n"),
    ]

    def build(*names: str, empty: bool = False):
        extra = "".join(f", `{n}` string" for n in names)
        found = [] if empty else [row + ("made up",) * len(names) for row in rows]
        return spark.createDataFrame(found, f"doc_id long, text string{extra}").repartition(3)

    return build


@pytest.fixture(scope="session")
def tokenizer(spark):
    return shared_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
