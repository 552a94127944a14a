"""The pipeline: each stage's decisions take effect, on sound and on odd documents."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_on_the_small_tables(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        out = stage(spark, docs, sf0001)
        if number < len(STAGES) - 1:
            assert out.columns == docs.columns == COLUMNS
        out.write.parquet(str(tmp_path / str(number)))
        left = spark.read.parquet(str(tmp_path / str(number)))
        assert left.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        assert 0 < left.count() <= docs.count()
        assert left.count() == left.select("doc_id").distinct().count()
        docs = left
    assert run(spark, sf0001).count() == docs.count()


@pytest.fixture()
def small_tables(spark, tmp_path):
    """Made-up labels and benchmark."""
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    question = "what is the name of the large river that flows through the old town"
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), question


def test_decisions_take_effect(spark, small_tables):
    folder, question = small_tables
    plain = lambda start: " ".join(f"word{i}" for i in range(start, start + 90))
    rows = [(1, plain(0)), (2, plain(0)), (3, "too short"), (4, plain(200) + " " + question), (5, plain(400) + " password=hunter2hunter2"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found == {1: plain(0), 5: plain(400) + " [secret]"}


def test_odd_rows(spark, small_tables, odd_documents):
    folder, _ = small_tables
    docs = odd_documents("kept", "document", "id", "items", "secrets", "bucket")
    for name, stage in STAGES:
        found = stage(spark, docs, folder)
        assert found.count() <= docs.count()
        assert stage(spark, odd_documents("kept", "document", empty=True), folder).count() == 0
    assert [name for name, _ in STAGES] == ["quality rules", "near duplicates", "decontamination", "secret scan", "packing"]
