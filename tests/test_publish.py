"""Table versions: a failed check or an unfinished write never replaces a table."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from mercato.operators.publish import complete_versions, publish, read_table, table_path
from mercato.plans.quality import assert_unique


def test_new_version_replaces_old(spark, tmp_path):
    root = str(tmp_path)
    publish(spark.createDataFrame([(1,)], "k int"), root, "silver", "t", "20260101T000000-a")
    publish(spark.createDataFrame([(2,), (3,)], "k int"), root, "silver", "t", "20260102T000000-b")
    assert sorted(r.k for r in read_table(spark, root, "silver", "t").collect()) == [2, 3]


def test_failed_check_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path)
    publish(spark.createDataFrame([(1,)], "k int"), root, "gold", "d", "20260101T000000-a")
    repeated = spark.createDataFrame([(1,), (1,)], "k int")
    with pytest.raises(ValueError):
        publish(repeated, root, "gold", "d", "20260102T000000-b",
                check=lambda staged: assert_unique(staged, ["k"], "d"))
    assert complete_versions(spark, table_path(root, "gold", "d")) == ["v=20260101T000000-a"]
    assert [r.k for r in read_table(spark, root, "gold", "d").collect()] == [1]


def test_unfinished_write_is_ignored(spark, tmp_path):
    root = str(tmp_path)
    publish(spark.createDataFrame([(1,)], "k int"), root, "silver", "u", "20260101T000000-a")
    # A version folder without Spark's commit marker, as a stopped job leaves it.
    broken = tmp_path / "silver" / "u" / "v=20260102T000000-b"
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert [r.k for r in read_table(spark, root, "silver", "u").collect()] == [1]


def test_ids_are_stored_in_less_than_their_length(spark, tmp_path):
    path = publish(spark.range(5000).selectExpr("md5(string(id)) AS id").coalesce(1), str(tmp_path), "silver", "t")
    column = pq.ParquetFile(glob.glob(f"{path}/*.parquet")[0]).metadata.row_group(0).column(0)
    assert column.total_compressed_size < 0.7 * 32 * 5000


def test_repeated_keys_are_named(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 1), (None, 1), ("b", None)], "k string, n int")
    with pytest.raises(ValueError, match="'k': None, 'n': 1, 'occurrences': 2"):
        assert_unique(rows, ["k", "n"], "t")
    assert_unique(rows.distinct(), ["k", "n"], "t")
