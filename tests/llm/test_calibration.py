"""Cutoffs read off labelled scores."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mercato.llm.calibration import cutoff


def _cutoff(spark, good, bad, max_loss=0.01):
    rows = spark.createDataFrame([(s, False) for s in good] + [(s, True) for s in bad], "score double, bad boolean")
    return cutoff(rows, F.col("score"), F.col("bad"), max_loss)


def test_between_good_and_bad(spark):
    assert _cutoff(spark, [0.1, 0.2, 0.3], [0.7, 0.9]) == 0.5


def test_loses_few_good_rows(spark):
    good = [i / 1000 for i in range(1000)]
    assert 0.98 < _cutoff(spark, good, [0.5, 0.995]) <= 0.995


def test_never_without_both_kinds_or_better_than_chance(spark):
    assert _cutoff(spark, [0.1], []) == _cutoff(spark, [], [0.1]) == _cutoff(spark, [], []) == math.inf
    assert _cutoff(spark, [0.5, 0.6], [0.1, None]) == math.inf
