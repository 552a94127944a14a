"""Cutoffs for scores, read off labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cutoff(rows: DataFrame, score: Column, bad: Column, max_loss: float, steps: int = 1000) -> float:
    """The score from which on rows count as bad.

    Among cutoffs that hit at most ``max_loss`` of the good rows, the one that best
    tells good from bad (share of bad hit minus share of good hit), halfway to the next
    lower score seen.  Infinite if no cutoff does better than chance, as without rows
    of either kind.  All rows are counted, in steps of 1 / ``steps``.
    """
    step = F.floor(score * steps)
    seen = (rows.groupBy(step.alias("step")).agg(F.count_if(bad).alias("bad"), F.count_if(~bad).alias("good"))
            .filter("step is not null").orderBy(F.desc("step")).toPandas())
    if not len(seen) or not seen["bad"].sum() or not seen["good"].sum():
        return float("inf")
    lost = seen["good"].cumsum() / seen["good"].sum()
    gain = np.where(lost <= max_loss, seen["bad"].cumsum() / seen["bad"].sum() - lost, 0)
    if gain.max() <= 0:
        return float("inf")
    found = int(gain.argmax())
    return float(seen["step"][found:found + 2].mean()) / steps
