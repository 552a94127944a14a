"""Whitening of embeddings: their strongest components, decorrelated and of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.contour_eigen import largest_eigenpairs
from mercato.llm.frames import given, stored

STEPS = 256  # to which one unit of an embedding is rounded down
_LONG = 2.0 ** 63


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors of a table have in common; all of it bounded by their dimension."""

    count: int
    sums: list[int]
    variances: np.ndarray  # of the components, largest first
    components: np.ndarray  # a unit vector in each row
    explained: np.ndarray  # share of each component in the total variance
    identity_error: float | None  # how far the whitened covariance is from the identity


def rounded(vector: Column) -> Column:
    """``vector`` in whole steps; NULL if it is NULL or empty or an entry is NULL, not finite or beyond 64 bits."""
    scaled = F.transform(vector, lambda c: c.cast("double") * STEPS)
    fits = F.forall(scaled, lambda c: F.coalesce((c >= -_LONG) & (c < _LONG), F.lit(False)))
    return F.when(fits & (F.size(vector) > 0), F.transform(scaled, lambda c: F.floor(c)))


def _rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _totals(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many rows ``vectors`` has, and the exact sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _rows(batch.column(0))
                # The halves of 64-bit numbers cannot overflow when summed.
                sums = ((x >> 32).sum(axis=0).astype(object) << 32) + (x & 0xFFFFFFFF).sum(axis=0).astype(object)
                yield pa.record_batch([pa.array(range(len(sums))), pa.array([len(x)] * len(sums)),
                                       pa.array(map(Decimal, sums), pa.decimal128(38, 0))], names=["at", "n", "total"])

    found = (vectors.mapInArrow(partial, "at long, n long, total decimal(38,0)")
             .groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect())
    return (found[0].n if found else 0), [int(row.total) for row in found]


def _covariance(vectors: DataFrame, count: int, mean: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of ``vectors`` around ``mean``, with divisor ``count``; with ``turn``, that of their projections.

    Each task sums up its own products, so only square matrices of that dimension are sent.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = _rows(batch.column(0)) - mean
                x = x if turn is None else x @ turn
                total = total + x.T @ x
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], names=["at", "total"])

    found = (vectors.mapInArrow(partial, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
             .orderBy("at").toPandas()["total"].to_numpy())
    size = round(len(found) ** 0.5)
    return found.reshape(size, size) / count


def _scales(fit: Whitening) -> np.ndarray:
    """Matrix that turns centred vectors into whitened ones."""
    return (fit.components / np.sqrt(fit.variances)[:, None]).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit to the rows of ``vectors``, which has one column of whole-number vectors of one length."""
    count, sums = _totals(vectors)
    if not count:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), None)
    mean = np.array([total / count for total in sums])
    covariance = _covariance(vectors, count, mean)
    variances, found = largest_eigenpairs(covariance, components)
    fit = Whitening(count, sums, variances, found, variances / np.trace(covariance) if len(variances) else variances, None)
    if not len(variances):
        return fit
    error = np.abs(_covariance(vectors, count, mean, _scales(fit)) - np.eye(len(variances))).max()
    return Whitening(count, sums, variances, found, fit.explained, float(error))


def whiten(df: DataFrame, vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """A row for each row of ``df`` and each of the strongest ``components`` of its vectors.

    Adds ``component`` (from 1), ``whitened``, ``explained`` (the component's share of the variance),
    ``deviation`` (the vector's squared distance from the mean, times the square of ``n``; NULL beyond
    38 digits), ``n`` (distinct vectors, to which all is fitted) and ``identity_error``.  Columns
    of ``df`` with these names give way.

    Vectors count in steps of 1/256.  Rows are left out if their vector is NULL or empty, has an entry that is NULL
    or not finite, or differs in length from most.  Repeated vectors count once in the fit, and all their
    rows are returned.  Fewer components come back where the vectors vary in fewer directions: none for
    a single vector or an empty table.
    """
    rows = df.select(given(df), rounded(F.col(vector_col)).alias("x")).filter("x is not null")
    distinct = stored(rows.select("x").distinct(), "vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    same_length = F.size("x") == (usual.size if usual else 0)
    fit = fit_whitening(distinct.filter(same_length), components)
    mean, scales = np.array([total / max(fit.count, 1) for total in fit.sums]), _scales(fit) if len(fit.variances) else None

    @F.arrow_udf("array<double>")
    def projected(vectors: pa.Array) -> pa.Array:
        found = (_rows(vectors) - mean) @ scales if len(vectors) and scales is not None else np.zeros((len(vectors), 0))
        return pa.array(list(found), pa.list_(pa.float64()))

    whole = "decimal(38,0)"
    sums = F.array(*[F.lit(Decimal(total)).cast(whole) for total in fit.sums]).cast(f"array<{whole}>")
    apart = F.zip_with("x", sums, lambda x, total: F.try_subtract(
        F.try_multiply(x.cast("decimal(19,0)"), F.lit(fit.count).cast("decimal(19,0)")), total).cast(whole))
    deviation = F.aggregate(apart, F.lit(0).cast(whole), lambda total, d: F.try_add(total, F.try_multiply(d, d)).cast(whole))
    result = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    known = [c for c in df.columns if c not in result]
    return (rows.filter(same_length)
            .select("given", deviation.alias("deviation"), projected("x").alias("all"))
            .select("given", "deviation", F.posexplode("all").alias("at", "whitened"))
            .select(*[F.col("given").getField(c).alias(c) for c in known], (F.col("at") + 1).alias("component"),
                    F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>"), F.col("at") + 1).alias("explained"),
                    F.lit(fit.identity_error).cast("double").alias("identity_error")))
