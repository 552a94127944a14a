"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST; Polizzi, 2009).

A contour integral of (z I - A)^-1 around an interval projects any vector onto
the eigenvectors whose eigenvalues lie in it.  Quadrature turns the integral
into a few complex solves, Rayleigh-Ritz takes the eigenvectors from the
projected space, and the inertia of shifted matrices tells how many there are.
"""

from __future__ import annotations

import numpy as np

NODES = 8  # of the quadrature, on the upper half of each contour
GUARDS = 8  # vectors beyond the number of eigenvalues sought
EXACT = 1e-14  # relative to the largest entry of the matrix
_PIVOT = (1 + 17 ** 0.5) / 8  # keeps elimination stable (Bunch and Parlett, 1971)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of symmetric ``matrix`` exceed ``shift``.

    Symmetric elimination of the shifted matrix keeps its inertia: each single pivot has
    the sign of an eigenvalue, each pair of pivots stands for one of either sign.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        single = int(np.abs(np.diag(left)).argmax())
        row, column = divmod(int(np.abs(left).argmax()), len(left))
        if left[row, column] == 0:
            break
        if abs(left[single, single]) >= _PIVOT * abs(left[row, column]):
            pivots = [single]
            above += left[single, single] > 0
        else:
            pivots = [row, column]
            above += 1
        others = np.delete(np.arange(len(left)), pivots)
        across = left[np.ix_(others, pivots)]
        left = left[np.ix_(others, others)] - across @ np.linalg.solve(left[np.ix_(pivots, pivots)], across.T)
        left = (left + left.T) / 2
    return int(above)


def _intervals(matrix: np.ndarray, count: int, low: float, high: float) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside), from the top down, until ``count`` are covered.

    Intervals are halved until they hold one eigenvalue, or several too close to part.
    """
    least = 1e-12 * high
    found, open_ = [], [(low, high, eigenvalues_above(matrix, low), 0)]
    while open_ and sum(inside for *_, inside in found) < count:
        low, high, above_low, above_high = open_.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1 and high <= 2 * low or high - low <= least:
            found.append((low, high, above_low - above_high))
            continue
        middle = (low + high) / 2
        above = eigenvalues_above(matrix, middle)
        open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2 + EXACT
    at, weights = np.polynomial.legendre.leggauss(NODES)
    angles = np.pi * (at + 1) / 2
    width = min(size, count + GUARDS)
    space = np.random.default_rng(7).standard_normal((size, width))
    before = np.inf
    for turn in range(1, 41):
        projected = np.zeros_like(space)
        for angle, weight in zip(angles, weights):
            step = radius * np.exp(1j * angle)
            projected += weight / 2 * (step * np.linalg.solve((centre + step) * np.eye(size) - matrix, space)).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ turned
        nearest = np.sort(np.argsort(np.abs(values - centre))[:count])
        missed = np.abs(matrix @ space[:, nearest] - space[:, nearest] * values[nearest]).max()
        settled = missed <= EXACT or before / 2 < missed <= EXACT * size  # as far as rounding allows
        if settled and np.all(np.abs(values[nearest] - centre) <= radius + EXACT * size):
            return values[nearest], space[:, nearest]
        before = missed
        if turn % 10 == 0 and width < size:  # neighbours outside are too close: project more vectors
            width = min(size, 2 * width)
            space = np.hstack([space, np.random.default_rng(width).standard_normal((size, width - space.shape[1]))])
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues of a positive semidefinite ``matrix``, largest first.

    The eigenvectors are the rows of the second result.  Eigenvalues that rounding could have made
    out of zeros are left out.
    """
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    scaled = matrix / scale
    top = np.abs(scaled).sum(axis=1).max() * (1 + 1e-9)
    parts = [_inside(scaled, *interval)[1] for interval in _intervals(scaled, count, len(matrix) * 1e-15 * top, top)]
    basis = np.linalg.qr(np.hstack(parts))[0]  # vectors of different intervals are only nearly orthogonal
    values, turned = np.linalg.eigh(basis.T @ scaled @ basis)
    return values[::-1][:count] * scale, (basis @ turned).T[::-1][:count]
