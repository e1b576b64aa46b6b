"""Leading eigenpairs of a symmetric matrix by contour integration.

A contour around an interval of the real line turns the resolvent of the matrix into a
projector on the eigenvectors whose eigenvalues lie inside.  Its quadrature takes a few
solves with complex shifts, a Rayleigh-Ritz step extracts the pairs, and both repeat until
the residuals are as small as rounding allows.  How many pairs an interval must give is
known from the inertia of the shifted matrix, so that none can be missed.

The matrices here are covariances: their size is the length of a vector, whatever the
number of vectors.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues looked for inside one contour.
PER_INTERVAL = 16
#: Quadrature nodes on the upper half of a contour; the lower half is its mirror image.
NODES = 8
ITERATIONS = 60

# Where an interval is cut: off its middle, as round numbers are likelier eigenvalues.
_CUT = 0.4837
# Above this ratio a single diagonal entry is a stable pivot, below it a pair of rows is.
_PIVOT = (1 + 17**0.5) / 8


class MissedEigenvalue(ArithmeticError):
    """An interval gave fewer or more eigenpairs than its inertia counts."""


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` exceed ``shift``: the positive pivots of a
    symmetric elimination with complete pivoting."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        beside = np.abs(rest)
        np.fill_diagonal(beside, 0)
        one, pair = int(diagonal.argmax()), np.unravel_index(int(beside.argmax()), beside.shape)
        if diagonal[one] == 0 and beside[pair] == 0:
            break
        single = diagonal[one] >= _PIVOT * beside[pair]
        # A pair is only taken if its determinant is negative: one pivot of either sign.
        positive += int(rest[one, one] > 0) if single else 1
        pivot = [one] if single else list(pair)
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        link = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - link @ np.linalg.solve(rest[np.ix_(pivot, pivot)], link.T)
    return positive


def _intervals(matrix: np.ndarray, low: float, high: float, inside: int) -> list[tuple[float, float, int]]:
    """``(low, high]`` cut until each interval holds few eigenvalues, with their number."""
    middle = low + _CUT * (high - low)
    if inside <= PER_INTERVAL or high - low <= 1e-12 * abs(high):
        return [(low, high, inside)] if inside else []
    upper = eigenvalues_above(matrix, middle) - eigenvalues_above(matrix, high)
    return _intervals(matrix, low, middle, inside - upper) + _intervals(matrix, middle, high, upper)


def _inside(matrix: np.ndarray, low: float, high: float, inside: int, seed: int) -> np.ndarray:
    """Eigenvectors of the ``inside`` eigenvalues in ``(low, high]``, as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    around = radius * np.exp(1j * np.pi * (nodes + 1) / 2)
    inverses = [np.linalg.inv((centre + z) * np.eye(size) - matrix) for z in around]
    basis = np.random.default_rng(seed).normal(size=(size, min(size, 2 * inside + 8)))
    slack = 3e-15 * scale * size
    found = np.empty((size, 0))
    for _ in range(ITERATIONS):
        basis = sum(w / 2 * (z * (inverse @ basis)).real for w, z, inverse in zip(weights, around, inverses))
        basis, _ = np.linalg.qr(basis)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        exact = np.linalg.norm(matrix @ basis - basis * values, axis=0) <= slack
        found = basis[:, exact & (values > low) & (values <= high)]
        if found.shape[1] == inside:
            return found
    raise MissedEigenvalue(f"{found.shape[1]} of {inside} eigenvalues found between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive semidefinite ``matrix``, falling, and
    their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero do not count, so fewer pairs may come
    back.  Equal eigenvalues get some orthogonal set of vectors.
    """
    high = float(np.abs(matrix).sum(1).max()) * (1 + 1e-9) if len(matrix) else 0.0
    if high == 0:
        return np.empty(0), np.empty((len(matrix), 0))
    low, upper = high * len(matrix) * 1e-12, high
    inside = eigenvalues_above(matrix, low)
    k = min(k, inside)
    # The highest cut with at least k eigenvalues above it, in the middle of a gap if there is one.
    while inside > k and upper - low > 1e-12 * high:
        middle = low + _CUT * (upper - low)
        above = eigenvalues_above(matrix, middle)
        low, upper, inside = (middle, upper, above) if above >= k else (low, middle, inside)
    if inside > k:
        # Equal eigenvalues at the cut are all taken, and the cut keeps off them.
        low -= min(1e-9 * high, low / 2)
        inside = eigenvalues_above(matrix, low)
    parts = [_inside(matrix, *part, seed) for seed, part in enumerate(_intervals(matrix, low, high, inside))]
    if not parts:
        return np.empty(0), np.empty((len(matrix), 0))
    # Vectors of neighbouring intervals are made orthogonal in one last Rayleigh-Ritz step.
    basis, _ = np.linalg.qr(np.concatenate(parts, 1))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:k], (basis @ turned)[:, ::-1][:, :k]
