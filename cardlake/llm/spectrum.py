"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

The signs of the pivots in an LDLᵀ factorisation of ``A - s·I`` tell how many
eigenvalues of ``A`` lie above ``s``. Halving an interval by such counts isolates
each leading eigenvalue; Rayleigh quotient iteration then converges to it, and two
more counts around the result certify its number. The matrix is as wide as the
vectors, however many of them there are.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def count_above(a: np.ndarray, shift: float) -> int:
    """Eigenvalues of ``a`` greater than ``shift``: the positive pivots of LDLᵀ.

    The pivots are chosen over the whole rest of the matrix (one by one, or a 2x2 block where
    the diagonal is too small), so that no small pivot spoils the signs.
    """
    rest = a - shift * np.eye(len(a))
    above = 0
    while len(rest):
        k = int(np.argmax(np.abs(np.diag(rest))))
        i, j = np.unravel_index(np.argmax(np.abs(rest)), rest.shape)
        if abs(rest[k, k]) >= 0.6404 * abs(rest[i, j]):
            if rest[k, k] == 0:  # only zeros are left
                return above
            chosen = [k]
            above += int(rest[k, k] > 0)
        else:
            chosen = [int(i), int(j)]  # its determinant is negative: one pivot of each sign
            above += 1
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = (rest + rest.T) / 2
    return above


def _refine(a: np.ndarray, low: float, high: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray] | None:
    """Rayleigh quotient iteration from the middle of an interval; none where it ends outside."""
    size = len(a)
    value = (low + high) / 2
    vector = np.cos(np.arange(1, size + 1) ** 2)  # any fixed start that favours no direction
    last = np.inf
    for step in range(60):
        vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step >= 3:  # the first steps pull towards the middle, the others follow the quotient
            value = vector @ a @ vector
            error = np.linalg.norm(a @ vector - value * vector)
            if last <= 4 * size * _EPS * scale and error >= last / 2:  # as exact as it gets
                inside = low - size * _EPS * scale <= value <= high + size * _EPS * scale
                return (float(value), vector) if inside else None
            last = error
        try:
            solved = np.linalg.solve(a - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(a - (value + 2 * _EPS * scale) * np.eye(size), vector)
        vector = solved / np.linalg.norm(solved)
    return None


def leading_eigenpairs(a: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``many`` greatest eigenvalues, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    size = len(a)
    many = min(many, size)
    scale = float(np.abs(a).sum(axis=1).max()) if size else 0.0
    values, vectors = np.zeros(many), np.zeros((many, size))
    if scale == 0:
        return values, np.eye(many, size)
    counts = {-1.01 * scale: size, 1.01 * scale: 0}  # no eigenvalue is larger than the largest row sum
    for k in range(1, many + 1):
        least = 8 * size * _EPS * scale
        while True:
            low = max(s for s, n in counts.items() if n >= k)
            high = min(s for s, n in counts.items() if n < k)
            alone = counts[low] == k and counts[high] == k - 1
            if (alone and high - low <= 0.05 * max(abs(low), abs(high))) or high - low <= 2 * least:
                pair = _refine(a, low, high, vectors[: k - 1], scale)
                if pair and count_above(a, pair[0] - least) >= k > count_above(a, pair[0] + least):
                    values[k - 1], vectors[k - 1] = pair
                    break
                if high - low <= 2 * least:
                    raise ArithmeticError(f"eigenvalue {k} could not be certified")
            middle = (low + high) / 2
            counts[middle] = count_above(a, middle)
    return values, vectors
