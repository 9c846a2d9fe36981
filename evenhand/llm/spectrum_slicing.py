"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same inertia under every shift (reflections)."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the LDL' factors of ``T - shift I``."""
    tiny = _EPS ** 2 * max(1.0, float(np.abs(diagonal).max()))
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for own, square in zip(diagonal[1:], beside ** 2, strict=True):
        pivot = own - shifts - square / np.where(np.abs(pivot) < tiny, tiny, pivot)
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues that are above zero, falling, and unit eigenvectors as columns.

    Inertia counts of shifted matrices bisect an interval around each eigenvalue until it holds no other one (or
    is as narrow as rounding allows, for repeated ones). Rayleigh quotient iteration then converges from inside
    it. A result outside its interval belongs to another number: the interval is halved and the search repeated,
    so the counts certify the numbering.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, beside = tridiagonal(matrix)
    least = 4 * size * _EPS * scale
    number = np.arange(1, min(most, int(count_above(diagonal, beside, np.array([least]))[0])) + 1)
    low, high = np.full(len(number), least), np.full(len(number), scale * (1 + size * _EPS))

    def halve(chosen: np.ndarray) -> None:
        middle = (low[chosen] + high[chosen]) / 2
        reaches = count_above(diagonal, beside, middle) >= number[chosen]
        low[chosen] = np.where(reaches, middle, low[chosen])
        high[chosen] = np.where(reaches, high[chosen], middle)

    def shared() -> np.ndarray:
        alone = (count_above(diagonal, beside, low) == number) & (count_above(diagonal, beside, high) == number - 1)
        return np.flatnonzero(~alone & (high - low > least))

    while len(chosen := shared()):
        halve(chosen)

    values, vectors = np.zeros(len(number)), np.zeros((size, len(number)))
    start = np.random.default_rng(1).standard_normal((size, len(number)))

    def closer(vector: np.ndarray, shift: float, found: np.ndarray) -> np.ndarray:
        """One step of inverse iteration, kept square to the eigenvectors found before."""
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + _EPS * scale) * np.eye(size), vector)
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    for k in range(len(number)):
        while True:
            vector, found = start[:, k], vectors[:, :k]
            for _ in range(2):
                vector = closer(vector, (low[k] + high[k]) / 2, found)
            for _ in range(8):
                value = vector @ matrix @ vector
                if np.linalg.norm(matrix @ vector - value * vector) <= 4 * _EPS * scale:
                    break
                vector = closer(vector, value, found)
            value = vector @ matrix @ vector
            if low[k] - least / 2 <= value <= high[k] + least / 2 or high[k] - low[k] <= least:
                break
            halve(np.array([k]))
        values[k], vectors[:, k] = value, vector
    return values, vectors
