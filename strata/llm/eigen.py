"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to three diagonals by reflections.  Counting sign changes then
tells how many eigenvalues lie below a number, so bisection finds each leading one
without the rest.  Inverse iteration turns an eigenvalue into its vector; vectors of
close eigenvalues are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
_EPS = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The main and the second diagonal of the reduced matrix, and the reflections that led there."""
    rest, mirrors = np.array(matrix, float), []
    for k in range(len(rest) - 2):
        mirror = rest[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            block = rest[k + 1:, k + 1:]
            image = block @ mirror
            image -= (mirror @ image) * mirror
            block -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
            rest[k + 1:, k] -= 2 * (mirror @ rest[k + 1:, k]) * mirror
        mirrors.append(mirror)
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), mirrors


def count_below(main: np.ndarray, second: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each bound (Sturm's count)."""
    least = _EPS * (np.abs(main).max() + np.abs(second).max(initial=0)) or _EPS
    below, pivot = np.zeros(len(bounds), int), np.ones(len(bounds))
    for value, square in zip(main, np.r_[0.0, second**2], strict=True):
        pivot = value - bounds - square / pivot
        pivot = np.where(np.abs(pivot) < least * _EPS, -least * _EPS, pivot)
        below += pivot < 0
    return below


def leading_values(main: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection of all at once."""
    size = len(main)
    reach = np.r_[0.0, np.abs(second)] + np.r_[np.abs(second), 0.0]
    low, high = np.full(count, (main - reach).min()), np.full(count, (main + reach).max())
    below = size - 1 - np.arange(count)  # eigenvalues that are smaller than the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        if np.all((middle == low) | (middle == high)):
            break
        over = count_below(main, second, middle) > below
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    return (low + high) / 2


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector's entry of largest size is positive."""
    size = len(matrix)
    count = min(count, size)
    if not count:
        return np.empty(0), np.empty((size, 0))
    main, second, mirrors = tridiagonal(matrix)
    values = leading_values(main, second, count)
    reduced = np.diag(main) + np.diag(second, 1) + np.diag(second, -1)
    span = np.abs(values).max() or 1.0
    vectors, start = np.empty((size, count)), np.random.default_rng(7)
    for i, value in enumerate(values):
        close = vectors[:, :i][:, np.abs(values[:i] - value) < CLUSTER * span]
        vector = start.standard_normal(size)
        # Slightly beside the eigenvalue, where the system can still be solved.
        shifted = reduced - (value + (i + 1) * 4 * _EPS * span) * np.eye(size)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    for k in reversed(range(len(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)
    return values, vectors * np.where(largest < 0, -1.0, 1.0)
