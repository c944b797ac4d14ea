"""Leading eigenvectors of a symmetric matrix by slicing its spectrum.

How many eigenvalues lie above a number can be counted without knowing any of them:
subtract the number from the diagonal, factor the matrix as L D L^T, and count the
positive entries of D (Sylvester's law of inertia).  Halving an interval by such counts
isolates one eigenvalue after another.  Rayleigh quotient iteration then finds it with
its vector, tripling the correct digits each step, and the counts prove its number.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues, by reflections.

    It is factored in one short pass, so that counting costs next to nothing.
    """
    rest = np.array(matrix, dtype=float)
    for at in range(len(rest) - 2):
        mirror = rest[at + 1:, at].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest[at + 1:] -= 2 * np.outer(mirror, mirror @ rest[at + 1:])
            rest[:, at + 1:] -= 2 * np.outer(rest[:, at + 1:] @ mirror, mirror)
    return np.diag(rest).copy(), np.diag(rest, 1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``, from the signs of D in L D L^T."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float((side ** 2).max(initial=0.0)))
    above, pivot = 0, 1.0
    for entry, squared in zip((diagonal - shift).tolist(), [0.0, *(side ** 2).tolist()]):
        pivot = entry - squared / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def _polish(matrix: np.ndarray, shift: float, known: np.ndarray, size: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors in ``known``."""
    def upright(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    best = (np.inf, shift, np.zeros(len(matrix)))
    vector = upright(np.random.default_rng(len(known)).normal(size=len(matrix)))
    for step in range(30):
        # A shift that is an eigenvalue to the last digit is moved by less than that digit counts.
        for moved in (0.0, 1e-15 * size, 1e-14 * size):
            try:
                found = np.linalg.solve(matrix - (shift + moved) * np.eye(len(matrix)), vector)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(found).all():
                vector = upright(found / np.abs(found).max())
                break
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if error < best[0]:
            best = (error, value, vector)
        elif step > 3:
            break
        if step:  # The first step only turns the vector towards the interval.
            shift = value
    return best[1], best[2]


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above rounding error, falling, and their unit eigenvectors as rows.

    A vector's largest entry is positive.  Equal eigenvalues get vectors at right angles.
    """
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    least = 8 * len(matrix) * np.finfo(float).eps * size
    diagonal, side = tridiagonal(matrix)
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(wanted, count_above(diagonal, side, least)) + 1):
        low, high = least, size * (1 + 1e-9)
        below, over = count_above(diagonal, side, low), 0
        while True:
            # Halve until the interval holds this eigenvalue alone, or only equal ones.
            narrow = high - low <= least
            if narrow or (below == number and over == number - 1):
                value, vector = _polish(matrix, (low + high) / 2, vectors, size)
                if narrow or low <= value <= high:
                    break
            middle = (low + high) / 2
            count = count_above(diagonal, side, middle)
            low, high, below, over = (middle, high, count, over) if count >= number else (low, middle, below, count)
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors
