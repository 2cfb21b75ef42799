"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The number of positive pivots of the LDL^T factors of ``matrix - s * I`` is the
number of eigenvalues above ``s``. Bisection with these counts finds an interval
that holds only the eigenvalue asked for, Rayleigh quotient iteration converges
to it, and a result outside the interval is refused and looked for again in a
narrower one. So an eigenpair has its number for certain, not by the order in
which an iteration happened to find it. The factors are those of the
tridiagonal form of the matrix, which has the same eigenvalues.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Steps of one Rayleigh quotient iteration; from a good start it needs three or four.
STEPS = 40
#: Iterations for one eigenvalue, each in a narrower interval, before giving up.
TRIES = 100


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of the tridiagonal form, by reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        end = -np.copysign(length, mirror[0])
        mirror[0] -= end
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = end
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def eigenvalues_above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    least = EPS * max(float(np.abs(diagonal).max()), float(np.sqrt(squares.max(initial=0.0))))
    above, pivot, before = 0, 1.0, 0.0
    for entry, square in zip(diagonal.tolist(), [*squares.tolist(), 0.0], strict=True):
        pivot = entry - shift - before / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
        before = square
    return above


def _solve(matrix: np.ndarray, shift: float, vector: np.ndarray, size: float) -> np.ndarray:
    """The direction of the solution for the shifted matrix; a singular one is shifted a little further."""
    for nudge in (0.0, EPS * size, 8 * EPS * size):
        try:
            solution = np.linalg.solve(matrix - (shift + nudge) * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            continue
        greatest = np.abs(solution).max()
        if np.isfinite(greatest) and greatest > 0:
            solution /= greatest
            return solution / np.linalg.norm(solution)
    return vector


def _iterate(matrix: np.ndarray, shift: float, known: np.ndarray, start: np.ndarray, size: float):
    """A unit eigenvector at right angles to the ``known`` ones, and its eigenvalue."""
    vector = start
    best = (np.inf, 0.0, start)
    for step in range(STEPS):
        vector = _solve(matrix, shift, vector, size)
        for _ in range(2):
            vector -= known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        error = float(np.linalg.norm(image - value * vector))
        if error >= best[0] / 2 and best[0] <= 100 * EPS * size:
            break
        if error < best[0]:
            best = (error, value, vector.copy())
        # Two steps at the middle of the interval settle on its eigenvalue first.
        if step:
            shift = value
    return best


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Returns fewer when fewer are distinguishable from 0. Equal eigenvalues get
    some orthogonal basis of their space. The greatest entry of a vector is positive.
    """
    values, vectors = [], np.zeros((0, len(matrix)))
    greatest = float(np.abs(matrix).max(initial=0.0))
    if greatest == 0:
        return np.array(values), vectors
    matrix = matrix / greatest
    matrix = (matrix + matrix.T) / 2
    size = float(np.abs(matrix).sum(axis=1).max())
    tolerance = 4 * len(matrix) * EPS * size
    parts = tridiagonal(matrix)
    rng = np.random.default_rng(1)
    for number in range(1, min(count, len(matrix)) + 1):
        low, high = -tolerance, size + tolerance
        above_low, above_high = eigenvalues_above(*parts, low), 0
        found = None
        for _ in range(TRIES):
            while high - low > tolerance and (above_low > number or above_high < number - 1):
                middle = (low + high) / 2
                above = eigenvalues_above(*parts, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
            start = rng.standard_normal(len(matrix))
            error, value, vector = _iterate(matrix, (low + high) / 2, vectors, start, size)
            if low - tolerance <= value <= high + tolerance and error <= max(tolerance, 100 * EPS * size):
                found = value, vector
                break
            if high - low > tolerance:
                middle = (low + high) / 2
                above = eigenvalues_above(*parts, middle)
                if above >= number:
                    low, above_low = middle, above
                else:
                    high, above_high = middle, above
        if found is None:
            raise ArithmeticError(f"eigenvalue {number} was not found")
        if found[0] <= tolerance:
            break
        values.append(found[0])
        vector = found[1]
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values) * greatest, vectors
