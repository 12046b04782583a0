"""Leading eigenvalues of a symmetric matrix, each found on its own and certified by counts.

The pivots of an LDL' factorisation of A - s*I have the signs of its eigenvalues, so they count the
eigenvalues of A above s. Bisection with such counts isolates the eigenvalue of a given number,
Rayleigh quotient iteration finds it with its vector, and two more counts prove the number.
"""

from __future__ import annotations

import numpy as np

_PIVOT = (1 + 17**0.5) / 8  # keeps the growth of the rest smallest when 1x1 and 2x2 pivots alternate
_STEPS = 12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than `shift`."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        below = np.abs(rest[1:, 0])
        largest = below.max(initial=0.0)
        double = False
        if abs(rest[0, 0]) < _PIVOT * largest:
            other = 1 + int(below.argmax())
            row = np.abs(rest[other])
            row[other] = 0.0
            if abs(rest[0, 0]) * row.max() < _PIVOT * largest**2:
                double = abs(rest[other, other]) < _PIVOT * row.max()
                to = 1 if double else 0
                rest[[to, other]] = rest[[other, to]]
                rest[:, [to, other]] = rest[:, [other, to]]
        if double:  # such a block has one positive and one negative eigenvalue
            above += 1
            side = rest[2:, :2]
            rest = rest[2:, 2:] - side @ np.linalg.solve(rest[:2, :2], side.T)
        else:
            pivot = rest[0, 0]
            above += bool(pivot > 0)
            side = rest[1:, 0]
            rest = rest[1:, 1:] - (np.outer(side / pivot, side) if pivot != 0 else 0.0)
    return above


def _isolate(matrix: np.ndarray, number: int, counts: dict[float, int], width: float) -> tuple[float, float]:
    """Bounds (low, high) that hold eigenvalue `number` alone, or are less than `width` apart."""
    while True:
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        if (counts[low] == number and counts[high] == number - 1) or high - low <= width:
            return low, high
        middle = (low + high) / 2
        counts[middle] = count_above(matrix, middle)


def _refine(matrix: np.ndarray, start: np.ndarray, known: np.ndarray, shift: float, width: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift; the vector stays at right angles to the known ones."""
    vector, identity, value, close = start, np.eye(len(matrix)), shift, False
    for step in range(_STEPS):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + width) * identity, vector)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if close:  # one more step after that brings the vector to the last bits
            break
        close = bool(np.linalg.norm(matrix @ vector - value * vector) <= width)
        if step:  # the first step only turns the start towards the isolated eigenvalue
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` largest eigenvalues, falling, and their unit vectors as rows, for a matrix without negative ones.

    Eigenvalues that are zero up to rounding are left out. Equal eigenvalues get vectors at right angles.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    width = 4 * size * np.finfo(float).eps * bound
    values, vectors = np.zeros(0), np.zeros((0, size))
    if bound == 0:
        return values, vectors
    counts = {width: count_above(matrix, width), bound + width: 0}
    starts = np.random.default_rng(size)
    for number in range(1, min(most, counts[width]) + 1):
        while True:
            low, high = _isolate(matrix, number, counts, width)
            value, vector = _refine(matrix, starts.standard_normal(size), vectors, (low + high) / 2, width)
            near = [count_above(matrix, value + side * 4 * width) for side in (1, -1)]
            if near[0] < number <= near[1]:
                break
            if high - low <= width:
                raise ArithmeticError(f"eigenvalue {number} was not found between {low} and {high}")
            middle = (low + high) / 2  # the iteration went to a neighbour: start again from a narrower part
            counts[middle] = count_above(matrix, middle)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]
