"""Exact search for matching results whose column or row mapping is ambiguous."""

import sys
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = Sequence[Sequence[dict | None]]
NumericTolerance = tuple[float, float]

_UNMATCHED = -1


def can_match_rows(
    expected: Columns,
    actual: Columns,
    partners: Sequence[Sequence[int]],
    margin: NumericTolerance | None,
) -> bool:
    """Return whether some column mapping allows all rows to be matched one-to-one.

    ``partners`` lists the candidate actual columns for each expected column. ``margin`` is the
    relative and absolute numeric tolerance, or None for equality. The search assigns the most
    constrained column first and backtracks as soon as rows cannot match on the assigned columns.
    """
    expected_matrix, actual_matrix = _encode_results(
        expected, actual, is_exact=margin is None
    )
    margin = margin or (0.0, 0.0)

    # Identical columns are interchangeable, so map each to the index of its first occurrence.
    first_index_by_content: dict[bytes, int] = {}
    canonical_index = [
        first_index_by_content.setdefault(cells.tobytes(), i)
        for i, cells in enumerate(actual_matrix.T)
    ]
    candidates = {
        column: Counter(canonical_index[i] for i in indices)
        for column, indices in enumerate(partners)
    }

    # A row's sorted cells are independent of column order, so they must match under any mapping.
    expected_sorted = np.sort(expected_matrix, axis=1)
    actual_sorted = np.sort(actual_matrix, axis=1)

    def is_feasible(expected_indices: list[int], actual_indices: list[int]) -> bool:
        expected_rows = np.hstack(
            [expected_sorted, expected_matrix[:, expected_indices]]
        )
        return _has_perfect_matching(
            expected_rows,
            np.hstack([actual_sorted, actual_matrix[:, actual_indices]]),
            margin,
        )

    stack = [([], [], candidates)]
    while stack:
        assigned, chosen, candidates = stack.pop()
        if not candidates:
            return True
        for column in sorted(candidates, key=lambda c: len(candidates[c])):
            for infeasible in [
                i
                for i in candidates[column]
                if not is_feasible([*assigned, column], [*chosen, i])
            ]:
                del candidates[column][infeasible]
            if len(candidates[column]) <= 1:
                break
        column = min(candidates, key=lambda c: len(candidates[c]))
        for candidate in candidates.pop(column):
            remaining = {
                other: counts - Counter([candidate])
                for other, counts in candidates.items()
            }
            stack.append(([*assigned, column], [*chosen, candidate], remaining))
    return False


def _encode_results(
    expected: Columns, actual: Columns, is_exact: bool
) -> list[np.ndarray]:
    """Encode results as complex matrices. Real parts compare exactly, imaginary within tolerance."""
    codes: dict[tuple | None, int] = {}

    def encode_cell(cell: dict | None) -> complex:
        if cell is None or cell["number"] is None:
            return codes.setdefault(cell and ("text", cell["text"]), len(codes))
        code_key = ("number", cell["scale"], cell["text"] if is_exact else None)
        return complex(codes.setdefault(code_key, len(codes)), cell["number"])

    return [
        np.array(
            [[encode_cell(cell) for cell in column] for column in result], dtype=complex
        ).T
        for result in (expected, actual)
    ]


def _has_perfect_matching(
    expected: np.ndarray, actual: np.ndarray, margin: NumericTolerance
) -> bool:
    """Check for a perfect bipartite matching: pair sorted rows, then augment for unmatched ones."""
    expected, actual = (
        r[np.lexsort([*r.imag.T, *r.real.T])] for r in (expected, actual)
    )
    if not np.array_equal(expected.real, actual.real):
        return False
    is_matched = _rows_match(expected, actual, margin)
    matching = np.where(is_matched, np.arange(len(actual)), _UNMATCHED)
    return all(
        _augment_matching(row, matching, expected, actual, margin)
        for row in np.flatnonzero(~is_matched)
    )


def _augment_matching(
    start_row: int,
    matching: np.ndarray,
    expected: np.ndarray,
    actual: np.ndarray,
    margin: NumericTolerance,
) -> bool:
    """Try to match expected row ``start_row`` via an augmenting path, updating ``matching``."""
    unvisited = np.ones(len(actual), dtype=bool)
    # For each visited actual row, the previous actual row on the alternating path.
    predecessor = np.empty(len(actual), dtype=int)
    stack = [(start_row, _UNMATCHED)]
    while stack:
        expected_row, current_match = stack.pop()
        neighbours = np.flatnonzero(
            unvisited & _rows_match(expected[expected_row], actual, margin)
        )
        unvisited[neighbours] = False
        predecessor[neighbours] = current_match
        unmatched = neighbours[matching[neighbours] == _UNMATCHED]
        if unmatched.size:
            row = unmatched[0]
            while predecessor[row] != _UNMATCHED:
                matching[row] = matching[predecessor[row]]
                row = predecessor[row]
            matching[row] = start_row
            return True
        stack.extend(zip(matching[neighbours], neighbours, strict=True))
    return False


def _rows_match(
    expected: np.ndarray, actual: np.ndarray, margin: NumericTolerance
) -> np.ndarray:
    rtol, atol = margin
    within_tolerance = np.abs(actual.imag - expected.imag) <= atol + rtol * np.abs(
        expected.imag
    )
    return ((expected.real == actual.real) & within_tolerance).all(axis=-1)
