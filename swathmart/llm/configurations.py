"""High-multiplicity bin packing: few distinct sizes, with any number of items per size.

A configuration gives the number of items of each size in one bin. The linear program over all
configurations (Gilmore and Gomory, 1961) is solved by the revised simplex method with column
generation: a knapsack subproblem supplies new configurations when no known one lowers the bin count.
"""

import numpy as np

_TOLERANCE = 1e-7

# Stop when the bin count is within this relative gap of the lower bound. Since the simplex method
# can cycle, also stop when this many consecutive iterations fail to improve it by that fraction.
_OPTIMALITY_GAP = 1e-5
_MAX_STALLED_ITERATIONS = 20


def solve_fractional_packing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and return (configuration, bin count) pairs, rounding counts down.

    Rounding leaves less than one bin's worth of items unpacked per distinct size.
    """
    if not len(sizes):
        return []
    max_per_bin = capacity // sizes
    basis = np.diag(max_per_bin)
    basis_inv = np.diag(1 / max_per_bin)
    bin_counts = counts / max_per_bin
    objectives = []
    while True:
        duals = np.maximum(basis_inv.sum(axis=0), 0)
        candidates = _find_best_configurations(sizes, duals, capacity)
        max_value = max(_matvec(candidates, duals).max(), 1)
        lower_bound = max(
            _matvec(counts, duals) / max_value, _matvec(counts, sizes / capacity)
        )
        objectives.append(bin_counts.sum())
        is_stalled = len(objectives) > _MAX_STALLED_ITERATIONS and objectives[
            -1
        ] >= objectives[-_MAX_STALLED_ITERATIONS] * (1 - _OPTIMALITY_GAP)
        should_stop = is_stalled or objectives[-1] <= lower_bound * (
            1 + _OPTIMALITY_GAP
        )
        if should_stop or not _improve_basis(basis, basis_inv, bin_counts, candidates):
            break
    rounded_counts = np.floor(bin_counts + _TOLERANCE).astype(np.int64).tolist()
    return [
        (config, count)
        for config, count in zip(basis.T, rounded_counts, strict=True)
        if count
    ]


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # Avoid `@`: for products this small, BLAS threads stall while competing with Spark for CPU.
    return np.einsum("...i,i", matrix, vector)


def _improve_basis(
    basis: np.ndarray,
    basis_inv: np.ndarray,
    bin_counts: np.ndarray,
    candidates: np.ndarray,
) -> bool:
    """Pivot improving candidates into the basis in place, and return whether any pivot was made."""
    columns = candidates.astype(np.float64)
    for num_pivots in range(len(candidates)):
        values = _matvec(columns, basis_inv.sum(axis=0))
        entering = values.argmax()
        if values[entering] <= 1 + _TOLERANCE:
            return num_pivots > 0
        direction = _matvec(basis_inv, columns[entering])
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[
            np.lexsort(
                (-direction[eligible], bin_counts[eligible] / direction[eligible])
            )[0]
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        bin_counts[:] = np.maximum(bin_counts - step * direction, 0)
        basis_inv -= np.outer(direction, pivot_row)
        basis[:, leaving], bin_counts[leaving], basis_inv[leaving] = (
            candidates[entering],
            step,
            pivot_row,
        )
    return True


def _find_best_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack: for each size, return the best configuration containing it."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index in np.flatnonzero(duals).tolist():
        size = sizes[size_index]
        for _ in range(capacity // size):
            new_values = best_values[:-size] + duals[size_index]
            is_better = new_values > best_values[size:]
            np.copyto(best_values[size:], new_values, where=is_better)
            np.copyto(last_item[size:], size_index, where=is_better)

    configurations = np.eye(len(sizes), dtype=np.int64)
    remaining_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        size_indices = last_item[remaining_capacity[unfilled]]
        configurations[unfilled, size_indices] += 1
        remaining_capacity[unfilled] -= sizes[size_indices]
    return configurations
