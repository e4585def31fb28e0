"""Least-squares solver for ``imputation``, operating on the Arrow batches of one market and industry.

Batches are aggregated incrementally, so memory scales with the number of months rather than states. This
module is pickled by value and runs in Python workers, so it must not import anything from the package.
"""

from functools import reduce
from typing import Iterator, NamedTuple, Tuple

import numpy as np
import pyarrow as pa

Key = Tuple[pa.Scalar, ...]
Batches = Iterator[pa.RecordBatch]


class NormalEquations(NamedTuple):
    """The normal equations ``matrix @ effects = target``, with the observation count for each month."""

    months: np.ndarray
    counts: np.ndarray
    matrix: np.ndarray
    target: np.ndarray


def fit_states(key: Key, batches: Batches) -> Batches:
    """Fit a group's month effects from all of its state series."""
    yield _to_single_row_batch(
        key,
        _solve_equations(reduce(_add_equations, map(_build_normal_equations, batches))),
    )


def reduce_states(key: Key, batches: Batches) -> Batches:
    """Aggregate a subset of a group's state series into partial normal equations."""
    yield _to_single_row_batch(
        key, reduce(_add_equations, map(_build_normal_equations, batches))._asdict()
    )


def fit_systems(key: Key, batches: Batches) -> Batches:
    """Sum the partial normal equations from :func:`reduce_states` and solve for the group's month effects."""
    flat_systems = (
        NormalEquations(
            *(
                batch[name][row_idx].values.to_numpy()
                for name in NormalEquations._fields
            )
        )
        for batch in batches
        for row_idx in range(batch.num_rows)
    )
    partial_systems = (
        system._replace(matrix=system.matrix.reshape(len(system.months), -1))
        for system in flat_systems
    )
    yield _to_single_row_batch(
        key, _solve_equations(reduce(_add_equations, partial_systems))
    )


def _build_normal_equations(batch: pa.RecordBatch) -> NormalEquations:
    months, month_idx = np.unique(
        batch["months"].flatten().to_numpy(), return_inverse=True
    )
    state_idx = np.repeat(
        np.arange(batch.num_rows), batch["months"].value_lengths().to_numpy()
    )
    counts, sums = np.zeros((2, batch.num_rows, len(months)))
    np.add.at(
        counts,
        (state_idx, month_idx),
        batch["counts"].flatten().to_numpy().astype(float),
    )
    np.add.at(sums, (state_idx, month_idx), batch["sums"].flatten().to_numpy())

    weights = counts / counts.sum(axis=1, keepdims=True)
    month_counts = counts.sum(axis=0)
    matrix = np.diag(month_counts) - weights.T @ counts
    return NormalEquations(
        months, month_counts, matrix, sums.sum(axis=0) - weights.T @ sums.sum(axis=1)
    )


def _add_equations(left: NormalEquations, right: NormalEquations) -> NormalEquations:
    months = np.union1d(left.months, right.months)
    num_months = len(months)
    total = NormalEquations(
        months,
        np.zeros(num_months),
        np.zeros((num_months, num_months)),
        np.zeros(num_months),
    )
    for system in (left, right):
        month_idx = np.searchsorted(months, system.months)
        total.counts[month_idx] += system.counts
        total.matrix[np.ix_(month_idx, month_idx)] += system.matrix
        total.target[month_idx] += system.target
    return total


def _solve_equations(system: NormalEquations) -> dict[str, np.ndarray]:
    """Solve for the month effects.

    Effects are identified only up to a constant per connected component of months, so each component's
    effects are constrained to sum to zero.
    """
    # Two months share a state iff their matrix entry is nonzero. Repeated squaring gives the transitive closure.
    reachable = (system.matrix != 0) | np.eye(len(system.months), dtype=bool)
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable
    effects = np.linalg.solve(system.matrix + reachable, system.target)
    component_ids = system.months[reachable.argmax(axis=1)]
    return {
        "months": system.months,
        "counts": system.counts,
        "effects": effects,
        "clusters": component_ids,
    }


def _to_single_row_batch(key: Key, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    list_cols = {name: pa.array([values.ravel()]) for name, values in arrays.items()}
    return pa.RecordBatch.from_pydict(
        {"market_id": [key[0].as_py()], "industry": [key[1].as_py()], **list_cols}
    )
