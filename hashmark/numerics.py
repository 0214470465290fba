"""NumPy solvers for linear systems and graphs that Spark has already reduced to a bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from hashmark.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

LinearMap = Callable[[np.ndarray], np.ndarray]

MAX_CG_ITERATIONS = 20_000

_RESIDUAL_REDUCTION = 1e-18


def conjugate_gradient(
    matvec: LinearMap,
    diagonal: np.ndarray,
    rhs: np.ndarray,
    tolerance: float | None = None,
) -> np.ndarray:
    """Solve a sparse positive definite system by Jacobi-preconditioned conjugate gradient.

    Stops once the largest absolute residual is within ``tolerance`` or, if none is given, at a 1e-9 relative residual.
    """
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    error = residual @ direction
    threshold = error * _RESIDUAL_REDUCTION
    for _ in range(MAX_CG_ITERATIONS):
        if (
            error <= threshold
            if tolerance is None
            else np.abs(residual).max(initial=0) <= tolerance
        ):
            return solution
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        preconditioned = residual / diagonal
        error, prev_error = residual @ preconditioned, error
        direction = preconditioned + error / prev_error * direction
    raise ArithmeticError(
        f"the equations did not converge in {MAX_CG_ITERATIONS} steps"
    )


def roots_of(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's connected component."""
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
