"""Fit support vector machine (SVM) weights with Newton's method in the primal (Chapelle, 2007).

The hinge loss is smoothed over a width that shrinks as the fit converges. This takes a few dozen passes where
gradient methods take hundreds, so features can be recomputed on each pass instead of being cached.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark import RDD

# Line search step sizes, evaluated in a single pass in case the full Newton step overshoots.
_STEP_SIZES = 0.5 ** np.arange(12)


def minimise_hinge_loss(
    blocks: RDD,
    expand_block: Callable[[Any], tuple[np.ndarray, np.ndarray]],
    projection: np.ndarray,
    cost: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise ``cost * sum(hinge loss) + ||weights||^2 / 2``.

    ``expand_block`` returns a block's 0/1 labels and a matrix whose rows ``projection`` maps to features. The fit
    converges when the estimated remaining improvement, relative to the objective, is at most ``tolerance``.
    """
    penalty_mask = np.append(np.ones(len(projection)), 0)
    tree_depth = 1 if blocks.getNumPartitions() <= 64 else 2

    def evaluate(
        candidates: np.ndarray, width: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Return each candidate's objective, and the first one's gradient, Hessian and duality gap due to smoothing."""

        def compute_partial_sums(block: Any) -> tuple:
            labels, matrix = expand_block(block)
            signs = 2.0 * labels - 1
            slack = 1 - signs * (
                candidates[:, :-1] @ projection @ matrix.T + candidates[:, -1:]
            )
            slopes = np.clip(slack / width + 0.5, 0, 1)
            losses = (slopes * (slack + width / 2 * (1 - slopes))).sum(1)
            score_grad = -signs * slopes[0]
            active_rows = matrix[abs(slack[0]) < width / 2] @ projection.T
            active_rows = np.column_stack([active_rows, np.ones(len(active_rows))])
            duality_gap = (np.maximum(slack[0], 0) - slopes[0] * slack[0]).sum()
            return (
                losses,
                np.append(projection @ (score_grad @ matrix), score_grad.sum()),
                active_rows.T @ active_rows / width,
                duality_gap,
            )

        totals = blocks.map(compute_partial_sums).treeReduce(
            lambda acc, x: tuple(map(np.add, acc, x)), tree_depth
        )
        losses, gradient, hessian, duality_gap = (cost * total for total in totals)
        # Keep the intercept's step bounded even when no row falls in the smoothed region.
        hessian[-1, -1] = max(hessian[-1, -1], cost / width)
        return (
            losses + candidates**2 @ penalty_mask / 2,
            gradient + penalty_mask * candidates[0],
            hessian + np.diag(penalty_mask),
            duality_gap,
        )

    params, width = np.zeros(len(penalty_mask)), 4.0
    objectives, gradient, hessian, duality_gap = evaluate(params[None], width)
    for _ in range(max_iterations):
        step = np.linalg.solve(hessian, -gradient)
        expected_decrease = -gradient @ step / 2
        if expected_decrease + duality_gap <= tolerance * objectives[0]:
            break
        if expected_decrease < duality_gap:
            width /= 4
            objectives, gradient, hessian, duality_gap = evaluate(params[None], width)
            step = np.linalg.solve(hessian, -gradient)
        previous_objective, candidates = (
            objectives[0],
            params + _STEP_SIZES[:, None] * step,
        )
        objectives, gradient, hessian, duality_gap = evaluate(candidates, width)
        best_index = 0 if objectives[0] < previous_objective else objectives.argmin()
        params = candidates[best_index]
        if best_index:
            objectives, gradient, hessian, duality_gap = evaluate(params[None], width)
    return params[:-1], float(params[-1])
