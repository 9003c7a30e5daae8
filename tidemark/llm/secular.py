"""Rank-one update of a symmetric eigendecomposition.

The eigenvalues of ``diag(d) + z zᵀ`` are the roots of the secular equation
``1 + Σ z_j² / (d_j - λ) = 0``, one after each pole ``d_j`` (Bunch, Nielsen and Sorensen, 1978).
Directions orthogonal to ``z``, and all but one of each group of equal poles, are deflated: their
eigenvalues are unchanged. Eigenvectors are derived from the update vector for which the computed roots
are exact, which keeps them orthogonal even for tightly clustered roots (Gu and Eisenstat, 1994).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps
# Interpolation converges in about five iterations. This limit is high enough even for pure bisection.
_MAX_ITERATIONS = 200


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (as columns) after adding ``update updateᵀ``."""
    eigenvalues, eigenvectors, z = (
        eigenvalues.copy(),
        eigenvectors.copy(),
        update @ eigenvectors,
    )
    norm = np.linalg.norm(z)
    tolerance = 8 * _EPSILON * max(np.abs(eigenvalues).max(), norm * norm)
    _deflate_equal_poles(eigenvalues, eigenvectors, z, tolerance)
    active = np.flatnonzero(np.abs(z) * norm > tolerance)
    if len(active):
        poles = eigenvalues[active] / norm**2
        weights = z[active] / norm
        distances = _solve_secular_equation(poles, weights * weights)
        eigenvalues[active] -= np.diagonal(distances) * norm**2
        eigenvectors[:, active] = eigenvectors[:, active] @ _compute_eigenvectors(
            poles, weights, distances
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def _deflate_equal_poles(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, z: np.ndarray, tolerance: float
) -> None:
    """Deflate each group of equal eigenvalues in place.

    A Householder reflection of the group's eigenvectors zeroes all but the last of its components in ``z``.
    """
    bounds = np.flatnonzero(
        np.diff(np.diff(eigenvalues) <= tolerance, prepend=False, append=False)
    )
    for first, last in bounds.reshape(-1, 2):
        group = slice(first, last + 1)
        if signed_norm := np.copysign(np.linalg.norm(z[group]), z[last]):
            normal = z[group] / signed_norm
            normal[-1] += 1
            eigenvectors[:, group] -= np.outer(
                eigenvectors[:, group] @ normal, normal / normal[-1]
            )
            z[group], z[last] = 0, -signed_norm


def _solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray
) -> np.ndarray:
    """Return ``poles[j] - roots[i]`` at ``[i, j]``, given distinct ascending poles and squared weights that sum to one.

    Each root is computed as an offset from its nearer pole, so even tiny distances retain full precision.
    Each iteration approximates the poles on either side by a single pole, falling back to bisection on overshoot.
    """
    size, indices = len(poles), np.arange(len(poles))
    widths = np.append(np.diff(poles), 2.0)
    is_last = indices == size - 1
    midpoint_residual = 1 + (
        squared_weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    use_upper_pole = (midpoint_residual < 0) & ~is_last
    gaps = poles - poles[indices + use_upper_pole, None]
    low = np.where(use_upper_pole, -widths, 0.0)
    high = low + widths
    offsets = (low + high) / 2
    lower_mask = np.tri(size)
    for _ in range(_MAX_ITERATIONS):
        distances = gaps - offsets[:, None]
        terms = squared_weights / distances
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > 8 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        slopes = terms / distances
        slope = slopes.sum(axis=1)
        slope_below = (slopes * lower_mask).sum(axis=1)
        delta_below = np.diagonal(distances)
        delta_above = np.append(np.diagonal(distances, 1), 2.0 - offsets[-1])
        a = residual - delta_below * slope_below - delta_above * (slope - slope_below)
        b = (delta_below + delta_above) * residual - delta_below * delta_above * slope
        c = delta_below * delta_above * residual
        sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            guesses = offsets + np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        guesses = np.where(
            (low < guesses) & (guesses < high), guesses, (low + high) / 2
        )
        offsets = np.where(unconverged, guesses, offsets)
    return gaps - offsets[:, None]


def _compute_eigenvectors(
    poles: np.ndarray, weights: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    gaps = poles - poles[:, None]
    np.fill_diagonal(gaps, -1.0)
    exact_weights = np.copysign(np.sqrt(np.prod(distances / gaps, axis=0)), weights)
    eigenvectors = (exact_weights / distances).T
    return eigenvectors / np.linalg.norm(eigenvectors, axis=0)
