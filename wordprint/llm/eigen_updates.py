"""Rank-one updates of a symmetric eigendecomposition (Bunch, Nielsen and Sorensen, 1978)."""

import numpy as np

_TOLERANCE = 8 * np.finfo(float).eps
_MAX_ITERATIONS = 200


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, update_vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's eigenpairs after adding the outer product of ``update_vector`` with itself.

    Eigenvalues are non-negative and in ascending order. Eigenvectors are stored as columns.
    """
    coeffs = update_vector @ eigvecs
    scale = max(eigvals[-1], coeffs @ coeffs)
    if not scale:
        return eigvals, eigvecs
    eigvals = eigvals / scale
    eigvecs = eigvecs.copy()
    coeffs = coeffs / np.sqrt(scale)
    is_active = _deflate(eigvals, eigvecs, coeffs)
    if is_active.any():
        poles = eigvals[is_active]
        eigvals[is_active], gaps = _solve_secular(poles, coeffs[is_active] ** 2)
        eigvecs[:, is_active] = eigvecs[:, is_active] @ _compute_rotation(
            poles, gaps, np.sign(coeffs[is_active])
        )
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order] * scale, eigvecs[:, order]


def _deflate(
    eigvals: np.ndarray, eigvecs: np.ndarray, coeffs: np.ndarray
) -> np.ndarray:
    """Return a mask of the eigenpairs to update, modifying ``eigvecs`` and ``coeffs`` in place.

    ``coeffs`` is the update vector in the eigenbasis; a pair with a zero coefficient is unchanged.
    For a repeated eigenvalue, a Householder reflection zeroes all coefficients but the last.
    """
    starts = np.flatnonzero(
        np.diff(eigvals, prepend=-np.inf, append=np.inf) > _TOLERANCE
    )
    for i in np.flatnonzero(np.diff(starts) > 1):
        cluster = slice(starts[i], starts[i + 1])
        reflector = coeffs[cluster].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        if sq_norm := reflector @ reflector:
            eigvecs[:, cluster] -= np.outer(
                eigvecs[:, cluster] @ reflector, 2 * reflector / sq_norm
            )
            coeffs[cluster] -= 2 * (coeffs[cluster] @ reflector) / sq_norm * reflector
            coeffs[cluster][:-1] = 0
    return np.abs(coeffs) * np.linalg.norm(coeffs) > _TOLERANCE


def _solve_secular(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all roots of ``1 + sum(weights / (poles - x))``, one above each pole.

    Also returns the pole-to-root differences, one row per root. To keep them accurate, each root is
    computed as an offset from the nearer pole. Each iteration interpolates using the two adjacent
    poles (Li, 1993), and falls back to bisection if the estimate is outside the bracket.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    midpoint_values = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    use_upper_pole = (midpoint_values < 0) & (indices < indices[-1])
    origins = poles[indices + use_upper_pole]
    shifted_poles = poles - origins[:, None]
    is_below = np.tri(len(poles))
    low = lower_pole = np.where(use_upper_pole, -widths, 0)
    high = upper_pole = lower_pole + widths
    offsets = (low + high) / 2
    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        terms = weights / gaps
        residuals = 1 + terms.sum(axis=1)
        is_unconverged = np.abs(residuals) > _TOLERANCE * (
            1 + np.abs(terms).sum(axis=1)
        )
        is_unconverged &= high - low > _TOLERANCE * np.abs(offsets)
        if not is_unconverged.any():
            return origins + offsets, gaps
        low = np.where(residuals < 0, offsets, low)
        high = np.where(residuals < 0, high, offsets)
        derivatives = terms / gaps
        lower_gap = lower_pole - offsets
        upper_gap = upper_pole - offsets
        lower_weight = (derivatives * is_below).sum(axis=1) * lower_gap**2
        upper_weight = (derivatives * (1 - is_below)).sum(axis=1) * upper_gap**2
        quadratic = residuals - lower_weight / lower_gap - upper_weight / upper_gap
        linear = quadratic * (lower_pole + upper_pole) + lower_weight + upper_weight
        constant = lower_weight * upper_pole + upper_weight * lower_pole
        sqrt_discriminant = np.sqrt(np.abs(linear**2 - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidates = (
                2 * constant / (linear + sqrt_discriminant),
                (linear - sqrt_discriminant) / quadratic / 2,
            )
        estimates = np.where(linear > 0, *candidates)
        estimates = np.where(
            (low < estimates) & (estimates < high), estimates, (low + high) / 2
        )
        offsets = np.where(is_unconverged, estimates, offsets)
    raise ArithmeticError("The secular equation did not converge")


def _compute_rotation(
    poles: np.ndarray, gaps: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the updated eigenvectors in the basis of the previous ones.

    They are built from the coefficients for which the computed roots are exact, which keeps them
    orthogonal even when the roots are tightly clustered (Gu and Eisenstat, 1994).
    """
    spacings = poles - poles[:, None] - np.eye(len(poles))
    rotation = (signs * np.sqrt(np.prod(gaps / spacings, axis=0)) / gaps).T
    return rotation / np.linalg.norm(rotation, axis=0)
