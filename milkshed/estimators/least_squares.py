"""Batched, bounded Levenberg-Marquardt solver for many small, independent problems."""

from collections.abc import Callable

import numpy as np

from milkshed.estimators.batching import pieces

# A problem that is still improving after this many steps is reported as not converged.
MAX_STEPS = 500
# A problem has converged when a step changes its squared error by less than this fraction.
TOLERANCE = 1e-5
LEAST_DAMPING = 1e-6
# Damping multipliers and step-length multipliers that are evaluated together in each step.
# The few problems left after the first steps converge slowly in narrow valleys, so more trials help.
FIRST_STEPS = 10
FIRST_TRIALS = np.array([0.2]), np.array([0.5, 1.0])
LATER_TRIALS = np.array([0.02, 0.3, 5.0]), np.array([0.5, 1.0, 3.0])
# Each step processes the active problems in chunks that fit the CPU cache. Any number of problems
# can then be solved together, amortising the many late steps that only a few of them need.
TRIALS_AT_ONCE = 1536


def minimise(
    evaluate: Callable,
    starts: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    max_steps: int | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve each problem from its best start; return parameters, residuals and convergence flags.

    ``lower`` and ``upper`` are (problems, parameters), and equal bounds fix a parameter. ``starts``
    has a leading axis of trials. ``evaluate(x, rows)`` maps (trials, rows, parameters) to residuals
    (trials, rows, months), and to a function that yields the Jacobian (selected, parameters, months)
    for selected (trial, row) indices, either whole or in chunks. This lets the Jacobian reuse the
    residuals' intermediate results, and lets each chunk be consumed while it is in the CPU cache.
    """
    all_rows = np.arange(len(lower))
    n_steps = max_steps or MAX_STEPS
    x = np.empty(lower.shape)
    sse = np.empty(len(lower))
    damping = np.full(len(lower), 1e-2)
    gram = np.zeros((*x.shape, x.shape[1]))
    gradient = np.zeros(x.shape)
    is_active = np.empty(len(x), bool)

    def linearise(rows, needs_update, best, trial_residuals, jacobian):
        if not needs_update.any():
            return
        selected = (best[0][needs_update], best[1][needs_update])
        updated_rows = rows[needs_update]
        end = 0
        best_residuals = trial_residuals[selected][..., None]
        jtj = np.empty((len(updated_rows), *gram.shape[1:]))
        jtr = np.empty(x[updated_rows].shape)
        for jac in jacobian(selected):
            chunk = slice(end, end := end + len(jac))
            jtj[chunk] = jac @ jac.mT
            jtr[chunk] = (jac @ best_residuals[chunk].astype(jac.dtype, copy=False))[
                ..., 0
            ]
        gram[updated_rows], gradient[updated_rows] = _replace_non_finite(
            jtj
        ), _replace_non_finite(jtr)

    def initialise(rows):
        trials = starts.take(rows, axis=1)
        trial_residuals, jacobian = evaluate(trials, rows)
        trial_sse = sum_squared_errors(trial_residuals)
        best = trial_sse.argmin(axis=0), np.arange(len(rows))
        x[rows], sse[rows] = trials[best], trial_sse[best]
        is_active[rows] = np.isfinite(sse[rows]) & (sse[rows] > 0)
        linearise(rows, is_active[rows], best, trial_residuals, jacobian)
        return trial_residuals[best]

    def take_step(rows, damping_factors, step_lengths, is_last):
        is_free = np.where(
            gradient[rows] > 0, x[rows] > lower[rows], x[rows] < upper[rows]
        )
        dampings = np.maximum(damping_factors[:, None] * damping[rows], LEAST_DAMPING)
        hessian, norm = _build_damped_hessian(gram[rows], is_free, dampings)
        deltas = np.linalg.solve(
            hessian, (gradient[rows] * is_free / norm)[None, ..., None]
        )[..., 0]
        deltas = np.concatenate([length / norm * deltas for length in step_lengths])
        trials = np.clip(x[rows] - deltas, lower[rows], upper[rows])
        trial_residuals, jacobian = evaluate(trials, rows)
        trial_sse = sum_squared_errors(trial_residuals)

        best = trial_sse.argmin(axis=0), np.arange(len(rows))
        gain = 1 - trial_sse[best] / sse[rows]
        improved = gain > 0
        updated_rows = rows[improved]
        accepted = (best[0][improved], best[1][improved])
        x[updated_rows], residuals[updated_rows] = (
            trials[accepted],
            trial_residuals[accepted],
        )
        sse[updated_rows] = trial_sse[accepted]
        best_damping = dampings[best[0] % len(damping_factors), best[1]]
        damping[rows] = np.where(improved, best_damping, damping[rows] * 300)
        is_active[rows] = (np.abs(gain) > TOLERANCE) & (damping[rows] < 1e6)
        if not is_last:
            linearise(rows, improved & is_active[rows], best, trial_residuals, jacobian)

    initial_chunks = pieces(len(x), TRIALS_AT_ONCE // len(starts))
    residuals = np.concatenate(
        [initialise(all_rows[chunk]) for chunk in initial_chunks]
    )
    for step in range(n_steps):
        if not len(rows := all_rows[is_active]):
            break
        damping_factors, step_lengths = (
            FIRST_TRIALS if step < FIRST_STEPS else LATER_TRIALS
        )
        for chunk in pieces(
            len(rows), TRIALS_AT_ONCE // (len(damping_factors) * len(step_lengths))
        ):
            take_step(rows[chunk], damping_factors, step_lengths, step == n_steps - 1)
    return x, residuals, ~is_active


def compute_standard_errors(
    jacobian: np.ndarray, is_free: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Compute standard errors from the Jacobian at the optimum; NaN for non-free parameters."""
    gram = _replace_non_finite(jacobian @ jacobian.mT)
    hessian, norm = _build_damped_hessian(gram, is_free, np.full(len(jacobian), 1e-10))
    scaled_variance = (
        np.abs(np.diagonal(np.linalg.inv(hessian), axis1=1, axis2=2))
        * variance[:, None]
    )
    return np.where(is_free, np.sqrt(scaled_variance) / norm, np.nan)


def _build_damped_hessian(gram, is_free, damping):
    """Return the normalised, damped J'J of the free parameters, and the norms used to scale it."""
    norm = np.maximum(np.sqrt(np.diagonal(gram, axis1=1, axis2=2)), 1e-4)
    scale = is_free / norm
    hessian = np.empty((*damping.shape, *gram.shape[1:]))
    np.multiply(gram * scale[:, :, None], scale[:, None, :], out=hessian)
    hessian.reshape(*damping.shape, -1)[..., :: gram.shape[-1] + 1] += damping[
        ..., None
    ]
    return hessian, norm


def sum_squared_errors(errors: np.ndarray) -> np.ndarray:
    """Return the sum of squared errors, or infinity where a model gives a non-finite result."""
    return _replace_non_finite((errors * errors).sum(axis=-1), otherwise=np.inf)


def _replace_non_finite(values, otherwise=0.0):
    return np.where(np.isfinite(values), values, otherwise)
