"""Vectorised Holt-Winters recursion and least-squares parameter estimation for many series.

A model's parameters are alpha, beta, gamma, phi, and the initial level, slope and seasonal states.

The optimiser works in transformed coordinates, because under strong damping the level and slope
can diverge together along a curved valley of the squared error. Instead, it varies the first
month's expected value and the slope after two months of damping, both on a log scale if the trend
is multiplicative.
"""

from itertools import cycle
from typing import NamedTuple

import numpy as np

from milkshed.estimators.batching import (
    fit_in_blocks,
    get_padded_width,
    pieces,
    pad_and_stack,
)
from milkshed.estimators.least_squares import (
    TRIALS_AT_ONCE,
    minimise,
    sum_squared_errors,
    compute_standard_errors,
)

# Trial values of alpha, beta, gamma and phi. The squared error has several local minima, so each
# row is an independent search that starts from its best trial.
UNDAMPED_STARTS = np.array(
    [
        [(0.0, 0.0, 0.0, 1), (0.15, 0.07, 0.0, 1), (0.03, 0.8, 0.0, 1)],
        [(0.4, 0.0, 0.0, 1), (0.9, 0.0, 0.0, 1), (0.2, 0.2, 0.3, 1)],
        [(0.4, 1.0, 0.0, 1), (0.75, 1.0, 0.0, 1), (0.6, 1.0, 0.3, 1)],
    ]
)
DAMPED_STARTS = np.array(
    [
        [(0.4, 0.0, 0.0, 1), (0.3, 0.0, 0.0, 0.9), (0.2, 0.2, 0.3, 0.95)],
        [(0.0, 0.0, 0.0, 0.998), (0.15, 0.0, 0.0, 0.998), (0.03, 0.8, 0.0, 0.97)],
        [(0.4, 1.0, 0.0, 0.5), (0.75, 1.0, 0.0, 0.5), (0.6, 1.0, 0.0, 0.2)],
    ]
)
# A phi of exactly 1 marks a model as undamped.
DAMPED_PHI_BOUNDS = 0, 1 - 1e-9
ALPHA, BETA, GAMMA, PHI, LEVEL, SLOPE, SEASONS = range(7)
# Keeps the coordinate transform finite when phi is 0.
LEAST_CARRY = 1e-3
# A block iterates until its slowest series converges, so large blocks amortise that cost.
SERIES_PER_BLOCK = 2048


def replay_models(rows: list[dict]) -> list[dict]:
    """Return ``fits``, ``sse`` and ``forecasts`` for the given ``parameters``; empty on failure."""

    def get_block_key(row):
        n_months = len(row["y"]) + row["horizon"]
        return (
            get_padded_width(n_months, 156),
            row["trend"],
            row["seasonal"],
            len(row["parameters"]),
        )

    return fit_in_blocks(rows, get_block_key, _replay_block, 2048)


def fit_variants(rows: list[dict]) -> list[dict]:
    """Estimate ``parameters`` and ``std_errors`` per row's variant, and add the replay results."""

    def get_block_key(row):
        return (
            get_padded_width(len(row["y"])),
            row["trend"],
            row["seasonal"],
            row["season_length"],
        )

    fits = fit_in_blocks(rows, get_block_key, _fit_block, 2 * SERIES_PER_BLOCK)
    replays = replay_models([row | fit for row, fit in zip(rows, fits)])
    return [replay and replay | fit for replay, fit in zip(replays, fits)]


def _replay_block(rows, width, trend, seasonal, size):
    y, observed = pad_and_stack([row["y"] for row in rows], width)
    parameters, _ = pad_and_stack([row["parameters"] for row in rows], size)
    [paths] = _SmoothingRecursion(
        y, observed, parameters[None], trend, seasonal
    ).fits.copy()
    for row, path in zip(rows, paths):
        fits = path[: len(row["y"])]
        forecasts = path[len(row["y"]) :][: row["horizon"]]
        result = {
            "fits": fits,
            "sse": np.square(row["y"] - fits).sum(),
            "forecasts": forecasts,
        }
        yield result if np.isfinite(forecasts).all() else {}


def _fit_block(rows, width, trend, seasonal, season_length):
    """Fit each distinct series undamped, then damped if needed. Variants share the undamped fit."""
    unique_series = {row["y"].tobytes(): row["y"] for row in rows}
    y, observed = pad_and_stack(list(unique_series.values()), width)
    scale = np.abs(y).max(axis=1, keepdims=True)
    y /= scale
    state = _estimate_initial_state(y, observed, trend, seasonal, season_length)
    fits_by_damped = {
        False: _optimise_params(
            y, observed, _starts(UNDAMPED_STARTS, state), (1, 1), trend, seasonal
        )
    }
    if any(row["damped"] for row in rows):
        starts = _starts(DAMPED_STARTS, state)
        # Undamped is the limiting case of damped, so this warm start means a damped fit is never worse.
        starts[0, 0] = np.where(
            np.isfinite(fits_by_damped[False][0]),
            fits_by_damped[False][0],
            starts[0, 0],
        )
        fits_by_damped[True] = _optimise_params(
            y, observed, starts, DAMPED_PHI_BOUNDS, trend, seasonal
        )

    needs_rescaling = (
        [False] * 4 + [True, trend == "add"] + [seasonal == "add"] * season_length
    )
    param_scale = np.where(needs_rescaling, scale, 1.0)
    idx_by_key = {key: i for i, key in enumerate(unique_series)}
    for row in rows:
        idx = idx_by_key[row["y"].tobytes()]
        _, parameters, std_errors, converged = (
            values[idx] for values in fits_by_damped[row["damped"]]
        )
        yield {
            "parameters": parameters * param_scale[idx],
            "std_errors": std_errors * param_scale[idx, :-1],
            "converged": bool(converged),
        }


def _starts(smoothing_params, state):
    """Build the optimiser's starting coordinates, indexed by search, trial and series."""
    starts = np.empty((*smoothing_params.shape[:2], len(state), 4 + state.shape[1]))
    starts[..., :4], starts[..., 4:] = smoothing_params[:, :, None], state
    starts[..., LEVEL] += starts[..., PHI] * starts[..., SLOPE]
    starts[..., SLOPE] *= starts[..., PHI] ** 2 + LEAST_CARRY
    return starts


def _optimise_params(y, observed, starts, phi_range, trend, seasonal):
    """Return each series' best coordinates, parameters, standard errors and converged flag."""
    series_idx = np.tile(np.arange(len(y)), len(starts))

    def evaluate(x, idx):
        values = y[series_idx[idx]]
        is_observed = observed[series_idx[idx]]
        recursion = _SmoothingRecursion(
            values, is_observed, _parameters(x, trend, seasonal), trend, seasonal
        )
        errors = np.subtract(recursion.fits, values, order="C")
        np.copyto(errors, 0, where=~is_observed)

        def jacobian(selected):
            # Single precision is enough to choose a step.
            yield _reparameterise_jacobian(
                recursion.derivatives(selected, np.float32), x[selected]
            )

        return errors, jacobian

    trials = np.concatenate(starts, axis=1)
    lower = np.full_like(trials[0], -np.inf)
    upper = np.full_like(trials[0], np.inf)
    lower[:, :4], upper[:, :4] = (0, 0, 0, phi_range[0]), (1, 1, 1, phi_range[1])
    x, errors, converged = minimise(
        evaluate, np.clip(trials, lower, upper), lower, upper
    )
    best = sum_squared_errors(errors).reshape(len(starts), -1).argmin(axis=0) * len(
        y
    ) + np.arange(len(y))

    parameters = _parameters(x[best], trend, seasonal)
    recursion = _SmoothingRecursion(y, observed, parameters[None], trend, seasonal)
    std_errors = np.empty(x[best].shape)
    variance = sum_squared_errors(errors[best]) / observed.sum(axis=1)
    is_free = (x > lower) & (x < upper)
    for chunk in pieces(len(y), TRIALS_AT_ONCE // 4):
        jacobian = recursion.derivatives((0, np.arange(len(y))[chunk]), np.float64)
        std_errors[chunk] = compute_standard_errors(
            jacobian, is_free[best[chunk]], variance[chunk]
        )
    if trend == "mul":
        std_errors[:, LEVEL:SEASONS] *= parameters[:, LEVEL:SEASONS]
    return x[best], parameters, std_errors, converged[best]


def _parameters(x, trend, seasonal):
    """Convert optimiser coordinates to model parameters.

    The initial seasonal states are constrained to average 0, or 1 if multiplicative. Otherwise
    they would be confounded with the level.
    """
    slope = x[..., SLOPE] / (x[..., PHI] ** 2 + LEAST_CARRY)
    state = np.stack([x[..., LEVEL] - x[..., PHI] * slope, slope], -1)
    free_seasons = x[..., SEASONS:]
    last_season = (free_seasons.shape[-1] + 1) * (seasonal == "mul") - free_seasons.sum(
        axis=-1, keepdims=True
    )
    state = np.exp(state) if trend == "mul" else state
    return np.concatenate([x[..., :LEVEL], state, free_seasons, last_season], axis=-1)


def _reparameterise_jacobian(jacobian, x):
    """Convert a Jacobian from model parameters to the optimiser coordinates ``x``, in place."""
    phi = x[:, [PHI]]
    damping = x[:, [PHI]] ** 2 + LEAST_CARRY
    jacobian[:, SLOPE] = (jacobian[:, SLOPE] - phi * jacobian[:, LEVEL]) / damping
    jacobian[:, PHI] -= (
        x[:, [SLOPE]] / damping * (jacobian[:, LEVEL] + 2 * phi * jacobian[:, SLOPE])
    )
    return jacobian


def _estimate_initial_state(y, observed, trend, seasonal, season_length):
    """Estimate level and slope from a least-squares line, and seasons from the detrended means."""
    n_obs = observed.sum(axis=1, keepdims=True)
    time = np.arange(y.shape[1]) - (n_obs - 1) / 2
    values = np.where(observed, np.log(y) if trend == "mul" else y, 0)
    slope = (values * time).sum(axis=1, keepdims=True) * 12 / (n_obs**3 - n_obs)
    line = values.sum(axis=1, keepdims=True) / n_obs + slope * time
    level = line[:, :1] - slope
    if trend == "mul":
        line = np.exp(line)
    elif seasonal == "mul":
        y_min = np.where(observed, y, np.inf).min(axis=1, keepdims=True)
        slope = np.where((observed & (line <= 0)).any(axis=1, keepdims=True), 0, slope)
        level = np.maximum(level, y_min)
        line = np.maximum(line, y_min)

    cycle_shape = len(y), -1, season_length
    detrended = np.where(observed, y / line if seasonal == "mul" else y - line, 0)
    seasons = detrended.reshape(cycle_shape).sum(axis=1) / observed.reshape(
        cycle_shape
    ).sum(axis=1)
    season_mean = seasons.mean(axis=1, keepdims=True)
    seasons = seasons / season_mean if seasonal == "mul" else seasons - season_mean
    return np.column_stack([level, slope, seasons[:, :-1]])


class _SmoothingRecursion:
    """Holt-Winters recursion in error-correction form, for ``parameters`` by trial and series.

    ``fits`` holds the one-step-ahead predictions, or NaN where a multiplicative model is invalid.
    Errors are zero past the end of a series, so the predictions there are its forecasts.
    """

    def __init__(self, y, observed, parameters, trend, seasonal):
        self._y = y
        self._observed = observed
        self._parameters = parameters
        self._grows, self._scales = mul_trend, mul_seasonal = (
            trend == "mul",
            seasonal == "mul",
        )
        alpha, beta, gamma, phi, level, slope, *seasons = np.moveaxis(
            parameters, -1, 0
        ).copy()
        is_damped = (phi != 1).any()
        combine = np.multiply if mul_seasonal else np.add
        self._fits, self._expected, levels = paths = np.empty(
            (3, y.shape[1], *level.shape)
        )
        self._by_month = y.T.copy()
        steps = zip(
            self._by_month, observed.T.astype(float, order="C"), cycle(seasons), *paths
        )
        for value, is_observed, season, fit, expected, new_level in steps:
            if is_damped:
                slope = slope**phi if mul_trend else slope * phi
            (np.multiply if mul_trend else np.add)(level, slope, out=expected)
            error = (value - combine(expected, season, out=fit)) * is_observed
            correction = alpha * (error / season if mul_seasonal else error)
            season += gamma * (error / expected if mul_seasonal else error)
            slope = slope + beta * (correction / level if mul_trend else correction)
            level = np.add(expected, correction, out=new_level)
        self.fits = np.moveaxis(self._fits, 0, -1)
        if mul_trend or mul_seasonal:
            is_valid = (levels > 0) & (self._expected > 0) & (y.T[:, None] > 0)
            is_valid[0] &= parameters[..., LEVEL] > 0
            self.fits[~(is_valid | ~observed.T[:, None]).all(axis=0)] = np.nan

    def derivatives(self, selected, dtype):
        """Return the Jacobian of the fits for the ``selected`` (trial, series) indices.

        It covers every parameter except the last seasonal state. State derivatives are propagated
        from month to month by the chain rule. With a multiplicative trend, level and slope are on
        a log scale throughout.
        """
        mul_trend = self._grows
        mul_seasonal = self._scales
        alpha, _, gamma, phi, *initial_states = self._parameters[selected].T.astype(
            dtype, order="C"
        )
        identity = np.eye(LEVEL + len(initial_states) - 1, dtype=dtype)[
            ..., None
        ].repeat(len(phi), axis=2)
        d_level, d_slope, *d_seasons = *identity[LEVEL:], -identity[SEASONS:].sum(
            axis=0
        )
        d_fits = np.empty((self._y.shape[1], *d_level.shape), dtype)
        steps = map(
            _StepState,
            *(path.astype(dtype, order="C") for path in self._months(selected))
        )
        is_damped, (neg_d_correction, term, expected_buffer) = (
            phi != 1
        ).any(), np.empty((3, *d_level.shape), dtype)
        # Tile up front: multiplying arrays of equal shape is much faster than broadcasting.
        alpha, gamma, phi = (
            np.tile(param, (len(identity), 1)) for param in (alpha, gamma, phi)
        )
        for step, d_season, d_fit in zip(steps, cycle(d_seasons), d_fits):
            if is_damped:
                d_slope *= phi
            d_slope[PHI] += step.slope
            d_level += d_slope
            d_expected = (
                np.multiply(d_level, step.expected, out=expected_buffer)
                if mul_trend
                else d_level
            )
            if mul_seasonal:
                np.multiply(d_expected, step.season, out=neg_d_correction)
                np.add(
                    neg_d_correction,
                    np.multiply(d_season, step.expected, out=term),
                    out=d_fit,
                )
                np.multiply(d_season, step.by_season, out=neg_d_correction)
                neg_d_correction += d_expected
                neg_d_correction *= alpha
                np.multiply(d_expected, step.by_expected, out=term)
                term += d_season
                term *= gamma
            else:
                np.multiply(
                    alpha, np.add(d_expected, d_season, out=d_fit), out=neg_d_correction
                )
                np.multiply(gamma, d_fit, out=term)
            d_season -= term
            neg_d_correction[ALPHA] -= step.level_error
            d_season[GAMMA] += step.season_error
            if mul_trend:
                np.multiply(d_level, step.lift, out=term)
                term += neg_d_correction
            d_slope -= np.multiply(
                step.beta, term if mul_trend else neg_d_correction, out=term
            )
            d_slope[BETA] += step.growth
            np.subtract(d_expected, neg_d_correction, out=d_level)
            if mul_trend:
                d_level /= step.level
        # Transpose one parameter at a time so that each chunk fits in the CPU cache.
        jacobian = np.empty(d_fits.shape[::-1], dtype)
        for param_idx in range(len(identity)):
            jacobian[:, param_idx] = d_fits[:, param_idx].T
        jacobian.transpose(0, 2, 1)[~self._observed[selected[1]]] = 0
        return jacobian

    def _months(self, selected):
        alpha, beta, _, phi, _, initial_slope = (
            self._parameters[selected].T[:SEASONS].copy()
        )
        flat_idx = np.multiply(selected[0], len(self._y)) + selected[1]
        paths = (self._fits, self._expected)
        fits, expected = (
            path.reshape(len(path), -1).take(flat_idx, axis=1) for path in paths
        )
        y = self._by_month.take(selected[1], axis=1)
        season = by_season = by_expected = level_error = season_error = y - fits
        if self._scales:
            season = fits / expected
            level_error = level_error / season
            season_error = season_error / expected
            by_season = y / (season * season)
            by_expected = y / (expected * expected)
        beta_gradient = correction = alpha * level_error
        slope_gain = np.broadcast_to(beta, y.shape)
        slope_updates = beta * correction
        slopes = [initial_slope]
        if self._grows:
            slope_gain = beta / (expected + slope_updates)
            beta_gradient = correction / (expected + slope_updates)
            slope_updates = np.log1p(slope_updates / expected)
            slopes = [np.log(initial_slope)]
        for update in slope_updates[:-1]:
            slopes.append(phi * slopes[-1] + update)
        states = expected, expected + correction, np.array(slopes), season
        errors = level_error, season_error, by_season, by_expected
        return _StepState(*states, *errors, correction, slope_gain, beta_gradient)


class _StepState(NamedTuple):
    """Per-month inputs to the chain rule: states, errors and slope update terms."""

    expected: np.ndarray
    level: np.ndarray
    slope: np.ndarray
    season: np.ndarray
    # The errors used in the level and seasonal updates, then the negated derivative of each with
    # respect to the other state.
    level_error: np.ndarray
    season_error: np.ndarray
    by_season: np.ndarray
    by_expected: np.ndarray
    # The level correction, then the slope's derivatives with respect to that correction and beta.
    lift: np.ndarray
    beta: np.ndarray
    growth: np.ndarray
