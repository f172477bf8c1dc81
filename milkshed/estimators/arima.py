"""Stepwise selection of seasonal ARMA orders (Hyndman and Khandakar 2008).

Input series are already differenced. Models are fitted by conditional sum of squares with
pre-sample values set to zero, the same convention used to replay saved models.
An order is (p, q, seasonal p, seasonal q, constant). Parameter vectors are sized for the maximum
order and end with the constant. Each polynomial is parameterised by its partial autocorrelations
(Jones 1980), so the solver's box constraints keep every trial stationary and invertible.
"""

from itertools import batched

import numpy as np

from milkshed.estimators.batching import (
    fit_in_blocks,
    get_padded_width,
    pieces,
    pad_and_stack,
)
from milkshed.estimators.lag_filters import (
    POLYNOMIALS,
    SEASON_LENGTH,
    invert_lag_polynomial,
    replay_models,
    whiten,
)
from milkshed.estimators.least_squares import (
    TRIALS_AT_ONCE,
    minimise,
    compute_standard_errors,
)

LARGEST_ORDER = (5, 5, 2, 2)
FIRST_ORDERS = [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)]
MOVES = [
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (1, 1, 0, 0),
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (0, 0, 1, 1),
]
# ENDS is the end offset of each polynomial in a parameter vector. For each parameter, GOVERNED_BY
# is its index in the order tuple, and NEEDS_SIZE is the minimum value there that activates it.
ENDS = np.cumsum(LARGEST_ORDER)
GOVERNED_BY = np.repeat(range(5), (*LARGEST_ORDER, 1))
NEEDS_SIZE = np.concatenate([np.arange(1, size + 1) for size in (*LARGEST_ORDER, 1)])
STABILITY_MARGIN = 0.999
BOUNDS = np.array([*[STABILITY_MARGIN] * ENDS[-1], np.inf])
SMALLEST_VARIANCE = 1e-24
# Solver steps per round. After each round, series whose fits have converged move on to their next
# candidate orders while the others keep iterating.
STEPS_PER_TURN = 8
# A block runs until its longest search finishes, so large blocks amortise that cost.
SERIES_PER_BLOCK = 768
JACOBIANS_AT_ONCE = 32


def search_orders(rows: list[dict]) -> list[dict]:
    """Return the lowest-AIC model found for each row's differenced series ``w``.

    A row with a previous model keeps its order and warm-starts from its coefficients. Its result
    is empty if that order cannot be fitted.
    """

    def get_block_key(row):
        return (get_padded_width(len(row["w"])),)

    return fit_in_blocks(rows, get_block_key, _search_block, SERIES_PER_BLOCK)


def search_and_replay(rows: list[dict]) -> list[dict]:
    """Run ``search_orders`` and add residuals and forecasts, saving a second Python round trip."""
    models = search_orders(rows)
    replays = iter(
        replay_models([row | model for row, model in zip(rows, models) if model])
    )
    return [model and next(replays) | model for model in models]


def _search_block(rows, width):
    w, observed = pad_and_stack([row["w"] for row in rows], width)
    n_obs = observed.sum(axis=1)
    scale = np.sqrt((w * w).sum(axis=1) / n_obs)
    scale[scale == 0] = 1
    best, tried, aic, x, errors = _run_stepwise_search(
        rows, w / scale[:, None], observed
    )

    is_active = _get_active_param_mask([order or (0,) * 5 for order in best])
    weights = _params_to_coefficients(x)
    on_bound = (np.abs(x) >= BOUNDS) @ (GOVERNED_BY[:, None] == GOVERNED_BY)
    variance = (errors * errors).sum(axis=1) / n_obs
    std_errors = np.empty(x.shape)
    is_free = is_active & ~on_bound
    for chunk, jacobian in _compute_jacobian(
        weights, errors, observed, is_active[:, -1]
    ):
        std_errors[chunk] = compute_standard_errors(
            jacobian, is_free[chunk], variance[chunk]
        )
    weights[:, -1], std_errors[:, -1] = (
        weights[:, -1] * scale,
        std_errors[:, -1] * scale,
    )
    for i, order in enumerate(best):
        if order is None:
            yield {}
            continue
        polynomials = np.split(weights[i], ENDS)
        yield {
            **{
                name: poly[:size]
                for name, poly, size in zip(POLYNOMIALS, polynomials, order)
            },
            "mu": weights[i, -1],
            "has_constant": bool(order[-1]),
            "std_errors": std_errors[i, is_active[i]],
            "sigma2": variance[i] * scale[i] ** 2,
            "aic": aic[i] + 2 * n_obs[i] * np.log(scale[i]),
            "models_tried": len(tried[i]),
            "converged": True,
        }


def _run_stepwise_search(rows, w, observed):
    """Return each series' best order, orders tried, and best-fit AIC, parameters and residuals.

    A fit stays in ``running`` until it converges, and only then is it compared with the best.
    """
    regression = _HannanRissanenRegression(w, observed)
    best = [None] * len(rows)
    tried = [set() for _ in rows]
    aic = np.full(len(rows), np.inf)
    x = _get_previous_params(rows)
    errors = w.copy()
    running, idle = {}, range(len(rows))
    while True:
        candidates = [
            (i, candidate)
            for i in idle
            for candidate in sorted(_get_candidate_orders(rows[i], best[i]) - tried[i])
        ]
        for batch in batched(candidates, TRIALS_AT_ONCE // 2):
            running |= zip(batch, regression.starts(batch, hints=x))
        if not running:
            return best, tried, aic, x, errors
        series_idx, orders = map(list, zip(*running))
        fits = _fit(
            w[series_idx],
            observed[series_idx],
            orders,
            np.array(list(running.values())),
        )
        running = {}
        for i, order, new_aic, new_x, new_errors, converged in zip(
            series_idx, orders, *fits
        ):
            tried[i].add(order)
            if not converged:
                running[i, order] = new_x
            elif new_aic < aic[i]:
                best[i], aic[i], x[i], errors[i] = order, new_aic, new_x, new_errors
        idle = sorted(set(series_idx) - {i for i, _ in running})


def _get_previous_params(rows):
    """Return the parameter vector of each row's previous model, or zeros if it has none."""
    coefficients = (
        pad_and_stack([row.get(name, []) for row in rows], size)[0]
        for name, size in zip((*POLYNOMIALS, None), (*LARGEST_ORDER, 1))
    )
    return _coefficients_to_partial_autocorrs(
        np.hstack(list(coefficients)), STABILITY_MARGIN
    )


def _get_candidate_orders(row, best):
    """Return the candidate orders for a series, given its current ``best`` order."""
    if "has_constant" in row:
        return {(*(len(row[name]) for name in POLYNOMIALS), int(row["has_constant"]))}
    if best is None:
        return {(*order, int(row["allows_constant"])) for order in FIRST_ORDERS} | {
            (0,) * 5
        }
    *sizes, constant = best
    neighbours = {(*sizes, 1 - constant)} if row["allows_constant"] else set()
    for move in MOVES:
        for sign in (1, -1):
            new_sizes = [size + sign * delta for size, delta in zip(sizes, move)]
            if all(
                0 <= size <= max_size
                for size, max_size in zip(new_sizes, LARGEST_ORDER)
            ):
                neighbours.add((*new_sizes, constant))
    return neighbours


def _get_active_param_mask(orders):
    return np.array(orders)[:, GOVERNED_BY] >= NEEDS_SIZE


class _HannanRissanenRegression:
    """Initial parameter estimates using the method of Hannan and Rissanen (1982).

    The residuals of a long autoregression approximate the unobserved innovations. Every order is
    then a linear regression on a subset of the same columns, so the Gram matrix is computed only
    once per series.
    """

    def __init__(self, w, observed):
        self._w = w
        self._observed = observed
        self._mean = w.sum(axis=1) / observed.sum(axis=1)
        centred = (w - self._mean[:, None]) * observed
        lagged = _build_lag_matrix(
            [
                (centred, lag)
                for lag in (*range(1, SEASON_LENGTH + 3), 2 * SEASON_LENGTH)
            ],
            observed,
        )
        weights = self._solve(lagged @ lagged.mT, lagged @ centred[..., None])
        innovations = centred - (weights[:, None] @ lagged)[:, 0]
        columns = _build_lag_matrix(
            _get_lag_terms(centred, innovations, centred, innovations), observed
        )
        self._gram = columns @ columns.mT
        self._moments = columns @ centred[..., None]

    def starts(self, candidates, hints):
        """Return the regression estimate per (series, order), or the hint if it fits better."""
        if not candidates:
            return []
        series_idx, orders = map(list, zip(*candidates))
        is_active = _get_active_param_mask(orders)
        lag_mask = is_active[:, :-1, None]
        weights = self._solve(
            self._gram[series_idx] * lag_mask * lag_mask.mT,
            self._moments[series_idx] * lag_mask,
        )
        trials = np.stack(
            [
                np.column_stack(
                    [
                        _coefficients_to_partial_autocorrs(weights),
                        self._mean[series_idx],
                    ]
                ),
                hints[series_idx],
            ]
        )
        trials[..., -1] = self._mean[series_idx]
        trials *= is_active
        errors = _compute_residuals(
            trials, self._w[series_idx], self._observed[series_idx]
        )
        return trials[
            (errors * errors).sum(axis=2).argmin(axis=0), range(len(series_idx))
        ]

    @staticmethod
    def _solve(gram, moments):
        ridge = (1e-2 * gram[:, :1, :1] + SMALLEST_VARIANCE) * np.eye(gram.shape[1])
        return np.linalg.solve(gram + ridge, moments)[..., 0]


def _fit(w, observed, orders, starts):
    """Run one solver round and return each row's AIC, parameters, residuals and converged flag."""
    n_obs = observed.sum(axis=1)
    is_active = _get_active_param_mask(orders)
    # Sort similar orders together so the filters can skip lags that none of them uses.
    sort_idx = np.lexsort(np.array(orders).T[[3, 2, 0, 1]])
    w, observed, bound = (
        w[sort_idx],
        observed[sort_idx],
        np.where(is_active[sort_idx], BOUNDS, 0),
    )

    def evaluate(trials, idx):
        errors = _compute_residuals(trials, w[idx], observed[idx])

        def jacobian(selected):
            # Weights are linear in each partial autocorrelation, so a unit step gives the derivative.
            weights = _params_to_coefficients(
                trials[selected][:, None]
                + np.eye(is_active.shape[1] + 1, is_active.shape[1])
            )
            row_idx = idx[selected[1]]
            jacobian_chunks = _compute_jacobian(
                weights[:, -1],
                errors[selected],
                observed[row_idx],
                bound[row_idx, -1] > 0,
            )
            for chunk, weight_jacobian in jacobian_chunks:
                yield (weights[chunk, :-1] - weights[chunk, -1:]) @ weight_jacobian

        return errors, jacobian

    solution = minimise(evaluate, starts[None, sort_idx], -bound, bound, STEPS_PER_TURN)
    x, errors, converged = (values[sort_idx.argsort()] for values in solution)
    variance = np.maximum((errors * errors).sum(axis=1) / n_obs, SMALLEST_VARIANCE)
    aic = n_obs * (np.log(2 * np.pi * variance) + 1) + 2 * (is_active.sum(axis=1) + 1)
    return np.where(converged, aic, np.inf), x, errors, converged


def _compute_residuals(x, w, observed):
    *weights, [mu] = np.split(
        np.moveaxis(_params_to_coefficients(x), -1, 0).copy(), ENDS
    )
    errors = whiten(np.subtract(w.T[:, None], mu, order="C"), *weights)
    return np.multiply(np.moveaxis(errors, 0, -1), observed, order="C")


def _compute_jacobian(weights, errors, observed, has_constant):
    """Yield the Jacobian in row chunks: lagged residuals filtered by each polynomial's inverse."""
    ar, ma, seasonal_ar, seasonal_ma, _ = np.split(weights.T.copy(), ENDS)
    neg_errors = np.negative(errors.T, order="C")[:, None].repeat(2, axis=1)
    nonseasonal = invert_lag_polynomial(
        neg_errors, np.stack([-ar, ma], axis=1), 1
    ).transpose(1, 2, 0)
    seasonal = invert_lag_polynomial(
        neg_errors, np.stack([-seasonal_ar, seasonal_ma], axis=1), SEASON_LENGTH
    ).transpose(1, 2, 0)
    *polynomials, [mu] = np.split(weights[has_constant].T.copy(), ENDS)
    d_constant = np.zeros(errors.shape)
    d_constant[has_constant] = whiten(
        np.full((errors.shape[1], len(mu)), -1.0), *polynomials
    ).T
    for chunk in pieces(len(errors), JACOBIANS_AT_ONCE):
        columns = _get_lag_terms(
            *nonseasonal[:, chunk].copy(), *seasonal[:, chunk].copy()
        )
        yield chunk, _build_lag_matrix(
            [*columns, (d_constant[chunk], 0)], observed[chunk]
        )


def _get_lag_terms(*series):
    lag_specs = zip(series, LARGEST_ORDER, (1, 1, SEASON_LENGTH, SEASON_LENGTH))
    return [
        (values, step * lag)
        for values, size, step in lag_specs
        for lag in range(1, size + 1)
    ]


def _build_lag_matrix(columns, observed):
    """Build a matrix per series, with one row for each (values, lag) pair in ``columns``."""
    n_series, n_months = observed.shape
    matrix = np.zeros((n_series, len(columns), n_months))
    for i, (values, lag) in enumerate(columns):
        matrix[:, i, lag:] = values[:, : n_months - lag]
    matrix.transpose(0, 2, 1)[~observed] = 0
    return matrix


def _params_to_coefficients(x):
    """Convert parameter vectors to polynomial coefficients using the Levinson recursion."""
    weights = np.moveaxis(x, -1, 0).copy()
    for poly, sign in zip(np.split(weights, ENDS), (-1, 1, -1, 1)):
        for k in range(1, len(poly)):
            poly[:k] += sign * poly[k] * poly[k - 1 :: -1]
    return np.moveaxis(weights, 0, -1).copy()


def _coefficients_to_partial_autocorrs(weights, bound=0.95):
    """Invert the Levinson recursion, clipping to ``bound`` to stabilise unstable polynomials."""
    x = weights.T.copy()
    for poly, sign in zip(np.split(x, ENDS), (-1, 1, -1, 1)):
        for k in reversed(range(len(poly))):
            pacf = poly[k] = np.clip(poly[k], -bound, bound)
            poly[:k] = (poly[:k] - sign * pacf * poly[:k][::-1]) / (1 - pacf * pacf)
    return x.T
