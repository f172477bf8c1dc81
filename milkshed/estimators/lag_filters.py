"""Vectorised ARIMA lag filters, and evaluation of models with known coefficients.

The first axis is the month for values and the lag for coefficients. Pre-sample values are zero.
"""

import numpy as np

from milkshed.estimators.batching import fit_in_blocks, get_padded_width, pad_and_stack

SEASON_LENGTH = 12
POLYNOMIALS = ("ar", "ma", "seasonal_ar", "seasonal_ma")


def apply_lag_polynomial(
    values: np.ndarray, coeffs: np.ndarray, step: int
) -> np.ndarray:
    """Apply 1 + sum(coeffs[i] * B^(step * (i + 1))), where B is the monthly backshift operator."""
    result = values.copy()
    coeffs = _trim_unused_lags(coeffs)
    # Process one year at a time so the data stays in the CPU cache across all lags.
    for start in range(0, len(values), SEASON_LENGTH):
        end = min(start + SEASON_LENGTH, len(values))
        for lag, coeff in zip(range(step, end, step), coeffs):
            first = max(start, lag)
            result[first:end] += coeff * values[first - lag : end - lag]
    return result


def invert_lag_polynomial(
    values: np.ndarray, coeffs: np.ndarray, step: int
) -> np.ndarray:
    """Invert ``apply_lag_polynomial``. The number of months must be a multiple of ``step``."""
    coeffs = _trim_unused_lags(coeffs)[:, None]
    n_lags = len(coeffs)
    if not n_lags:
        return values
    blocks = np.concatenate([values, np.zeros((n_lags * step, *values.shape[1:]))])
    blocks = blocks.reshape(-1, step, *values.shape[1:])
    buffer = np.empty(blocks[:n_lags].shape)
    for next_idx, block in enumerate(blocks[: -n_lags - 1], 1):
        next_blocks = blocks[next_idx : next_idx + n_lags]
        next_blocks -= np.multiply(coeffs, block, out=buffer)
    return blocks[:-n_lags].reshape(values.shape)


def whiten(
    values: np.ndarray,
    ar: np.ndarray,
    ma: np.ndarray,
    seasonal_ar: np.ndarray,
    seasonal_ma: np.ndarray,
) -> np.ndarray:
    """Return the seasonal ARMA residuals of already differenced series."""
    values = apply_lag_polynomial(
        apply_lag_polynomial(values, -ar, 1), -seasonal_ar, SEASON_LENGTH
    )
    return invert_lag_polynomial(
        invert_lag_polynomial(values, seasonal_ma, SEASON_LENGTH), ma, 1
    )


def replay_models(rows: list[dict]) -> list[dict]:
    """Return each model's residuals on ``y``, plus forecasts and psi weights up to ``horizon``."""

    def get_block_shape(row):
        return (get_padded_width(len(row["y"]) + row["horizon"], 156),)

    return fit_in_blocks(rows, get_block_shape, _replay_block, block_size=512)


def _replay_block(rows, width):
    """Forecast by forward-filling each series and subtracting the implied residuals' effect."""
    ar, ma, seasonal_ar, seasonal_ma = (
        pad_and_stack([row[name] for row in rows])[0].T for name in POLYNOMIALS
    )
    differenced = []
    for row in rows:
        y = np.append(row["y"], [row["y"][-1]] * row["horizon"])
        seasonal_diff = (
            y[SEASON_LENGTH:] - y[:-SEASON_LENGTH] if row["seasonal_d"] else y
        )
        differenced.append(np.diff(seasonal_diff, row["d"]) - row["mu"])
    residuals = whiten(
        pad_and_stack(differenced, width)[0].T, ar, ma, seasonal_ar, seasonal_ma
    ).T.copy()

    impulse = np.zeros(
        (
            get_padded_width(1 + max(row["horizon"] for row in rows), SEASON_LENGTH),
            len(rows),
        )
    )
    impulse[0] = 1
    # Swapping the AR and MA polynomials inverts the filter, so it maps residuals to values.
    psi = whiten(impulse, -ma, -ar, -seasonal_ma, -seasonal_ar)
    for order_key, min_order, step in (
        ("d", 1, 1),
        ("d", 2, 1),
        ("seasonal_d", 1, SEASON_LENGTH),
    ):
        psi = invert_lag_polynomial(
            psi, -np.array([[row[order_key] >= min_order for row in rows]], float), step
        )

    for row, w, e, psi_weights in zip(rows, differenced, residuals, psi.T.copy()):
        horizon = row["horizon"]
        n_obs = len(w) - row["horizon"]
        correction = (
            np.convolve(psi_weights, e[n_obs : len(w)])[:horizon] if horizon else e[:0]
        )
        yield {
            "e": e[:n_obs],
            "sigma2": np.square(e[:n_obs]).sum() / n_obs,
            "forecasts": row["y"][-1] - correction,
            "psi": psi_weights[:horizon],
        }


def _trim_unused_lags(coeffs):
    """Drop trailing lags whose coefficients are zero for every series."""
    while len(coeffs) and not coeffs[-1].any():
        coeffs = coeffs[:-1]
    return coeffs
