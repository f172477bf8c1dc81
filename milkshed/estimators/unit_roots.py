"""Lag-augmented regressions for the unit-root tests."""

import math

import numpy as np

# A column is collinear with earlier ones if its orthogonal part is below this fraction of its norm.
RANK_TOLERANCE = 1e-10
SEASONAL_TEST_LAGS = 3


def dickey_fuller(rows: list[dict], with_trend: bool) -> list[dict]:
    """Run the augmented Dickey-Fuller regression on each row's ``y`` (Said and Dickey 1984)."""
    results = []
    for y in (row["y"] for row in rows):
        time = np.arange(len(y) - 1.0)
        controls = [np.ones_like(time), time] if with_trend else [np.ones_like(time)]
        max_lags = math.ceil(12 * (len(y) / 100) ** 0.25)
        results.append(
            _compute_t_statistic(np.diff(y), controls, y[:-1] - y[0], max_lags)
        )
    return results


def seasonal_root(rows: list[dict]) -> list[dict]:
    """Run the OCSB seasonal unit-root regression on each row's ``y`` (Osborn et al. 1988)."""
    results = []
    for y in (row["y"] for row in rows):
        seasonal_diff = y[12:] - y[:-12]
        first_diff = np.diff(y)
        results.append(
            _compute_t_statistic(
                np.diff(seasonal_diff),
                [seasonal_diff[:-1]],
                first_diff[:-12],
                SEASONAL_TEST_LAGS,
            )
        )
    return results


def _compute_t_statistic(target, controls, regressor, max_lags):
    """Select the lag order by AIC on a common sample, refit, and t-test ``regressor``.

    A singular or perfect fit has no statistic and returns an empty dict.
    """
    lagged = [np.roll(target, lag) for lag in range(1, max_lags + 1)]
    r_factor = _compute_r_factor([*controls, regressor, *lagged, target], max_lags)
    if r_factor is None:
        return {}
    # The SSE using the first j columns is the sum of squares of R's last column from row j onwards.
    sse = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][len(controls) + 1 :]
    sample_size = len(target) - max_lags
    lags = int(
        np.argmin(sample_size * np.log(sse / sample_size) + 2 * np.arange(max_lags + 1))
    )

    r_factor = _compute_r_factor([*controls, *lagged[:lags], regressor, target], lags)
    if r_factor is None:
        return {}
    n_obs = len(target) - lags
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n_obs - (len(r_factor) - 1))
    statistic = np.sign(r_factor[-2, -2]) * r_factor[-2, -1] / residual_std
    return {"n_obs": n_obs, "lags": lags, "statistic": statistic}


def _compute_r_factor(columns, skip_rows):
    """Return R from the columns' QR decomposition, or None if they are linearly dependent."""
    matrix = np.column_stack(columns)[skip_rows:]
    if len(matrix) < len(columns):
        return None
    r_factor = np.linalg.qr(matrix, mode="r")
    is_independent = np.abs(np.diag(r_factor)) > RANK_TOLERANCE * np.linalg.norm(
        matrix, axis=0
    )
    return r_factor if is_independent.all() else None
