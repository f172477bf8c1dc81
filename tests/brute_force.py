"""Brute-force Python reference implementations for logic that SQL cannot express."""

import math
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np

from tests.builders import add_months, read_rows


def number(text):
    is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?", text or "")
    return float(text) if is_number else None


def month(text):
    if re.fullmatch(r"\d{5}", text or ""):
        return (date(1899, 12, 30) + timedelta(int(text))).replace(day=1)
    try:
        return (
            date.fromisoformat(text).replace(day=1) if len(text or "") == 10 else None
        )
    except ValueError:
        return None


def extract_volume_rows(sheet, office, lookup):
    """Yield (market, region, period, volume, area name, area code) rows in cell order."""
    for (row_no, col_no), text in sorted(sheet.items()):
        region = number(sheet.get((row_no, 2)))
        name = sheet.get((row_no, 3))
        period = month(sheet.get((4, col_no)))
        is_value_cell = (
            row_no > 4 and col_no > 3 and (not text or number(text) is not None)
        )
        if is_value_cell and region in (1, 2) and name and period:
            for area_code, market_id, office_id, area_name, alias, _ in lookup:
                if (office_id, alias) == (office, name):
                    yield market_id, int(region), period, number(
                        text
                    ), area_name, area_code


def extract_price_rows(sheet, office, lookup):
    """Yield (area code, period, price) rows."""
    headers = {
        col: text for (row, col), text in sheet.items() if row == 4 and col > 2 and text
    }
    for row_no in {row for row, _ in sheet if row > 4}:
        period = month(sheet.get((row_no, 2)))
        if period and all(sheet.get((row_no, col_no)) for col_no in headers):
            for col_no, name in headers.items():
                for area_code, _, office_id, _, _, alias in lookup:
                    if (office_id, alias) == (office, name) and number(
                        sheet[row_no, col_no]
                    ) is not None:
                        yield area_code, period, number(sheet[row_no, col_no])


def build_fact_rows(volume_sheet, price_sheet, office, lookup, keep_unpriced=True):
    price_rows = list(extract_price_rows(price_sheet, office, lookup))
    for volume_row in extract_volume_rows(volume_sheet, office, lookup):
        matched_prices = [
            price
            for code, period, price in price_rows
            if (code, period) == (volume_row[5], volume_row[2])
        ]
        yield from (
            (*volume_row, price) for price in matched_prices or [None] * keep_unpriced
        )


def market_series(data_dir, end_period=date.max, strict=False, keys=("market_id",)):
    """Return gapless series as ``{key: {period: litres}}``; ``strict`` drops those with nulls."""
    totals = defaultdict(lambda: defaultdict(float))
    keys_with_nulls = set()
    for row in read_rows(data_dir, "monthly_intake"):
        key = row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys)
        if date(2010, 1, 1) <= row["period"] <= end_period:
            totals[key][row["period"]] += row["volume"] or 0
            if strict and row["volume"] is None:
                keys_with_nulls.add(key)
    return {
        key: dict(sorted(monthly_volumes.items()))
        for key, monthly_volumes in totals.items()
        if key not in keys_with_nulls
        and add_months(min(monthly_volumes), len(monthly_volumes) - 1)
        == max(monthly_volumes)
    }


def dickey_fuller(x, with_trend):
    """Return the augmented Dickey-Fuller (n_obs, lags, statistic), choosing lags by AIC.

    Fits one regression per lag count and returns None if any is degenerate.
    """

    def fit_ols(lags, start_index):
        design, target = [], []
        for t in range(start_index + 1, len(x)):
            lagged_diffs = [x[t - lag] - x[t - lag - 1] for lag in range(1, lags + 1)]
            design.append([x[t - 1], 1, *[t] * with_trend, *lagged_diffs])
            target.append(x[t] - x[t - 1])
        design = np.array(design, float)
        target = np.array(target, float)
        design /= np.maximum(np.linalg.norm(design, axis=0), 1e-300)
        coefs, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-11)
        sse = float(np.sum((target - design @ coefs) ** 2))
        if rank < design.shape[1] or sse <= 1e-20 * target @ target:
            raise ArithmeticError
        variance = sse / (len(target) - rank) * np.linalg.inv(design.T @ design)[0, 0]
        return len(target) * math.log(sse / len(target)) + 2 * lags, float(
            coefs[0] / math.sqrt(variance)
        )

    max_lags = math.ceil(12 * (len(x) / 100) ** 0.25)
    try:
        lags = min(range(max_lags + 1), key=lambda lags: fit_ols(lags, max_lags)[0])
        return len(x) - 1 - lags, lags, fit_ols(lags, lags)[1]
    except ArithmeticError:
        return None


def compute_arima_path(model, y, future_shocks=()):
    """Return the model's residuals on ``y`` and the values simulated from ``future_shocks``."""

    def build_lag_polynomial(coefs, sign, step):
        polynomial = np.zeros(len(coefs) * step + 1)
        polynomial[0], polynomial[step::step] = 1, sign * np.array(coefs)
        return polynomial

    def sum_lagged_terms(coefs, values):
        return sum(coef * value for coef, value in zip(coefs[1:], reversed(values)))

    ar = np.convolve(
        build_lag_polynomial(model["ar"], -1, 1),
        build_lag_polynomial(model["seasonal_ar"], -1, 12),
    )
    ma = np.convolve(
        build_lag_polynomial(model["ma"], 1, 1),
        build_lag_polynomial(model["seasonal_ma"], 1, 12),
    )
    differencing = build_lag_polynomial([1] * model["seasonal_d"], -1, 12)
    for _ in range(model["d"]):
        differencing = np.convolve(differencing, [1, -1])
    values, w, e = list(y), [], []
    for centered_diff in np.convolve(y, differencing, "valid") - model["mu"]:
        e.append(
            float(centered_diff + sum_lagged_terms(ar, w) - sum_lagged_terms(ma, e))
        )
        w.append(centered_diff)
    residuals = list(e)
    for shock in future_shocks:
        w.append(shock + sum_lagged_terms(ma, e) - sum_lagged_terms(ar, w))
        e.append(shock)
        values.append(
            float(w[-1] + model["mu"] - sum_lagged_terms(differencing, values))
        )
    return residuals, values[len(y) :]


def fit_predict_tree(features, residuals, depth, l2_penalty):
    """Fit one exact greedy regression tree and return its predictions for the training rows."""

    def score(node_residuals):
        return node_residuals.sum() ** 2 / (len(node_residuals) + l2_penalty)

    predictions = np.full(
        len(residuals), residuals.sum() / (len(residuals) + l2_penalty)
    )
    splits = [
        column < threshold
        for column in features.T
        for threshold in np.unique(column)[1:]
    ]
    if not (depth and splits):
        return predictions
    left = max(
        splits, key=lambda left: score(residuals[left]) + score(residuals[~left])
    )
    if score(residuals[left]) + score(residuals[~left]) > score(residuals):
        for mask in (left, ~left):
            predictions[mask] = fit_predict_tree(
                features[mask], residuals[mask], depth - 1, l2_penalty
            )
    return predictions


def seasonal_naive_forecast(history, period):
    """Return the latest known value for the same calendar month before ``period``."""
    return history[max(p for p in history if p.month == period.month and p < period)]


def median_absolute_percentage_error(pairs):
    """Return the median of |prediction / actual - 1| over (prediction, actual) pairs."""
    return float(
        np.median(
            [abs(prediction / actual - 1) for prediction, actual in pairs if actual]
        )
    )
