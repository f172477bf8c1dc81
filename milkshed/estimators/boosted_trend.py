"""Two-stage fitting of the production model.

Stage one is a penalised regression on a piecewise linear trend and yearly Fourier terms (Taylor
and Letham 2018). Stage two fits boosted trees to its residuals.
"""

import json

import numpy as np

from milkshed.estimators.batching import fit_in_blocks, get_padded_width, pad_and_stack
from milkshed.estimators.trees import boost

DAYS_PER_YEAR = 365.25
TREND_PRIOR_SCALE = 5.0
MIN_VARIANCE = 1e-10
# Smoothing applied at each Newton step to the Laplace prior, which is not differentiable at zero.
L1_SMOOTHING_SCHEDULE = np.maximum(0.02 * 0.4 ** np.arange(20), 1e-7)


def fit_models(rows: list[dict]) -> list[dict]:
    """Fit each row's series ``y`` on its ``days`` and ``features``, using its ``spec`` settings."""

    def get_block_key(row):
        return row["spec"], get_padded_width(len(row["y"]), 84)

    return fit_in_blocks(rows, get_block_key, _fit_block, block_size=96)


def _fit_block(rows, spec_json, width):
    spec = json.loads(spec_json)
    y, observed = pad_and_stack([row["y"] for row in rows], width)
    days, _ = pad_and_stack([row["days"] for row in rows], width)
    features = np.concatenate(
        [row["features"].reshape(len(row["y"]), -1) for row in rows]
    ).T
    lengths = observed.sum(axis=1)
    scale = np.abs(y).max(axis=1, keepdims=True)
    y /= np.where(scale > 0, scale, 1)
    span = np.array([[row["days"][-1] - row["days"][0]] for row in rows])

    changepoint_days = _select_changepoints(days, lengths[:, None], spec)
    design = (
        _build_design_matrix(days, span, changepoint_days, spec["yearly_order"])
        * observed[:, None, :]
    )
    changepoint_terms = slice(2, 2 + spec["changepoints"])
    fourier_terms = slice(2 + spec["changepoints"], None)
    weights, errors = _find_posterior_mode(y, design, changepoint_terms, spec)
    seasonal = (weights[:, None, fourier_terms] @ design[:, fourier_terms])[:, 0]

    corrections = np.zeros_like(y)
    trees = boost(errors[observed], features, lengths, spec)
    corrections[observed], split_features, split_values, leaves = trees
    outputs = {
        "line": weights[:, :2] * scale / np.column_stack([np.ones_like(span), span]),
        "bend_days": changepoint_days,
        "bend_slopes": weights[:, changepoint_terms] * scale / span,
        "waves": weights[:, fourier_terms] * scale,
        "split_features": split_features,
        "split_values": split_values,
        "leaves": leaves * scale,
    }
    in_sample = {
        "trend": y - errors - seasonal,
        "seasonal": seasonal,
        "boost": corrections,
    }
    for name, values in in_sample.items():
        outputs[name] = [
            series[:length] for series, length in zip(values * scale, lengths)
        ]
    return [dict(zip(outputs, values)) for values in zip(*outputs.values())]


def _build_design_matrix(days, span, changepoint_days, yearly_order):
    """Build the design matrix with shape (series, term, month).

    The terms are the intercept, ramps from the start and from each changepoint, sines and cosines.
    """
    knots = np.column_stack([days[:, 0], changepoint_days])
    days = days[:, None, :]
    ramps = np.maximum(days - knots[:, :, None], 0) / span[:, :, None]
    angles = 2 * np.pi / DAYS_PER_YEAR * np.arange(1, yearly_order + 1)[:, None] * days
    return np.concatenate(
        [np.ones_like(days), ramps, np.sin(angles), np.cos(angles)], axis=1
    )


def _select_changepoints(days, n_obs, spec):
    """Return changepoint days spaced evenly over the early part of each series.

    Surplus changepoints are placed on the last month, where they have no effect.
    """
    max_idx = np.maximum(np.floor(n_obs * spec["changepoint_range"]) - 1, 0)
    ranks = np.arange(1, spec["changepoints"] + 1)
    count = np.minimum(max_idx, spec["changepoints"])
    indices = np.where(
        ranks <= count, np.round(ranks * max_idx / np.maximum(count, 1)), n_obs - 1
    )
    return np.take_along_axis(days, indices.astype(int), axis=1)


def _find_posterior_mode(y, design, changepoint_terms, spec):
    """Return the MAP weights and their residuals.

    Alternates primal-dual Newton steps (Chan, Golub and Mulet 1999) with noise variance updates.
    """
    gram = design @ design.transpose(0, 2, 1)
    moments = (design @ y[..., None])[..., 0]
    diag_idx = np.arange(gram.shape[1])
    n_obs = gram[:, 0, :1].copy()
    gram_diag = gram[:, diag_idx, diag_idx]
    # Each step approximates the priors by a quadratic with this curvature and gradient at zero.
    curvature = np.full(moments.shape, spec["seasonality_scale"] ** -2.0)
    gradient = np.zeros(moments.shape)
    curvature[:, :2] = TREND_PRIOR_SCALE**-2
    errors = y - moments[:, :1] / n_obs * design[:, 0]
    deltas = duals = np.zeros((len(y), spec["changepoints"]))
    for smoothing in L1_SMOOTHING_SCHEDULE:
        variance = np.maximum(
            (errors**2).sum(axis=1, keepdims=True) / n_obs, MIN_VARIANCE
        )
        smooth_abs = np.sqrt(deltas**2 + smoothing**2)
        l1_curvature = (1 - duals * deltas / smooth_abs) / smooth_abs
        offset = deltas / smooth_abs - l1_curvature * deltas
        curvature[:, changepoint_terms] = l1_curvature / spec["changepoint_scale"]
        gradient[:, changepoint_terms] = offset / spec["changepoint_scale"]
        gram[:, diag_idx, diag_idx] = gram_diag * (1 + 1e-13) + variance * curvature
        weights = np.linalg.solve(gram, (moments - variance * gradient)[..., None])[
            ..., 0
        ]
        errors = y - (weights[:, None, :] @ design)[:, 0]
        deltas = weights[:, changepoint_terms]
        duals = np.clip(offset + l1_curvature * deltas, -1, 1)
    return weights, errors
