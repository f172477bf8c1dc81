"""Goodness-of-fit and forecast error metrics. Names indicate fractions versus percentages."""

from milkshed.functions import arrays
from milkshed.functions.sql import let


def information_criteria(sse: str, n: str, n_params: str) -> dict[str, str]:
    """Return the AIC, BIC and AICc of a least-squares fit; null for a perfect fit."""
    deviance = f"{n} * ln({sse} / {n})"
    aic = f"{deviance} + 2 * {n_params}"
    correction = (
        f"try_divide(2 * ({n_params} + 2) * ({n_params} + 3), {n} - {n_params} - 3)"
    )
    return {
        "aic": aic,
        "bic": f"{deviance} + {n_params} * ln({n})",
        "aicc": f"{aic} + {correction}",
    }


def forecast_error_metrics(actuals: str, forecasts: str) -> dict[str, str]:
    """Return error metrics for two arrays, skipping nulls. Relative errors also skip zero actuals."""

    def mean_error(error_expr: str) -> str:
        errors = f"filter(zip_with({actuals}, {forecasts}, (_a, _f) -> {error_expr}), _e -> _e IS NOT NULL)"
        return let("_terms", errors, arrays.mean("_terms"))

    return {
        "rmse": f"sqrt({mean_error('pow(_a - _f, 2)')})",
        "mape_frac": mean_error("abs(try_divide(_a - _f, _a))"),
        "rmspe_x10": f"10 * sqrt({mean_error('pow(try_divide(_a - _f, _a), 2)')})",
    }


def relative_error(forecast: str, actual: str) -> str:
    """Return the error as a fraction: positive for an over-forecast, null if the actual is zero."""
    return f"(try_divide({forecast}, {actual}) - 1)"


def within_five_percent(forecast: str, actual: str) -> str:
    return f"(20 * abs({forecast} - {actual}) <= abs({actual}))"


def f_test_p_value(f_stat: str, dof: str) -> str:
    """Return the two-sided p-value of an F statistic whose degrees of freedom both equal ``dof``.

    Such a statistic is a function of Student's t, whose CDF is a finite series
    (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    sine = f"(abs({f_stat} - 1) / ({f_stat} + 1))"
    cosine = f"(2 * sqrt({f_stat}) / ({f_stat} + 1))"
    indices = f"filter(sequence({dof} - 2, -2, -2), j -> j > 1)"
    series = f"aggregate({indices}, 1D, (total, j) -> 1 + total * pow({cosine}, 2) * (j - 1) / j)"
    odd_dof_prob = (
        f"2 / pi() * (asin({sine}) + IF({dof} > 1, {sine} * {cosine} * {series}, 0))"
    )
    return f"abs(1 - IF({dof} % 2 = 0, {sine} * {series}, {odd_dof_prob}))"
