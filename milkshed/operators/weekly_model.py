"""Predict each company's weekly litres from the date and the strike flag.

Log litres are regressed on a trend, one annual Fourier harmonic and the strike flag, so the strike
effect is multiplicative. The recency-weighted mean residual then adjusts the level. Spark
aggregates the normal equations per company and solves each 5x5 system in a SQL expression.
"""

from pyspark.sql import DataFrame

from milkshed.functions import arrays
from milkshed.functions.sql import (
    is_finite,
    to_aliased_columns,
    over,
    with_columns,
    with_sequential_columns,
)

MIN_TRAINING_WEEKS = 52
YEARS_FROM_LAST_WEEK = "(datediff(week_start, last_week) / 365.25D)"
REGRESSORS = {
    "constant": "1D",
    "years": YEARS_FROM_LAST_WEEK,
    "sine": f"sin(2 * pi() * {YEARS_FROM_LAST_WEEK})",
    "cosine": f"cos(2 * pi() * {YEARS_FROM_LAST_WEEK})",
    "struck": "double(strike)",
}
# Keeps the system non-singular, and the strike coefficient at zero for companies with no strikes.
RIDGE_PENALTY = 1e-6
# Weekly decay factor for residual weights in the level adjustment.
RECENCY_DECAY = 0.7


def forecast(lines: DataFrame) -> DataFrame:
    """Predict each validation week for companies with at least a year of training weeks.

    Non-finite predictions, e.g. for a company with no positive litres, fall back to the training mean.
    """
    validation_weeks = _fit(_get_latest_lines(lines)).selectExpr(
        "*", "inline(validation)"
    )
    linear_predictor = " + ".join(
        f"weights[{i}] * {x}" for i, x in enumerate(REGRESSORS.values())
    )
    return with_columns(
        validation_weeks, modelled=f"exp(shift + {linear_predictor})"
    ).selectExpr(
        "company",
        "week_start",
        "strike",
        "total_litres AS actual",
        f"IF({is_finite('modelled')}, modelled, mean_litres) AS prediction",
    )


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    valid_lines = lines.filter("status = 'ok'").dropna(
        subset=["split", "total_litres", "strike"]
    )
    latest = to_aliased_columns(
        latest="max(struct(file_id, line_no, total_litres, strike))"
    )
    keys = ["company", "split", "week_start"]
    return (
        valid_lines.groupBy(keys)
        .agg(*latest)
        .select(*keys, "latest.total_litres", "latest.strike")
    )


def _fit(weeks: DataFrame) -> DataFrame:
    """Fit one model per company and collect its ``validation`` weeks (bounded by the calendar).

    Weeks with non-positive litres are excluded from the regression because their log is undefined.
    """
    annotated_weeks = with_columns(
        weeks,
        trained="IF(split = 'training', total_litres, NULL)",
        last_week=f"max(IF(split = 'training', week_start, NULL)) {over(['company'])}",
    )
    features = with_columns(
        annotated_weeks,
        **{name: f"IF(trained > 0, {x}, NULL)" for name, x in REGRESSORS.items()},
        y="ln(trained)",
        recency=f"pow({RECENCY_DECAY}, datediff(last_week, week_start) / 7)",
        ahead="IF(split = 'validation', struct(week_start, strike, total_litres), NULL)",
    )
    agg_exprs = to_aliased_columns(
        weeks="count(trained)",
        mean_litres="avg(trained)",
        validation="collect_list(ahead)",
        equations=f"array({', '.join(map(_normal_equation_sql, REGRESSORS))})",
        recent_x=f"array({', '.join(f'sum(recency * {x})' for x in REGRESSORS)})",
        recent_y="sum(recency * y)",
    )
    recent_fit = arrays.total("zip_with(weights, recent_x, (weight, x) -> weight * x)")
    return with_sequential_columns(
        features.groupBy("company", "last_week")
        .agg(*agg_exprs)
        .filter(f"weeks >= {MIN_TRAINING_WEEKS}"),
        weights=arrays.solve_linear("equations"),
        shift=f"coalesce(try_divide(recent_y - {recent_fit}, recent_x[0]), 0)",
    )


def _normal_equation_sql(regressor: str) -> str:
    """Build the aggregate for one row of the augmented matrix [X'X + ridge | X'y]."""
    sums = {other: f"sum({regressor} * {other})" for other in (*REGRESSORS, "y")}
    sums[regressor] += f" + {RIDGE_PENALTY}"
    return f"array({', '.join(sums.values())})"
