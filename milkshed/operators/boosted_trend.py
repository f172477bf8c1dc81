"""The production model: piecewise linear trend, yearly seasonality and boosted trees on residuals.

A fitted model is one row of numeric parameters. Feature generation and scoring use built-in Spark
expressions, so a saved model can be scored without Python UDFs; only fitting calls NumPy.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from milkshed.estimators.boosted_trend import DAYS_PER_YEAR, fit_models
from milkshed.functions import arrays, fourier
from milkshed.functions.metrics import relative_error
from milkshed.functions.normal import Z_95
from milkshed.functions.sql import (
    let,
    to_aliased_columns,
    with_columns,
    with_sequential_columns,
)
from milkshed.operators.features import (
    DAILY,
    HOLDOUT_TRAIN_END,
    HORIZON,
    MONTHLY,
    future_months_sql,
)
from milkshed.operators.packed import (
    FIRST_PERIOD,
    HAS_GAP,
    HAS_NULL,
    LAST_PERIOD,
    estimate,
    explode_horizons,
    shorter_than,
    split_after,
)
from milkshed.skew import repartition_for_compute

MODELLABLE = HAS_GAP | HAS_NULL | shorter_than(36)
# ``line`` holds the intercept at train_start and the slope per day; ``waves`` holds the sine then
# the cosine coefficients. Trees are complete binary trees of equal depth, concatenated in heap order.
PARAMETERS = (
    "line array<double>, bend_days array<double>, bend_slopes array<double>, waves array<double>, "
    "split_features array<int>, split_values array<double>, leaves array<double>"
)
MODEL_SCHEMA = (
    f"spec string, train_start date, train_end date, step_days double, {PARAMETERS}"
)
FITS_PER_TASK = 1024


@dataclass(frozen=True)
class Specification:
    """The hyperparameters needed to retrain the model on other data.

    The time unit for features is the median interval between periods (``"step"``) or a day (``"day"``).
    """

    changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_scale: float = 0.05
    yearly_order: int = 10
    seasonality_scale: float = 10.0
    trees: int = 15
    depth: int = 6
    learning_rate: float = 0.3
    leaf_penalty: float = 1.0
    feature_unit: str = "step"

    def __post_init__(self):
        if self.feature_unit not in ("step", "day"):
            raise ValueError(
                f"feature_unit must be 'step' or 'day', not {self.feature_unit!r}"
            )
        if min(self.changepoints, self.yearly_order, self.trees, self.leaf_penalty) < 0:
            raise ValueError("counts and the leaf penalty cannot be negative")
        if min(self.depth, self.changepoint_scale, self.seasonality_scale) <= 0:
            raise ValueError("the depth and the prior scales must be positive")
        if not (0 < self.changepoint_range <= 1 and 0 < self.learning_rate <= 1):
            raise ValueError("changepoint_range and learning_rate must lie in (0, 1]")

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Specification":
        return cls(**json.loads(text))


def with_specifications(
    targets: DataFrame, specifications: Mapping[str, Specification]
) -> DataFrame:
    """Add a ``spec`` column to each packed series, looked up by its ``target``."""
    map_entries = [
        lit(value)
        for name, spec in specifications.items()
        for value in (name, spec.to_json())
    ]
    return targets.withColumn("spec", create_map(map_entries)[col("target")])


def repartition_for_fitting(
    rows: DataFrame, keys: Sequence[str], fits: int
) -> DataFrame:
    """Repartition for roughly ``fits`` model fits, scaling the task count rather than task memory."""
    # Round up to a multiple of the core count so no core is idle in the last wave of tasks.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return repartition_for_compute(
        rows, keys, cores * math.ceil(fits / (cores * FITS_PER_TASK))
    )


def fit(packed: DataFrame, results: str = PARAMETERS) -> DataFrame:
    """Fit a model to each packed series, using its ``spec`` column or the default specification."""
    if "spec" not in packed.columns:
        packed = packed.withColumn("spec", lit(Specification().to_json()))
    is_day_unit = "get_json_object(spec, '$.feature_unit') = 'day'"
    prepared = with_sequential_columns(
        with_columns(packed, train_start=FIRST_PERIOD, train_end=LAST_PERIOD),
        step_days=f"IF({is_day_unit}, 1D, {fourier.median_step_days('periods')})",
    )
    features = fourier.distinct_fourier_terms("period", "step_days")
    inputs = {
        "y": "y",
        "days": "transform(periods, period -> unix_date(period))",
        "features": f"flatten(transform(periods, period -> {features}))",
        "spec": "spec",
    }
    return estimate(prepared, fit_models, inputs, results)


def predictions_sql(periods: str) -> str:
    """Build the SQL expression that scores a model row on an array of dates."""
    components = (
        _trend_sql("period"),
        _seasonality_sql("period"),
        _tree_correction_sql("period"),
    )
    return f"transform({periods}, period -> {' + '.join(components)})"


def fit_components(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each series and return the actual, the three model components and their sum per month."""
    fitted = fit(
        packed,
        results="trend array<double>, seasonal array<double>, boost array<double>",
    )
    explode_expr = "inline(arrays_zip(periods, y, trend, seasonal, boost))"
    components = fitted.selectExpr(
        *keys, f"{explode_expr} AS (period, actual, trend, seasonal, boost)"
    )
    return with_columns(components, fitted="trend + seasonal + boost")


def forecast(
    models: DataFrame, kept: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Forecast ``horizon`` months past the end of training, passing through the ``kept`` columns."""
    forecast_expr = predictions_sql(future_months_sql("train_end", horizon))
    return explode_horizons(models, kept, "train_end", forecast=forecast_expr)


def forecast_both_targets(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the monthly and daily forecasts into separate columns. They are not reconciled."""
    pivot_cols = to_aliased_columns(
        forecast_volume=f"max(IF(target = '{MONTHLY}', forecast, NULL))",
        forecast_daily=f"max(IF(target = '{DAILY}', forecast, NULL))",
    )
    forecasts = forecast(models, [*keys, "target"])
    return forecasts.groupBy(*keys, "horizon", "period").agg(*pivot_cols)


def holdout(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hold out the last six months and predict them, with an interval based on the holdout RMSE."""
    squared_errors = (
        "zip_with(test_y, predicted, (actual, fit) -> pow(actual - fit, 2))"
    )
    calibrated = with_sequential_columns(
        fit(split_after(packed, HOLDOUT_TRAIN_END)),
        predicted=predictions_sql("test_periods"),
        margin=f"{Z_95} * sqrt({arrays.mean(squared_errors)})",
    )
    explode_expr = "inline(arrays_zip(test_periods, test_y, predicted)) AS (period, actual, prediction)"
    return with_columns(
        calibrated.selectExpr(*keys, explode_expr, "margin"),
        residual="actual - prediction",
        rel_error=relative_error("prediction", "actual"),
        lower="prediction - margin",
        upper="prediction + margin",
    ).drop("margin")


def compare_saved_and_refit(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast with saved models joined to newer packed series, both as saved and after refitting."""
    future_periods = future_months_sql(LAST_PERIOD)
    saved_cols = to_aliased_columns(
        saved_end="train_end", saved_forecast=predictions_sql(future_periods)
    )
    refitted = fit(models.select(*keys, "spec", "periods", "y", *saved_cols))
    train_end_cols = ["saved_end", "refit_end"]
    forecast_exprs = {
        "saved_forecast": "saved_forecast",
        "refit_forecast": predictions_sql(future_periods),
    }
    with_refit_end = with_columns(refitted, refit_end="train_end")
    forecasts = explode_horizons(
        with_refit_end, [*keys, *train_end_cols], "refit_end", **forecast_exprs
    )
    return forecasts.select(*keys, "period", *train_end_cols, *forecast_exprs)


def _trend_sql(period: str) -> str:
    hinge_term = f"slope * greatest(unix_date({period}) - bend, 0)"
    changepoint_sum = arrays.total(
        f"zip_with(bend_days, bend_slopes, (bend, slope) -> {hinge_term})"
    )
    return f"(line[0] + line[1] * datediff({period}, train_start) + {changepoint_sum})"


def _seasonality_sql(period: str) -> str:
    fourier_term = (
        "IF(i < harmonics, sin((i + 1) * angle), cos((i + 1 - harmonics) * angle))"
    )
    total = arrays.total(f"transform(waves, (weight, i) -> weight * {fourier_term})")
    angle = f"2 * pi() / {DAYS_PER_YEAR}D * unix_date({period})"
    return let("harmonics", "size(waves) div 2", let("angle", angle, total))


def _tree_correction_sql(period: str) -> str:
    """Build SQL that sums the tree outputs. The root is node 0; node n has children 2n + 1 and 2n + 2."""
    # Each tree has one more leaf than split nodes, which determines the tree count and size.
    num_trees = "(size(leaves) - size(split_values))"
    split_index = "tree * forks + node"
    next_node = f"2 * node + IF(x[split_features[{split_index}]] < split_values[{split_index}], 1, 2)"
    leaf_value = f"leaves[tree * (forks + 1) - forks + aggregate(levels, 0, (node, level) -> {next_node})]"
    total = arrays.total(
        f"transform(sequence(0, {num_trees} - 1), tree -> {leaf_value})"
    )
    total = let("levels", "sequence(1, bit_count(forks))", total)
    total = let("forks", f"int(size(split_values) div {num_trees})", total)
    total = let("x", fourier.distinct_fourier_terms(period, "step_days"), total)
    return f"IF({num_trees} = 0, 0D, {total})"
