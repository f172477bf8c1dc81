"""The two forecasting targets and their date features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions import fourier
from milkshed.functions.dates import per_day
from milkshed.functions.sql import (
    case_when_label,
    let,
    to_aliased_columns,
    with_columns,
    with_sequential_columns,
)
from milkshed.functions.text import format_percent
from milkshed.operators.packed import LAST_PERIOD
from milkshed.operators.splits import HOLDOUT_MONTHS

# Target names used to model and save litres per month and litres per day.
MONTHLY, DAILY = "Mensual", "Diario"
TARGETS = (MONTHLY, DAILY)
HORIZON = 13
STRONG_CORRELATION = 0.3

HOLDOUT_TRAIN_END = f"add_months({LAST_PERIOD}, -{HOLDOUT_MONTHS})"


def validate_target(target: str) -> str:
    if target not in TARGETS:
        raise ValueError(
            f"unknown target {target!r}; choose one of {', '.join(TARGETS)}"
        )
    return target


def expand_targets(packed: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Explode each packed series to one row per ``target``, converting ``y`` to that target's unit."""
    target_literals = ", ".join(f"'{validate_target(target)}'" for target in targets)
    daily_values = f"zip_with(y, periods, (volume, period) -> {per_day()})"
    return with_columns(
        with_columns(packed, target=f"explode(array({target_literals}))"),
        y=f"IF(target = '{DAILY}', {daily_values}, y)",
    )


def future_months_sql(period: str, num_months: int = HORIZON) -> str:
    return (
        f"transform(sequence(1, {num_months}), _ahead -> add_months({period}, _ahead))"
    )


def build_date_features(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build features for every training, testing and future month, scaled on the training months."""
    months = _with_training_step(packed).selectExpr(
        *keys,
        "step_days",
        f"{HOLDOUT_TRAIN_END} AS train_end",
        f"{LAST_PERIOD} AS last_period",
        f"explode(concat(periods, {future_months_sql(LAST_PERIOD)})) AS period",
    )
    split_conditions = {
        "training": "period <= train_end",
        "testing": "period <= last_period",
    }
    return months.select(
        *keys,
        "period",
        *to_aliased_columns(split=case_when_label(split_conditions, "future")),
        "step_days",
        *to_aliased_columns(**fourier.fourier_terms("period", "step_days")),
    )


def compute_feature_correlations(
    packed: DataFrame, keys: Sequence[str], targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Compute Pearson's r between each feature and target, over all months with a non-null target.

    ``selected`` flags strong correlations for charts; the model uses every feature regardless.
    """
    series = expand_targets(_with_training_step(packed), targets)
    months = series.selectExpr(
        *keys, "target", "step_days", "inline(arrays_zip(periods, y)) AS (period, y)"
    )
    fourier_exprs = ", ".join(fourier.fourier_terms("period", "step_days").values())
    pairs = months.selectExpr(
        *keys, "target", "y", f"posexplode(array({fourier_exprs})) AS (term, x)"
    )
    pearson = "try_divide(covar_pop(x, y), sqrt(var_pop(IF(y IS NULL, NULL, x)) * var_pop(y)))"
    correlations = pairs.groupBy(*keys, "target", "term").agg(
        *to_aliased_columns(pairs="count(y)", r=f"IF(min(y) < max(y), {pearson}, NULL)")
    )
    is_strong = f"coalesce(abs(r) >= {STRONG_CORRELATION}, false)"
    return correlations.selectExpr(
        *keys,
        "target",
        f"array{tuple(fourier.FOURIER_TERMS)}[term] AS feature",
        "pairs",
        "r",
        f"{is_strong} AS selected",
        f"IF({is_strong}, {format_percent('r', 1, ' %')}, NULL) AS label",
    )


def _with_training_step(packed: DataFrame) -> DataFrame:
    """Add ``step_days``, the median training interval, dropping series with under two training months."""
    train_periods = let(
        "train_end", HOLDOUT_TRAIN_END, "filter(periods, period -> period <= train_end)"
    )
    step_days = let("training", train_periods, fourier.median_step_days("training"))
    return with_sequential_columns(packed, step_days=step_days).filter(
        "step_days IS NOT NULL"
    )
