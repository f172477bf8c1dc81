"""Replay, score and grid-search Holt-Winters models.

Spark joins series to models or candidates, distributes the pairs across the cluster, and scores
and ranks them. Only the monthly recursion runs in NumPy, vectorized over batches of pairs.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from milkshed.estimators.holt_winters import (
    SERIES_PER_BLOCK,
    fit_variants,
    replay_models,
)
from milkshed.functions import arrays, metrics
from milkshed.functions.dates import months_apart
from milkshed.functions.sql import to_aliased_columns, over, with_columns
from milkshed.operators.packed import (
    HAS_GAP,
    HAS_NULL,
    LAST_PERIOD,
    estimate,
    explode_horizons,
    join_models,
    shorter_than,
    filter_valid_series,
)
from milkshed.skew import compute_partition_count, with_group_aggregates
from milkshed.sources.scratch import ensure_materialized

REPLAYABLE = HAS_GAP | HAS_NULL | shorter_than(24)
SAVED_HORIZON = 12
# Candidate IDs enumerate the Cartesian product of these options; the last varies fastest.
GRID = {
    "trend": ("add", "mul"),
    "damped": (True, False),
    "seasonal": ("add", "mul"),
    "season_length": (4, 6, 12),
}
# A damped candidate is warm-started from the undamped one, so a task fits one such pair to many series.
# The most expensive pairs are scheduled first: long seasons, then multiplicative components.
TWINS = 12
SEASON_NO = f"int(array_position(array{GRID['season_length']}, season_length) - 1)"
TWIN_NO = f"11 - (4 * {SEASON_NO} + 2 * int(trend = 'mul') + int(seasonal = 'mul'))"
# Slightly under one block, because hash partitioning distributes the series unevenly.
SERIES_PER_TASK = SERIES_PER_BLOCK * 7 // 8
ROWS_AT_ONCE = 2 * SERIES_PER_BLOCK
WEIGHTS = ("alpha", "beta", "gamma", "phi")
SCALARS = (*WEIGHTS, "start_level", "start_slope")
REPLAY_RESULTS = "sse double, forecasts array<double>"
FIT_RESULTS = f"parameters array<double>, std_errors array<double>, converged boolean, {REPLAY_RESULTS}"
SCORES = ("sse", "aic", "bic", "aicc", "rmse", "mape_frac", "rmspe_x10")


def forecast_saved_models(
    packed: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Forecast twelve months ahead with every saved model that is valid for its series."""
    replayed = _replay_saved_models(packed, models, keys)
    return explode_horizons(
        replayed, ["model_id", *keys], "last_period", forecast="forecasts"
    )


def score_saved_models(
    split: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute information criteria and test errors for saved models, flagging the best per series."""
    replayed = _replay_saved_models(split, models, keys).filter("forecasts IS NOT NULL")
    period_forecast = f"get(forecasts, {months_apart('period', 'last_period')} - 1)"
    aligned = with_columns(
        replayed, forecasts=f"transform(test_periods, period -> {period_forecast})"
    )
    scores = _with_scores(aligned).select("model_id", *keys, "n", *SCORES)
    ranked = with_group_aggregates(
        scores, keys, best=_argmin_sql("mape_frac", "model_id")
    )
    return with_columns(ranked, is_best="model_id <=> best.model_id").drop("best")


def grid_search(
    split: DataFrame,
    keys: Sequence[str],
    criterion: str = "mape_frac",
    with_fits: bool = False,
) -> DataFrame:
    """Fit every candidate to every series' training months and score it on the test months.

    Failed candidates are kept with null parameters and scores. ``is_best`` flags the lowest
    ``criterion``, which can be any of ``SCORES``; a test error used for selection is optimistically
    biased. ``with_fits`` also keeps the training values ``y`` and their one-step-ahead ``fits``.
    """
    variants = (
        f"struct{(i, *options)!r}" for i, options in enumerate(product(*GRID.values()))
    )
    candidates = (
        f"inline(array({', '.join(variants)})) AS (candidate_id, {', '.join(GRID)})"
    )
    series = split.select(
        *keys, "y", "test_y", *to_aliased_columns(n="size(y)", last_period=LAST_PERIOD)
    )
    series = ensure_materialized(series)
    fitted = estimate(
        repartition_by_variant(
            series.selectExpr("*", candidates), keys, series.count()
        ),
        fit_variants,
        inputs={name: name for name in ("y", *GRID)} | {"horizon": "size(test_y)"},
        results=f"{FIT_RESULTS}, fits array<double>" if with_fits else FIT_RESULTS,
        consumed=[] if with_fits else ["y"],
        rows_at_once=ROWS_AT_ONCE,
    )
    weights = {name: f"parameters[{i}]" for i, name in enumerate(WEIGHTS)}
    scored = _with_scores(with_columns(fitted, **weights))
    best_id = f"({_argmin_sql(criterion, 'candidate_id')} {over(keys)}).candidate_id"
    return with_columns(scored, is_best=f"candidate_id <=> {best_id}")


def repartition_by_variant(
    rows: DataFrame, keys: Sequence[str], series: int
) -> DataFrame:
    """Repartition to one damped/undamped pair per task, given the approximate ``series`` count per pair."""
    num_buckets = math.ceil(
        compute_partition_count(rows, TWINS * series, SERIES_PER_TASK) / TWINS
    )
    partition_id = expr(
        f"{TWIN_NO} + {TWINS} * pmod(hash({', '.join(keys) or 0}), {num_buckets})"
    )
    return rows.repartitionById(TWINS * num_buckets, partition_id)


def refit(packed: DataFrame, horizon: int) -> DataFrame:
    """Fit the variant specified by each series' ``GRID`` columns, and forecast with it.

    The result has the columns of a saved model, which are null where the fit fails.
    """
    inputs = {name: name for name in ("y", *GRID)} | {"horizon": str(horizon)}
    series = with_columns(packed, last_period=LAST_PERIOD)
    fitted = estimate(
        series, fit_variants, inputs, FIT_RESULTS, ["periods", "y"], ROWS_AT_ONCE
    )
    scalars = {name: f"parameters[{i}]" for i, name in enumerate(SCALARS)}
    return with_columns(
        fitted, **scalars, start_seasons=arrays.after("parameters", len(SCALARS))
    )


def select_candidate_scores(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return candidates.select(*keys, "candidate_id", *GRID, *WEIGHTS, *SCORES, "is_best")


def select_best_candidates(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select each series' best candidate by MAPE, or by RMSE where zero actuals leave MAPE undefined."""
    order_by = (
        "mape_frac NULLS LAST, IF(mape_frac IS NULL, rmse, 0) NULLS LAST, candidate_id"
    )
    ranked = with_columns(candidates, place=f"row_number() {over(keys, order_by)}")
    return ranked.filter("place = 1").drop("place")


def with_replayed_fits(
    selected: DataFrame, split: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``y`` and ``fits`` to selected candidates, so the grid search need not keep them for all."""
    fitted = selected.filter("parameters IS NOT NULL").join(
        split.select(*keys, "y"), list(keys)
    )
    inputs = {name: name for name in ("y", "trend", "seasonal", "parameters")} | {
        "horizon": "0"
    }
    return estimate(fitted, replay_models, inputs, "fits array<double>")


def explode_fits_and_forecasts(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode candidates to one row per training and test month. Requires ``y`` and ``fits``."""
    zipped = "arrays_zip(concat(y, test_y), concat(fits, forecasts))"
    pairs = f"cast({zipped} AS array<struct<actual: double, prediction: double>>)"
    return candidates.selectExpr("*", f"posexplode({pairs}) AS (t, month)").selectExpr(
        *keys,
        "add_months(last_period, t + 1 - n) AS period",
        "IF(t < n, 'training', 'testing') AS split",
        "month.*",
        "candidate_id",
    )


def _replay_saved_models(
    packed: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each model's ``sse`` and ``forecasts``; both are null if it fails on its series."""
    series = with_columns(
        filter_valid_series(packed, REPLAYABLE), n="size(y)", last_period=LAST_PERIOD
    )
    inputs = {
        **{name: name for name in ("y", "trend", "seasonal")},
        "parameters": f"concat(array({', '.join(SCALARS)}), start_seasons)",
        "horizon": str(SAVED_HORIZON),
    }
    pairs = join_models(
        series.drop("periods"), models.filter("size(start_seasons) > 0"), keys
    )
    consumed = ["y", "start_seasons"]
    return estimate(
        pairs, replay_models, inputs, REPLAY_RESULTS, consumed, ROWS_AT_ONCE
    )


def _with_scores(replayed: DataFrame) -> DataFrame:
    return with_columns(
        replayed,
        **metrics.information_criteria(
            "sse", "n", "(season_length + 4 + int(phi < 1))"
        ),
        **metrics.forecast_error_metrics("test_y", "forecasts"),
    )


def _argmin_sql(score: str, id_column: str) -> str:
    """Build an argmin aggregate over ``score`` that ignores nulls and breaks ties by lowest ID."""
    if score not in SCORES:
        raise ValueError(f"unknown score {score!r}; choose one of {', '.join(SCORES)}")
    return f"min(IF({score} IS NULL, NULL, struct({score}, {id_column})))"
