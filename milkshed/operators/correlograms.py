"""Autocorrelations and partial autocorrelations of packed series and their first differences.

Lagged products use built-in aggregates, which benefit from Spark's code generation. Packed series
are already partitioned by their keys, so the aggregation needs no extra shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions import arrays
from milkshed.functions.normal import Z_95
from milkshed.functions.sql import (
    PRECEDING_ROWS_FRAME,
    to_aliased_columns,
    over,
    with_sequential_columns,
)
from milkshed.operators.packed import (
    IS_CONSTANT,
    HAS_GAP,
    HAS_NULL,
    expand_levels_and_differences,
    shorter_than,
    filter_valid_series,
)

MAX_LAG = 36


def autocorrelations(
    packed: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute the ACF per series, form and lag, with Bartlett's 95% confidence band."""
    acf = _compute_autocorrelations(
        packed, keys, max_lag, shortest=max_lag + 1
    ).selectExpr("*", "posexplode(r) AS (lag, acf)")
    preceding_window = over([*keys, "form"], "lag", PRECEDING_ROWS_FRAME)
    band = f"IF(lag = 0, 0D, {Z_95} * sqrt((2 * sum(acf * acf) {preceding_window} - 1) / n))"
    return acf.select(*keys, "form", "lag", "n", "acf", *to_aliased_columns(band=band))


def partial_autocorrelations(
    packed: DataFrame, keys: Sequence[str], max_lag: int = MAX_LAG
) -> DataFrame:
    """Compute Yule-Walker PACF estimates for series longer than twice ``max_lag``."""
    pacf_expr = f"posexplode({arrays.partial_autocorrelations('r')}) AS (lag, pacf)"
    pacf = _compute_autocorrelations(
        packed, keys, max_lag, shortest=2 * max_lag + 1
    ).selectExpr("*", pacf_expr)
    return pacf.select(
        *keys,
        "form",
        "lag",
        "n",
        "pacf",
        *to_aliased_columns(band=f"IF(lag = 0, 0D, {Z_95} / sqrt(n))"),
    )


def explode_deviations(df: DataFrame, array_expr: str) -> DataFrame:
    """Mean-centre an array as ``deviations`` and explode it to one ``deviation`` per index ``t``."""
    centred = with_sequential_columns(df, deviations=arrays.centred(array_expr))
    return centred.selectExpr("*", "posexplode(deviations) AS (t, deviation)")


def autocorrelations_sql(lags: range) -> str:
    """Build an aggregate over ``explode_deviations`` rows: the array of autocorrelations at ``lags``."""
    acf_exprs = (
        f"try_divide(sum(deviation * get(deviations, t - {lag})), sum(deviation * deviation))"
        for lag in lags
    )
    return f"array({', '.join(acf_exprs)})"


def _compute_autocorrelations(
    packed: DataFrame, keys: Sequence[str], max_lag: int, shortest: int
) -> DataFrame:
    expanded = expand_levels_and_differences(
        filter_valid_series(packed, HAS_GAP | HAS_NULL), keys
    )
    deviations = explode_deviations(
        filter_valid_series(expanded, shorter_than(shortest) | IS_CONSTANT), "y"
    )
    return deviations.groupBy(*keys, "form").agg(
        *to_aliased_columns(
            n="int(count(*))", r=autocorrelations_sql(range(max_lag + 1))
        )
    )
