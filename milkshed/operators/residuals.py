"""Residual diagnostics: chart tables for checking that residuals are Gaussian white noise.

The input has one replayed model per row, identified by ``keys``, with its residuals in ``e``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions import arrays, normal
from milkshed.functions.sql import (
    to_aliased_columns,
    with_columns,
    with_sequential_columns,
)
from milkshed.operators.correlograms import autocorrelations_sql, explode_deviations

CORRELOGRAM_LAGS = range(1, 11)
# Histogram bin centres range from -4 to 4 standard deviations.
BINS, FIRST_CENTRE, BIN_WIDTH = 17, -4.0, 0.5


def compute_qq_points(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each standardised residual with its rank and theoretical normal quantile."""
    rank_expr = (
        "posexplode(sort_array(transform(e, (x, t) -> struct(x AS residual, t AS t))))"
    )
    points = models.filter("sigma2 > 0").selectExpr(
        "*", f"{rank_expr} AS (below, point)"
    )
    columns = to_aliased_columns(
        period="add_months(last_period, point.t + 1 - size(e))",
        residual="point.residual",
        standardized="point.residual / sqrt(sigma2)",
        position="below + 1",
        normal_quantile=normal.quantile("share"),
    )
    return with_columns(points, share="(below + 1) / (size(e) + 1)").select(
        *keys, *columns
    )


def estimate_density(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a histogram and kernel density of the standardised residuals, plus the normal PDF."""
    stddev = f"sqrt({arrays.variance('e')} / sigma2 * size(e) / (size(e) - 1))"
    bandwidth = f"IF({arrays.is_constant('e')}, NULL, pow(size(e), -0.2) * {stddev})"
    with_bandwidth = with_sequential_columns(
        models.filter("sigma2 > 0"), bandwidth=bandwidth
    )
    bins = with_columns(with_bandwidth, bin=f"explode(sequence(0, {BINS - 1}))")
    points = with_columns(
        bins, centre=f"{FIRST_CENTRE}D + bin * {BIN_WIDTH}D", residual="explode(e)"
    )
    in_bin = f"""(bin = 0 OR z >= centre - {BIN_WIDTH / 2})
        AND (bin = {BINS - 1} OR z < centre + {BIN_WIDTH / 2})"""
    kernel = normal.density("try_divide(centre - z, bandwidth)")
    density_aggs = to_aliased_columns(
        residuals=f"count_if({in_bin})",
        histogram=f"count_if({in_bin}) / {BIN_WIDTH}D / count(*)",
        smoothed=f"avg(try_divide({kernel}, bandwidth))",
        normal=normal.density("centre"),
    )
    standardised = with_columns(points, z="residual / sqrt(sigma2)")
    return standardised.groupBy(*keys, "bin", "centre").agg(*density_aggs)


def run_white_noise_tests(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute moments, Jarque-Bera, the ACF, Ljung-Box and the late-to-early variance ratio."""
    non_constant = with_sequential_columns(
        models.filter(f"NOT {arrays.is_constant('e')}"), third="round(size(e) / 3)"
    )
    deviations = with_columns(
        explode_deviations(non_constant, "e"),
        square="e[t] * e[t]",
        spread="deviation * deviation",
    )
    moments = deviations.groupBy(*keys).agg(
        *to_aliased_columns(
            n="int(count(*))",
            sigma2="avg(square)",
            skewness="try_divide(avg(spread * deviation), pow(avg(spread), 1.5))",
            kurtosis="try_divide(avg(spread * spread), pow(avg(spread), 2))",
            acf=autocorrelations_sql(CORRELOGRAM_LAGS),
            early="sum(IF(t < third, square, 0))",
            late="sum(IF(t >= size(e) - third, square, 0))",
        )
    )
    return moments.selectExpr(
        *keys,
        "n",
        "sigma2",
        "skewness",
        "kurtosis",
        "n * (pow(skewness, 2) + pow(kurtosis - 3, 2) / 4) / 6 AS jarque_bera",
        "acf",
        "pow(acf[0], 2) * n * (n + 2) / (n - 1) AS ljung_box",
        "try_divide(late, early) AS variance_ratio",
    )
