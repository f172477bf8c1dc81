"""Unit-root and stationarity tests for packed series."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from milkshed.estimators import unit_roots
from milkshed.functions import arrays, normal
from milkshed.functions.sql import (
    let,
    over,
    polynomial,
    with_columns,
    with_sequential_columns,
)
from milkshed.operators.packed import (
    HAS_GAP,
    HAS_NULL,
    estimate,
    expand_levels_and_differences,
    shorter_than,
    filter_valid_series,
)

TEST_RULES = HAS_GAP | HAS_NULL | shorter_than(36)
SIGNIFICANCE_LEVEL = 0.05


class PValueCurve(NamedTuple):
    """Coefficients and bounds of a piecewise polynomial that maps a test statistic to a z-score."""

    lowest: float
    switch: float
    highest: float
    left: tuple[float, ...]
    right: tuple[float, ...]


# Dickey-Fuller p-value approximations (MacKinnon 1994), with a constant and with a trend.
LEVEL_CURVE = PValueCurve(
    lowest=-18.83,
    switch=-1.61,
    highest=2.74,
    left=(2.1659, 1.4412, 0.038269),
    right=(1.7339, 0.93202, -0.12745, -0.010368),
)
TREND_CURVE = PValueCurve(
    lowest=-16.18,
    switch=-2.89,
    highest=0.7,
    left=(3.2512, 1.6047, 0.049588),
    right=(2.5261, 0.61654, -0.37956, -0.060285),
)
# Dickey-Fuller critical values with a trend, as polynomials in 1/N (MacKinnon 2010).
ADF_CRITICAL = {
    "critical_1": (-3.95877, -9.0531, -28.428, -134.155),
    "critical_5": (-3.41049, -4.3904, -9.036, -45.374),
    "critical_10": (-3.12705, -2.5856, -3.925, -22.38),
}
# KPSS critical values with a trend, and their tail probabilities (Kwiatkowski et al. 1992).
KPSS_CRITICAL = {
    "critical_1": (0.216, 0.01),
    "critical_2_5": (0.176, 0.025),
    "critical_5": (0.146, 0.05),
    "critical_10": (0.119, 0.10),
}
# 5% critical values for the KPSS level test and for the OCSB test on monthly data.
KPSS_LEVEL_CRITICAL = 0.463
SEASONAL_ROOT_CRITICAL = -1.803
# Apply seasonal differencing when seasonality explains more than this share of variance (Wang et al. 2006).
SEASONAL_STRENGTH_THRESHOLD = 0.64
# Residual sums of squares below this fraction of the series' sum of squares are rounding noise.
RELATIVE_NOISE_FLOOR = 1e-26


def run_adf_trend_test(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test with a linear trend, selecting lags by AIC."""
    return _run_adf_test(filter_valid_series(packed, TEST_RULES), keys, with_trend=True)


def run_adf_level_test(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the ADF test with a constant only, on each series and on its first differences."""
    forms = expand_levels_and_differences(filter_valid_series(packed, TEST_RULES), keys)
    return _run_adf_test(forms, [*keys, "form"], with_trend=False)


def run_kpss_trend_test(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the KPSS test with a linear trend, selecting lags as in Hobijn et al. (1998)."""
    series = with_columns(filter_valid_series(packed, TEST_RULES), n_obs="size(y)")
    centred_time = "(t - (n_obs - 1) / 2)"
    cross_moment = arrays.total(f"transform(deviations, (x, t) -> x * {centred_time})")
    detrended = with_sequential_columns(
        series,
        deviations=arrays.centred("y"),
        slope=f"12 * {cross_moment} / (pow(n_obs, 3) - n_obs)",
        e=f"transform(deviations, (x, t) -> x - slope * {centred_time})",
    )
    has_residual_variance = f"{arrays.sum_of_squares('e')} > {RELATIVE_NOISE_FLOOR} * {arrays.sum_of_squares('y')}"
    lag_weighted_sum = arrays.total("transform(g, (x, lag) -> x * lag)")
    autocov_sum = arrays.total("g")
    persistence = f"try_divide(2 * {lag_weighted_sum}, 2 * {autocov_sum} - g[0])"
    test_results = with_sequential_columns(
        detrended.filter(has_residual_variance),
        g=arrays.autocovariances("e", "int(pow(n_obs, 2 / 9))"),
        lags=f"int(least(1.1447 * cbrt(pow({persistence}, 2) * n_obs), n_obs - 1))",
        statistic=_kpss_statistic_sql("e", "lags"),
    )
    return _classify_stationarity(
        test_results,
        keys,
        _kpss_p_value_sql(),
        stationary_if=f"p_value >= {SIGNIFICANCE_LEVEL}",
    )


def build_trend_report(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report the ADF and KPSS trend tests with their critical values, and flag whether they agree."""
    adf_critical = {
        name: polynomial("1 / n_obs", coefficients)
        for name, coefficients in ADF_CRITICAL.items()
    }
    kpss_critical = {name: f"{value}D" for name, (value, _) in KPSS_CRITICAL.items()}
    adf = with_columns(run_adf_trend_test(packed, keys), test="'adf'", **adf_critical)
    kpss = with_columns(
        run_kpss_trend_test(packed, keys), test="'kpss'", **kpss_critical
    )
    test_results = adf.unionByName(kpss, allowMissingColumns=True).select(
        *keys, "test", "statistic", "p_value", "lags", "decision", *KPSS_CRITICAL
    )
    stationary_count = f"count_if(decision = 'Stationary') {over(keys)}"
    tests_agree = f"IF(count(*) {over(keys)} = 2, {stationary_count} != 1, NULL)"
    return with_columns(test_results, tests_agree=tests_agree)


def with_differencing(packed: DataFrame) -> DataFrame:
    """Add the differencing orders ``seasonal_d`` and ``d``, and the differenced series ``w``.

    A seasonal (lag 12) difference is applied unless the OCSB test rejects a seasonal unit root and
    the seasonal strength of the first differences is also low. Up to two first differences are
    then applied while KPSS rejects stationarity.
    """
    test_results = estimate(
        packed, unit_roots.seasonal_root, {"y": "y"}, "statistic double"
    )
    # Seasonally differencing the first differences removes seasonality and doubles the noise variance.
    noise_ratio = (
        f"try_divide({arrays.variance('unseasoned')} / 2, {arrays.variance('changes')})"
    )
    is_seasonal = f"statistic > {SEASONAL_ROOT_CRITICAL} OR 1 - {noise_ratio} > {SEASONAL_STRENGTH_THRESHOLD}"
    kpss = let(
        "e",
        arrays.centred("w"),
        _kpss_statistic_sql("e", "int(4 * pow(size(e) / 100, 0.25))"),
    )
    is_nonstationary = (
        f"NOT {arrays.is_constant('w')} AND {kpss} > {KPSS_LEVEL_CRITICAL}"
    )
    differenced = with_sequential_columns(
        test_results,
        changes=arrays.differences("y"),
        unseasoned=arrays.differences("changes", 12),
        seasonal_d=f"IF({is_seasonal}, 1, 0)",
        w=f"""aggregate(array(1, 2), IF(seasonal_d = 1, {arrays.differences("y", 12)}, y),
            (w, attempt) -> IF({is_nonstationary}, {arrays.differences("w")}, w))""",
    )
    nonseasonal_order = "size(y) - size(w) - 12 * seasonal_d AS d"
    return differenced.selectExpr(*packed.columns, nonseasonal_order, "seasonal_d", "w")


def _run_adf_test(
    packed: DataFrame, keys: Sequence[str], with_trend: bool
) -> DataFrame:
    test_results = estimate(
        packed,
        partial(unit_roots.dickey_fuller, with_trend=with_trend),
        inputs={"y": "y"},
        results="n_obs int, lags int, statistic double",
        consumed=["periods", "y"],
    ).filter("statistic IS NOT NULL")
    curve = TREND_CURVE if with_trend else LEVEL_CURVE
    left = polynomial("statistic", curve.left)
    right = polynomial("statistic", curve.right)
    scored = with_columns(
        test_results, z=f"IF(statistic <= {curve.switch}, {left}, {right})"
    )
    p_value = f"""CASE
        WHEN statistic < {curve.lowest} THEN 0D
        WHEN statistic > {curve.highest} THEN 1D
        ELSE {normal.cdf("z")} END"""
    return _classify_stationarity(
        scored, keys, p_value, stationary_if=f"p_value < {SIGNIFICANCE_LEVEL}"
    )


def _classify_stationarity(
    test_results: DataFrame, keys: Sequence[str], p_value: str, stationary_if: str
) -> DataFrame:
    decision = f"IF({stationary_if}, 'Stationary', 'Non-Stationary') AS decision"
    with_p_value = with_columns(test_results, p_value=p_value)
    return with_p_value.selectExpr(
        *keys, "n_obs", "lags", "statistic", "p_value", decision
    )


def _kpss_statistic_sql(residuals: str, lags: str) -> str:
    """Build the KPSS statistic: sum of squared residual partial sums / (n^2 * Bartlett long-run variance)."""
    squared_sums = f"""aggregate({residuals}, array(0D, 0D),
        (sums, x) -> array(sums[0] + x, sums[1] + (sums[0] + x) * (sums[0] + x)))[1]"""
    weighted_autocovs = f"""transform({arrays.autocovariances(residuals, lags)},
        (x, lag) -> x * IF(lag = 0, 1, 2 * (1 - lag / ({lags} + 1))))"""
    return f"try_divide({squared_sums}, pow(size({residuals}), 2) * {arrays.total(weighted_autocovs)})"


def _kpss_p_value_sql() -> str:
    """Interpolate the p-value linearly between tabulated points, clamping it outside their range."""
    points = sorted(KPSS_CRITICAL.values())
    segments = " ".join(
        f"WHEN statistic < {x1}D THEN {p0}D + (statistic - {x0}D) * {(p1 - p0) / (x1 - x0)!r}D"
        for (x0, p0), (x1, p1) in pairwise(points)
    )
    (min_statistic, max_p_value), (_, min_p_value) = points[0], points[-1]
    return f"CASE WHEN statistic < {min_statistic}D THEN {max_p_value}D {segments} ELSE {min_p_value}D END"
