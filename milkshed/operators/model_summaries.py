"""Summarise and compare each series' best smoothing candidate and its replayed ARIMA model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.estimators.lag_filters import POLYNOMIALS, SEASON_LENGTH
from milkshed.functions import metrics, normal
from milkshed.functions.sql import is_finite, to_aliased_columns, over, with_columns
from milkshed.operators.arima import ORDER_EXPRS
from milkshed.operators.residuals import run_white_noise_tests
from milkshed.operators.smoothing import SCALARS, WEIGHTS
from milkshed.operators.stationarity import SIGNIFICANCE_LEVEL

SMOOTHING_NAME_SQL = """format_string('Holt-Winters(trend=%s%s, seasonal=%s, season=%d)',
    trend, IF(damped, ' damped', ''), seasonal, season_length)"""
ARIMA_NAME_SQL = f"""format_string('ARIMA(%d,%d,%d)(%d,%d,%d)[{SEASON_LENGTH}]%s',
    {", ".join(ORDER_EXPRS.values())}, IF(has_constant, ' with constant', ''))"""
TEST_ERROR_METRICS = {
    name: metrics.forecast_error_metrics("test_y", "forecasts")[name]
    for name in ("rmse", "mape_frac")
}
TERM_COLUMNS = "(section, term, estimate, std_error)"


def compare_families(
    smoothing: DataFrame, arima: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare both models' test errors. ``is_better`` favours smoothing on a tie or if neither has a score."""
    metric_cols = to_aliased_columns(
        train_months="n", test_months="size(test_y)", **TEST_ERROR_METRICS
    )
    smoothing, arima = (
        models.select(*keys, "family", "model", *metric_cols)
        for models in _with_model_labels(smoothing, arima)
    )
    rank_window = over(keys, "mape_frac NULLS LAST, family DESC")
    return with_columns(
        smoothing.unionByName(arima), is_better=f"row_number() {rank_window} = 1"
    )


def summarise_models(
    smoothing: DataFrame, arima: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per model and term: parameters, initial states, fit statistics and residual tests.

    Standard errors come from the Hessian of the squared error at the optimum. They are null
    for statistics, and for parameters that are fixed, implied by others or on a bound.
    """
    model_keys = [*keys, "family", "model"]
    smoothing, arima = _with_model_labels(smoothing, arima)

    def explode_terms(models: DataFrame, *sections: str) -> DataFrame:
        return models.selectExpr(
            *model_keys, f"inline(concat({', '.join(sections)})) AS {TERM_COLUMNS}"
        )

    terms = (
        explode_terms(smoothing, *_smoothing_sections_sql())
        .unionByName(explode_terms(arima, *_arima_sections_sql()))
        .unionByName(
            explode_terms(
                run_white_noise_tests(arima, model_keys), _residual_section_sql()
            )
        )
    )
    terms = with_columns(
        terms, std_error=f"IF({is_finite('std_error')}, std_error, NULL)"
    )
    terms = with_columns(terms, z_value="try_divide(estimate, std_error)")
    terms = with_columns(
        terms,
        p_value=f"2 * {normal.tail_probability('z_value')}",
        lower=f"estimate - {normal.Z_95} * std_error",
        upper=f"estimate + {normal.Z_95} * std_error",
    )
    return with_columns(terms, is_significant=f"p_value < {SIGNIFICANCE_LEVEL}")


def _with_model_labels(
    smoothing: DataFrame, arima: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        with_columns(smoothing, family="'smoothing'", model=SMOOTHING_NAME_SQL),
        with_columns(arima, family="'arima'", model=ARIMA_NAME_SQL),
    )


def _smoothing_sections_sql() -> list[str]:
    season_names = _numbered_names_sql("sequence(1, season_length)", "start_season")
    section = f"IF(i < {len(WEIGHTS)}, 'parameter', 'start_state')"
    return [
        _estimates_sql(
            section, f"concat(array{SCALARS}, {season_names})", "parameters"
        ),
        _statistics_sql(
            "fit", **{x: x for x in ("n", "sse", "aic", "bic", "aicc", "converged")}
        ),
        _statistics_sql("holdout", **TEST_ERROR_METRICS),
    ]


def _arima_sections_sql() -> list[str]:
    names = f"concat({', '.join(_numbered_names_sql(name, name) for name in POLYNOMIALS)}, array('mu'))"
    values = f"concat({', '.join(POLYNOMIALS)}, array_repeat(mu, int(has_constant)))"
    # The residual variance counts as a parameter too.
    num_params = "(size(std_errors) + 1)"
    fit_stats = _statistics_sql(
        "fit",
        n="size(e)",
        sigma2="sigma2",
        log_likelihood=f"{num_params} - aic / 2",
        aic="aic",
        bic=f"aic + {num_params} * (ln(size(e)) - 2)",
        hqic=f"aic + 2 * {num_params} * (ln(ln(size(e))) - 1)",
        converged="converged",
    )
    return [
        _estimates_sql("'parameter'", names, values),
        fit_stats,
        _statistics_sql("holdout", **TEST_ERROR_METRICS),
    ]


def _residual_section_sql() -> str:
    """Build the residual test terms, using closed-form chi-squared p-values (1 and 2 degrees of freedom)."""
    return _statistics_sql(
        "residual_test",
        ljung_box="ljung_box",
        ljung_box_p=f"2 * {normal.tail_probability('sqrt(ljung_box)')}",
        jarque_bera="jarque_bera",
        jarque_bera_p="exp(-jarque_bera / 2)",
        skewness="skewness",
        kurtosis="kurtosis",
        variance_ratio="variance_ratio",
        variance_ratio_p=metrics.f_test_p_value("variance_ratio", "int(round(n / 3))"),
    )


def _numbered_names_sql(values: str, prefix: str) -> str:
    return f"transform({values}, (x, i) -> '{prefix}_' || (i + 1))"


def _estimates_sql(section: str, names: str, values: str) -> str:
    term = _term_sql(section, f"{names}[i]", "x", "get(std_errors, i)")
    return f"transform({values}, (x, i) -> {term})"


def _statistics_sql(section: str, **exprs: str) -> str:
    terms = [
        _term_sql(f"'{section}'", f"'{name}'", expr) for name, expr in exprs.items()
    ]
    return f"array({', '.join(terms)})"


def _term_sql(section: str, name: str, estimate: str, std_error: str = "NULL") -> str:
    return f"""struct({section} AS section, {name} AS term,
        double({estimate}) AS estimate, double({std_error}) AS std_error)"""
