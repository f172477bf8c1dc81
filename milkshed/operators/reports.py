"""Build the three dashboard tables that compare stored forecasts with actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions.metrics import relative_error
from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.functions.text import replace_first
from milkshed.skew import lookup_join

# Dashboard labels: the name for actuals and the shortened prefix for standard vintage names.
ACTUALS_NAME = "Dato Real"
STORED_PREFIX = "Pronostico datos"
DISPLAY_PREFIX = "Pronóstico"
DISPLAY_NAME = replace_first("vintage", f"'{STORED_PREFIX}'", f"'{DISPLAY_PREFIX}'")
ERRORS = {
    "volume_error": "forecast_volume - volume",
    "volume_rel_error": relative_error("forecast_volume", "volume"),
    "daily_error": "forecast_daily - daily_volume",
    "daily_rel_error": relative_error("forecast_daily", "daily_volume"),
}


def union_actuals_and_forecasts(
    actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union monthly actuals with all stored forecast rows, distinguished by ``vintage``."""
    forecast_rows = forecasts.select(
        *keys,
        "period",
        *to_aliased_columns(
            volume="forecast_volume",
            daily_volume="forecast_daily",
            vintage=DISPLAY_NAME,
        ),
    )
    return with_columns(actuals, vintage=f"'{ACTUALS_NAME}'").unionByName(
        forecast_rows, allowMissingColumns=True
    )


def compute_forecast_errors(
    actuals: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute errors for forecast rows that have an actual. Positive errors are over-forecasts."""
    joined = lookup_join(forecasts, actuals, [*keys, "period"])
    return joined.select(
        *actuals.columns,
        "forecast_volume",
        "forecast_daily",
        *to_aliased_columns(vintage=DISPLAY_NAME),
        "run_ts",
        *to_aliased_columns(**ERRORS),
    )


def get_vintage_ranges(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last month of each vintage in the combined series."""
    return combined.groupBy(*keys, "vintage").agg(
        *to_aliased_columns(first_period="min(period)", last_period="max(period)")
    )
