"""Classical decomposition into trend, twelve-month seasonal and residual components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions.dates import months_apart
from milkshed.functions.sql import over, with_columns

MIN_SERIES_LENGTH = 24


def decompose(
    series: DataFrame, keys: Sequence[str], multiplicative: bool = False
) -> DataFrame:
    """Decompose each series into additive or multiplicative components.

    Series with a gap, a null or under two years of data are dropped, as are series with non-positive
    values in multiplicative mode. All windows reuse one partitioning by ``keys``, so one shuffle suffices.
    """
    series_window = over(keys)
    month_window = over([*keys, "month(period)"])
    left_window = over(keys, "period", "ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING")
    right_window = over(keys, "period", "ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING")
    with_stats = with_columns(
        series,
        position=f"row_number() {over(keys, 'period')}",
        centred_mean=f"(sum(volume) {left_window} + sum(volume) {right_window}) / 24",
        months=f"count(volume) {series_window}",
        first_period=f"min(period) {series_window}",
        last_period=f"max(period) {series_window}",
        lowest=f"min(volume) {series_window}",
    )
    expected_months = f"{months_apart('last_period', 'first_period')} + 1"
    valid_series = with_stats.filter(
        f"months >= {MIN_SERIES_LENGTH} AND months = {expected_months}"
    )
    if multiplicative:
        valid_series = valid_series.filter("lowest > 0")

    inverse_op = "/" if multiplicative else "-"
    seasonal_mean = f"avg(IF(position <= 12, swing, NULL)) {series_window}"
    trend = "IF(position BETWEEN 7 AND months - 6, centred_mean, NULL)"
    components = with_columns(valid_series, trend=trend)
    components = with_columns(
        components, swing=f"avg(volume {inverse_op} trend) {month_window}"
    )
    components = with_columns(
        components, seasonal=f"swing {inverse_op} {seasonal_mean}"
    )
    residual = f"volume {inverse_op} trend {inverse_op} seasonal AS residual"
    return components.selectExpr(
        *keys, "period", "volume", "trend", "seasonal", residual
    )
