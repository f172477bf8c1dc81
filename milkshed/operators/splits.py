"""Chronological train/test splits for monthly series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from milkshed.functions.sql import over, with_columns

HOLDOUT_MONTHS = 6


def holdout_split(keys: Sequence[str], months: int = HOLDOUT_MONTHS) -> Column:
    """Label the last ``months`` calendar months of each series as test data."""
    return _split_label(f"period <= add_months(max(period) {over(keys)}, {-months})")


def date_split(train_end: date) -> Column:
    """Label the months after ``train_end`` as test data."""
    return _split_label(f"period <= DATE '{train_end.isoformat()}'")


def fraction_split(
    series: DataFrame, keys: Sequence[str], test_fraction: float
) -> DataFrame:
    """Label the last ``test_fraction`` of each series as test data; training size rounds half to even."""
    numbered = with_columns(series, position=f"row_number() {over(keys, 'period')}")
    train_size = f"bround(count(*) {over(keys)} * {1 - test_fraction!r}D)"
    return numbered.withColumn("split", _split_label(f"position <= {train_size}"))


def _split_label(is_training: str) -> Column:
    return expr(f"IF({is_training}, 'training', 'testing')")
