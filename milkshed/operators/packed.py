"""Pack each time series into a single row for statistical tests and models.

A packed series has its ``keys`` and two arrays in time order, ``periods`` and ``y``. Packing runs
after the monthly rollup, so array size is bounded by the number of months, not of fact rows.
Validation, splitting, fitting and forecasting are then all row-wise operations.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from milkshed.functions import arrays
from milkshed.functions.dates import months_apart
from milkshed.functions.sql import (
    case_when_label,
    to_aliased_columns,
    with_columns,
    with_sequential_columns,
)
from milkshed.skew import lookup_join, repartition_for_compute
from milkshed.workers import map_batches

FIRST_PERIOD = "get(periods, 0)"
LAST_PERIOD = "try_element_at(periods, -1)"
# Results can be far larger than their input series, so Arrow batches are chunked to limit memory.
BATCH_ROWS = 384

# Maps each reason for skipping a series to the SQL predicate that triggers it.
RejectionRules = Mapping[str, str]
HAS_GAP = {"gap": f"size(periods) != {months_apart(LAST_PERIOD, FIRST_PERIOD)} + 1"}
HAS_GAP_WITH_TEST = {
    "gap": f"""size(periods) + size(test_periods)
        != {months_apart("try_element_at(concat(periods, test_periods), -1)", FIRST_PERIOD)} + 1"""
}
HAS_NULL = {"has_null": "exists(y, value -> value IS NULL)"}
IS_CONSTANT = {"constant": arrays.is_constant("y")}
NO_TEST_MONTH = {"no_test_month": "size(test_periods) = 0"}


def shorter_than(months: int) -> dict[str, str]:
    return {"short": f"size(y) < {months}"}


def pack(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into one row. The input must have one ``volume`` per ``period``."""
    return pack_without_shuffle(repartition_for_compute(series, keys), keys)


def pack_without_shuffle(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack series that are already partitioned by ``keys``, without repartitioning."""
    month_aggs = to_aliased_columns(
        months="sort_array(collect_list(struct(period, volume)))"
    )
    collected = series.groupBy(*keys).agg(*month_aggs)
    return collected.selectExpr(*keys, "months.period AS periods", "months.volume AS y")


def unpack(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    return packed.selectExpr(
        *keys, "inline(arrays_zip(periods, y)) AS (period, volume)"
    )


def explode_horizons(
    models: DataFrame, kept: Sequence[str], origin: str, **array_exprs: str
) -> DataFrame:
    """Explode the arrays into one row per month after ``origin``, numbered by ``horizon``."""
    explode_expr = f"posexplode(arrays_zip({', '.join(array_exprs)})) AS (step, month)"
    exploded = models.select(
        *kept, *to_aliased_columns(origin=origin, **array_exprs)
    ).selectExpr(*kept, "origin", explode_expr)
    return exploded.selectExpr(
        *kept,
        "step + 1 AS horizon",
        "add_months(origin, step + 1) AS period",
        "month.*",
    )


def filter_valid_series(packed: DataFrame, rules: RejectionRules) -> DataFrame:
    """Return the series that match no rejection rule."""
    return packed.filter(f"{case_when_label(rules)} IS NULL")


def get_skipped_series(
    packed: DataFrame, keys: Sequence[str], rules: RejectionRules
) -> DataFrame:
    """Return the rejected series, each with the first matching reason."""
    labelled = packed.select(
        *keys,
        *to_aliased_columns(
            reason=case_when_label(rules),
            months="size(periods)",
            first_period=FIRST_PERIOD,
            last_period=LAST_PERIOD,
        ),
    )
    return labelled.filter("reason IS NOT NULL")


def split_after(packed: DataFrame, train_end: date | str) -> DataFrame:
    """Move months after ``train_end`` (a date or SQL expression) to the test arrays."""
    if isinstance(train_end, date):
        train_end = f"DATE '{train_end.isoformat()}'"
    with_train_size = with_sequential_columns(
        packed, kept=f"size(filter(periods, period -> period <= {train_end}))"
    )
    return with_columns(
        with_train_size,
        periods="slice(periods, 1, kept)",
        y="slice(y, 1, kept)",
        test_periods=arrays.after("periods", "kept"),
        test_y=arrays.after("y", "kept"),
    ).drop("kept")


def expand_levels_and_differences(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return two rows per series: ``level`` (unchanged) and ``difference`` (first differences)."""
    forms = packed.selectExpr(
        *keys, "explode(array('level', 'difference')) AS form", "periods", "y"
    )
    return with_columns(
        forms,
        periods=f"IF(form = 'level', periods, {arrays.after('periods', 1)})",
        y=f"IF(form = 'level', y, {arrays.differences('y')})",
    )


def join_models(packed: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join saved models to their series, partitioned by ``model_id`` as a series may have many."""
    return repartition_for_compute(lookup_join(models, packed, keys), ["model_id"])


def estimate(
    packed: DataFrame,
    estimator: Callable[[list[dict]], list[dict]],
    inputs: Mapping[str, str],
    results: str,
    consumed: Sequence[str] = (),
    rows_at_once: int = BATCH_ROWS,
) -> DataFrame:
    """Apply a NumPy estimator in chunks of ``rows_at_once`` and append the ``results`` columns.

    ``inputs`` maps names to the SQL expressions passed to the estimator for each row. The estimator
    returns one dictionary per row; missing keys become null. Catalyst cannot prune columns across
    this step, so list any that are not needed downstream in ``consumed``.
    """
    passthrough_fields = [
        field for field in packed.schema.toNullable() if field.name not in consumed
    ]
    num_passthrough = len(passthrough_fields)
    input_names = list(inputs)

    def add_results(batch, arrow_schema):
        for start in range(0, len(batch), rows_at_once):
            chunk = batch.slice(start, rows_at_once)
            input_values = map(_to_python_values, chunk.columns[num_passthrough:])
            with np.errstate(all="ignore"):
                estimates = estimator(
                    [dict(zip(input_names, values)) for values in zip(*input_values)]
                )
            result_columns = [
                [row.get(name) for row in estimates]
                for name in arrow_schema.names[num_passthrough:]
            ]
            yield pa.record_batch(
                [*chunk.columns[:num_passthrough], *result_columns], schema=arrow_schema
            )

    input_columns = to_aliased_columns(
        **{f"input_{name}": expr for name, expr in inputs.items()}
    )
    prepared = packed.select(
        *(field.name for field in passthrough_fields), *input_columns
    )
    return map_batches(
        prepared,
        add_results,
        StructType([*passthrough_fields, *StructType.fromDDL(results)]),
    )


def _to_python_values(column: pa.Array):
    """Convert list columns to NumPy views and all other columns to plain Python values."""
    is_array = pa.types.is_list(column.type)
    return column.to_numpy(zero_copy_only=False) if is_array else column.to_pylist()
