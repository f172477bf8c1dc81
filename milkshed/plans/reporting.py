"""Rebuild the dashboard tables, as Parquet for BI tools or as text for spreadsheets."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from milkshed.operators import reports
from milkshed.operators.series import between, build_priced_series
from milkshed.plans.together import run_concurrently, write_concurrently
from milkshed.sources.scratch import materialize
from milkshed.sources.text_exports import export_text, read_export
from milkshed.sources.warehouse import Warehouse


def write_report_tables(
    warehouse: Warehouse, fact: DataFrame, forecasts: DataFrame, cutoff: date
) -> dict[str, DataFrame]:
    """Write the ``combined``, ``errors`` and ``spans`` tables, and return the written tables."""
    tables = _build_report_tables(fact, forecasts, cutoff, warehouse.keys)
    tables["spans"] = reports.get_vintage_ranges(tables["combined"], warehouse.keys)
    return write_concurrently(warehouse.outputs("reports"), tables)


def export_report_files(
    warehouse: Warehouse,
    fact: DataFrame,
    forecasts: DataFrame,
    cutoff: date,
    byte_order_mark: bool = False,
) -> DataFrame:
    """Export the combined and error tables as text, read them back, and return their union."""
    outputs = warehouse.outputs("report_exports")
    tables = _build_report_tables(fact, forecasts, cutoff, warehouse.keys)

    def export_and_read_back(name: str) -> DataFrame:
        export_text(tables[name], outputs, name, byte_order_mark=byte_order_mark)
        exported = read_export(outputs, name, tables[name].schema)
        return exported.selectExpr(f"'{name}' AS report", "*")

    export_steps = (partial(export_and_read_back, name) for name in tables)
    combined, errors = run_concurrently(warehouse.spark, *export_steps)
    return errors.unionByName(combined, allowMissingColumns=True)


def _build_report_tables(
    fact: DataFrame, forecasts: DataFrame, cutoff: date, keys: Sequence[str]
) -> dict[str, DataFrame]:
    actuals = materialize(build_priced_series(fact, keys, cutoff))
    # Forecasts after the cutoff have no actuals, so filter them out before the join's shuffle.
    forecasts_to_score = between(forecasts, last=cutoff)
    return {
        "combined": reports.union_actuals_and_forecasts(actuals, forecasts, keys),
        "errors": reports.compute_forecast_errors(actuals, forecasts_to_score, keys),
    }
