"""Initialise a new warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from milkshed.plans.model_store import ModelStore
from milkshed.plans.together import run_concurrently
from milkshed.sources.warehouse import Warehouse

IMPORT_NOTE = "initial import"


def initialise(
    warehouse: Warehouse,
    monthly_intake: DataFrame | None = None,
    stored_forecasts: DataFrame | None = None,
) -> None:
    """Save the default model specifications and import historical data, each at most once."""
    history_by_table = (
        (warehouse.fact, monthly_intake),
        (warehouse.forecasts, stored_forecasts),
    )
    import_steps = [
        partial(table.append, rows, notes={IMPORT_NOTE: "done"})
        for table, rows in history_by_table
        if rows is not None and IMPORT_NOTE not in table.state().notes
    ]
    run_concurrently(warehouse.spark, ModelStore(warehouse).initialise, *import_steps)
