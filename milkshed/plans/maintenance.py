"""Delete or repair stored rows. Post-change metrics are always read back from the table."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milkshed.operators import editions, runs, sheets
from milkshed.operators.profiling import compare_before_and_after
from milkshed.plans.ingest import (
    EDITION_ROWS_LAYOUT,
    high_water_mark,
    build_incoming_rows,
    open_edition,
)
from milkshed.plans.together import run_concurrently
from milkshed.sources.outputs import Outputs
from milkshed.sources.scratch import materialize
from milkshed.sources.stored_table import StoredTable
from milkshed.sources.warehouse import Warehouse, vintage_partition
from milkshed.streaming.intake import scores_table, series_table

REPAIR_JOB = "repair_periods"


def delete_vintage(warehouse: Warehouse, vintage: str) -> DataFrame:
    """Delete all runs with this exact vintage name; return row counts per vintage before and after.

    Each vintage has its own partition, so no data is rewritten.
    """
    table = warehouse.forecasts
    before = table.read()
    table.drop([vintage_partition(vintage)])
    return compare_before_and_after(before, table.read(), ["vintage"])


def find_run(warehouse: Warehouse, vintage: str, run_ts: datetime) -> DataFrame:
    """Return the rows that ``delete_run`` would delete."""
    vintage_rows = warehouse.forecasts.read([vintage_partition(vintage)])
    return vintage_rows.filter(runs.matches_run(vintage, run_ts))


def delete_run(warehouse: Warehouse, vintage: str, run_ts: datetime) -> DataFrame:
    """Delete one run of a vintage across all markets and return the deleted rows."""
    return warehouse.forecasts.delete(
        runs.matches_run(vintage, run_ts), [vintage_partition(vintage)]
    )


def prune_runs(warehouse: Warehouse) -> DataFrame:
    """Keep only the deduplicated latest run per vintage and market, and return the pruned table."""
    table = warehouse.forecasts
    table.replace(runs.latest_runs(table.read()))
    return table.read()


def delete_periods(warehouse: Warehouse, first: date, last: date) -> DataFrame:
    """Delete an inclusive date range and return row counts per month before and after."""
    fact = warehouse.fact
    before = fact.read()
    fact.drop(_months(fact, first, last))
    return compare_before_and_after(before, fact.read(), ["period"])


def read_edition(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    snapshot_date: date,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Materialize one snapshot's fact rows for reuse across repairs, and record invalid input."""
    incoming_rows = _build_edition_rows(
        files, cells, lookup, snapshot_date, warehouse.outputs(REPAIR_JOB)
    )
    return materialize(incoming_rows.select(warehouse.fact.schema.names))


def repair_periods(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    first: date,
    last: date,
    snapshot_date: date,
    cells: DataFrame | None = None,
    *,
    offered: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a date range with an edition's rows, even if later months are already stored.

    The same commit appends the edition's months after the latest stored month outside the range.
    No stored row outside the range is read or modified, so a repair is safe to rerun at any time.
    Returns row counts per month before and after. Python callers running several repairs from one
    edition can pass the result of ``read_edition`` as ``offered`` to avoid rereading its reports.
    """
    fact = warehouse.fact
    outputs = warehouse.outputs(REPAIR_JOB)
    before = fact.state()
    replaced_partitions = _months(fact, first, last)
    if offered is None:
        offered = _build_edition_rows(files, cells, lookup, snapshot_date, outputs)
    watermark = high_water_mark(fact, replaced_partitions)
    period = col("period")
    rows_to_write = (
        offered.filter(period.between(first, last) | (period > watermark))
        if watermark
        else offered
    )
    fact.replace(rows_to_write, replaced_partitions)
    table_versions = fact.read_states(before, fact.state())
    return outputs.write(
        "rows_per_month", compare_before_and_after(*table_versions, ["period"])
    )


def reload_periods(
    warehouse: Warehouse,
    files: DataFrame,
    lookup: DataFrame,
    first: date,
    last: date,
    snapshot_date: date,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Delete recent months and reload an edition to pick up its revised values.

    Only months after the latest remaining one are appended, so the range should extend to the end
    of the fact table; use ``repair_periods`` for an arbitrary range. The delete and load are one
    commit. A rerun for late or corrected files also refreshes the later months that this reload
    appended, unless another job has written to them since. Returns row counts and litres per market
    and month, before and after.
    """
    fact = warehouse.fact
    outputs = warehouse.outputs("reload")
    before = fact.read()
    label = f"reload {first} to {last} from {snapshot_date}"
    replaced_partitions = _months(fact, first, last) | fact.last_written_by(label)
    retained_partitions = fact.partitions() - replaced_partitions
    # Reuse the first run's high-water mark; otherwise months stored since would leave the range empty.
    watermark = fact.state().notes.get(label) or str(
        high_water_mark(fact, replaced_partitions) or date.min
    )
    incoming_rows = _build_edition_rows(files, cells, lookup, snapshot_date, outputs)
    outputs.write(
        "rows_per_month",
        compare_before_and_after(before, fact.read(retained_partitions), ["period"]),
    )
    new_rows = editions.filter_after_high_water_mark(
        incoming_rows, date.fromisoformat(watermark)
    )
    is_already_stored = (
        col("period")
        .cast("string")
        .isin([month for month in retained_partitions if month > watermark])
    )
    fact.replace(
        new_rows.filter(~is_already_stored),
        replaced_partitions,
        label,
        notes={label: watermark},
    )
    return compare_before_and_after(
        before, fact.read(), ["market_id", "period"], summed=["volume"]
    )


def lay_out_again(warehouse: Warehouse) -> list[str]:
    """Rewrite tables that have too few buckets or an outdated layout, and return their paths.

    A table's first write sets its bucketing, so run this after the number of markets has grown
    substantially.
    """
    declared_tables = (
        warehouse.fact,
        warehouse.forecasts,
        warehouse.nation.forecasts,
        series_table(warehouse),
        scores_table(warehouse),
        *(
            warehouse.table(name, EDITION_ROWS_LAYOUT)
            for name in ("edition_history", "replayed_intake")
        ),
    )
    tables_by_path = {
        table.folder.path: table for table in (*warehouse.tables(), *declared_tables)
    }
    return [path for path, table in tables_by_path.items() if table.lay_out_again()]


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List orphaned folders that no stored table references, without deleting them.

    The result includes the folders of in-progress jobs, so call this only when no job is running.
    """
    return [folder for table in warehouse.tables() for folder in table.unused_folders()]


def _months(fact: StoredTable, first: date, last: date) -> set[str]:
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    return fact.partitions_between(first, last)


def _build_edition_rows(
    files: DataFrame,
    cells: DataFrame | None,
    lookup: DataFrame,
    snapshot_date: date,
    outputs: Outputs,
) -> DataFrame:
    """Union one snapshot's fact rows from workbook files and, if provided, cell-level data."""

    def load_from_workbooks() -> DataFrame:
        sheet_rows = open_edition(files, snapshot_date, outputs / "workbooks")
        return build_incoming_rows(sheet_rows, lookup, outputs / "workbooks")

    def load_from_cells() -> DataFrame:
        snapshot_cells = sheets.with_both_sheets(
            cells.filter(col("snapshot_date") == snapshot_date)
        )
        return build_incoming_rows(
            sheets.group_cells_into_rows(snapshot_cells), lookup, outputs / "cells"
        )

    loaders = (
        [load_from_workbooks]
        if cells is None
        else [load_from_workbooks, load_from_cells]
    )
    return reduce(DataFrame.unionByName, run_concurrently(files.sparkSession, *loaders))
