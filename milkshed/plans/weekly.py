"""Load and export weekly company totals as text files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from milkshed.operators import weekly, weekly_files
from milkshed.plans.together import run_concurrently, write_concurrently
from milkshed.sources.scratch import materialize
from milkshed.sources.text_exports import export_text, read_export
from milkshed.sources.warehouse import Warehouse

VALIDATION_WEEKS = 7


def load_weekly_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Write valid lines to a typed table and quarantine invalid lines with their raw text."""
    lines = materialize(weekly_files.parse(files))
    tables = {
        "weeks": lines.filter("status = 'ok'").drop("status", "line"),
        "quarantined_lines": lines.filter("status != 'ok'").select(
            "file_id", "line_no", "status", "line"
        ),
    }
    write_concurrently(warehouse.outputs("weekly_load"), tables)
    return lines.drop("line")


def export_weekly_split(
    warehouse: Warehouse,
    deliveries: DataFrame,
    strike_days: DataFrame,
    validation_weeks: int = VALIDATION_WEEKS,
) -> DataFrame:
    """Export the latest weeks as the validation set and the rest as the training set.

    Returns the union of both sets, read back from the exported files.
    """
    outputs = warehouse.outputs("weekly_exports")
    weeks = materialize(weekly.rollup(deliveries, strike_days))
    latest_week = weeks.agg(F.max("week_start")).first()[0]
    is_training = col("week_start") <= date_sub(lit(latest_week), 7 * validation_weeks)

    def export_and_read_back(split: str, rows: DataFrame) -> DataFrame:
        csv_rows = rows.withColumnsRenamed(weekly_files.CSV_HEADERS)
        export_text(csv_rows, outputs, split)
        exported = read_export(outputs, split, csv_rows.schema).toDF(*rows.columns)
        return exported.selectExpr(f"'{split}' AS split", "*")

    training, validation = run_concurrently(
        warehouse.spark,
        partial(export_and_read_back, "training", weeks.filter(is_training)),
        partial(export_and_read_back, "validation", weeks.filter(~is_training)),
    )
    return training.unionByName(validation)
