"""Load, diagnose, forecast and report raw-milk intake.

Each command runs one job on a warehouse directory, and "query" runs a predefined query. A command's
options are the parameters of its function: dates use ISO format, and inputs are passed as paths.
Options that never change can be stored in a file, one per line, and passed as @file.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milkshed.operators.boosted_trend import Specification
from milkshed.plans import (
    cycle,
    develop,
    families,
    ingest,
    maintenance,
    national,
    publish,
    repair,
    reporting,
    setup,
    study,
    weekly,
)
from milkshed.queries.catalog import get_all_queries
from milkshed.session import get_session
from milkshed.sources.area_lookup import read_area_lookup, read_lookup_workbooks
from milkshed.sources.landing import read_reports, read_weekly_files, stream_reports
from milkshed.sources.scratch import scratch_scope
from milkshed.sources.tables import read_parquet, stream_parquet
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming import deliveries, editions, intake, reports

Reader = Callable[[SparkSession, str], object]

# Maps a parameter name to the reader that loads its value from a path.
READERS: dict[str, Reader] = {
    "warehouse": Warehouse.at,
    "files": read_reports,
    "lookup": read_area_lookup,
    "cells": partial(read_parquet, table="sheet_cells"),
    **{
        table: partial(read_parquet, table=table)
        for table in ("monthly_intake", "stored_forecasts", "deliveries", "strike_days")
    },
}
PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    Specification: Specification.from_json,
}
HELP = {
    "warehouse": "the warehouse folder",
    "data_dir": "a folder of <table>.parquet, or a warehouse",
    "files": "a landing folder, or a .parquet table with one row per file",
    "lookup": "the area lookup: a .parquet table, a workbook or a folder of workbooks",
    "workbooks": "a lookup workbook, or a folder with one per office",
    "cells": "Parquet with the cells of report sheets",
    "fact": "a folder that receives Parquet files of fact rows",
    "snapshot_date": "the date in the reports' file names",
    "cutoff": "use no month after this date",
    "vintage": "the forecast's name",
    "target": "Mensual for litres per month, Diario for litres per day",
    "specification": "model settings as JSON",
    "label": "a name under which the append is recorded",
    "every": "keep running at an interval such as '5 minutes'",
}


class Command(NamedTuple):
    """A job or query, with optional overrides for the default readers."""

    function: Callable
    readers: Mapping[str, Reader] = {}

    def parameters(self) -> list[inspect.Parameter]:
        """Return the function's parameters except keyword-only ones, which are Python API only."""
        parameters = inspect.signature(self.function).parameters.values()
        return [
            parameter
            for parameter in parameters
            if parameter.kind != parameter.KEYWORD_ONLY
        ]

    def options(self) -> list[inspect.Parameter]:
        """Return the user-supplied parameters. The session and stored tables are injected."""
        injected = {"spark", "fact", "forecasts"} - set(self.readers)
        return [
            parameter
            for parameter in self.parameters()
            if parameter.name not in injected
        ]

    def run(self, spark: SparkSession, args: Mapping[str, object]):
        readers, kwargs = READERS | dict(self.readers), {}
        for name in (parameter.name for parameter in self.parameters()):
            if name == "spark":
                kwargs[name] = spark
            elif name not in args:
                kwargs[name] = getattr(kwargs["warehouse"], name).read()
            elif name in readers and args[name] is not None:
                kwargs[name] = readers[name](spark, args[name])
            else:
                kwargs[name] = args[name]
        return self.function(**kwargs)


STREAMING_FACT_READERS = {"fact": partial(stream_parquet, table="monthly_intake")}
STREAMING_DELIVERY_READERS = {"deliveries": partial(stream_parquet, table="deliveries")}
JOBS = {
    "init": Command(setup.initialise),
    "cycle": Command(cycle.run_monthly_cycle),
    "load-lookup": Command(read_lookup_workbooks),
    "audit-landing": Command(ingest.audit_landing),
    "ingest": Command(ingest.ingest_reports),
    "store-editions": Command(ingest.store_edition_history),
    "replay-editions": Command(ingest.replay_editions),
    "merge-revisions": Command(ingest.merge_revisions),
    "study": Command(study.run_study),
    "forecast-best": Command(families.forecast_with_best_family),
    "develop": Command(develop.develop_model),
    "publish": Command(publish.publish_vintage),
    "backfill": Command(publish.backfill_vintages),
    "publish-national": Command(national.publish_national_vintages),
    "forecast": Command(publish.forecast_and_export),
    "forecast-areas": Command(publish.forecast_areas),
    "report": Command(reporting.write_report_tables),
    "export-reports": Command(reporting.export_report_files),
    "find-run": Command(maintenance.find_run),
    "delete-run": Command(maintenance.delete_run),
    "delete-vintage": Command(maintenance.delete_vintage),
    "prune-runs": Command(maintenance.prune_runs),
    "delete-periods": Command(maintenance.delete_periods),
    "reload-periods": Command(maintenance.reload_periods),
    "repair-periods": Command(maintenance.repair_periods),
    "repair": Command(repair.repair_and_republish),
    "lay-out-again": Command(maintenance.lay_out_again),
    "unused-folders": Command(maintenance.unused_folders),
    "load-weekly": Command(weekly.load_weekly_files, {"files": read_weekly_files}),
    "export-weekly": Command(weekly.export_weekly_split),
    "follow-reports": Command(reports.follow_volumes, {"files": stream_reports}),
    "follow-editions": Command(editions.follow_editions, {"files": stream_reports}),
    "edition-ledger": Command(editions.edition_ledger),
    "follow-series": Command(intake.follow_series, STREAMING_FACT_READERS),
    "follow-scores": Command(intake.follow_scores, STREAMING_FACT_READERS),
    "follow-deliveries": Command(deliveries.follow_weeks, STREAMING_DELIVERY_READERS),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with scratch_scope():
        result = args.command.run(get_session(args.job), vars(args))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, list):
            print(*result, sep="\n")
        elif isinstance(result, DataFrame) and args.output:
            result.write.parquet(args.output)
        elif isinstance(result, DataFrame):
            result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milkshed", description=__doc__, fromfile_prefix_chars="@"
    )
    job_subparsers = parser.add_subparsers(dest="job", required=True, metavar="command")
    for name, command in JOBS.items():
        _add_command(job_subparsers, name, command)
    query_parser = job_subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder or warehouse."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="query")
    for name, function in get_all_queries().items():
        _add_command(query_subparsers, name, Command(function))
    return parser


def _add_command(subparsers, name: str, command: Command) -> None:
    description = inspect.getdoc(command.function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(command=command)
    for option in command.options():
        _add_option(parser, option)
    if inspect.signature(command.function).return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="or print this many of its rows"
        )


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    kwargs = {"help": HELP.get(option.name, "")}
    if option.name in ("warehouse", "data_dir"):
        parser.add_argument(option.name, **kwargs)
        return
    if option.default is option.empty:
        kwargs["required"] = True
    elif option.default is not None:
        kwargs["default"] = option.default
        kwargs["help"] += " (default: %(default)s)"
    option_type, *_ = get_args(option.annotation) or [option.annotation]
    if option_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = PARSERS.get(option_type, str)
        kwargs["nargs"] = "+" if get_origin(option.annotation) is Sequence else None
    parser.add_argument(f"--{option.name.replace('_', '-')}", **kwargs)
