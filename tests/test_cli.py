"""End-to-end CLI tests, from initialising a warehouse to deleting a vintage."""

from datetime import date

import pytest

from milkshed import cli
from milkshed.operators.boosted_trend import Specification
from milkshed.plans.model_store import ModelStore
from milkshed.queries.catalog import get_all_queries
from milkshed.sources.area_lookup import read_area_lookup
from milkshed.sources.schemas import get_column_names
from milkshed.streaming.intake import series_table
from tests import awkward
from tests.builders import make_workbook
from tests.comparison import assert_same_rows


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    commands = [[], ["query"], *([job] for job in cli.JOBS)]
    for command in commands + [["query", name] for name in get_all_queries()]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
    assert "--snapshot-date" in capsys.readouterr().out


def test_monthly_workflow_end_to_end(spark, awkward_dir, warehouse, tmp_path, capsys):
    root = warehouse.root.path
    table_path = f"{awkward_dir}/{{}}.parquet".format
    input_args = (
        "--files",
        table_path("report_files"),
        "--lookup",
        table_path("area_lookup"),
    )
    cli.main(["init", root, "--monthly-intake", table_path("monthly_intake")])
    cli.main(
        [
            "ingest",
            root,
            *input_args,
            "--snapshot-date",
            "2023-10-06",
            "--no-keep-unpriced",
        ]
    )
    ingested_df = warehouse.fact.read().filter("period > '2023-07-01'")
    assert ingested_df.count() == ingested_df.filter("price IS NOT NULL").count() > 0

    cli.main(["develop", root, "--target", "Diario", "--specification", '{"trees": 2}'])
    assert ModelStore(warehouse).specification("Diario") == Specification(trees=2)
    cli.main(["publish", root, "--cutoff", "2023-03-31", "--vintage", "it's a trial"])
    cli.main(["report", root, "--cutoff", "2023-09-30"])
    assert warehouse.outputs("reports").read("errors").count() > 0

    cli.main(["query", "run_audit", root])
    assert "it's a trial" in capsys.readouterr().out.split("is_complete")[1]
    output = str(tmp_path / "series")
    cli.main(
        ["query", "monthly_series", root, "--last", "2023-08-31", "--output", output]
    )
    assert spark.read.parquet(output).selectExpr("max(period)").first()[0] == date(
        2023, 8, 1
    )

    cli.main(["delete-vintage", root, "--vintage", "it's a trial"])
    assert warehouse.forecasts.read().count() == 0
    cli.main(["follow-series", root, "--fact", table_path("monthly_intake")])
    assert series_table(warehouse).read().count() > 0


def test_reads_area_lookup_from_workbook(spark, tmp_path):
    rows = [row for row in awkward.lookup() if row[3] != "Blank"]
    grid = [reversed(row) for row in (get_column_names("area_lookup"), *rows)]
    cells = {
        (row_no, col_no): None if value is None else str(value)
        for row_no, row in enumerate(grid, 1)
        for col_no, value in enumerate(row, 1)
    }
    (tmp_path / "areas.xlsx").write_bytes(make_workbook({"Areas": cells}))
    assert_same_rows(read_area_lookup(spark, tmp_path / "areas.xlsx"), rows)

    # A synthetic HTML page saved with an .xlsx extension.
    (tmp_path / "page.xlsx").write_text("<html>")
    with pytest.raises(Exception, match=r"page\.xlsx \(web_page\)"):
        read_area_lookup(spark, tmp_path / "*.xlsx").count()
