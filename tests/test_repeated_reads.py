"""Tests that jobs avoid redundant scans and still count nulls and duplicates correctly."""

from collections import Counter
from datetime import date

from milkshed.cli import JOBS
from milkshed.operators import report_files, sheets
from milkshed.operators.profiling import compare_states
from milkshed.plans import maintenance
from milkshed.queries.defaults import REPAIR_FIRST, REPAIR_LAST, SNAPSHOT_DATE
from milkshed.queries.maintenance import repeatable_range_repair
from milkshed.sources.outputs import Outputs
from tests.builders import SINGLE_AREA_LOOKUP, make_edition_files, fact_rows, make_df
from tests.comparison import assert_same_rows

JANUARY = date(2010, 1, 1)
FEBRUARY = date(2010, 2, 1)
NULL_MARKET_ROW = (None, 1, JANUARY, 3.0, None, 1, None)
NULL_PERIOD_ROW = (1, 1, None, 4.0, None, 1, None)


def count_scans_per_file(df) -> Counter:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return Counter(path for relation in relations for path in relation.inputFiles())


def spy_on_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Patch a callable on ``target`` and return a list that records each call's positional args."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *a, **kw: calls.append(a) or original(*a, **kw)
    )
    return calls


def test_repeated_repair_scans_each_file_once_for_metrics(
    spark, awkward_dir, monkeypatch
):
    save_calls = spy_on_calls(monkeypatch, Outputs, "save")
    open_calls = spy_on_calls(monkeypatch, report_files, "open_reports")
    sheet_calls = spy_on_calls(monkeypatch, sheets, "with_both_sheets")
    result_df = repeatable_range_repair(spark, awkward_dir)
    assert len(open_calls) == len(sheet_calls) == 1
    count_dfs = [df for _, name, df, _ in save_calls if name == "rows_per_month"]
    assert [
        max(count_scans_per_file(df).values()) for df in (*count_dfs, result_df)
    ] == [1, 1, 1]


def test_repairs_reusing_an_edition_preserve_nulls_and_duplicates(spark, warehouse):
    may, august = REPAIR_FIRST, date(2023, 8, 1)
    files_df = make_df(
        spark, "report_files", make_edition_files(SNAPSHOT_DATE, may, [5, "", "nd", 8])
    )
    lookup_df = make_df(spark, "area_lookup", SINGLE_AREA_LOOKUP * 2)
    repair_args = (
        warehouse,
        files_df,
        lookup_df,
        REPAIR_FIRST,
        REPAIR_LAST,
        SNAPSHOT_DATE,
    )
    edition = maintenance.read_edition(warehouse, files_df, lookup_df, SNAPSHOT_DATE)
    expected = [(may, 5.0), (date(2023, 6, 1), None), (august, 8.0)] * 4
    for _ in range(2):
        maintenance.repair_periods(*repair_args, offered=edition)
        assert_same_rows(warehouse.fact.read().select("period", "volume"), expected)


def test_preloaded_edition_is_not_a_cli_option():
    assert "offered" not in [option.name for option in JOBS["repair-periods"].options()]


def test_shared_folders_are_counted_in_every_referencing_state(spark, warehouse):
    fact = warehouse.fact
    states = {"empty": warehouse.fact.state()}
    fact.append(
        make_df(
            spark,
            "monthly_intake",
            fact_rows(1, [5, None]) * 2 + [NULL_MARKET_ROW, NULL_PERIOD_ROW],
        )
    )
    states["loaded"] = fact.state()
    fact.append(make_df(spark, "monthly_intake", fact_rows(1, [1])))
    states["appended"] = fact.state()
    fact.drop([JANUARY, FEBRUARY])
    states["dropped"] = fact.state()

    parts_by_state = dict(zip(states, fact.read_states(*states.values())))
    expected = [
        (1, JANUARY, 0, 2, 3, 0, 0.0, 10.0, 11.0, 0.0),
        (1, FEBRUARY, 0, 2, 2, 0, 0.0, 0.0, 0.0, 0.0),
        (None, JANUARY, 0, 1, 1, 0, 0.0, 3.0, 3.0, 0.0),
        (1, None, 0, 1, 1, 1, 0.0, 4.0, 4.0, 4.0),
    ]
    assert_same_rows(
        compare_states(parts_by_state, ["market_id", "period"], ["volume"]), expected
    )
    assert compare_states({"empty": parts_by_state["empty"]}, ["period"]).count() == 0
