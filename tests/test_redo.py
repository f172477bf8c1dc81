"""Tests that rerunning a job restores its deleted rows."""

from datetime import date
from pathlib import Path

import pytest

from milkshed.plans import cycle, maintenance, publish, repair
from milkshed.plans.setup import initialise
from milkshed.queries import defaults, production
from milkshed.queries.defaults import (
    CYCLE_CUTOFF,
    REPAIR_FIRST,
    RUN_TS,
    SNAPSHOT_DATE,
    VINTAGE,
)
from milkshed.queries.maintenance import repair_and_republish
from tests.builders import (
    SINGLE_AREA_LOOKUP,
    make_edition_files,
    fact_rows,
    make_df,
    make_seasonal_volumes,
    write_tables,
)
from tests.comparison import assert_same_rows, to_tuples

VOLUMES = make_seasonal_volumes(42, seed=1)
HISTORY = fact_rows(1, VOLUMES[:40], date(2020, 4, 1))


@pytest.fixture
def stocked(spark, warehouse):
    initialise(warehouse, make_df(spark, "monthly_intake", HISTORY))
    return warehouse


def stored(warehouse):
    return to_tuples(warehouse.fact.read()) + to_tuples(
        warehouse.forecasts.read().drop("run_ts")
    )


def test_cycle_rerun_restores_deleted_periods_and_vintage(spark, stocked):
    files = make_edition_files(SNAPSHOT_DATE, date(2023, 8, 1), VOLUMES[40:])
    inputs = make_df(spark, "report_files", files), make_df(
        spark, "area_lookup", SINGLE_AREA_LOOKUP
    )
    summary = to_tuples(
        cycle.run_monthly_cycle(stocked, *inputs, SNAPSHOT_DATE, CYCLE_CUTOFF)
    )
    assert [row[:4] for row in summary] == [(1, 2, date(2023, 9, 1), 13)]
    after_cycle = stored(stocked)

    maintenance.delete_periods(stocked, date(2023, 8, 1), CYCLE_CUTOFF)
    maintenance.delete_vintage(stocked, publish.vintage_name(CYCLE_CUTOFF))
    assert_same_rows(stored(stocked), HISTORY)
    unused = [
        Path(path).parents[2].name for path in maintenance.unused_folders(stocked)
    ]
    assert unused == ["monthly_intake", "monthly_intake", "stored_forecasts"]

    rerun_df = cycle.run_monthly_cycle(stocked, *inputs, SNAPSHOT_DATE, CYCLE_CUTOFF)
    assert_same_rows(rerun_df, summary)
    assert_same_rows(stored(stocked), after_cycle)


def test_backfill_restores_deleted_vintage_without_duplicating_rewritten_one(stocked):
    cutoffs = [date(2023, 4, 30), date(2023, 6, 30)]
    published = to_tuples(
        publish.backfill_vintages(stocked, stocked.fact.read(), cutoffs)
    )
    after_backfill = stored(stocked)
    assert len(published) == 26

    maintenance.delete_vintage(stocked, publish.vintage_name(cutoffs[0]))
    assert maintenance.prune_runs(stocked).count() == 13
    assert_same_rows(
        publish.backfill_vintages(stocked, stocked.fact.read(), cutoffs), published
    )
    assert_same_rows(stored(stocked), after_backfill)


def test_repair_republishes_same_vintage_from_revised_data(spark, tmp_path):
    def get_published_total(folder):
        return sum(
            row[2] for row in to_tuples(production.publish_vintage(spark, folder))
        )

    revised_volumes = VOLUMES[37:41] + 5000
    old_forecasts = [
        (1, REPAIR_FIRST, 1.0, 1.0, name, RUN_TS)
        for name in (VINTAGE, VINTAGE, "other")
    ]
    folder = write_tables(
        tmp_path / "wrong",
        monthly_intake=HISTORY + fact_rows(2, [1], REPAIR_FIRST),
        stored_forecasts=[*old_forecasts, (3, *old_forecasts[0][1:])],
        report_files=make_edition_files(SNAPSHOT_DATE, REPAIR_FIRST, revised_volumes),
        area_lookup=SINGLE_AREA_LOOKUP,
    )
    corrected_rows = HISTORY[:37] + fact_rows(1, revised_volumes, REPAIR_FIRST)
    new_total = get_published_total(
        write_tables(tmp_path / "right", monthly_intake=corrected_rows)
    )
    assert_same_rows(
        repair_and_republish(spark, folder),
        [
            (
                1,
                15,
                get_published_total(folder),
                41,
                1,
                13,
                date(2023, 8, 1),
                new_total,
            ),
            (2, 0, None, 0, 0, 0, None, None),
            (3, 1, None, 0, 0, 0, None, None),
        ],
    )


def test_interrupted_repair_can_be_retried(spark, stocked, stopped_at_commit):
    files_df = make_df(
        spark,
        "report_files",
        make_edition_files(SNAPSHOT_DATE, REPAIR_FIRST, VOLUMES[37:41]),
    )
    dates = REPAIR_FIRST, defaults.REPAIR_LAST, SNAPSHOT_DATE, defaults.FORECAST_CUTOFF
    repair_args = (
        stocked,
        files_df,
        make_df(spark, "area_lookup", SINGLE_AREA_LOOKUP),
        *dates,
    )
    with stopped_at_commit("stored_forecasts", after=True):
        repair.repair_and_republish(*repair_args)
    summary_df = repair.repair_and_republish(*repair_args)
    assert to_tuples(summary_df.select("fact_rows", "forecast_rows")) == [(41, 13)]
    assert to_tuples(stocked.outputs("repair").read("rows_per_vintage")) == [
        (VINTAGE, 13, 0)
    ]
    assert (
        stocked.outputs("reload")
        .read("rows_per_month")
        .filter("rows_after = 0")
        .count()
        == 4
    )
