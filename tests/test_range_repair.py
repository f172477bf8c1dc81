"""Tests that a range repair is idempotent and preserves rows outside its date range."""

from datetime import date

import pytest

from milkshed.operators.editions import FACT_KEY
from milkshed.plans import maintenance
from milkshed.queries import editions_sql
from milkshed.queries.defaults import REPAIR_FIRST, REPAIR_LAST, SNAPSHOT_DATE
from milkshed.queries.maintenance import repeatable_range_repair
from tests import awkward
from tests.builders import (
    SINGLE_AREA_LOOKUP,
    make_edition_files,
    fact_rows,
    make_df,
    write_tables,
)
from tests.comparison import assert_same_rows, run_duckdb_query, to_tuples
from tests.test_workbooks import expected_repaired_fact

APRIL = date(2023, 4, 1)


@pytest.fixture
def run(spark, warehouse):
    """Return a function that runs a job on an edition with ``volumes`` starting in April."""

    def run_job(job, volumes):
        files_df = make_df(
            spark, "report_files", make_edition_files(SNAPSHOT_DATE, APRIL, volumes)
        )
        lookup_df = make_df(spark, "area_lookup", SINGLE_AREA_LOOKUP)
        return job(
            warehouse, files_df, lookup_df, REPAIR_FIRST, REPAIR_LAST, SNAPSHOT_DATE
        )

    return run_job


def litres(warehouse) -> dict[tuple[int, int], float]:
    rows = to_tuples(
        warehouse.fact.read().selectExpr("market_id", "month(period)", "volume")
    )
    assert len(rows) == len({row[:2] for row in rows})
    return {(market, month): volume for market, month, volume in rows}


@pytest.mark.parametrize(
    "job", [maintenance.repair_periods, maintenance.reload_periods]
)
def test_preserves_upserted_rows_outside_range(spark, warehouse, run, job):
    warehouse.fact.append(
        make_df(spark, "monthly_intake", fact_rows(1, [1] * 4, APRIL))
    )
    run(job, [4, 5, 6, 7, 8, 9])
    updates = fact_rows(1, [70, 80], date(2023, 7, 1)) + fact_rows(
        2, [3], date(2023, 9, 1)
    )
    warehouse.fact.upsert(make_df(spark, "monthly_intake", updates), FACT_KEY)
    run(job, [4, 5, 6, 7, 8, 9])
    repaired = {(1, 4): 1, (1, 5): 5, (1, 6): 6, (1, 7): 7}
    assert litres(warehouse) == repaired | {(1, 8): 80, (1, 9): 9, (2, 9): 3}


def test_repairs_interior_range_atomically(spark, warehouse, run, stopped_at_commit):
    existing = fact_rows(1, [1] * 5, APRIL) + fact_rows(2, [2] * 2, date(2023, 7, 1))
    warehouse.fact.append(make_df(spark, "monthly_intake", existing))
    with stopped_at_commit("monthly_intake"):
        run(maintenance.repair_periods, [4, 5, 6, 7, 8, 9])
    assert_same_rows(warehouse.fact.read(), existing)

    counts_df = (
        run(maintenance.repair_periods, [4, 5, 6, 7, 8, 9])
        .orderBy("period")
        .drop("period")
    )
    assert to_tuples(counts_df) == [(1, 1), (1, 1), (1, 1), (2, 1), (2, 2), (0, 1)]
    out_of_range = {(1, 4): 1, (1, 8): 1, (2, 8): 2, (1, 9): 9}
    assert litres(warehouse) == out_of_range | {(1, 5): 5, (1, 6): 6, (1, 7): 7}
    run(maintenance.repair_periods, [40, 50, 60, 70, 80, 90])
    assert litres(warehouse) == out_of_range | {(1, 5): 50, (1, 6): 60, (1, 7): 70}


def test_repair_loads_full_edition_when_no_periods_remain(warehouse, run):
    for _ in range(2):
        run(maintenance.repair_periods, [4, 5])
        assert litres(warehouse) == {(1, 4): 4, (1, 5): 5}


def test_repair_merge_repair_sequence_handles_edge_case_rows(
    spark, awkward_dir, tmp_path
):
    def in_range(row):
        return REPAIR_FIRST <= row[2] <= REPAIR_LAST

    repaired = expected_repaired_fact()
    metrics_by_key = {}
    folder = write_tables(tmp_path, **awkward.tables() | {"monthly_intake": repaired})
    merged = to_tuples(run_duckdb_query(editions_sql.UPSERT_REVISED_MONTHS, folder))
    final = [row for row in merged if not in_range(row)] + list(
        filter(in_range, repaired)
    )
    for stage, rows in enumerate((repaired, merged, final)):
        for market_id, _, period, volume, *_ in rows:
            metrics = metrics_by_key.setdefault(
                (market_id, period), [0, 0, 0, 0.0, 0.0, 0.0]
            )
            metrics[stage] += 1
            metrics[3 + stage] += volume or 0
    expected = [(*key, *metrics) for key, metrics in metrics_by_key.items()]
    assert_same_rows(repeatable_range_repair(spark, awkward_dir), expected)
