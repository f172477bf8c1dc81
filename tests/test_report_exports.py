"""Tests that all forecasts are exported, but only those in the actuals' date range are joined."""

from datetime import date, datetime

from milkshed.operators import reports
from milkshed.operators.series import SERIES_START
from milkshed.plans import reporting
from tests.builders import fact_rows, make_df
from tests.comparison import assert_same_rows


def test_out_of_range_forecasts_are_exported_but_not_joined(
    spark, warehouse, monkeypatch
):
    join_inputs, join = [], reports.lookup_join
    monkeypatch.setattr(
        reports, "lookup_join", lambda *a: join_inputs.append(a[0]) or join(*a)
    )
    before_start = date(2009, 12, 1)
    cutoff = date(2010, 2, 1)
    after_cutoff = date(2010, 3, 1)
    in_range = [
        (1, SERIES_START, 7.0),
        (1, cutoff, None),
        (1, cutoff, None),
        (None, cutoff, 8.0),
    ]
    all_forecasts = [
        *in_range,
        (1, before_start, 6.0),
        (1, after_cutoff, 9.0),
        (1, None, 5.0),
    ]
    run_rows = [(*row, 1.0, "v", datetime(2010, 1, 1)) for row in all_forecasts]
    fact_df = make_df(spark, "monthly_intake", fact_rows(1, [1, 2, 3, 4], before_start))

    forecasts_df = make_df(spark, "stored_forecasts", run_rows)
    exported_df = reporting.export_report_files(
        warehouse, fact_df, forecasts_df, cutoff
    )

    combined_df = exported_df.filter("report = 'combined' AND vintage = 'v'")
    assert_same_rows(combined_df.select("market_id", "period", "volume"), all_forecasts)
    errors_df = exported_df.filter("report = 'errors'").select(
        "period", "volume", "volume_error"
    )
    assert_same_rows(
        errors_df, [(SERIES_START, 2.0, 5.0), (cutoff, 3.0, None), (cutoff, 3.0, None)]
    )
    assert_same_rows(
        join_inputs[0].select("market_id", "period", "forecast_volume"), in_range
    )
