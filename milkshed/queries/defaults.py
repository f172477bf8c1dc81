"""Default dates and names for the built-in queries."""

from datetime import date, datetime

# End dates of the model study's training and test periods.
TRAIN_END = date(2021, 12, 31)
TEST_END = date(2022, 12, 31)

SNAPSHOT_DATE = date(2023, 10, 6)
LANDING_DAY = date(2023, 10, 31)
REPAIR_FIRST = date(2023, 5, 1)
REPAIR_LAST = date(2023, 7, 31)

FORECAST_CUTOFF = date(2023, 7, 31)
CYCLE_CUTOFF = date(2023, 9, 30)
BACKFILL_CUTOFFS = (
    date(2022, 3, 31),
    date(2022, 6, 30),
    date(2022, 9, 30),
    date(2022, 12, 31),
)
NATIONAL_CUTOFFS = (TEST_END, FORECAST_CUTOFF)
VINTAGE = "Pronostico datos 2023-07"
RUN_TS = datetime(2023, 10, 3, 11, 17, 14)

REPORT_CUTOFF = date(2023, 7, 30)
# Start months of the forecast error, smoothing fit and daily model charts.
ERROR_CHART_START = date(2022, 5, 1)
FIT_CHART_START = date(2021, 1, 1)
DAILY_CHART_START = date(2020, 5, 1)
