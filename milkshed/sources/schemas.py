"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "monthly_intake": (
        "market_id bigint, region int, period date, volume double, area_name string, "
        "area_code bigint, price double"
    ),
    "area_lookup": (
        "area_code bigint, market_id bigint, office_id bigint, area_name string, "
        "volume_alias string, price_alias string"
    ),
    "report_files": (
        "file_id bigint, office_id bigint, file_name string, landed_at timestamp_ntz, "
        "content binary"
    ),
    "sheet_cells": (
        "office_id bigint, snapshot_date date, sheet string, row_no int, col_no int, "
        "cell_text string"
    ),
    "stored_forecasts": (
        "market_id bigint, period date, forecast_volume double, forecast_daily double, "
        "vintage string, run_ts timestamp_ntz"
    ),
    "smoothing_models": (
        "model_id bigint, market_id bigint, trend string, seasonal string, season_length int, "
        "alpha double, beta double, gamma double, phi double, start_level double, "
        "start_slope double, start_seasons array<double>"
    ),
    "arima_models": (
        "model_id bigint, market_id bigint, d int, seasonal_d int, mu double, ar array<double>, "
        "ma array<double>, seasonal_ar array<double>, seasonal_ma array<double>"
    ),
    "deliveries": (
        "delivery_id bigint, company string, producer_id bigint, delivery_date date, "
        "litres bigint, recorded_at timestamp_ntz, remark string"
    ),
    "weekly_files": "file_id bigint, file_name string, content string",
    "strike_days": "strike_date date, note string",
}


def get_column_names(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
