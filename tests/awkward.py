"""Small edge-case tables. All names, values and corrupt files are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from functools import cache
from itertools import count, product

from milkshed.operators.sheets import SHEET_NAMES
from tests.builders import add_months, fact_rows, make_seasonal_volumes, make_workbook

SNAPSHOTS = (date(2023, 8, 5), date(2023, 9, 6), date(2023, 10, 6), date(2023, 11, 7))
FILE_OFFICES = range(1, 7)
CELL_OFFICES = range(11, 17)
AREA_NAMES = ("Alto", "Béta", "Cañón & <Sur>", "Llano")
EDGE_CASE_CELL_TEXTS = (
    "nd",
    "nd",
    "",
    None,
    "ND",
    "nd ",
    "1.204,5",
    "#REF!",
    " 7",
    "7\n",
    "NaN",
    "1e2",
    "-0",
    "0",
)
VINTAGES = (
    "Pronostico datos 2023-07",
    "Pronostico datos 2023-07 ",
    "pronostico datos 2023-07",
    "Pronóstico 2023-07",
    "x Pronostico datos (Pronostico datos)",
    "Dato Real",
    "",
    " ",
    "NA",
    '"',
    'a;b "c" d\'e 5%/f\\',
    "two\nlines",
    "two\r\nlines\r",
    "\N{COW}",
    "\N{FULLWIDTH TILDE}",
    "long " * 80,
)
HUGE_ID = 2**62 + 1


def tables() -> dict[str, list[tuple]]:
    return {
        "monthly_intake": fact(),
        "area_lookup": lookup(),
        "report_files": [row for row, _ in report_files()],
        "sheet_cells": sheet_cells(),
        "stored_forecasts": forecasts(),
        "smoothing_models": smoothing_models(),
        "arima_models": arima_models(),
        "deliveries": deliveries(),
        "weekly_files": weekly_files(),
        "strike_days": [
            (date(2022, 1, 2), None),
            (date(2022, 1, 2), "again"),
            (date(2019, 1, 1), ""),
        ],
    }


def fact() -> list[tuple]:
    base_volumes = make_seasonal_volumes(163, seed=2)
    gap_market_rows = fact_rows(4, base_volumes)
    return [
        *fact_rows(1, make_seasonal_volumes(187, seed=1), date(2008, 1, 1), area=1100),
        *fact_rows(1, base_volumes[:40] / 4, area=1101),
        *fact_rows(1, base_volumes[:60], date(2018, 8, 1), area=1101, region=2),
        *fact_rows(1, [50.5, 20], date(2023, 6, 1), area=1101) * 2,
        (1, 1, date(2022, 6, 1), 0.0, "Free", 1102, None),
        (1, 1, date(2022, 7, 1), 3.0, "Unpriced", 1102, None),
        *fact_rows(2, [5000] * 163),
        *fact_rows(3, range(1000, 1000 + 7 * 163, 7)),
        *gap_market_rows[:50],
        *gap_market_rows[53:],
        *fact_rows(5, base_volumes[:30], date(2020, 1, 1)),
        *fact_rows(6, [*base_volumes[:150], None, *base_volumes[151:]]),
        *fact_rows(
            7, [*base_volumes[:70], 0, *base_volumes[71:159], 0, 0, *base_volumes[161:]]
        ),
        *fact_rows(8, base_volumes[:138]),
        *fact_rows(8, base_volumes[:8], date(2022, 3, 1), area=2),
        *fact_rows(9, [12], date(2022, 5, 1)),
        *fact_rows(10, [100 + 10 * (i % 12) for i in range(163)]),
        *fact_rows(11, [0] * 163),
        *fact_rows(12, [*base_volumes[:144], *[0] * 12]),
        *fact_rows(13, make_seasonal_volumes(39, seed=3), date(2019, 1, 1)),
        *fact_rows(14, base_volumes - 130_000),
        *fact_rows(15, base_volumes[:20], date(2008, 1, 1)),
        *fact_rows(16, [10] * 143 + [500] * 20),
        *fact_rows(17, base_volumes[:8], date(2022, 1, 1)),
        *fact_rows(HUGE_ID, make_seasonal_volumes(163, seed=4) * 1e6),
    ]


def forecasts() -> list[tuple]:
    rng, rows = random.Random(5), []
    run_timestamps = (
        datetime(2023, 10, 3, 11, 17, 14),
        datetime(2023, 9, 3, 0, 30),
        datetime(2022, 1, 1, 0, 0, 0, 250),
    )
    for market_id, vintage, run_ts in product(
        (1, 2, 6, 7, 9, 11, 99, HUGE_ID), VINTAGES, run_timestamps
    ):
        if rng.random() < 0.4:
            continue
        start_period = add_months(date(2022, 1, 1), rng.randrange(19))
        for horizon in rng.choice(
            [range(13), range(13), [0], [0, 2, 5], [*range(12), 14]]
        ):
            base_volume = round(rng.uniform(2e5, 4e5), 3)
            volume = rng.choice(
                [
                    base_volume,
                    base_volume,
                    base_volume,
                    None,
                    0.0,
                    5250.0,
                    -base_volume,
                    base_volume * 1e5,
                ]
            )
            row = (
                market_id,
                add_months(start_period, horizon),
                volume,
                rng.choice([base_volume / 30, None, 3e-9]),
                vintage,
                run_ts,
            )
            rows += [row] * rng.choice([1] * 20 + [3])
    return rows


def lookup() -> list[tuple]:
    rows = []
    for office in (*FILE_OFFICES, *CELL_OFFICES):
        rows += [
            (office * 100 + i, office % 10, office, name, name, name.upper())
            for i, name in enumerate(AREA_NAMES)
        ]
        rows += [
            rows[-1],
            (office * 100 + 1, office % 10, office, "Beta", "Beta", None),
        ]
        rows.append((office * 100 + 9, office % 10, office, "Blank", "", ""))
    return rows


@cache
def sheet(
    office: int, snapshot: date, kind: str, landing: int = 0
) -> dict[tuple[int, int], str]:
    """Return a sheet with dirty data, as cell text keyed by (row, column)."""
    rng = random.Random(f"{office} {snapshot} {kind} {landing}")
    periods = [
        add_months(snapshot, -lag) for lag in range(6, rng.choice([0, 0, 2]), -1)
    ]
    month_labels = [
        rng.choice([str(p), str(p + timedelta(14)), str((p - date(1899, 12, 30)).days)])
        for p in periods
    ]
    month_labels += [
        month_labels[-1],
        "2023-02-30",
        "2023-5-01",
        "4500",
        "Variación %",
        "",
    ]

    def make_cell_values(labels):
        return [
            (
                rng.choice(EDGE_CASE_CELL_TEXTS)
                if rng.random() < 0.2
                else str(rng.randint(1, 4) * 12.5)
            )
            for _ in labels
        ]

    if kind == "volume":
        regions = ("1", "2", "1.0", "2e0", "1", "2", "1", "1", "1", "3", "R1", "Total")
        names = (
            *AREA_NAMES,
            "Beta",
            "Be\N{COMBINING ACUTE ACCENT}ta",
            "Alto",
            "alto ",
            "",
            "Alto",
            "Alto",
            None,
        )
        grid = [
            ["Región", "45000", *month_labels],
            *(
                [*labels, *make_cell_values(month_labels)]
                for labels in zip(regions, names)
            ),
        ]
    else:
        names = (*(name.upper() for name in AREA_NAMES), "", "Promedio", "ALTO")
        grid = [
            ["PERIODO", *names],
            *([month, *make_cell_values(names)] for month in month_labels),
        ]
    cells = {
        (4 + r, 2 + c): text for r, row in enumerate(grid) for c, text in enumerate(row)
    }
    return {
        (1, 2): "Title",
        (3, 2): "1",
        (3, 3): "Alto",
        (3, 4): "9",
        (4, 1): "x",
        (5, 1): "x",
        **cells,
    }


def sheet_cells() -> list[tuple]:
    rows = [
        (11, SNAPSHOTS[0], "NOTAS", 5, 2, "1"),
        (11, SNAPSHOTS[0], SHEET_NAMES["volume"].strip(), 5, 2, "2"),
    ]
    for office, snapshot, kind in product(CELL_OFFICES, SNAPSHOTS, SHEET_NAMES):
        for (row_no, col_no), text in sheet(office, snapshot, kind).items():
            missing_sheet = (office, kind) in ((12, "price"), (13, "volume"))
            title_only = (office, kind) == (14, "price") and row_no > 1
            header_only = (office, snapshot) == (15, SNAPSHOTS[1]) and row_no > 4
            if not (missing_sheet or title_only or header_only):
                copies = 2 if col_no == 5 else 1
                rows += [
                    (office, snapshot, SHEET_NAMES[kind], row_no, col_no, text)
                ] * copies
    # A very long and wide sheet whose header looks like a data row, and the same without a header.
    sparse_cells = {
        (4, 2): "1",
        (4, 3): "Alto",
        (4, 16_384): "2023-12-01",
        (4, 4): "45261",
    }
    for row_no in (1023, 1024, 5000, 2**31 - 1):
        sparse_cells |= {
            (row_no, 2): "2",
            (row_no, 3): "Alto",
            (row_no, 16_384): str(row_no),
        }
    for (row_no, col_no), text in sparse_cells.items():
        for day in (1, 2) if row_no > 4 else (1,):
            rows.append(
                (16, date(2024, 1, day), SHEET_NAMES["volume"], row_no, col_no, text)
            )
    return rows


@cache
def report_files() -> list[tuple[tuple, dict | str]]:
    """Return each landed file's row, paired with its expected sheet or rejection status."""
    files, ids = [], count(1)

    def add_file(office, name, landed_at, content, expected):
        files.append(((next(ids), office, name, landed_at, content), expected))

    for office, snapshot, (kind, prefix) in product(
        FILE_OFFICES, SNAPSHOTS, (("volume", "volumen"), ("price", "precio"))
    ):
        name, noon = f"{prefix}..{snapshot:%Y_%m_%d}.xlsx", datetime(
            *snapshot.timetuple()[:3], 12
        )
        cells = sheet(office, snapshot, kind)
        corrected_cells = sheet(office, snapshot, kind, 1)
        content = make_workbook({"NOTAS": {(5, 2): "1"}, SHEET_NAMES[kind]: cells})
        invalid_files = {
            (2, 10, "price"): (b"\r\n <!DOCTYPE html>", "web_page"),
            (3, 11, "volume"): (content[:-40], "not_workbook"),
            (4, 8, "volume"): (b"", "empty"),
            (4, 9, "volume"): (
                make_workbook({SHEET_NAMES[kind].strip(): cells}),
                "missing_sheet",
            ),
            (4, 9, "price"): (b"  \n", "not_workbook"),
        }
        if (office, snapshot.month, kind) != (5, 11, "price"):
            add_file(
                office,
                name,
                noon,
                *invalid_files.get((office, snapshot.month, kind), (content, cells)),
            )
        if (office, snapshot.month) in ((1, 10), (6, 10), (6, 8)):
            redelivered_at = {1: noon, 6: datetime(2023, 11, 20)}[office]
            add_file(
                office,
                name,
                redelivered_at,
                make_workbook({SHEET_NAMES[kind]: corrected_cells}),
                corrected_cells,
            )
    for name in (
        "volumen..2023_11_31.xlsx",
        "Precio..2023_10_06.xlsx",
        "precio..2023_10_06.xlsx\n",
        "",
        "",
    ):
        add_file(1, name, datetime(2023, 10, 31, 23, 59), content, "bad_name")
    return files


def smoothing_models() -> list[tuple]:
    rows, ids = [], count(1)
    for market_id, trend, seasonal in product(
        (1, 1, 2, 4, 5, 7, 8, 12, 14, 99), ("add", "mul"), ("add", "mul")
    ):
        for season_length, phi, level, slope in (
            (12, 1.0, 5000.0, 0),
            (4, 0.9, 2e5, 0.01),
            (6, 0.8, 9e4, -2),
        ):
            seasons = [float(seasonal == "mul")] * season_length
            state = (level, slope + float(trend == "mul"), seasons)
            rows.append(
                (
                    next(ids),
                    market_id,
                    trend,
                    seasonal,
                    season_length,
                    0.5,
                    0.125,
                    0.25,
                    phi,
                    *state,
                )
            )
    rows.append(
        (
            next(ids),
            1,
            "add",
            "mul",
            4,
            0.5,
            0.1,
            0.1,
            1.0,
            9e4,
            0.0,
            [1.0, 0.0, 1.0, 1.0],
        )
    )
    rows.append(
        (next(ids), 1, "add", "mul", 4, 0.5, 0.1, 0.1, 1.0, -1.0, 9e4, [1.0] * 4)
    )
    return rows


def arima_models() -> list[tuple]:
    model_specs = (
        (0, 0, 1e5, [], [], [], []),
        (1, 0, 7.0, [], [], [], []),
        (1, 0, 0.0, [], [], [], []),
        (0, 1, 0.0, [0.5], [], [], [-0.4]),
        (
            2,
            1,
            0.25,
            [0.3, -0.2, 0.1, 0.05, -0.05],
            [0.2, 0.1, -0.1, 0.05, 0.02],
            [0.3, -0.1],
            [-0.4, 0.1],
        ),
    )
    market_ids = (1, 2, 3, 4, 5, 8, 10, 13, 14, 99, HUGE_ID)
    return [
        (model_id, market_id, *spec)
        for model_id, (market_id, spec) in enumerate(product(market_ids, model_specs))
    ]


def deliveries() -> list[tuple]:
    rng, rows = random.Random(7), []
    for delivery_id in range(400):
        delivery_date = rng.choice(
            [None, *[date(2021, 11, 20) + timedelta(rng.randrange(90))] * 12]
        )
        company = rng.choice(["A", "A", "A", "a", "A ", "", "NA", 'B;"C"', "D\nE"])
        producer_id = rng.choice([None, 1, 2, 3, HUGE_ID])
        litres = rng.choice([None, 0, -5, 40, 10**12])
        row = (
            delivery_id,
            company,
            producer_id,
            delivery_date,
            litres,
            datetime(2022, 3, 1),
            None,
        )
        rows += [row] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def weekly_files() -> list[tuple]:
    header = "semana;empresa;total_litros;min_fecha;max_fecha;cant_prod;dummy_paro"
    lines = [
        header,
        "2021-01-04;A;10;2021-01-04;2021-01-10;3;0",
        "2021-01-04; A ;-010;NA;;NA;1",
        "",
        header,
        " ",
        ";;;;;;",
        "2021-01-04;A;10;2021-01-04;2021-01-10;3",
        "2021-01-04;A;10;2021-01-04;2021-01-10;3;0;",
        "2021-02-30;A;10;;;3;0",
        "2021-1-04;A;10;;;3;0",
        "2021-01-04;NA;10;;;3;0",
        "2021-01-04;A;1.5;;;3;0",
        "2021-01-04;A;+1;;;3;0",
        f"2021-01-04;A;{'9' * 18};;;3;",
        f"2021-01-04;A;{'1' * 19};;;3;0",
        "2021-01-04;A;10;2021-01-04 ;;3;0",
        "2021-01-04;A;10;;;3;2",
        '2021-01-04;"A;B";10;;;3;0',
        "2021-01-04;A;10;;;3;0\r",
    ]
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    return [
        (1, "training_a.txt", bom + "\r\n".join(lines)),
        (2, "validation.txt", "\n".join(lines) + "\n"),
        (3, "Training_b.txt", bom * 2 + "\n".join(lines[:3])),
        (4, "training_empty.txt", ""),
    ]
