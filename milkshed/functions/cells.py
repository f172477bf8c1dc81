"""SQL expressions that parse spreadsheet cell text. Invalid input yields null."""

from milkshed.functions.dates import parse_iso_date

NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]{1,2})?\z"
SERIAL_DATE_PATTERN = r"^[0-9]{5}\z"
SERIAL_DATE_ORIGIN = "1899-12-30"


def number(text: str) -> str:
    """Parse a number. Stricter than a cast, which would accept padding, ``NaN`` or ``1d``."""
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS double), NULL)"


def month(text: str) -> str:
    """Parse an ISO date or a five-digit spreadsheet serial date and truncate it to the month."""
    serial_date = f"date_add(DATE '{SERIAL_DATE_ORIGIN}', try_cast({text} AS int))"
    return f"trunc(IF({text} RLIKE r'{SERIAL_DATE_PATTERN}', {serial_date}, {parse_iso_date(text)}), 'month')"


def region(text: str) -> str:
    """Parse region 1 or 2 from any numeric format. Total and note rows yield null."""
    return f"CASE {number(text)} WHEN 1 THEN 1 WHEN 2 THEN 2 END"
