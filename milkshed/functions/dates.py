"""SQL expressions for date arithmetic. A period is represented by the first day of its month."""


def days_in_month(period: str = "period") -> str:
    return f"day(last_day({period}))"


def per_day(volume: str = "volume", period: str = "period") -> str:
    return f"{volume} / {days_in_month(period)}"


def months_apart(end: str, start: str) -> str:
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def monday_of(day: str) -> str:
    return f"date_sub({day}, weekday({day}))"


def parse_iso_date(text: str) -> str:
    """Parse ``text`` strictly as a valid ``YYYY-MM-DD`` date; return null otherwise."""
    pattern = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS date), NULL)"
