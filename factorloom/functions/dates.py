"""Date and timestamp expressions, all independent of the session time zone and ANSI mode."""

from datetime import date

_YEAR = "(?!0000)[0-9]{4}"


def _matches_date_format(text: str, separator: str) -> str:
    return rf"{text} RLIKE r'\A{_YEAR}{separator}[0-9]{{1,2}}{separator}[0-9]{{1,2}}\z'"


def parse_date_strict(text: str) -> str:
    """Parse a yyyy-M-d date, or return null if invalid. A plain cast would also accept '2024' or trailing text."""
    return f"if({_matches_date_format(text, '-')}, try_cast({text} AS DATE), NULL)"


def parse_date_lenient(text: str) -> str:
    """Parse a yyyy-M-d, yyyy/M/d or yyyyMMdd date, or return null if invalid."""
    return rf"""try_cast(CASE
        WHEN {_matches_date_format(text, "-")} THEN {text}
        WHEN {_matches_date_format(text, "/")} THEN replace({text}, '/', '-')
        WHEN {text} RLIKE r'\A{_YEAR}[0-9]{{4}}\z'
            THEN concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))
    END AS DATE)"""


def format_iso_date(date_expr: str) -> str:
    """Format a date as a yyyy-MM-dd string."""
    return f"CAST({date_expr} AS STRING)"


def date_literal(value: date) -> str:
    """Convert a Python date to a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the ``seconds``-wide bucket containing the timestamp, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    width = f"{seconds * 1_000_000}L"
    return f"(({micros} - pmod({micros}, {width})) DIV {width})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({time_bucket(timestamp, 86_400)} AS INT))"


def format_utc_hour(hour_bucket: str) -> str:
    """Format an hourly :func:`time_bucket` as 'yyyy-MM-dd HH' in UTC."""
    date_expr = f"date_from_unix_date(CAST(floor({hour_bucket} / 24) AS INT))"
    return f"concat({format_iso_date(date_expr)}, format_string(' %02d', pmod({hour_bucket}, 24)))"
