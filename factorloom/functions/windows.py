"""Window expressions over a *series*: one symbol's bars, one per day, in date order.

Offsets count rows (bars), not calendar days. All expressions share the same partitioning and ordering,
so any number of them requires only one shuffle and one sort.
"""

SERIES_WINDOW = "PARTITION BY code ORDER BY date NULLS LAST"
ROW_INDEX = f"(CAST(row_number() OVER ({SERIES_WINDOW}) AS BIGINT) - 1)"


def earlier(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` rows before the current row (lag)."""
    return f"lag({value}, {offset}) OVER ({SERIES_WINDOW})"


def later(value: str, offset: int = 1) -> str:
    """Return the value ``offset`` rows after the current row (lead)."""
    return f"lead({value}, {offset}) OVER ({SERIES_WINDOW})"


def over_last_n_rows(agg_expr: str, window_size: int) -> str:
    """Evaluate an aggregate over the last ``window_size`` rows, allowing partial windows at the start of a series."""
    return f"{agg_expr} OVER ({SERIES_WINDOW} ROWS {window_size - 1} PRECEDING)"


def rolling_agg(agg_func: str, value: str, window_size: int) -> str:
    """Apply ``agg_func`` to the last ``window_size`` values, including the current row; null if any is missing."""
    return f"if({over_last_n_rows(f'count({value})', window_size)} = {window_size}, {over_last_n_rows(f'{agg_func}({value})', window_size)}, NULL)"


def last_non_null(value: str, *, before: bool = False) -> str:
    """Return the latest non-null value up to the current row (forward fill). ``before`` excludes the current row."""
    frame_end = "1 PRECEDING" if before else "CURRENT ROW"
    return f"last({value}, true) OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def over_series(agg_expr: str) -> str:
    """Evaluate an aggregate over the entire series."""
    return f"{agg_expr} OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
