"""Select security master versions, the symbol universe and the date range to fetch for each symbol."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.codes import CODE_LENGTH, infer_exchange, pad_code
from factorloom.functions.dates import date_literal, parse_date_strict
from factorloom.functions.text import sql_string_list, text_literal
from factorloom.operators.frames import (
    aggregate,
    assign,
    first_per_key,
    quoted,
    require_positive,
)
from factorloom.operators.joins import salted_join
from factorloom.schemas import MASTER_KEY

HISTORY_YEARS = 5

Symbols = Iterable[str] | DataFrame


def pad_symbols(symbols: Iterable[str]) -> list[str]:
    """Normalize user-supplied symbols to sorted, unique, zero-padded codes. A single string is one symbol."""
    stripped = [
        str(symbol).strip()
        for symbol in ([symbols] if isinstance(symbols, str) else symbols)
    ]
    if not all(stripped):
        raise ValueError("a symbol must not be blank")
    return sorted({symbol.rjust(CODE_LENGTH, "0") for symbol in stripped})


def filter_by_symbols(df: DataFrame, symbols: Symbols | None) -> DataFrame:
    """Keep the rows whose padded code is in ``symbols``.

    ``symbols`` is an iterable of strings, a DataFrame with a ``code`` column, or None to keep all rows.
    """
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        requested_symbols = symbols.selectExpr(
            f"{pad_code('code')} AS _symbol"
        ).distinct()
        with_join_key = df.selectExpr("*", f"{pad_code('code')} AS _symbol")
        salt_cols = ["row_id" if "row_id" in df.columns else "code"]
        return salted_join(
            with_join_key,
            requested_symbols,
            ["_symbol"],
            "left_semi",
            spread_by=salt_cols,
        ).drop("_symbol")
    codes = pad_symbols(symbols)
    return df.where(
        f"{pad_code('code')} IN ({sql_string_list(codes)})" if codes else "false"
    )


def get_latest_masters(masters: DataFrame, provider: str | None = None) -> DataFrame:
    """Return the rows of the latest master version for each provider, or only for ``provider`` if given."""
    if provider is not None:
        provider_masters = masters.where(f"provider = {text_literal(provider)}")
        return provider_masters.where(
            F.col("version_date")
            == aggregate(provider_masters, [], "max(version_date)").scalar()
        )
    latest_versions = aggregate(
        masters, ["provider"], "max(version_date) AS version_date"
    )
    return salted_join(masters, latest_versions, MASTER_KEY, "left_semi").selectExpr(
        *map(quoted, masters.columns)
    )


def build_symbol_list(masters: DataFrame) -> DataFrame:
    """Convert master rows to padded symbols, with the exchange inferred from the code prefix."""
    return masters.selectExpr(
        "row_id",
        "provider",
        f"{pad_code('code')} AS symbol",
        "name",
        f"{infer_exchange('code')} AS inferred_exchange",
    )


def select_universe(
    master: DataFrame, symbols: Symbols | None = None, top: int | None = None
) -> DataFrame:
    """Return master rows with padded codes, optionally filtered to ``symbols`` and limited to the first ``top`` by code.

    Rows with a null code and symbols missing from the master are ignored.
    """
    if top is not None:
        require_positive(top=top)
    universe = assign(
        filter_by_symbols(master.where("code IS NOT NULL"), symbols),
        {"code": pad_code("code")},
    )
    return universe if top is None else universe.orderBy("code", "row_id").limit(top)


def plan_fetch_windows(
    master: DataFrame, today: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return the date range to fetch for each padded code: from its list date, at most ``years`` ago, to ``today``.

    Duplicate codes use the row with the lowest ``row_id``. Both bounds are null if the list date is missing or invalid.
    """
    listings = first_per_key(
        select_universe(master).select("row_id", "code", "list_date"),
        ["code"],
        "row_id",
    )
    end_date_expr = date_literal(today)
    return listings.selectExpr(
        "*", f"{parse_date_strict('list_date')} AS listed"
    ).selectExpr(
        "code",
        "list_date",
        f"if(listed IS NULL, NULL, greatest(listed, add_months({end_date_expr}, {-12 * years}))) AS start_date",
        f"if(listed IS NULL, NULL, {end_date_expr}) AS end_date",
    )
