"""The master of provider 'lists': a full list of codes, dated from the three exchanges' own lists."""

from pyspark.sql import DataFrame

from factorloom.functions.codes import infer_exchange
from factorloom.functions.dates import format_iso_date, parse_date_lenient
from factorloom.functions.text import parse_json_object
from factorloom.operators.frames import aggregate, assign, repeat_rows
from factorloom.operators.joins import salted_join

# Source column headers for code, name and list date. Shenzhen uses different headers from the other exchanges.
LISTING_HEADERS = {"code": "证券代码", "name": "证券简称", "list_date": "上市日期"}
SHENZHEN_HEADERS = {"code": "A股代码", "name": "A股简称", "list_date": "A股上市日期"}


def union_listings(exchange_listings: DataFrame) -> DataFrame:
    """Parse the exchange listings into a common schema, keeping duplicates. Malformed payloads yield nulls."""
    schema = ", ".join(
        f"`{header}` string"
        for header in (*LISTING_HEADERS.values(), *SHENZHEN_HEADERS.values())
    )
    # The explode blocks predicate pushdown, which would duplicate the JSON parsing in downstream filters.
    entries = exchange_listings.selectExpr(
        "row_id",
        "venue",
        f"explode(array({parse_json_object('payload', schema)})) AS entry",
    )
    fields = [
        f"if(venue = 'SZ', entry.`{SHENZHEN_HEADERS[name]}`, entry.`{header}`) AS {name}"
        for name, header in LISTING_HEADERS.items()
    ]
    return entries.selectExpr("row_id", "venue", *fields)


def build_master_from_listings(
    code_names: DataFrame, exchange_listings: DataFrame
) -> DataFrame:
    """Build the unvalidated master, sorted by code, with a ``row_id`` that increases in that order.

    A code listed twice appears twice, with its first listing first. The exchange is inferred from
    the code, not from the source listing.
    """
    listings = assign(
        union_listings(exchange_listings),
        {"list_date": format_iso_date(parse_date_lenient("list_date"))},
    )
    # Collapse duplicate listings into a count so that the join tolerates skewed codes on either side.
    list_dates = aggregate(
        listings,
        ["code", "list_date"],
        "min(row_id) AS listing_id",
        "count(*) AS copies",
    )
    joined = salted_join(code_names, list_dates, ["code"], "left").fillna({"copies": 1})
    ordered = repeat_rows(joined, "copies", "copy").orderBy(
        "code", "row_id", "listing_id", "copy"
    )
    return ordered.selectExpr(
        "monotonically_increasing_id() AS row_id",
        "code",
        "name",
        f"{infer_exchange('code')} AS exchange",
        "list_date",
    )
