"""Build the security masters for provider 'pages' from crawls of a paginated JSONP security list."""

from pyspark.sql import DataFrame

from factorloom.functions.codes import infer_exchange, pad_code
from factorloom.functions.dates import format_iso_date, parse_date_lenient, utc_date
from factorloom.functions.text import (
    first_match,
    parse_json_object,
    extract_jsonp_payload,
    strip_whitespace,
)
from factorloom.operators.frames import aggregate, repeat_rows
from factorloom.operators.joins import salted_join
from factorloom.operators.ranking import count_preceding

# Provider fields: f12 is the code, f14 the name and f26 the list date. Numeric values are read as strings.
PAGE_SCHEMA = "data struct<total: string, diff: array<struct<f12: string, f14: string, f26: string>>>"

_MAX_PAGE_NO = 2**31 - 1


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag, the list's ``claimed_total`` and the page's ``listings``."""
    payloads = pages.selectExpr("*", f"{extract_jsonp_payload('body')} AS payload")
    parsed = payloads.selectExpr(
        "*", f"{parse_json_object('payload', PAGE_SCHEMA)} AS page"
    )
    return parsed.selectExpr(
        "*",
        "page IS NOT NULL AS readable",
        "try_cast(try_cast(page.data.total AS DOUBLE) AS BIGINT) AS claimed_total",
        "page.data.diff AS listings",
    ).drop("body", "payload", "page")


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest copy of each page, parsed, with its number of ``entries`` (null if unreadable)."""
    latest_ids = aggregate(
        pages, ["crawl_id", "page_no"], "max(page_id) AS page_id"
    ).select("page_id")
    return parse_pages(pages.join(latest_ids, "page_id", "left_semi")).selectExpr(
        "*",
        "if(readable, CAST(coalesce(array_size(listings), 0) AS BIGINT), NULL) AS entries",
    )


def get_expected_page_counts(latest_pages: DataFrame) -> DataFrame:
    """Return each crawl's expected ``page_count``, derived from page 1. Defaults to 1 if that page is unavailable."""
    reported_count = "if(page_no = 1 AND page_size > 0, ceil(coalesce(nullif(claimed_total, 0), entries) / page_size), NULL)"
    return aggregate(
        latest_pages, ["crawl_id"], f"greatest(max({reported_count}), 1) AS page_count"
    )


def audit_pages(latest_pages: DataFrame) -> DataFrame:
    """Return the ``status`` of every expected page of each crawl and of every page from :func:`get_latest_pages`.

    The status is 'extra', 'missing', 'unreadable' or 'ok'. A corrupt page can report an arbitrarily large page
    count, and each expected page produces a row here, so jobs use :func:`failed_crawls` instead.
    """
    capped_counts = get_expected_page_counts(latest_pages).selectExpr(
        "crawl_id", f"least(page_count, {_MAX_PAGE_NO}) AS last_page"
    )
    status = first_match(
        {
            "extra": "expected IS NULL",
            "missing": "page_id IS NULL",
            "unreadable": "NOT readable",
        },
        otherwise="ok",
    )
    return (
        repeat_rows(capped_counts, "last_page", "page_no")
        .selectExpr("crawl_id", "int(page_no) AS page_no", "true AS expected")
        .join(latest_pages, ["crawl_id", "page_no"], "full")
        .selectExpr("crawl_id", "page_no", "page_id", f"{status} AS status", "entries")
    )


def flag_expected_pages(latest_pages: DataFrame) -> DataFrame:
    """Return page metadata from :func:`get_latest_pages` with the crawl's ``page_count`` and an ``expected`` flag."""
    pages = latest_pages.select("crawl_id", "page_no", "page_id", "readable", "entries")
    with_page_count = salted_join(
        pages,
        get_expected_page_counts(latest_pages),
        ["crawl_id"],
        spread_by=["page_id"],
    )
    return with_page_count.selectExpr(
        "*", "page_no BETWEEN 1 AND page_count AS expected"
    )


def failed_crawls(flagged_pages: DataFrame) -> DataFrame:
    """Return the crawls that would produce an incomplete master, with their missing and unreadable page counts.

    Missing pages are counted rather than enumerated. The first bad page is either page 1 or directly follows
    a readable page, so only page 1, the fetched pages and their successors are checked.
    """
    candidates = flagged_pages.selectExpr(
        "*",
        "explode(array_distinct(array(1L, bigint(page_no), page_no + 1L))) AS place",
    )
    page_statuses = aggregate(
        candidates.where("place BETWEEN 1 AND page_count"),
        ["crawl_id", "page_count", "place"],
        "max(if(place = page_no, readable, NULL)) AS readable",
    )
    crawl_stats = aggregate(
        page_statuses,
        ["crawl_id"],
        "max(page_count) - count(readable) AS missing_pages",
        "count_if(NOT readable) AS unreadable_pages",
        "min(place) FILTER (WHERE readable IS NOT TRUE) AS first_bad_page",
    )
    return crawl_stats.where("first_bad_page IS NOT NULL")


def explode_page_entries(parsed_pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per page entry with the page's ``keep_columns``, the zero-based ``place`` and the raw fields."""
    # With a plain posexplode, Spark would infer a filter on the array and parse each page two more times.
    entries = parsed_pages.selectExpr(
        *keep_columns, "posexplode_outer(listings) AS (place, entry)"
    ).where("place IS NOT NULL")
    return entries.select(*keep_columns, "place", "entry.*")


def normalize_entries(entries: DataFrame) -> DataFrame:
    """Map the raw fields to the master schema. A missing code becomes 000000, and a missing name an empty string."""
    code = pad_code("coalesce(f12, '')")
    return entries.selectExpr(
        "*",
        f"{code} AS code",
        f"coalesce({strip_whitespace('f14')}, '') AS name",
        f"{infer_exchange(code)} AS exchange",
        f"{format_iso_date(parse_date_lenient('f26'))} AS list_date",
    ).drop("f12", "f14", "f26")


def build_masters_from_crawls(
    latest_pages: DataFrame, flagged_pages: DataFrame, failures: DataFrame
) -> DataFrame:
    """Build the unvalidated master for each complete crawl, with each entry's one-based ``position`` in the list."""
    expected_pages = flagged_pages.where("expected").select(
        "crawl_id", "page_no", "page_id", "entries"
    )
    valid_pages = salted_join(
        expected_pages,
        failures.select("crawl_id"),
        ["crawl_id"],
        "left_anti",
        spread_by=["page_id"],
    )
    offsets = count_preceding(
        valid_pages,
        ["crawl_id"],
        ["page_no"],
        weight="entries",
        largest_group=flagged_pages.count(),
    )
    # Repartition first, because stored pages are small relative to the many rows they explode into.
    with_offsets = latest_pages.repartition("page_id").join(
        offsets.select("page_id", "preceding"), "page_id"
    )
    entries = explode_page_entries(with_offsets, "crawl_id", "preceding")
    return normalize_entries(
        entries.selectExpr(
            "crawl_id", "preceding + place + 1 AS position", "f12", "f14", "f26"
        )
    )


def daily_crawls(pages: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the latest complete crawl started on each UTC day, which provides that day's master version."""
    start_dates = aggregate(
        pages, ["crawl_id"], f"{utc_date('min(fetched_at)')} AS version_date"
    )
    complete_crawls = start_dates.join(failures, "crawl_id", "left_anti")
    return aggregate(complete_crawls, ["version_date"], "max(crawl_id) AS crawl_id")
