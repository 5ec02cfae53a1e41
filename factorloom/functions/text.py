"""String and JSON expressions."""

from collections.abc import Iterable

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def text_literal(value: str) -> str:
    """Convert a Python string to an escaped SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def sql_string_list(values: Iterable[str]) -> str:
    """Convert Python strings to comma-separated SQL literals."""
    return ", ".join(map(text_literal, values))


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. ``trim`` removes plain spaces only."""
    return rf"regexp_replace({text}, r'(?U)\A\s++|(?<!\s)\s++\z', '')"


def format_percent(ratio: str) -> str:
    """Format a ratio as a percentage with two decimals, such as '33.33%'."""
    return f"format_string('%.2f%%', 100D * ({ratio}))"


def first_match(cases: dict[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first true condition in ``cases``, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {text_literal(name)}"
        for name, condition in cases.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else text_literal(otherwise)} END"


def extract_jsonp_payload(body: str) -> str:
    """Extract the text between the first '(' and the last ')', or an empty string if there is no JSONP wrapper."""
    return rf"regexp_extract({body}, r'(?s)\A[^(]*+\((.*)\)', 1)"


def is_json_object(text: str) -> str:
    """Whether the text is one complete JSON object; false for null.

    ``from_json`` returns the leading fields of a cut document and ignores text after a whole one.
    So the text is embedded before a sentinel field, which only well-formed JSON lets it reach. A text
    could go on where its wrapper does, but no continuation suits both an object and an array.
    """
    wrapped_exprs = (
        f"""concat('{{"value":{left}', {text}, '{right},"reached":true}}')"""
        for left, right in ("  ", "[]")
    )
    sentinel_reached = " AND ".join(
        f"from_json({json}, 'reached boolean', {_STRICT_JSON}).reached"
        for json in wrapped_exprs
    )
    return rf"coalesce({text} RLIKE r'(?s)\A\s*+\{{.*\}}\s*\z' AND {sentinel_reached}, false)"


def parse_json_object(text: str, schema: str) -> str:
    """The text as a struct of the DDL ``schema``; null unless it is one complete JSON object."""
    return f"if({is_json_object(text)}, from_json({text}, {text_literal(schema)}, {_STRICT_JSON}), NULL)"
