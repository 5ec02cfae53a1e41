"""Numeric expressions. Missing values are always null, because Spark sorts NaN above every number."""

import math

# The cast validates numeric syntax, but would also accept hexadecimal, suffixes such as '1d', and tabs.
_DECIMAL_CHARACTERS = r"\A[0-9.eE+ -]*\z"


def double_literal(value: float) -> str:
    """Convert a Python number to a SQL double literal. Without the suffix Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite numbers and turns the rest into NaN. This references ``value``
    only once, so an expensive expression or window function is not evaluated twice.
    """
    return f"nanvl(({value}) % double('inf'), NULL)"


def parse_number(text: str) -> str:
    """Parse a finite decimal number with optional sign, point, exponent and surrounding spaces; null if invalid."""
    return f"if({text} RLIKE r'{_DECIMAL_CHARACTERS}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def relative_change(value: str, base: str) -> str:
    """Compute ``value / base - 1``, or null for a zero base. Rearranging it could round a return across a threshold."""
    return f"(try_divide({value}, {base}) - 1)"


def to_fixed_point(value: str) -> str:
    """Convert to units of 1e-8, rounding half away from zero, so that floating-point noise does not break ties.

    The result sorts like ``round(value, 8)``, which is much slower because it converts via a decimal string.
    Multiplying by the next double above 1 stops ``rint`` from rounding half to even, and adding 0 normalizes -0.
    """
    return f"(rint({value} * 1e8 * {double_literal(math.nextafter(1, 2))}) + 0D)"
