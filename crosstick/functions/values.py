"""SQL literals and parsers for untrusted numbers and timestamps. Invalid values become null instead of raising."""

from collections.abc import Iterable

# Floating-point tolerance for treating an amount as zero.
EPSILON = "1e-9"

INFINITY = "double('inf')"


def double_literal(value: float) -> str:
    """Build a literal that Spark parses as a double rather than a decimal."""
    return f"{float(value)!r}D"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a database, table or column name."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: str, allowed_values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``allowed_values`` is empty."""
    in_list = ", ".join(map(quoted, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "false"


def number(text: str) -> str:
    """Parse a decimal string as a finite double, allowing a sign, an exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``1.5d`` and hexadecimal notation, and would overflow
    to infinity on large exponents. Plain unsigned decimals take a fast path that skips those checks.
    """
    cast_expr = f"try_cast({text} AS double)"
    return rf"""CASE
        WHEN {text} RLIKE r'^\d{{1,300}}(?:\.\d*)?\z' THEN double({text})
        WHEN {text} RLIKE r'^[\d.eE +-]+\z' AND abs({cast_expr}) < {INFINITY} THEN {cast_expr} END"""


def parse_bigint(text: str, max_digits: int) -> str:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint. More than 18 digits may overflow."""
    return rf"CASE WHEN {text} RLIKE r'^\d{{1,{max_digits}}}\z' THEN bigint({text}) END"


def parse_epoch_ms(text: str) -> str:
    """Parse epoch milliseconds. Values longer than 13 digits imply a different unit and become null."""
    return parse_bigint(text, 13)


def snap_to_zero(value: str) -> str:
    """Replace ``value`` with exactly 0 when it is within ``EPSILON`` of zero."""
    return f"if(abs({value}) <= {EPSILON}, 0D, {value})"


def total(value: str, predicate: str | None = None) -> str:
    """Build an optionally filtered sum that returns 0 instead of null when there are no values."""
    filter_clause = f" FILTER (WHERE {predicate})" if predicate else ""
    return f"coalesce(sum({value}){filter_clause}, 0)"


def explode_values(values: Iterable[int]) -> str:
    """Explode a short list of integer parameters into one row per value."""
    return f"explode(array({', '.join(str(int(value)) for value in values)}))"
