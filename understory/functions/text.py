"""SQL expressions that parse delimited text into numbers. Inputs and outputs are SQL strings."""

from __future__ import annotations

from understory.functions.vectors import INFINITY, is_finite_sql

# A decimal number with optional padding. Possessive quantifiers keep matching linear-time.
DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"

# Strings that represent null in warehouse exports.
NULL_MARKERS = ("", "\\N")

# Without an exponent, a number needs more digits than this to overflow a double.
MAX_SAFE_NUMBER_LENGTH = 308


def string_literal(text: str) -> str:
    """Return a SQL literal for ``text``, hex-encoded so that no character needs escaping."""
    return f"string(X'{text.encode().hex()}')"


def is_decimal(field: str) -> str:
    """Check whether the field is a finite decimal number. Never evaluates to null."""
    finite_check = f"abs(try_cast({field} AS double)) < {INFINITY}"
    return (
        rf"coalesce({field} RLIKE r'\A{DECIMAL_PATTERN}\z' AND {finite_check}, false)"
    )


def field_value(field: str) -> str:
    """Return the field's text, or null if it is one of ``NULL_MARKERS``."""
    return f"if({field} IN ({', '.join(map(string_literal, NULL_MARKERS))}), NULL, {field})"


def point_fields(line: str, separator: str) -> str:
    """Split a line into fields. Trailing separators are ignored and quoting is not supported."""
    return f"split({_trim_trailing_separators(line, separator)}, {string_literal(_escape_separator(separator))})"


def point_values(line: str, separator: str) -> str:
    """Parse the fields of a line into an array of doubles."""
    return f"try_cast({point_fields(line, separator)} AS array<double>)"


def all_decimal(line: str, separator: str) -> str:
    """Check whether every field of a line is formatted as a decimal number."""
    line_pattern = (
        rf"\A{DECIMAL_PATTERN}(?:{_escape_separator(separator)}{DECIMAL_PATTERN})*+\z"
    )
    return f"({_trim_trailing_separators(line, separator)} RLIKE {string_literal(line_pattern)})"


def line_rejection_reason(line: str, separator: str, width: int) -> str:
    """Return the rejection reason (``blank``, ``wrong_width``, ``bad_number``), or null if valid."""
    trimmed = _trim_trailing_separators(line, separator)
    without_separators = f"replace({trimmed}, {string_literal(separator)})"
    separator_count = f"octet_length({trimmed}) - octet_length({without_separators})"
    is_long_line = f"octet_length({line}) > {MAX_SAFE_NUMBER_LENGTH}"
    may_overflow = f"(contains({line}, 'e') OR contains({line}, 'E') OR {is_long_line})"
    overflows = f"{may_overflow} AND NOT {is_finite_sql(point_values(line, separator))}"
    return f"""CASE WHEN {trimmed} = '' THEN 'blank'
                    WHEN {separator_count} <> {width - 1} THEN 'wrong_width'
                    WHEN NOT {all_decimal(line, separator)} OR {overflows} THEN 'bad_number' END"""


def _trim_trailing_separators(line: str, separator: str) -> str:
    # Trimming decodes the whole line, so only trim lines that end with the separator.
    separator_sql = string_literal(separator)
    return f"if(endswith({line}, {separator_sql}), trim(TRAILING {separator_sql} FROM {line}), {line})"


def _escape_separator(separator: str) -> str:
    if len(separator.encode()) != 1 or separator.isalnum() or separator in " +-.":
        raise ValueError(f"{separator!r} cannot separate numbers")
    return "\\" + separator
