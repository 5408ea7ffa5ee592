"""Lenient and strict parsers for text fields.

Scores arrive as text. ``parse_score`` accepts decimal notation with optional sign,
fraction and exponent after trimming white space, and yields NULL for anything else, so a
bad score never fails a job whatever the session's ANSI setting. Ids in legacy exports are
parsed strictly: an optional sign and ASCII digits that fit a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (the very end of the text): a plain $ would also match before a
# final line break, letting "12\r" pass as a number.
# Decimal notation: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent. Examples: 72, 71.5, 1e2, -5, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Signed integer in plain ASCII digits, no spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Four ASCII digits, as a calendar year.
YEAR_PATTERN = r"^[0-9]{4}\z"
# Leading or trailing ASCII white space: space, tab, LF, VT, FF, CR.
EDGE_SPACE_PATTERN = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing ASCII white space (space, tab, CR, LF, VT, FF)."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def parse_score(text: Column) -> Column:
    """Text score to double; NULL when it is not a decimal number after trimming."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_long_strict(text: Column) -> Column:
    """Signed 64-bit integer from sign-and-digits text; NULL when it does not parse."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def split_fields(line: Column) -> Column:
    """Split at every comma, quotes meaning nothing, dropping trailing empty fields."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def field_at(fields: Column, index: int) -> Column:
    """The field at a 0-based index, NULL when the line is shorter."""
    return F.get(fields, index)


def required_field(fields: Column, index: int, what: str = "line") -> Column:
    """The field at a 0-based index; a short line fails the job."""
    return F.coalesce(F.get(fields, index),
                      F.raise_error(F.lit(f"{what} has no field {index + 1}")))
