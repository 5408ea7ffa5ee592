"""Column expressions that turn a line of subtitle text into keyword tokens.

The cleaning rule: delete (do not replace) every character that is not an ASCII letter or
one of the six ASCII white-space characters (space, tab, line feed, vertical tab, form
feed, carriage return); lower-case; split at every single space. A piece is a token when
it holds a character above U+0020, so a tab or carriage return stays inside its token and
``cafe`` with an accent becomes ``caf``. All of it runs as JVM expressions under
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters kept by the cleaner: ASCII letters and Java's \s class [ \t\n\x0B\f\r].
NON_LETTER_PATTERN = r"[^a-zA-Z\s]"
# A piece is a token when some character is above U+0020.
TOKEN_PATTERN = r"[^\x00-\x20]"


def strip_non_letters(line: Column) -> Column:
    """Delete every character other than ASCII letters and ASCII white space."""
    return F.regexp_replace(line, NON_LETTER_PATTERN, "")


def lowercase_text(text: Column) -> Column:
    return F.lower(text)


def clean_line(line: Column) -> Column:
    return lowercase_text(strip_non_letters(line))


def split_on_spaces(text: Column) -> Column:
    """Split at every single space; consecutive spaces give empty pieces."""
    return F.split(text, " ", -1)


def is_token(piece: Column) -> Column:
    """True when the piece holds some character above U+0020 (not blank)."""
    return piece.rlike(TOKEN_PATTERN)


def explode_tokens(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                   word_col: str = "word") -> DataFrame:
    """One row per cleaned token of each line, carrying the ``keep`` columns along.

    Repeated lines give their tokens again; cue numbers and time lines give none.
    """
    pieces = df.select(*keep, F.explode(split_on_spaces(clean_line(F.col(line_col)))).alias(word_col))
    return pieces.where(is_token(F.col(word_col)))


def explode_pieces(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                   word_col: str = "word") -> DataFrame:
    """Every piece of every cleaned line, blank ones included (before the token filter)."""
    return df.select(*keep, F.explode(split_on_spaces(clean_line(F.col(line_col)))).alias(word_col))
