"""Validation and typing of raw delivered CSV lines.

A delivered feed arrives as physical lines (``file_name, line_no, line``).
``parse_rating_lines`` and ``parse_movie_lines`` add the typed fields and a
``valid`` flag using native expressions only: one strict regular expression
checks a line's whole syntax, then each field is cut out and ``try_cast``.
Parsing therefore runs in generated code on every executor, line by line,
with no Python worker and no whole-file step.

Keeping the syntax in one expression also keeps the predicate small when the
optimizer pushes a ``valid`` filter below the parsing projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-10 integer with optional sign; decimal number without exponent.
INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def _int(text: Column) -> Column:
    """64-bit integer of ``text`` or null (bad syntax or overflow)."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


def _dec(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_RE), text.try_cast("double"))


# --- rating lines -------------------------------------------------------------

# Four comma fields, each allowed surrounding spaces, then at most one
# carriage return: user id, movie id, decimal rating, rating time.
RATING_LINE_RE = (
    rf"^ *{_INT} *, *{_INT} *, *{_DEC} *, *{_INT} *\r?\z"
)


def rating_text_fields(line: Column) -> Column:
    """The comma-separated fields of a rating line, quotes being data."""
    return F.split(line, ",", -1)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus typed ``user_id, movie_id, rating, rated_at`` and ``valid``.

    Valid: after dropping one trailing carriage return, exactly four fields
    which, with surrounding spaces trimmed, read as integer user and movie
    ids (64-bit), a decimal rating from 0.5 to 5.0, and an integer time.
    """
    shape = F.col("line").rlike(RATING_LINE_RE)
    f = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    typed = lines.withColumn("__ok", shape).withColumn("__f", F.when(F.col("__ok"), f)).select(
        *lines.columns,
        "__ok",
        F.trim(F.col("__f")[0]).try_cast("bigint").alias("user_id"),
        F.trim(F.col("__f")[1]).try_cast("bigint").alias("movie_id"),
        F.trim(F.col("__f")[2]).try_cast("double").alias("rating"),
        F.trim(F.col("__f")[3]).try_cast("bigint").alias("rated_at"),
    )
    valid = (
        F.col("__ok")
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
        & F.col("rating").between(0.5, 5.0)
    )
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("__ok")


def conform_integer(text: Column) -> Column:
    """Text to a 64-bit integer ignoring surrounding spaces, tabs and carriage
    returns; unreadable text gives null."""
    return _int(F.btrim(text, F.lit(" \t\r\n")))


def conform_decimal(text: Column) -> Column:
    """Text to a double ignoring surrounding white space; unreadable gives null."""
    return _dec(F.btrim(text, F.lit(" \t\r\n")))


# --- catalogue lines ----------------------------------------------------------

# A text field: quoted (commas and doubled quotes inside) or an unquoted run
# without quotes or commas.  Possessive quantifiers keep matching linear on
# long quoted summaries.
_TEXT = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Eight fields: id, title, summary, release date, runtime, cost, revenue,
# popularity; money integral, runtime and popularity decimal, any field may be
# quoted and every field but the id may be empty.
_OPT_INT, _OPT_DEC = (rf'(?:"(?:{n})?"|(?:{n})?)' for n in (_INT, _DEC))
MOVIE_LINE_RE = (
    rf'^(?:"{_INT}"|{_INT}),{_TEXT},{_TEXT},{_TEXT},{_OPT_DEC},{_OPT_INT},{_OPT_INT},{_OPT_DEC}\z'
)
# Successive fields of a line prefixed with one comma: each match is a comma
# and one field, anchored (\G) where the previous match ended.
_NEXT_FIELD = r'\G,("(?:[^"]++|"")*+"|[^",]*+)'


def _text(field: Column) -> Column:
    """A field's text: outer quotes removed, doubled quotes made single, empty
    text null; otherwise kept exactly.  Unquoted fields hold no quotes, so the
    same two replacements serve both kinds."""
    stripped = F.regexp_replace(field, r'^"|"\z', "")
    return F.nullif(F.regexp_replace(stripped, '""', '"'), F.lit(""))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus the eight typed catalogue fields and ``valid``.

    Valid: one CSV record of exactly eight fields (any may be quoted, and then hold
    commas and doubled quotes; an unclosed quote fails), a 64-bit integer id,
    integer or empty cost and revenue, decimal or empty runtime and
    popularity.  Text fields are kept exactly, untrimmed.
    """
    shape = F.col("line").rlike(MOVIE_LINE_RE)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(_NEXT_FIELD), 1)
    staged = lines.withColumn("__ok", shape).withColumn("__f", F.when(F.col("__ok"), fields))
    f = F.col("__f")
    typed = staged.select(
        *lines.columns,
        "__ok",
        _text(f[0]).try_cast("bigint").alias("movie_id"),
        _text(f[1]).alias("title"),
        _text(f[2]).alias("summary"),
        _text(f[3]).alias("release_date"),
        _text(f[4]).try_cast("double").alias("runtime"),
        _text(f[5]).try_cast("bigint").alias("cost"),
        _text(f[6]).try_cast("bigint").alias("revenue"),
        _text(f[7]).try_cast("double").alias("popularity"),
        _text(f[5]).isNotNull().alias("__has_cost"),
        _text(f[6]).isNotNull().alias("__has_revenue"),
    )
    # Integers of more than 18 digits may overflow 64 bits: try_cast gives null.
    valid = (
        F.col("__ok")
        & F.col("movie_id").isNotNull()
        & (~F.col("__has_cost") | F.col("cost").isNotNull())
        & (~F.col("__has_revenue") | F.col("revenue").isNotNull())
    )
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("__ok", "__has_cost", "__has_revenue")
