"""Column expressions shared by the queries.

All are built from ``pyspark.sql.functions`` so they stay JVM-side and are
folded into generated code; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_date_typed(c: ColumnOrName = "release_date") -> Column:
    """The calendar date in the first ten characters of a release-date text.

    ``2001-05-12`` and ``2001-05-12T00:00:00.000+02:00`` both give 2001-05-12,
    whatever the session time zone, because the text is read as a local date
    and never as an instant.  Anything else (null, '', 'TBA', '2004',
    '5/3/2004', an impossible day) gives null.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def release_year(c: ColumnOrName = "release_date") -> Column:
    """Year of :func:`release_date_typed`, as int."""
    return F.year(release_date_typed(c))


def profit_pct(revenue: ColumnOrName = "revenue", cost: ColumnOrName = "cost") -> Column:
    """``(revenue - cost) * 100 / cost`` in double precision; null when cost is
    zero or either amount is null.  Negative amounts are allowed."""
    r = _col(revenue).cast("double")
    c = _col(cost).cast("double")
    return F.when(c != 0, (r - c) * F.lit(100.0) / c)


def word_count(c: ColumnOrName = "summary", empty: int = 0) -> Column:
    """Number of space characters (U+0020) plus one.

    Leading, trailing and repeated spaces each add a word; tabs and line breaks
    do not separate words.  A null or empty text counts ``empty``.
    """
    s = _col(c)
    spaces = F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))
    return F.when(s.isNull() | (F.length(s) == 0), F.lit(empty)).otherwise(spaces + 1).cast("int")


def period_label(year: ColumnOrName, start: int = 2000, end: int = 2019, width: int = 5) -> Column:
    """Label of the ``width``-year period holding ``year``, e.g. '2005-2009',
    for years ``start`` to ``end`` inclusive; null outside that range."""
    y = _col(year)
    lo = y - F.pmod(y - F.lit(start), F.lit(width))
    label = F.concat_ws("-", lo.cast("string"), (lo + F.lit(width - 1)).cast("string"))
    return F.when((y >= start) & (y <= end), label)


def utc_day(seconds: ColumnOrName = "rated_at") -> Column:
    """UTC calendar date of a count of seconds since 1970-01-01.

    Computed from whole days, so it does not depend on the session time zone.
    """
    days = F.floor(_col(seconds) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(seconds: ColumnOrName = "rated_at") -> Column:
    """UTC calendar year of a count of seconds since 1970-01-01."""
    return F.year(utc_day(seconds))
