"""Row filters written against source columns so the scan can skip data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions import release_date_typed, release_year


def valid_financials(movies: DataFrame) -> DataFrame:
    """Movies with a readable release date and non-null, non-zero cost and
    revenue; negative amounts pass.  The money tests reach the Parquet scan as
    pushed filters."""
    return movies.where(
        F.col("cost").isNotNull()
        & (F.col("cost") != 0)
        & F.col("revenue").isNotNull()
        & (F.col("revenue") != 0)
        & release_date_typed("release_date").isNotNull()
    )


def released_between(movies: DataFrame, lo: int, hi: int | None = None) -> DataFrame:
    """Movies whose release year lies in ``[lo, hi]`` (``hi=None``: no upper
    bound); rows without a date are dropped."""
    y = release_year("release_date")
    cond = y >= lo
    if hi is not None:
        cond = cond & (y <= hi)
    # The text prefix comparison is a cheap pre-filter the scan can use.
    pre = F.col("release_date") >= F.lit(f"{lo:04d}")
    if hi is not None:
        pre = pre & (F.col("release_date") < F.lit(f"{hi + 1:04d}"))
    return movies.where(pre & cond)


def with_genre(genres: DataFrame, g: str, match: str = "exact") -> DataFrame:
    """Genre bridge rows whose genre equals ``g`` (``match='exact'``) or holds
    it as a case-sensitive substring (``match='contains'``); nulls dropped."""
    if match == "exact":
        return genres.where(F.col("genre") == F.lit(g))
    if match == "contains":
        return genres.where(F.col("genre").contains(g))
    raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")
