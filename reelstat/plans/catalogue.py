"""Per-movie queries over the catalogue and the genre bridge.

These are narrow, map-only plans (a scan, a projection, a filter) except where
a movie id must be made unique (one partial aggregate) or a global order is
part of the result (a range-partitioned sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions import period_label, profit_pct, release_date_typed, release_year, word_count
from reelstat.operators.filters import released_between, valid_financials, with_genre
from reelstat.operators.joins import catalogue_entry
from reelstat.operators.ranking import first_per_group
from reelstat.plans.sql_fragments import (
    CATALOGUE_ENTRY_SQL,
    RELEASE_DATE_SQL,
    RELEASE_YEAR_SQL,
    period_sql,
    word_count_sql,
)
from reelstat.schemas import MOVIE_COLUMNS
from reelstat.session import materialize

_MOVIE_COLS_SQL = "movie_id, title, summary, release_date, runtime, cost, revenue, popularity"


def movie_financials(movies: DataFrame) -> DataFrame:
    """Every catalogue row with its typed release date, release year and
    profit percentage (null when cost is 0 or an amount is missing)."""
    return movies.select(
        "movie_id",
        "title",
        release_date_typed("release_date").alias("release_date_typed"),
        release_year("release_date").alias("release_year"),
        "cost",
        "revenue",
        profit_pct("revenue", "cost").alias("profit_pct"),
    )


MOVIE_FINANCIALS_SQL = f"""
SELECT movie_id, title, {RELEASE_DATE_SQL} AS release_date_typed, {RELEASE_YEAR_SQL} AS release_year,
       cost, revenue,
       CASE WHEN cost <> 0 THEN (CAST(revenue AS DOUBLE) - CAST(cost AS DOUBLE)) * 100.0 / CAST(cost AS DOUBLE) END
         AS profit_pct
FROM movies
"""


def valid_financial_movies(movies: DataFrame) -> DataFrame:
    """Catalogue rows with a release date and non-zero cost and revenue."""
    return valid_financials(movies).select(*MOVIE_COLUMNS)


VALID_FINANCIAL_MOVIES_SQL = f"""
SELECT {_MOVIE_COLS_SQL} FROM movies
WHERE {RELEASE_DATE_SQL} IS NOT NULL AND cost IS NOT NULL AND cost <> 0
  AND revenue IS NOT NULL AND revenue <> 0
"""


def movies_released_between(movies: DataFrame, lo: int = 2000, hi: int = 2019) -> DataFrame:
    """Catalogue rows released in years ``lo`` to ``hi`` inclusive."""
    return released_between(movies, lo, hi).select(*MOVIE_COLUMNS)


MOVIES_RELEASED_BETWEEN_SQL = f"""
SELECT {_MOVIE_COLS_SQL} FROM movies WHERE {RELEASE_YEAR_SQL} BETWEEN 2000 AND 2019
"""


def genre_exact_filter(movie_genres: DataFrame, g: str = "Drama") -> DataFrame:
    """Genre bridge rows whose genre equals ``g`` exactly."""
    return with_genre(movie_genres, g, "exact").select("movie_id", "genre")


GENRE_EXACT_FILTER_SQL = "SELECT movie_id, genre FROM movie_genres WHERE genre = 'Drama'"


def genre_contains_filter(movie_genres: DataFrame, g: str = "Drama") -> DataFrame:
    """Genre bridge rows whose genre holds ``g`` as a case-sensitive substring."""
    return with_genre(movie_genres, g, "contains").select("movie_id", "genre")


GENRE_CONTAINS_FILTER_SQL = "SELECT movie_id, genre FROM movie_genres WHERE strpos(genre, 'Drama') > 0"


def summary_word_counts(movies: DataFrame) -> DataFrame:
    """Word count of each summary under both empty-summary conventions."""
    return movies.select(
        "movie_id",
        word_count("summary", 0).alias("words_zero"),
        word_count("summary", 1).alias("words_one"),
    )


SUMMARY_WORD_COUNTS_SQL = f"""
SELECT movie_id, CAST({word_count_sql('summary', 0)} AS INTEGER) AS words_zero,
       CAST({word_count_sql('summary', 1)} AS INTEGER) AS words_one
FROM movies
"""


def release_periods(movies: DataFrame, start: int = 2000, end: int = 2019, width: int = 5) -> DataFrame:
    """Release year and five-year period label of each catalogue row."""
    y = release_year("release_date")
    return movies.select("movie_id", y.alias("release_year"), period_label(y, start, end, width).alias("period"))


RELEASE_PERIODS_SQL = f"""
SELECT movie_id, {RELEASE_YEAR_SQL} AS release_year, {period_sql(RELEASE_YEAR_SQL)} AS period FROM movies
"""

# Order that picks one catalogue row among repeats of an id.
_CATALOGUE_ORDER = [("popularity", "desc", "last")] + [
    (c, "asc", "last") for c in ("title", "summary", "release_date", "runtime", "cost", "revenue")
]


def catalogue_one_row_per_movie(movies: DataFrame) -> DataFrame:
    """One row per movie id: the repeat with the greatest popularity, then the
    smallest title, summary, release date, runtime, cost, revenue (nulls last)."""
    return first_per_group(movies, ["movie_id"], _CATALOGUE_ORDER, MOVIE_COLUMNS[1:]).select(*MOVIE_COLUMNS)


CATALOGUE_ONE_ROW_PER_MOVIE_SQL = f"""
SELECT {_MOVIE_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY popularity DESC NULLS LAST,
     title ASC NULLS LAST, summary ASC NULLS LAST, release_date ASC NULLS LAST, runtime ASC NULLS LAST,
     cost ASC NULLS LAST, revenue ASC NULLS LAST) AS rn_ FROM movies)
WHERE rn_ = 1
"""


def movies_sorted_by_release(movies: DataFrame) -> DataFrame:
    """The whole catalogue, newest release first, undated rows last, then by
    movie id.  The sort is range-partitioned, so it spreads over the cluster."""
    d = release_date_typed("release_date")
    return movies.orderBy(d.desc_nulls_last(), F.col("movie_id").asc()).select(*MOVIE_COLUMNS)


MOVIES_SORTED_BY_RELEASE_SQL = f"""
SELECT {_MOVIE_COLS_SQL} FROM movies ORDER BY {RELEASE_DATE_SQL} DESC NULLS LAST, movie_id ASC
"""


def most_popular_movies(movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` catalogue movies with the highest popularity, ranked 1..k
    (ties to the smaller id).  Each id competes once with its chosen row.
    ``orderBy().limit()`` plans as a per-partition top-k, so only k rows per
    partition reach the final merge."""
    e = catalogue_entry(movies).where(F.col("popularity").isNotNull())
    top = e.orderBy(F.col("popularity").desc(), F.col("movie_id").asc()).limit(k)
    w = F.row_number().over(_rank_window("popularity", "movie_id"))
    return top.select(w.cast("int").alias("rank"), "movie_id", "title", "popularity").orderBy("rank")


def _rank_window(desc_col: str, asc_col: str):
    from pyspark.sql import Window

    # Applied to at most k rows, after the limit.
    return Window.orderBy(F.col(desc_col).desc(), F.col(asc_col).asc())


MOST_POPULAR_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, movie_id ASC) AS INTEGER) AS rank,
       movie_id, title, popularity
FROM {CATALOGUE_ENTRY_SQL} e WHERE popularity IS NOT NULL
ORDER BY rank LIMIT 20
"""


def genres_by_movie(movie_genres: DataFrame) -> DataFrame:
    """Per movie id in the bridge, its non-null genres (repeats kept, sorted
    by code point) and the number of distinct genres.

    Rows are first counted per (movie, genre), so the per-movie aggregate
    holds one entry per distinct genre however often a row repeats; the
    repeats are restored with ``array_repeat`` when the list is built.
    """
    per = movie_genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    entry = F.when(F.col("genre").isNotNull(), F.struct("genre", "n"))
    lists = per.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(entry)).alias("g"),
        F.count("genre").cast("int").alias("num_genres"),
    )
    expanded = F.flatten(F.transform("g", lambda x: F.array_repeat(x["genre"], x["n"].cast("int"))))
    return lists.select("movie_id", expanded.alias("genres"), "num_genres")


GENRES_BY_MOVIE_SQL = """
SELECT movie_id, coalesce(list_sort(list(genre) FILTER (WHERE genre IS NOT NULL)), []) AS genres,
       CAST(count(DISTINCT genre) AS INTEGER) AS num_genres
FROM movie_genres GROUP BY movie_id
"""

# White space of any script, at either end of a text.
_OUTER_SPACE_RE = r"^[\p{Z}\x09-\x0D\x85]+|[\p{Z}\x09-\x0D\x85]+$"


def movie_genres_cleaned(movie_genres: DataFrame) -> DataFrame:
    """The genre bridge with one spelling for each genre and one row for each link.

    Spellings that differ in letter case or outer white space are one genre,
    written as most rows write it (ties to the smallest).  ``num_rows`` counts
    the rows merged into a link.
    """
    spelling = F.regexp_replace("genre", _OUTER_SPACE_RE, "").alias("spelling")
    links = movie_genres.select("movie_id", spelling).where(F.col("spelling") != "").groupBy("movie_id", "spelling").agg(F.count(F.lit(1)).alias("n"))
    used = links.groupBy("spelling").agg(F.sum("n").alias("n")).withColumn("folded", F.lower("spelling"))
    usual = first_per_group(used, ["folded"], [("n", "desc", "last"), ("spelling", "asc", "last")], ["spelling"])
    # Written first, so that the join knows how few genres there are.
    names = materialize(usual.withColumnRenamed("spelling", "genre"), "genre_names")
    named = links.join(names, F.lower("spelling") == F.col("folded"))
    return named.groupBy("movie_id", "genre").agg(F.sum("n").alias("num_rows"))


MOVIE_GENRES_CLEANED_SQL = rf"""
WITH t AS (SELECT movie_id, regexp_replace(genre, '{_OUTER_SPACE_RE}', '', 'g') AS s FROM movie_genres WHERE genre IS NOT NULL),
n AS (SELECT s, lower(s) AS k FROM t WHERE s <> '' GROUP BY s QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY count(*) DESC, s) = 1)
SELECT movie_id, n.s, count(*) FROM t JOIN n ON lower(t.s) = n.k GROUP BY movie_id, n.s
"""
