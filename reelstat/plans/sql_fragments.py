"""Shared fragments of the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns over views named after the
tables; tests run it in DuckDB and compare with the Spark result.
"""

# Date in the first ten characters of release_date, YYYY-MM-DD only.
RELEASE_DATE_SQL = (
    "(CASE WHEN regexp_full_match(substr(release_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(release_date, 1, 10), '%Y-%m-%d') AS DATE) END)"
)
RELEASE_YEAR_SQL = f"CAST(year({RELEASE_DATE_SQL}) AS INTEGER)"


def period_sql(year_expr: str, start: int = 2000, end: int = 2019, width: int = 5) -> str:
    """DuckDB expression of the period label of ``year_expr``."""
    lo = f"({year_expr} - (({year_expr} - {start}) % {width} + {width}) % {width})"
    return (
        f"(CASE WHEN {year_expr} BETWEEN {start} AND {end} "
        f"THEN CAST({lo} AS VARCHAR) || '-' || CAST({lo} + {width - 1} AS VARCHAR) END)"
    )


def word_count_sql(col: str, empty: int) -> str:
    """DuckDB expression of the space-plus-one word count of ``col``."""
    return (
        f"(CASE WHEN {col} IS NULL OR length({col}) = 0 THEN {empty} "
        f"ELSE length({col}) - length(replace({col}, ' ', '')) + 1 END)"
    )


# Links: distinct (movie_id, genre) with non-null genre.
LINKS_SQL = "(SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL AND movie_id IS NOT NULL)"

# One catalogue row per id: greatest popularity (nulls last), then smallest title (nulls last).
CATALOGUE_ENTRY_SQL = """(SELECT movie_id, title, popularity FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
        ORDER BY popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn_
    FROM movies) WHERE rn_ = 1)"""

# UTC calendar date of rated_at (seconds since 1970-01-01), from whole days.
UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER))"
