"""Ingest, conversion and export jobs.

Raw feeds arrive as physical CSV lines.  Each ingest job validates and types
lines with native expressions (``reelstat.sources.lines``), writes the good
rows to a table and the bad lines, unchanged, to a quarantine table with
their ``file_name`` and ``line_no``.  Valid rows plus quarantined lines always
equal the input lines.

Output locations are arguments; a job never deletes or overwrites a path it
was given.  Each function returns the written table read back, so the caller
sees exactly what was stored.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.functions import utc_year
from reelstat.operators.ranking import last_per_group
from reelstat.plans.catalogue import catalogue_one_row_per_movie
from reelstat.sources import csv_io
from reelstat.sources.lines import (
    conform_decimal,
    conform_integer,
    parse_movie_lines,
    parse_rating_lines,
    rating_text_fields,
)
from reelstat.schemas import MOVIE_COLUMNS, RATING_COLUMNS

QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


def new_version_name() -> str:
    """A sortable, unique version folder name: ``version=<UTC timestamp>``."""
    return "version=" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def latest_catalogue_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest catalogue version under ``root`` (folders ``version=...``).

    Only folder names are compared; the filter on the version column prunes
    every other version's files from the scan.
    """
    schema = T.StructType([*schemas.MOVIES.fields, T.StructField("version", T.StringType())])
    versions = spark.read.schema(schema).parquet(root)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).select(*MOVIE_COLUMNS)


def _write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def _quarantine(spark: SparkSession, bad: DataFrame, path: str) -> None:
    _write_parquet(bad.select(*QUARANTINE_COLUMNS), path)


def ratings_csv_to_parquet(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Convert rating lines into a Parquet table of four text columns.

    Each line is split at every comma (quotes are data).  Lines of exactly
    four fields become rows with the fields unchanged, empty fields as empty
    strings; other lines go to ``quarantine``.  Refuses to run, writing
    nothing, if ``target`` exists.
    """
    f = rating_text_fields(F.col("line"))
    parsed = lines.withColumn("__f", f)
    good = parsed.where(F.size("__f") == 4).select(
        *[F.col("__f").getItem(i).alias(f"col{i + 1}") for i in range(4)]
    )
    # The table is written first: if the target exists this fails before any output.
    _write_parquet(good, target)
    _quarantine(spark, parsed.where(F.size("__f") != 4), quarantine)
    return spark.read.schema(schemas.RATINGS_TEXT).parquet(target)


def conform_ratings_text(text: DataFrame) -> DataFrame:
    """Type the converter's text table: surrounding white space ignored,
    unreadable values become null, every row kept, ratings not range-checked."""
    return text.select(
        conform_integer(F.col("col1")).alias("user_id"),
        conform_integer(F.col("col2")).alias("movie_id"),
        conform_decimal(F.col("col3")).alias("rating"),
        conform_integer(F.col("col4")).alias("rated_at"),
    )


def ratings_typed_ingest(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Validate and type rating lines into the ratings table; every invalid
    line goes to ``quarantine`` unchanged."""
    parsed = parse_rating_lines(lines)
    _write_parquet(parsed.where("valid").select(*RATING_COLUMNS), target)
    _quarantine(spark, parsed.where(~F.col("valid")), quarantine)
    return spark.read.schema(schemas.RATINGS).parquet(target)


def typed_movie_records(lines: DataFrame) -> DataFrame:
    """Valid catalogue lines as typed movie rows, with their delivery position."""
    return parse_movie_lines(lines).where("valid").select("file_name", "line_no", *MOVIE_COLUMNS)


def invalid_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that fail validation, unchanged, for the quarantine."""
    return parse_movie_lines(lines).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def movies_csv_ingest(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Parse quoted catalogue CSV lines into typed movie rows; malformed
    lines (wrong field count, unclosed quote, non-numeric number, record
    pieces split over lines, headers) go to ``quarantine``."""
    _write_parquet(typed_movie_records(lines).select(*MOVIE_COLUMNS), target)
    _quarantine(spark, invalid_movie_lines(lines), quarantine)
    return spark.read.schema(schemas.MOVIES).parquet(target)


def merge_catalogue(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per movie id: the id's last valid delivered record (greatest
    file name, then line number), else its chosen catalogue row."""
    delivered = last_per_group(typed_movie_records(lines), ["movie_id"], ["file_name", "line_no"], MOVIE_COLUMNS[1:])
    base = catalogue_one_row_per_movie(movies)
    kept = base.join(delivered.select("movie_id"), "movie_id", "left_anti")
    return delivered.select(*MOVIE_COLUMNS).unionByName(kept.select(*MOVIE_COLUMNS))


def catalogue_upsert(spark: SparkSession, movies: DataFrame, lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Merge delivered catalogue lines into the catalogue and write the result
    as a new table version at ``target``; invalid lines go to ``quarantine``.
    Running it again on its own output with the same lines gives the same
    table."""
    _write_parquet(merge_catalogue(movies, lines), target)
    _quarantine(spark, invalid_movie_lines(lines), quarantine)
    return spark.read.schema(schemas.MOVIES).parquet(target)


def ingest_quality_report(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Per feed and delivered file: lines, valid records, invalid and blank lines."""

    def report(parsed: DataFrame, feed: str) -> DataFrame:
        return (
            parsed.select("file_name", F.col("valid").alias("v"), (F.length("line") == 0).alias("b"))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("v").alias("valid"), F.count_if("b").alias("blank"))
            .select(
                F.lit(feed).alias("feed"),
                "file_name",
                "lines",
                "valid",
                (F.col("lines") - F.col("valid")).alias("invalid"),
                "blank",
            )
        )

    return report(parse_movie_lines(movie_lines), "movies").unionByName(
        report(parse_rating_lines(rating_lines), "ratings")
    )


def catalogue_csv_roundtrip(spark: SparkSession, movies: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as headerless CSV at ``path`` and read it back with
    the typed schema.  Quotes, commas, line breaks, surrounding spaces and
    non-ASCII text survive; null and empty text stay distinct."""
    csv_io.write_csv(movies.select(*MOVIE_COLUMNS), path)
    return csv_io.read_csv(spark, path, schemas.MOVIES, quoted=True, multiline=True)


def ratings_by_year_export(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Write ratings as Parquet folders by UTC year of rating time (a null
    folder for rows without a time) and read the written data back."""
    out = ratings.select(*RATING_COLUMNS, utc_year("rated_at").alias("rating_year"))
    # Range-partition on (year, time): each task writes one or two year
    # folders, and a year holding a large share of rows spans many tasks.
    out.repartitionByRange("rating_year", "rated_at").write.mode("errorifexists").partitionBy("rating_year").parquet(path)
    schema = T.StructType([*schemas.RATINGS.fields, T.StructField("rating_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


# DuckDB statements of the same results, used by the tests.  They parse with
# DuckDB's own regular expressions and string functions.

_RATING_LINE_SQL = (
    "regexp_full_match(line, ' *[+-]?[0-9]+ *, *[+-]?[0-9]+ *, *[+-]?[0-9]+(\\.[0-9]+)? *, *[+-]?[0-9]+ *\\r?')"
)
_RATING_TYPED_CTE = f"""
  SELECT file_name, line_no, line, {_RATING_LINE_SQL} AS ok,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM rating_lines"""
_RATING_VALUES_CTE = """
  SELECT *, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS user_id, TRY_CAST(trim(f[2], ' ') AS BIGINT) AS movie_id,
         TRY_CAST(trim(f[3], ' ') AS DOUBLE) AS rating, TRY_CAST(trim(f[4], ' ') AS BIGINT) AS rated_at FROM t"""
_RATING_VALID_SQL = (
    "(ok AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL "
    "AND rating BETWEEN 0.5 AND 5.0)"
)

RATINGS_TYPED_INGEST_SQL = f"""
WITH t AS ({_RATING_TYPED_CTE}), v AS ({_RATING_VALUES_CTE})
SELECT user_id, movie_id, rating, rated_at FROM v WHERE {_RATING_VALID_SQL}
"""

RATINGS_CSV_TO_PARQUET_SQL = """
SELECT f[1] AS col1, f[2] AS col2, f[3] AS col3, f[4] AS col4
FROM (SELECT string_split(line, ',') AS f FROM rating_lines) WHERE len(f) = 4
"""


def _conform_int_sql(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(13) || chr(10))"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _conform_dec_sql(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(13) || chr(10))"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END)"


RATINGS_STRING_CONFORM_SQL = f"""
WITH c AS ({RATINGS_CSV_TO_PARQUET_SQL})
SELECT {_conform_int_sql('col1')} AS user_id, {_conform_int_sql('col2')} AS movie_id,
       {_conform_dec_sql('col3')} AS rating, {_conform_int_sql('col4')} AS rated_at FROM c
"""

_TEXT_RE2 = '(?:"(?:[^"]|"")*"|[^",]*)'
_INT_RE2 = "[+-]?[0-9]+"
_DEC_RE2 = "[+-]?[0-9]+(?:\\.[0-9]+)?"
_OPT_INT_RE2, _OPT_DEC_RE2 = (f'(?:"(?:{n})?"|(?:{n})?)' for n in (_INT_RE2, _DEC_RE2))
_MOVIE_LINE_RE2 = (
    f'(?:"{_INT_RE2}"|{_INT_RE2}),{_TEXT_RE2},{_TEXT_RE2},{_TEXT_RE2},'
    f"{_OPT_DEC_RE2},{_OPT_INT_RE2},{_OPT_INT_RE2},{_OPT_DEC_RE2}"
)


def _unquote_sql(c: str) -> str:
    return f"""nullif(replace(regexp_replace({c}, '^"|"$', '', 'g'), '""', '"'), '')"""


_MOVIE_PARSED_CTE = f"""
  SELECT file_name, line_no, line, ok,
         TRY_CAST({_unquote_sql('f[1]')} AS BIGINT) AS movie_id, {_unquote_sql('f[2]')} AS title, {_unquote_sql('f[3]')} AS summary,
         {_unquote_sql('f[4]')} AS release_date, TRY_CAST({_unquote_sql('f[5]')} AS DOUBLE) AS runtime,
         TRY_CAST({_unquote_sql('f[6]')} AS BIGINT) AS cost, TRY_CAST({_unquote_sql('f[7]')} AS BIGINT) AS revenue,
         TRY_CAST({_unquote_sql('f[8]')} AS DOUBLE) AS popularity, {_unquote_sql('f[6]')} IS NOT NULL AS has_cost,
         {_unquote_sql('f[7]')} IS NOT NULL AS has_revenue
  FROM (SELECT *, regexp_full_match(line, '{_MOVIE_LINE_RE2}') AS ok,
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS f FROM movie_lines)"""
_MOVIE_VALID_SQL = (
    "(ok AND movie_id IS NOT NULL AND (NOT has_cost OR cost IS NOT NULL) AND (NOT has_revenue OR revenue IS NOT NULL))"
)

MOVIES_CSV_INGEST_SQL = f"""
WITH p AS ({_MOVIE_PARSED_CTE})
SELECT movie_id, title, summary, release_date, runtime, cost, revenue, popularity FROM p WHERE {_MOVIE_VALID_SQL}
"""

CATALOGUE_UPSERT_SQL = f"""
WITH p AS ({_MOVIE_PARSED_CTE}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) AS rn_
                     FROM p WHERE {_MOVIE_VALID_SQL}) WHERE rn_ = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY popularity DESC NULLS LAST,
        title ASC NULLS LAST, summary ASC NULLS LAST, release_date ASC NULLS LAST, runtime ASC NULLS LAST,
        cost ASC NULLS LAST, revenue ASC NULLS LAST) AS rn_ FROM movies) WHERE rn_ = 1)
SELECT movie_id, title, summary, release_date, runtime, cost, revenue, popularity FROM d
UNION ALL
SELECT movie_id, title, summary, release_date, runtime, cost, revenue, popularity FROM b
WHERE movie_id NOT IN (SELECT movie_id FROM d)
"""

INGEST_QUALITY_REPORT_SQL = f"""
WITH p AS ({_MOVIE_PARSED_CTE}), t AS ({_RATING_TYPED_CTE}), v AS ({_RATING_VALUES_CTE})
SELECT 'movies' AS feed, file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {_MOVIE_VALID_SQL}) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT {_MOVIE_VALID_SQL}) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS blank
FROM p GROUP BY file_name
UNION ALL
SELECT 'ratings', file_name, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE {_RATING_VALID_SQL}) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT {_RATING_VALID_SQL}) AS BIGINT),
       CAST(count(*) FILTER (WHERE line = '') AS BIGINT)
FROM v GROUP BY file_name
"""

CATALOGUE_CSV_ROUNDTRIP_SQL = (
    "SELECT movie_id, title, summary, release_date, runtime, cost, revenue, popularity FROM movies"
)

RATINGS_BY_YEAR_EXPORT_SQL = """
SELECT user_id, movie_id, rating, rated_at,
       CAST(year(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS INTEGER) AS rating_year
FROM ratings
"""
