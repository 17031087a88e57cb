"""Profiles of the catalogue: the words of each genre, and profit by month of release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions import profit_pct, release_date_typed
from reelstat.operators.joins import genre_links
from reelstat.plans.catalogue import CATALOGUE_ONE_ROW_PER_MOVIE_SQL, catalogue_one_row_per_movie
from reelstat.plans.sql_fragments import LINKS_SQL, RELEASE_DATE_SQL
from reelstat.session import materialize

# Letters, marks and numbers of any script.
WORD_RE = r"[\p{L}\p{M}\p{N}]+"


def summary_words(movies: DataFrame) -> DataFrame:
    """``movie_id`` and the distinct lower-case ``words`` of its summary, for movies that have any."""
    words = F.transform(F.regexp_extract_all("summary", F.lit(WORD_RE), 0), F.lower)
    return catalogue_one_row_per_movie(movies).select("movie_id", F.array_distinct(words).alias("words")).where(F.size("words") > 0)


def genre_words(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and word, how many movies use the word and how much more often than all movies do.

    A word counts once for each movie.  Counts are reduced before every
    shuffle, so a word that all movies use is a few rows.
    """
    words = materialize(summary_words(movies), "summary_words")
    linked = words.join(genre_links(movie_genres), "movie_id")
    everywhere = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
    used = linked.select("genre", F.explode("words").alias("word")).groupBy("genre", "word").agg(F.count(F.lit(1)).alias("num_movies"))
    sizes = linked.groupBy("genre").agg(F.count(F.lit(1)).alias("genre_movies"))
    share = F.col("num_movies") / F.col("genre_movies")
    usual = F.col("with_word") / F.lit(words.count())
    return used.join(everywhere, "word").join(sizes, "genre").select("genre", "word", "num_movies", share.alias("genre_share"), (share / usual).alias("lift"))


GENRE_WORDS_SQL = f"""
WITH w AS (SELECT movie_id, list_distinct(list_transform(regexp_extract_all(summary, '{WORD_RE}'), lambda x: lower(x))) AS words
           FROM ({CATALOGUE_ONE_ROW_PER_MOVIE_SQL})),
k AS (SELECT * FROM w WHERE len(words) > 0),
e AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM k) GROUP BY word),
g AS (SELECT genre, count(*) AS n FROM k JOIN {LINKS_SQL} l USING (movie_id) GROUP BY genre),
u AS (SELECT genre, word, count(*) AS n FROM (SELECT genre, unnest(words) AS word FROM k JOIN {LINKS_SQL} l USING (movie_id)) GROUP BY genre, word)
SELECT genre, word, u.n, u.n / g.n, u.n / g.n / (e.n / (SELECT count(*) FROM k)) FROM u JOIN g USING (genre) JOIN e USING (word)
"""


def median_per_group(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """The exact median of the non-null ``value`` in each of a bounded number of groups.

    A mergeable sketch encloses the median between two values whose ranks lie
    close to the middle.  Rows below them are counted, and only the values in
    between are sorted, one row for each distinct value.
    """
    known = df.where(F.col(value).isNotNull()).select(F.col(key).alias("__key"), F.col(value).alias("__value"))
    margin = 3 / accuracy
    ends = F.percentile_approx("__value", F.array(F.lit(0.5 - margin), F.lit(0.5 + margin)), accuracy)
    ranges = materialize(known.groupBy("__key").agg(ends.alias("ends"), F.count(F.lit(1)).alias("total")), "medians")
    placed = known.join(F.broadcast(ranges), "__key").where(F.col("__value") <= F.col("ends")[1])
    # All smaller values count as one, so that only those near the middle are sorted.
    near = F.when(F.col("__value") >= F.col("ends")[0], F.col("__value"))
    counted = placed.groupBy("__key", "total", near.alias("__value")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("__key").orderBy(F.asc_nulls_first("__value")).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.select("*", upto.alias("upto"))
    holds = lambda rank: F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("__value")))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return ranked.groupBy(F.col("__key").alias(key)).agg(((holds(low) + holds(high)) / 2).alias("median"))


def release_month_profile(movies: DataFrame) -> DataFrame:
    """Per calendar month of release, all years together, the movies and their median profit percentage.

    Shows which season suits a release.  The median is over movies whose cost
    and revenue are known; a month without any has none.
    """
    priced = F.when((F.col("cost") != 0) & (F.col("revenue") != 0), profit_pct("revenue", "cost"))
    dated = catalogue_one_row_per_movie(movies).select(F.month(release_date_typed("release_date")).alias("release_month"), priced.alias("profit_pct"))
    dated = materialize(dated.where(F.col("release_month").isNotNull()), "dated_movies")
    months = dated.groupBy("release_month").agg(F.count(F.lit(1)).alias("num_movies"))
    medians = median_per_group(dated, "release_month", "profit_pct")
    return months.join(medians, "release_month", "left").select("release_month", "num_movies", F.col("median").alias("median_profit_pct"))


RELEASE_MONTH_PROFILE_SQL = f"""
SELECT CAST(month(d) AS INTEGER), count(*), median(p) FROM (
  SELECT {RELEASE_DATE_SQL} AS d,
         CASE WHEN cost <> 0 AND revenue <> 0 THEN (CAST(revenue AS DOUBLE) - CAST(cost AS DOUBLE)) * 100.0 / CAST(cost AS DOUBLE) END AS p
  FROM ({CATALOGUE_ONE_ROW_PER_MOVIE_SQL}))
WHERE d IS NOT NULL GROUP BY month(d)
"""
