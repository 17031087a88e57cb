"""Genre-level queries: ratings attached to the genres of their movie.

The genre bridge is many-to-many, so a rating fans out to each distinct genre
of its movie.  Where the result is per genre, ratings are first reduced on the
finest key the result allows (movie, or movie and user) so the fan-out join
sees pre-aggregated rows; partial aggregation and adaptive skew splitting
handle the hot movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions import period_label, release_year, utc_year
from reelstat.operators.joins import (
    broadcast_join,
    catalogue_entry,
    catalogue_ids,
    cogroup_chunks,
    dealt_by,
    explode_pairs,
    genre_links,
    repartition_join,
    union_tagged,
    unmatched,
    with_links,
)
from reelstat.operators.ranking import first_per_group
from reelstat.plans.sql_fragments import CATALOGUE_ENTRY_SQL, LINKS_SQL, RELEASE_YEAR_SQL, period_sql
from reelstat.session import materialize

_PAIR_COLS = ["user_id", "movie_id", "rating", "rated_at", "genre"]


def user_genre_rating_counts(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Ratings each user gave within each genre.

    Few users rate a movie twice, so nothing is counted before the fan-out to
    genres.  Dealt by user, a task holds a few genres for each of its users."""
    linked = with_links(ratings.select("user_id", "movie_id"), genre_links(movie_genres))
    return linked.select("user_id", "genre").repartition("user_id").groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("num_ratings"))


USER_GENRE_RATING_COUNTS_SQL = f"""
SELECT r.user_id, l.genre, CAST(count(*) AS BIGINT) AS num_ratings
FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id GROUP BY r.user_id, l.genre
"""


def ratings_enriched(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating of a catalogued movie, once per distinct genre of the movie,
    with the movie's title and popularity.

    The two catalogue-sized tables are joined and written first: ratings then
    pass through one join, unsorted, in which a hot movie's ratings can be split."""
    details = materialize(genre_links(movie_genres).join(catalogue_entry(movies), "movie_id"), "movie_details")
    return with_links(ratings, details).select("user_id", "movie_id", "rating", "rated_at", "genre", "title", "popularity")


RATINGS_ENRICHED_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, l.genre, e.title, e.popularity
FROM ratings r JOIN {CATALOGUE_ENTRY_SQL} e ON r.movie_id = e.movie_id
JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
"""


def genre_rating_by_period(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre and release period (2000-2019, five years), the number and
    pooled mean of ratings.  Ratings are summed per movie first; the period
    comes from the movie's chosen catalogue row."""
    per_movie = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    periods = (
        catalogue_entry(movies, ["release_date"])
        .select("movie_id", period_label(release_year("release_date")).alias("period"))
        .where(F.col("period").isNotNull())
    )
    return (
        per_movie.join(periods, "movie_id")
        .join(genre_links(movie_genres), "movie_id")
        .groupBy("genre", "period")
        .agg(F.sum("n").cast("bigint").alias("num_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


_ENTRY_WITH_DATE_SQL = """(SELECT movie_id, release_date FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id
        ORDER BY popularity DESC NULLS LAST, title ASC NULLS LAST, release_date ASC NULLS FIRST) AS rn_
    FROM movies) WHERE rn_ = 1)"""

GENRE_RATING_BY_PERIOD_SQL = f"""
WITH e AS (SELECT movie_id, {period_sql(RELEASE_YEAR_SQL)} AS period FROM {_ENTRY_WITH_DATE_SQL})
SELECT l.genre, e.period, CAST(count(*) AS BIGINT) AS num_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN e ON r.movie_id = e.movie_id JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
WHERE r.rating IS NOT NULL AND e.period IS NOT NULL
GROUP BY l.genre, e.period
"""


def rating_distribution_by_genre(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and rating value, the count and its share of the genre.

    Ratings are counted per (movie, value) before the fan-out; the share uses
    a window over the handful of values of each genre."""
    per_value = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = (
        per_value.join(genre_links(movie_genres), "movie_id")
        .groupBy("genre", "rating")
        .agg(F.sum("n").cast("bigint").alias("num_ratings"))
    )
    total = F.sum("num_ratings").over(Window.partitionBy("genre"))
    return counts.select("genre", "rating", "num_ratings", (F.col("num_ratings") / total).alias("share"))


RATING_DISTRIBUTION_BY_GENRE_SQL = f"""
WITH c AS (SELECT l.genre, r.rating, count(*) AS n FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
           WHERE r.rating IS NOT NULL GROUP BY l.genre, r.rating)
SELECT genre, rating, CAST(n AS BIGINT) AS num_ratings, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY genre) AS share
FROM c
"""


def genre_rating_by_rating_year(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre and UTC calendar year of rating, the number and mean of ratings."""
    per_movie_year = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy("movie_id", utc_year("rated_at").alias("rating_year"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    return (
        per_movie_year.join(genre_links(movie_genres), "movie_id")
        .groupBy("genre", "rating_year")
        .agg(F.sum("n").cast("bigint").alias("num_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))
    )


GENRE_RATING_BY_RATING_YEAR_SQL = f"""
SELECT l.genre, CAST(year(DATE '1970-01-01' + CAST(floor(r.rated_at / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
       CAST(count(*) AS BIGINT) AS num_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL
GROUP BY 1, 2
"""


def user_favourite_genre(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Each user's most-rated genre (ties to the smallest genre by code point),
    with the count and the user's mean rating in it.

    Dealt by user before counting, so a task holds a few genres for each of its users."""
    linked = with_links(ratings.select("user_id", "movie_id", "rating"), genre_links(movie_genres))
    per_genre = (
        linked.select("user_id", "genre", "rating")
        .repartition("user_id")
        .groupBy("user_id", "genre")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    )
    return first_per_group(
        per_genre,
        ["user_id"],
        [("num_ratings", "desc", "last"), ("genre", "asc", "last")],
        ["genre", "num_ratings", "avg_rating"],
    )


USER_FAVOURITE_GENRE_SQL = f"""
WITH g AS (SELECT r.user_id, l.genre, count(*) AS n, avg(r.rating) AS a
           FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id GROUP BY r.user_id, l.genre)
SELECT user_id, genre, CAST(n AS BIGINT) AS num_ratings, a AS avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre ASC) AS rn_ FROM g)
WHERE rn_ = 1
"""


def approx_distinct_raters_per_genre(ratings: DataFrame, movie_genres: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre, a HyperLogLog++ estimate of its distinct raters (relative
    standard deviation ``rsd``).  Sketches are merged map-side, so no task
    ever holds a genre's user set."""
    return (
        with_links(ratings.select("movie_id", "user_id"), genre_links(movie_genres))
        .groupBy("genre")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
    )


EXACT_DISTINCT_RATERS_PER_GENRE_SQL = f"""
SELECT l.genre, CAST(count(DISTINCT r.user_id) AS DOUBLE) AS approx_users
FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id GROUP BY l.genre
"""


def approx_rating_quantiles_per_genre(
    ratings: DataFrame, movie_genres: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Per genre, the exact count and approximate quartiles of its pooled
    ratings (Greenwald-Khanna summaries, rank error about 1/``accuracy``)."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .select("movie_id", "rating")
        .join(genre_links(movie_genres), "movie_id")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("genre", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def orphan_reference_counts(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per reference check between catalogue, bridge and ratings,
    with the exact number of violations (0 when clean)."""
    ids = catalogue_ids(movies)
    unknown_rating = unmatched(ratings, ids, "movie_id").agg(F.count(F.lit(1)))
    unknown_genre_row = movie_genres.join(ids, "movie_id", "left_anti").agg(F.count(F.lit(1)))
    linked = movie_genres.where(F.col("genre").isNotNull()).select("movie_id").distinct()
    without_genre = ids.join(linked, "movie_id", "left_anti").agg(F.count(F.lit(1)))
    repeated = (
        movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(F.count(F.lit(1)))
    )
    wide = ratings.agg(F.count_if(F.col("movie_id").isNull()).cast("bigint").alias("ratings_null_movie")).select(
        unknown_rating.scalar().cast("bigint").alias("ratings_unknown_movie"),
        "ratings_null_movie",
        unknown_genre_row.scalar().cast("bigint").alias("genre_rows_unknown_movie"),
        without_genre.scalar().cast("bigint").alias("movies_without_genre"),
        repeated.scalar().cast("bigint").alias("movies_repeated_id"),
    )
    return wide.unpivot([], wide.columns, "check_name", "violations")


ORPHAN_REFERENCE_COUNTS_SQL = """
SELECT 'ratings_unknown_movie' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM ratings r
  WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
UNION ALL SELECT 'ratings_null_movie', CAST(count(*) AS BIGINT) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'genre_rows_unknown_movie', CAST(count(*) AS BIGINT) FROM movie_genres g
  WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = g.movie_id)
UNION ALL SELECT 'movies_without_genre', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT movie_id FROM movies) m
  WHERE NOT EXISTS (SELECT 1 FROM movie_genres g WHERE g.movie_id = m.movie_id AND g.genre IS NOT NULL)
UNION ALL SELECT 'movies_repeated_id', CAST(count(*) AS BIGINT) FROM
  (SELECT movie_id FROM movies GROUP BY movie_id HAVING count(*) > 1)
"""


def broadcast_join_ratings_genres(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Every rating paired with every genre row of its movie, by copying the
    input with fewer rows to all executors (size-checked)."""
    return broadcast_join(ratings, movie_genres, "movie_id", side="auto").select(*_PAIR_COLS)


BROADCAST_JOIN_RATINGS_GENRES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, g.genre FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id
"""
REPARTITION_JOIN_RATINGS_GENRES_SQL = BROADCAST_JOIN_RATINGS_GENRES_SQL


def repartition_join_ratings_genres(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Every rating paired with every genre row of its movie, by hash
    partitioning both inputs on movie id (sort-merge join).  Movies holding
    at least 1% of the ratings are salted over several partitions."""
    return repartition_join(ratings, movie_genres, "movie_id", strategy="merge", salt_hot_keys=True).select(
        *_PAIR_COLS
    )


def ratings_genres_tagged_union(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Ratings and genre rows stacked, each tagged with its source table."""
    return union_tagged(ratings, movie_genres, "ratings", "genres").select(
        "side", "movie_id", "user_id", "rating", "rated_at", "genre"
    )


RATINGS_GENRES_TAGGED_UNION_SQL = """
SELECT 'ratings' AS side, movie_id, user_id, rating, rated_at, CAST(NULL AS VARCHAR) AS genre FROM ratings
UNION ALL
SELECT 'genres', movie_id, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT), genre FROM movie_genres
"""


def ratings_genres_cogroup_chunked(ratings: DataFrame, movie_genres: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Per movie id and chunk: up to about ``chunk_rows`` of its ratings as
    (user_id, rating, rated_at) and all of its genre values, side by side.
    A movie's ratings are spread over as many chunks as needed, so a hot
    movie never makes one unbounded row."""
    return cogroup_chunks(
        ratings,
        movie_genres,
        "movie_id",
        ["user_id", "rating", "rated_at"],
        "genre",
        left_name="ratings",
        right_name="genres",
        chunk_rows=chunk_rows,
    )


def ratings_genres_pair_expand_chunked(ratings: DataFrame, movie_genres: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Expand each chunk's ratings and genres into one row per pair; the
    result equals the inner join of ratings and genre rows on movie id."""
    g = ratings_genres_cogroup_chunked(ratings, movie_genres, chunk_rows)
    return explode_pairs(g, "ratings", "genres").select(
        F.col("__a.user_id").alias("user_id"),
        "movie_id",
        F.col("__a.rating").alias("rating"),
        F.col("__a.rated_at").alias("rated_at"),
        F.col("__b").alias("genre"),
    )


RATINGS_GENRES_PAIR_EXPAND_CHUNKED_SQL = BROADCAST_JOIN_RATINGS_GENRES_SQL


def genre_share_by_rating_year(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per UTC year of rating and genre: the genre's counted ratings and its
    share of all genre-linked ratings of that year (a rating counts once for
    each distinct genre of its movie, so shares of a year sum to 1)."""
    counts = genre_rating_by_rating_year(ratings, movie_genres).select("rating_year", "genre", "num_ratings")
    total = F.sum("num_ratings").over(Window.partitionBy("rating_year"))
    return counts.select("rating_year", "genre", "num_ratings", (F.col("num_ratings") / total).alias("share"))


GENRE_SHARE_BY_RATING_YEAR_SQL = f"""
WITH c AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(r.rated_at / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
         l.genre, count(*) AS n
  FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
  WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL GROUP BY 1, 2)
SELECT rating_year, genre, CAST(n AS BIGINT) AS num_ratings,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY rating_year) AS share
FROM c
"""


def user_genre_drift(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per user, UTC year of rating and genre: the user's ratings in the genre
    that year and their share of the user's genre-linked ratings that year,
    to follow how tastes shift.  A rating counts once for each distinct genre
    of its movie; rows without a movie id or time are ignored.

    Dealt by user before counting, so a task holds a few genres and years for
    each of its users; the share is a window over these counts of one user-year.
    """
    dated = ratings.where(F.col("rated_at").isNotNull()).select("user_id", "movie_id", utc_year("rated_at").alias("rating_year"))
    linked = with_links(dated, genre_links(movie_genres)).select("user_id", "rating_year", "genre")
    counts = dealt_by(linked, "user_id", rows=ratings.count()).groupBy("user_id", "rating_year", "genre").agg(F.count(F.lit(1)).alias("num_ratings"))
    total = F.sum("num_ratings").over(Window.partitionBy("user_id", "rating_year"))
    return counts.select("user_id", "rating_year", "genre", "num_ratings", (F.col("num_ratings") / total).alias("share"))


USER_GENRE_DRIFT_SQL = f"""
WITH c AS (
  SELECT r.user_id, CAST(year(DATE '1970-01-01' + CAST(floor(r.rated_at / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
         l.genre, count(*) AS n
  FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
  WHERE r.rated_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, rating_year, genre, CAST(n AS BIGINT) AS num_ratings,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY user_id, rating_year) AS share
FROM c
"""


def popularity_rating_correlation(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: the Pearson correlation between catalogue popularity and
    mean rating over its rated catalogued movies with a popularity (each
    movie weighing once), with the number of such movies.  Null when fewer
    than two movies or no spread."""
    means = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("movie_mean"))
    )
    pops = catalogue_entry(movies, ["popularity"]).where(F.col("popularity").isNotNull())
    return (
        means.join(pops, "movie_id")
        .join(genre_links(movie_genres), "movie_id")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("num_movies"), F.corr("popularity", "movie_mean").alias("c"))
        .select(
            "genre",
            "num_movies",
            F.when(F.col("num_movies") >= 2, F.nanvl("c", F.lit(None).cast("double"))).alias("correlation"),
        )
    )


POPULARITY_RATING_CORRELATION_SQL = f"""
WITH m AS (SELECT movie_id, avg(rating) AS mm FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id)
SELECT l.genre, CAST(count(*) AS BIGINT) AS num_movies,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(e.popularity, m.mm)) THEN corr(e.popularity, m.mm) END AS correlation
FROM m JOIN {CATALOGUE_ENTRY_SQL} e ON m.movie_id = e.movie_id
JOIN {LINKS_SQL} l ON m.movie_id = l.movie_id
WHERE e.popularity IS NOT NULL
GROUP BY l.genre
"""
