"""The five headline analyses over the catalogue, genre bridge and ratings.

Each function takes typed DataFrames and returns a lazy DataFrame.  Each has a
DuckDB statement of the same result beside it (``*_SQL``), used by the tests.

Scale notes, common to all: ratings is the large table and is skewed (one
movie can hold a tenth of all rows, one user a large share).  Every per-key
step is a ``groupBy`` with map-side partial aggregation, so hot keys are
pre-reduced before the shuffle; pick-one steps use ``first_per_group``
(a partial ``min`` over an order struct) instead of ranking windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.functions import period_label, profit_pct, release_year, word_count
from reelstat.operators.filters import released_between, valid_financials, with_genre
from reelstat.operators.joins import catalogue_entry, catalogue_ids, genre_links, with_links
from reelstat.operators.ranking import first_per_group, rows_at_group_max, sort_key
from reelstat.plans.sql_fragments import (
    CATALOGUE_ENTRY_SQL,
    LINKS_SQL,
    RELEASE_DATE_SQL,
    RELEASE_YEAR_SQL,
    period_sql,
    word_count_sql,
)
from reelstat.schemas import MOVIE_COLUMNS
from reelstat.session import materialize


def _profitable(movies: DataFrame, min_year: int) -> DataFrame:
    return (
        released_between(valid_financials(movies), min_year)
        .withColumn("release_year", release_year("release_date"))
        .withColumn("profit_pct", profit_pct("revenue", "cost"))
    )


def top_profit_per_year(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Per release year from ``min_year``, every movie tied for the highest
    profit percentage; rows distinct on (year, id, title, profit)."""
    q = _profitable(movies, min_year).select("release_year", "movie_id", "title", "profit_pct")
    # Years come from four-digit dates, so there are at most 10,000 groups: the
    # per-year maxima are copied to every executor and movies never shuffle
    # by year.
    return rows_at_group_max(q, ["release_year"], "profit_pct", bounded_groups=True).distinct()


_QUALIFYING_SQL = f"""
    SELECT *, {RELEASE_YEAR_SQL} AS release_year,
           (CAST(revenue AS DOUBLE) - CAST(cost AS DOUBLE)) * 100.0 / CAST(cost AS DOUBLE) AS profit_pct
    FROM movies
    WHERE {RELEASE_DATE_SQL} IS NOT NULL AND {RELEASE_YEAR_SQL} >= 2000
      AND cost IS NOT NULL AND cost <> 0 AND revenue IS NOT NULL AND revenue <> 0"""

TOP_PROFIT_PER_YEAR_SQL = f"""
WITH q AS ({_QUALIFYING_SQL})
SELECT DISTINCT release_year, movie_id, title, profit_pct
FROM q WHERE profit_pct = (SELECT max(profit_pct) FROM q q2 WHERE q2.release_year = q.release_year)
"""


def top_profit_per_year_single(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """One movie per release year from ``min_year``: greatest profit
    percentage, smallest movie id on ties; newest year first."""
    q = _profitable(movies, min_year)
    payload = MOVIE_COLUMNS + ["profit_pct"]
    best = first_per_group(q, ["release_year"], [("profit_pct", "desc", "last"), ("movie_id", "asc", "last")], payload)
    return best.select("release_year", *payload).orderBy(F.col("release_year").desc())


TOP_PROFIT_PER_YEAR_SINGLE_SQL = f"""
WITH q AS ({_QUALIFYING_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY profit_pct DESC, movie_id ASC,
        title ASC NULLS FIRST, summary ASC NULLS FIRST, release_date ASC NULLS FIRST, runtime ASC NULLS FIRST,
        cost ASC NULLS FIRST, revenue ASC NULLS FIRST, popularity ASC NULLS FIRST) AS rn_ FROM q)
SELECT release_year, movie_id, title, summary, release_date, runtime, cost, revenue, popularity, profit_pct
FROM r WHERE rn_ = 1 ORDER BY release_year DESC
"""


def high_rater_share(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Users whose mean rating is strictly above ``threshold``, as a count, a
    fraction and a percentage of all distinct users (users with only null
    ratings count in the total)."""
    per_user = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    counts = per_user.agg(
        F.count_if(F.col("mean") > F.lit(threshold)).alias("users_above"),
        F.count(F.lit(1)).alias("users_total"),
    )
    fraction = F.try_divide(F.col("users_above").cast("double"), F.col("users_total").cast("double"))
    return counts.select(
        F.col("users_above").cast("bigint"),
        F.col("users_total").cast("bigint"),
        fraction.alias("fraction"),
        (fraction * F.lit(100.0)).alias("percentage"),
    )


HIGH_RATER_SHARE_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS m FROM ratings GROUP BY user_id)
SELECT CAST(count(*) FILTER (WHERE m > 3.0) AS BIGINT) AS users_above,
       CAST(count(*) AS BIGINT) AS users_total,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE m > 3.0) AS DOUBLE) / count(*) END AS fraction,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE m > 3.0) AS DOUBLE) / count(*) * 100.0 END AS percentage
FROM u
"""


def movie_means(ratings: DataFrame) -> DataFrame:
    """Mean of each movie's non-null ratings (movies with none drop out)."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("movie_mean"))
    )


def genre_rating_summary(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre, the number of rated movies and the unweighted mean of their
    mean ratings.  Ratings are reduced to one row per movie before the join,
    so the join and the genre aggregate see catalogue-sized inputs."""
    return (
        movie_means(ratings)
        .join(genre_links(movie_genres), "movie_id")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("num_movies"), F.avg("movie_mean").alias("avg_rating"))
    )


GENRE_RATING_SUMMARY_SQL = f"""
WITH m AS (SELECT movie_id, avg(rating) AS mm FROM ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id)
SELECT l.genre, CAST(count(*) AS BIGINT) AS num_movies, avg(m.mm) AS avg_rating
FROM m JOIN {LINKS_SQL} l ON m.movie_id = l.movie_id
GROUP BY l.genre
"""


def summary_length_by_period(
    movies: DataFrame,
    movie_genres: DataFrame,
    genre: str = "Drama",
    match: str = "contains",
    empty_words: int = 0,
    start: int = 2000,
    end: int = 2019,
    width: int = 5,
) -> DataFrame:
    """Mean summary word count per ``width``-year release period, over every
    (movie row, matching genre row) pair: repeated rows on either side weigh
    again, as an inner join does."""
    m = released_between(movies, start, end).select(
        "movie_id",
        period_label(release_year("release_date"), start, end, width).alias("period"),
        word_count("summary", empty_words).alias("words"),
    )
    g = with_genre(movie_genres, genre, match).select("movie_id")
    return m.join(g, "movie_id").groupBy("period").agg(F.avg("words").alias("avg_words"))


def _summary_length_sql(genre_pred: str, empty: int) -> str:
    y = RELEASE_YEAR_SQL
    return f"""
SELECT {period_sql(y)} AS period, avg({word_count_sql('m.summary', empty)}) AS avg_words
FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
WHERE {genre_pred} AND {y} BETWEEN 2000 AND 2019
GROUP BY 1
"""


SUMMARY_LENGTH_BY_PERIOD_SQL = _summary_length_sql("g.genre LIKE '%Drama%'", 0)
SUMMARY_LENGTH_BY_PERIOD_EXACT_SQL = _summary_length_sql("g.genre = 'Drama'", 1)


def summary_length_by_period_exact(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """As ``summary_length_by_period`` with the genre equal to 'Drama' and an
    empty summary counting one word."""
    return summary_length_by_period(movies, movie_genres, "Drama", match="exact", empty_words=1)


def counted_ratings(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings of catalogued movies, one row per (rating, linked genre)."""
    # Links are restricted to catalogued movies first (catalogue-sized
    # tables), so the ratings pass through a single join.  They are written,
    # because a hot movie's ratings are only split when joined to a plain table.
    links = materialize(genre_links(movie_genres).join(catalogue_ids(movies), "movie_id", "left_semi"), "links")
    return with_links(ratings, links)


def genre_user_counts(rated: DataFrame) -> DataFrame:
    """Counted rows per (genre, user).

    Dealt by user first: a task then holds a few genres for each of its users,
    not nearly one entry for each row as it would when counting rows by movie.
    """
    return rated.select("genre", "user_id").repartition("user_id").groupBy("genre", "user_id").agg(F.count(F.lit(1)).alias("num_ratings"))


def _top_reviewers(rated: DataFrame) -> DataFrame:
    return first_per_group(
        genre_user_counts(rated),
        ["genre"],
        [("num_ratings", "desc", "last"), ("user_id", "asc", "last")],
        ["user_id", "num_ratings"],
    )


def top_reviewer_per_genre(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the user with the most ratings of catalogued movies in it
    (smallest user id on ties), and that count."""
    return _top_reviewers(counted_ratings(ratings, movie_genres, movies))


_COUNTED_SQL = f"""
    SELECT r.*, l.genre FROM ratings r
    JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id
    WHERE r.movie_id IN (SELECT movie_id FROM movies)"""

_TOP_REVIEWER_CTE = f"""
c AS ({_COUNTED_SQL}),
n AS (SELECT genre, user_id, count(*) AS num_ratings FROM c GROUP BY genre, user_id),
w AS (SELECT genre, user_id, num_ratings FROM (
        SELECT *, row_number() OVER (PARTITION BY genre ORDER BY num_ratings DESC, user_id ASC) AS rn_ FROM n)
      WHERE rn_ = 1)"""

TOP_REVIEWER_PER_GENRE_SQL = f"""
WITH {_TOP_REVIEWER_CTE}
SELECT genre, user_id, CAST(num_ratings AS BIGINT) AS num_ratings FROM w
"""


def top_reviewer_ratings(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Every counted rating that each genre's top reviewer gave in that genre."""
    # One row per genre, written once: its real size then decides how it is joined.
    winners = materialize(_top_reviewers(counted_ratings(ratings, movie_genres, movies)).select("genre", "user_id"))
    # Second pass: keep the winners' own ratings before the genre fan-out.
    mine = ratings.join(winners.select("user_id").distinct(), "user_id", "left_semi")
    return (
        counted_ratings(mine, movie_genres, movies)
        .join(winners, ["genre", "user_id"], "left_semi")
        .select("user_id", "movie_id", "rating", "rated_at", "genre")
    )


TOP_REVIEWER_RATINGS_SQL = f"""
WITH {_TOP_REVIEWER_CTE}
SELECT c.user_id, c.movie_id, c.rating, c.rated_at, c.genre
FROM c JOIN w ON c.genre = w.genre AND c.user_id = w.user_id
"""


def top_reviewer_best_worst(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the top reviewer with their highest- and lowest-rated movie
    in that genre.  Both rating ties go to the more popular movie (null
    popularity loses), then the smaller movie id.  Ordered by genre.

    Semi-join reduction: the winners (one row per genre) cut the ratings down
    to the winners' own rows before they are joined to genres and the
    catalogue, so best and worst are picked from a small candidate set.
    """
    # One row per genre, written once: its real size then decides how it is joined.
    winners = materialize(_top_reviewers(counted_ratings(ratings, movie_genres, movies)))
    entry = catalogue_entry(movies)
    cands = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .select("user_id", "movie_id", F.col("rating").alias("hi"), F.col("rating").alias("lo"))
        .join(winners.select("user_id").distinct(), "user_id", "left_semi")
        .join(genre_links(movie_genres), "movie_id")
        .join(winners.select("genre", "user_id"), ["genre", "user_id"], "left_semi")
        .join(entry.select("movie_id", "popularity", "title"), "movie_id")
    )
    # Only the winners' own ratings remain, so titles ride along in the picks; one pass makes both.
    tie = [("popularity", "desc", "last"), ("movie_id", "asc", "last")]
    worst = F.min(F.struct(*sort_key([("lo", "asc", "last"), *tie]), F.struct("movie_id", "title", "lo").alias("p")))
    picks = first_per_group(cands, ["genre"], [("hi", "desc", "last"), *tie], ["movie_id", "title", "hi"], extra={"worst": worst}).select(
        "genre",
        F.col("movie_id").alias("best_movie_id"),
        F.col("title").alias("best_title"),
        F.col("hi").alias("best_rating"),
        F.col("worst.p.movie_id").alias("worst_movie_id"),
        F.col("worst.p.title").alias("worst_title"),
        F.col("worst.p.lo").alias("worst_rating"),
    )
    return (
        winners.join(picks, "genre", "left")
        .select(
            "genre",
            "user_id",
            "num_ratings",
            "best_movie_id",
            "best_title",
            "best_rating",
            "worst_movie_id",
            "worst_title",
            "worst_rating",
        )
        .orderBy("genre")
    )


TOP_REVIEWER_BEST_WORST_SQL = f"""
WITH {_TOP_REVIEWER_CTE},
e AS {CATALOGUE_ENTRY_SQL},
k AS (SELECT c.genre, c.movie_id, c.rating, e.title, e.popularity
      FROM c JOIN w ON c.genre = w.genre AND c.user_id = w.user_id
      JOIN e ON c.movie_id = e.movie_id WHERE c.rating IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre
        ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id ASC) AS rn_ FROM k) WHERE rn_ = 1),
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY genre
        ORDER BY rating ASC, popularity DESC NULLS LAST, movie_id ASC) AS rn_ FROM k) WHERE rn_ = 1)
SELECT w.genre, w.user_id, CAST(w.num_ratings AS BIGINT) AS num_ratings,
       b.movie_id AS best_movie_id, b.title AS best_title, b.rating AS best_rating,
       x.movie_id AS worst_movie_id, x.title AS worst_title, x.rating AS worst_rating
FROM w LEFT JOIN b ON w.genre = b.genre LEFT JOIN x ON w.genre = x.genre
ORDER BY w.genre
"""


def top_reviewer_favourite(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre, the first catalogued rating by the rater's genre count,
    rating and popularity (all descending, nulls last), then smallest user id
    and movie id.  Counts include ratings of uncatalogued movies.

    Plain counts per (genre, user) come first, dealt by user, so a task holds a few
    genres for each of its users.  Only ratings of the users with a genre's highest
    count are then compared.  Titles are attached to the chosen movies only.
    """
    entry = catalogue_entry(movies)
    details = genre_links(movie_genres).join(entry.select("movie_id", "popularity", F.lit(True).alias("catalogued")), "movie_id", "left")
    # Written first: ratings then pass one join, in which a hot movie's rows can be split.
    details = materialize(details, "genre_details")
    linked = with_links(ratings.select("user_id", "movie_id"), details).select("genre", "user_id", "catalogued").repartition("user_id")
    counts = linked.groupBy("genre", "user_id").agg(F.count(F.lit(1)).alias("num_ratings"), F.count("catalogued").alias("candidates"))
    counts = materialize(counts.where(F.col("candidates") > 0).drop("candidates"), "genre_user_counts")
    # One row per genre, written: its real size then decides how it is joined.
    highest = materialize(counts.groupBy("genre").agg(F.max("num_ratings").alias("num_ratings")), "highest_counts")
    leaders = materialize(counts.join(highest, ["genre", "num_ratings"]), "leaders")
    mine = ratings.join(leaders.select("user_id").distinct(), "user_id", "left_semi")
    best = first_per_group(
        with_links(mine, details.where("catalogued")).join(leaders, ["genre", "user_id"]),
        ["genre"],
        [("rating", "desc", "last"), ("popularity", "desc", "last"), ("user_id", "asc", "last"), ("movie_id", "asc", "last")],
        ["user_id", "num_ratings", "movie_id", "rating"],
    )
    return (
        best.join(entry.select("movie_id", "title"), "movie_id", "left")
        .select("genre", "user_id", "num_ratings", "movie_id", "title", "rating")
        .orderBy("genre")
    )


TOP_REVIEWER_FAVOURITE_SQL = f"""
WITH lr AS (SELECT r.*, l.genre FROM ratings r JOIN {LINKS_SQL} l ON r.movie_id = l.movie_id),
n AS (SELECT genre, user_id, count(*) AS num_ratings FROM lr GROUP BY genre, user_id),
e AS {CATALOGUE_ENTRY_SQL},
k AS (SELECT lr.genre, lr.user_id, n.num_ratings, lr.movie_id, e.title, lr.rating, e.popularity
      FROM lr JOIN n ON lr.genre = n.genre AND lr.user_id = n.user_id
      JOIN e ON lr.movie_id = e.movie_id)
SELECT genre, user_id, CAST(num_ratings AS BIGINT) AS num_ratings, movie_id, title, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY num_ratings DESC, rating DESC NULLS LAST,
         popularity DESC NULLS LAST, user_id ASC, movie_id ASC) AS rn_ FROM k)
WHERE rn_ = 1 ORDER BY genre
"""
