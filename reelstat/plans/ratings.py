"""Per-user, per-movie, per-day and whole-table rating statistics, the
latest rating per pair, top-k reports, yearly trends and rating sessions.

Most are single aggregates with map-side partial aggregation.  Exact
distinct counts are computed by first reducing to the distinct (group, user)
grain and then counting, which Spark plans as two partial aggregates rather
than one task holding a group's whole set.  Sessions are built per (user,
day) and merged only at day boundaries, so no user is processed whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions import utc_day, utc_year
from reelstat.operators.joins import catalogue_entry, catalogue_ids, dealt_by, unmatched
from reelstat.operators.ranking import first_per_group
from reelstat.plans.sql_fragments import CATALOGUE_ENTRY_SQL, UTC_DAY_SQL
from reelstat.session import materialize


def generous_raters(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Users whose mean non-null rating is strictly above ``threshold``."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
        .where(F.col("avg_rating") > F.lit(threshold))
    )


GENEROUS_RATERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS num_ratings, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id HAVING avg(rating) > 3.0
"""


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id in ratings: rows, ratings, distinct raters, mean, extremes
    and the first and last rating time."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count("rating").alias("num_ratings"),
            F.count_distinct("user_id").alias("num_users"),
            F.avg("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS num_rows, CAST(count(rating) AS BIGINT) AS num_ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS num_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, ratings, distinct movies, mean, first and last time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count("rating").alias("num_ratings"),
        F.count_distinct("movie_id").alias("num_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS num_rows, CAST(count(rating) AS BIGINT) AS num_ratings,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS num_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""


def global_rating_mean(ratings: DataFrame) -> DataFrame:
    """Number of non-null ratings and their mean, as one row."""
    return ratings.agg(F.count("rating").alias("num_ratings"), F.avg("rating").alias("avg_rating"))


GLOBAL_RATING_MEAN_SQL = """
SELECT CAST(count(rating) AS BIGINT) AS num_ratings, avg(rating) AS avg_rating FROM ratings
"""


def ratings_distinct_rows(ratings: DataFrame) -> DataFrame:
    """Ratings with exact repeated rows removed (nulls equal to nulls)."""
    return ratings.distinct()


RATINGS_DISTINCT_ROWS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"


def ratings_counts(ratings: DataFrame) -> DataFrame:
    """Whole-table exact counts: rows, users, movies, user-movie pairs and null
    ratings.

    Ratings are reduced once to (user, movie) pairs with their row and
    null-rating counts; every count is then taken over that pair table, whose
    shuffle the three aggregates share.
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating").isNull()).alias("z")
    )
    users = pairs.select("user_id").distinct().agg(F.count(F.lit(1)))
    movies = pairs.where(F.col("movie_id").isNotNull()).select("movie_id").distinct().agg(F.count(F.lit(1)))
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.count_if(F.col("movie_id").isNotNull()).cast("bigint").alias("num_pairs"),
        F.coalesce(F.sum("z"), F.lit(0)).cast("bigint").alias("null_ratings"),
    ).select(
        "num_rows",
        users.scalar().cast("bigint").alias("num_users"),
        movies.scalar().cast("bigint").alias("num_movies"),
        "num_pairs",
        "null_ratings",
    )


RATINGS_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS num_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS num_users,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS num_movies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL))
            AS BIGINT) AS num_pairs,
       CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS null_ratings
FROM ratings
"""


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating time: rows, non-null ratings, mean, distinct raters."""
    return (
        ratings.where(F.col("rated_at").isNotNull())
        .withColumn("day", utc_day("rated_at"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count("rating").alias("num_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.count_distinct("user_id").alias("num_users"),
        )
    )


DAILY_RATING_COUNTS_SQL = f"""
SELECT {UTC_DAY_SQL} AS day, CAST(count(*) AS BIGINT) AS num_rows, CAST(count(rating) AS BIGINT) AS num_ratings,
       avg(rating) AS avg_rating, CAST(count(DISTINCT user_id) AS BIGINT) AS num_users
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


def current_rating_per_user_movie(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie: greatest rating time (null is
    earliest), then greatest rating (nulls last), with the pair's row count."""
    return first_per_group(
        ratings.where(F.col("movie_id").isNotNull()),
        ["user_id", "movie_id"],
        [("rated_at", "desc", "last"), ("rating", "desc", "last")],
        ["rating", "rated_at"],
        extra={"num_rows": F.count(F.lit(1))},
    )


CURRENT_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, rating, rated_at, CAST(num_rows AS BIGINT) AS num_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST,
            rating DESC NULLS LAST) AS rn_,
         count(*) OVER (PARTITION BY user_id, movie_id) AS num_rows
  FROM ratings WHERE movie_id IS NOT NULL)
WHERE rn_ = 1
"""


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` movies with the most rating rows (ties to the smaller id),
    with their titles; uncatalogued movies compete with a null title."""
    from pyspark.sql import Window

    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_ratings")
    )
    top = counts.orderBy(F.col("num_ratings").desc(), F.col("movie_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("num_ratings").desc(), F.col("movie_id").asc()))
    return (
        top.join(catalogue_entry(movies, ["title"]), "movie_id", "left")
        .select(rank.cast("int").alias("rank"), "movie_id", "num_ratings", "title")
        .orderBy("rank")
    )


MOST_RATED_MOVIES_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, c.movie_id ASC) AS INTEGER) AS rank, c.movie_id,
       CAST(n AS BIGINT) AS num_ratings, e.title
FROM c LEFT JOIN {CATALOGUE_ENTRY_SQL} e ON c.movie_id = e.movie_id
ORDER BY rank LIMIT 100
"""


def uncatalogued_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose non-null movie id has no catalogue row."""
    return unmatched(ratings, catalogue_ids(movies), "movie_id").select("user_id", "movie_id", "rating", "rated_at")


UNCATALOGUED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
"""


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rows with a movie id, with
    their row counts.  The counts are exact: a partial aggregate per movie is
    already cheap, and only the movies above the bar are returned."""
    r = ratings.where(F.col("movie_id").isNotNull())
    counts = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = r.agg(F.count(F.lit(1)))
    return counts.where(F.col("n") >= total.scalar() * F.lit(share)).select(
        "movie_id", F.col("n").cast("double").alias("approx_rows")
    )


HEAVY_HITTER_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, CAST(n AS DOUBLE) AS approx_rows FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM ratings WHERE movie_id IS NOT NULL)
"""


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar year of rating: the number of ratings and
    their mean, to follow how a movie's reception moves over time.  Rows with
    a null movie id, rating or time are ignored."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy("movie_id", utc_year("rated_at").alias("rating_year"))
        .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating"))
    )


MOVIE_RATING_TREND_SQL = """
SELECT movie_id, CAST(year(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
       CAST(count(*) AS BIGINT) AS num_ratings, avg(rating) AS avg_rating
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY 1, 2
"""


def user_activity_sessions(ratings: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """Per user, each run of ratings with no gap longer than ``gap_seconds``
    between consecutive rating times: start, end, duration, rows and mean
    non-null rating.  Rows without a rating time are ignored.

    Sessions are first found inside (user, time bucket) groups, so a very
    active user is spread over many tasks by time.  Only a bucket's first and
    last session can continue into a neighbouring bucket (buckets are longer
    than the gap), so only those, at most two per user and bucket, are merged
    across buckets with a per-user window.
    """
    if bucket_seconds <= gap_seconds:
        raise ValueError("bucket_seconds must exceed gap_seconds")
    gap, width = F.lit(gap_seconds), F.lit(bucket_seconds)
    r = (
        ratings.where(F.col("rated_at").isNotNull())
        .select("user_id", "rated_at", "rating")
        .withColumn("bucket", F.floor(F.col("rated_at") / width))
    )
    r = dealt_by(r, "user_id", "bucket", rows=ratings.count())
    w = Window.partitionBy("user_id", "bucket").orderBy("rated_at")
    prev = F.lag("rated_at").over(w)
    starts = r.withColumn("new", F.when(prev.isNull() | (F.col("rated_at") - prev > gap), 1).otherwise(0))
    local = (
        # A range frame gives rows with equal times the same running count.
        starts.withColumn("sid", F.sum("new").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_id", "bucket", "sid")
        .agg(
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.count("rating").alias("k"),
            F.sum("rating").alias("s"),
        )
    )
    lo = F.col("bucket") * width
    edge = ((F.col("first") - lo) <= gap) | ((lo + width - F.col("last")) <= gap)
    # Written once, as both branches below read it.
    local = materialize(local.withColumn("edge", edge), "bucket_sessions")
    inner = local.where(~F.col("edge")).drop("edge", "bucket", "sid")
    # At most two edge sessions per user and bucket reach this window.
    wu = Window.partitionBy("user_id").orderBy("first", "last")
    prev_last = F.lag("last").over(wu)
    edges = local.where(F.col("edge")).withColumn(
        "new", F.when(prev_last.isNull() | (F.col("first") - prev_last > gap), 1).otherwise(0)
    )
    merged = (
        edges.withColumn("grp", F.sum("new").over(wu.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_id", "grp")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum("s").alias("s"))
        .drop("grp")
    )
    return inner.unionByName(merged).select(
        "user_id",
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
        (F.col("last") - F.col("first")).alias("duration_seconds"),
        F.col("n").cast("bigint").alias("num_rows"),
        F.try_divide(F.col("s"), F.col("k").cast("double")).alias("avg_rating"),
    )


USER_ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT user_id, rated_at, rating FROM ratings WHERE rated_at IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(rated_at) OVER w IS NULL OR rated_at - lag(rated_at) OVER w > 1800 THEN 1 ELSE 0 END AS new_
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
g AS (SELECT *, sum(new_) OVER (PARTITION BY user_id ORDER BY rated_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       max(rated_at) - min(rated_at) AS duration_seconds, CAST(count(*) AS BIGINT) AS num_rows, avg(rating) AS avg_rating
FROM g GROUP BY user_id, sid
"""


def rater_agreement(ratings: DataFrame, high: float = 4.0, low: float = 2.0) -> DataFrame:
    """Per movie with at least two non-null ratings: how much raters agree.
    The count, mean and sample standard deviation of its ratings, and the
    shares of ratings at or above ``high`` and at or below ``low``; a high
    spread with both shares large marks a divisive movie."""
    return (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("num_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("stddev_rating"),
            F.avg((F.col("rating") >= F.lit(high)).cast("double")).alias("share_high"),
            F.avg((F.col("rating") <= F.lit(low)).cast("double")).alias("share_low"),
        )
        .where(F.col("num_ratings") >= 2)
    )


RATER_AGREEMENT_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS num_ratings, avg(rating) AS avg_rating,
       stddev_samp(rating) AS stddev_rating,
       avg(CASE WHEN rating >= 4.0 THEN 1.0 ELSE 0.0 END) AS share_high,
       avg(CASE WHEN rating <= 2.0 THEN 1.0 ELSE 0.0 END) AS share_low
FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 2
"""


def rating_value_drift(ratings: DataFrame) -> DataFrame:
    """Per UTC year of rating and rating value: the number of ratings and
    their share of that year's non-null ratings, to see whether the rating
    scale is used differently over time.  The share is a window over the few
    values of one year, after aggregation."""
    counts = (
        ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy(utc_year("rated_at").alias("rating_year"), "rating")
        .agg(F.count(F.lit(1)).alias("num_ratings"))
    )
    total = F.sum("num_ratings").over(Window.partitionBy("rating_year"))
    return counts.select("rating_year", "rating", "num_ratings", (F.col("num_ratings") / total).alias("share"))


RATING_VALUE_DRIFT_SQL = """
WITH c AS (
  SELECT CAST(year(DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
         rating, count(*) AS n
  FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT rating_year, rating, CAST(n AS BIGINT) AS num_ratings,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY rating_year) AS share
FROM c
"""
