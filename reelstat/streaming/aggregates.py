"""Continuously updated rating results.

Each result is split into a streaming part and a finishing part:

* the streaming part reduces every micro-batch to the finest key the result
  needs (user; movie; movie and user; genre and user; day and user), holding
  mergeable partials (counts, sums, extremes);
* the finishing part is an ordinary batch query over the merged rows
  (``reelstat.streaming.changelog``), giving exactly the batch result.

Every micro-batch runs the finishing part for the days, movies or genres it
touched and writes their result rows, so readers of the results see new ratings
as they arrive (``published``).

Exact distinct counts need the (group, user) grain; that grain is what the
streaming part writes.  The per-day result can instead run under a
watermark, which bounds its state at the price of ignoring rows that arrive
later than the allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstat.functions import utc_day
from reelstat.operators.joins import catalogue_ids, genre_links
from reelstat.operators.ranking import first_per_group
from reelstat.streaming.changelog import current_rows, published_rows, start_changelog

L, D = T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# How the partials of several micro-batches are merged.
MERGE = {"n": F.sum, "k": F.sum, "s": F.sum, "num_ratings": F.sum, "lo": F.min, "hi": F.max, "first": F.min, "last": F.max}


def _state(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    return current_rows(spark, out_dir, schema, keys, {name: MERGE[name] for name in schema.names if name not in keys})


def _touched(state: DataFrame, changed: DataFrame, group: str) -> DataFrame:
    """The rows of ``state`` whose ``group`` has a changed row."""
    return state.join(changed.select(group).distinct(), group, "left_semi")


def published(spark: SparkSession, out_dir: str, like: DataFrame, keys: list[str]) -> DataFrame:
    """The result rows written so far, newest for each of ``keys``; ``like`` is any result with the same columns."""
    return published_rows(spark, out_dir, like.schema, keys)


# --- share of users with a mean rating above 3 --------------------------------

USER_STATE = _schema(("user_id", L), ("k", L), ("s", D))


def start_user_means(ratings_stream: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Keep, per user, the count and sum of non-null ratings."""
    per_user = lambda rows: rows.groupBy("user_id").agg(F.count("rating").alias("k"), F.sum("rating").alias("s"))
    return start_changelog(ratings_stream, out_dir, lambda changed: high_rater_share_result(changed.sparkSession, out_dir), per_user, **trigger)


def high_rater_share_result(spark: SparkSession, out_dir: str, threshold: float = 3.0) -> DataFrame:
    """The high-rater share from the current per-user state."""
    u = _state(spark, out_dir, USER_STATE, ["user_id"])
    mean = F.try_divide(F.col("s"), F.col("k").cast("double"))
    counts = u.agg(F.count_if(mean > F.lit(threshold)).alias("users_above"), F.count(F.lit(1)).alias("users_total"))
    fraction = F.try_divide(F.col("users_above").cast("double"), F.col("users_total").cast("double"))
    return counts.select(
        F.col("users_above").cast("bigint"),
        F.col("users_total").cast("bigint"),
        fraction.alias("fraction"),
        (fraction * F.lit(100.0)).alias("percentage"),
    )


# --- per-genre mean of movie means --------------------------------------------

MOVIE_MEAN_STATE = _schema(("movie_id", L), ("k", L), ("s", D))


def start_movie_means(ratings_stream: DataFrame, movie_genres: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Keep, per movie, the count and sum of non-null ratings, and publish the genres of changed movies."""
    rated = ratings_stream.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    per_movie = lambda rows: rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"), F.sum("rating").alias("s"))

    def publish(changed: DataFrame) -> DataFrame:
        genres = _touched(genre_links(movie_genres), changed, "movie_id")
        return genre_rating_summary_result(changed.sparkSession, out_dir, _touched(movie_genres, genres, "genre"))

    return start_changelog(rated, out_dir, publish, per_movie, **trigger)


def genre_rating_summary_result(spark: SparkSession, out_dir: str, movie_genres: DataFrame) -> DataFrame:
    """The genre summary from the current per-movie state and the bridge."""
    m = _state(spark, out_dir, MOVIE_MEAN_STATE, ["movie_id"])
    return (
        m.select("movie_id", (F.col("s") / F.col("k")).alias("movie_mean"))
        .join(genre_links(movie_genres), "movie_id")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("num_movies"), F.avg("movie_mean").alias("avg_rating"))
    )


# --- most active reviewer per genre -------------------------------------------

GENRE_USER_STATE = _schema(("genre", T.StringType()), ("user_id", L), ("num_ratings", L))


def start_genre_user_counts(
    ratings_stream: DataFrame, movie_genres: DataFrame, movies: DataFrame, out_dir: str, **trigger
) -> StreamingQuery:
    """Keep, per (genre, user), the count of ratings of catalogued movies.
    The catalogue and the genre bridge are static tables joined to each
    micro-batch."""
    linked = ratings_stream.where(F.col("movie_id").isNotNull()).join(
        genre_links(movie_genres).join(catalogue_ids(movies), "movie_id", "left_semi"), "movie_id"
    )
    per_user = lambda rows: rows.groupBy("genre", "user_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    return start_changelog(
        linked, out_dir, lambda changed: top_reviewer_per_genre_result(changed.sparkSession, out_dir, changed), per_user, **trigger
    )


def top_reviewer_per_genre_result(spark: SparkSession, out_dir: str, changed: DataFrame | None = None) -> DataFrame:
    """Each genre's top reviewer from the current (genre, user) counts; with
    ``changed`` rows, only for their genres."""
    counts = _state(spark, out_dir, GENRE_USER_STATE, ["genre", "user_id"])
    counts = _touched(counts, changed, "genre") if changed else counts
    return first_per_group(
        counts, ["genre"], [("num_ratings", "desc", "last"), ("user_id", "asc", "last")], ["user_id", "num_ratings"]
    )


# --- per-day counts ------------------------------------------------------------

DAY_USER_STATE = _schema(("day_start", L), ("user_id", L), ("n", L), ("k", L), ("s", D))


def start_daily_user_counts(
    ratings_stream: DataFrame, out_dir: str, lateness: str | None = None, **trigger
) -> StreamingQuery:
    """Keep, per (UTC day, user), rows, non-null ratings and their sum.

    With ``lateness=None`` (the default) every row counts however late it
    arrives: the result equals the batch answer.  With a lateness such as ``"60 days"``, days are
    one-day event-time windows under a watermark: rows up to that far behind
    the latest rating time still update their day, state of older days is
    dropped, and rows arriving later than that are not counted.
    """
    rows = ratings_stream.where(F.col("rated_at").isNotNull())
    counts = F.count(F.lit(1)).alias("n"), F.count("rating").alias("k"), F.sum("rating").alias("s")
    publish = lambda changed: daily_rating_counts_result(changed.sparkSession, out_dir, changed)
    if lateness is None:
        day_start = (F.floor(F.col("rated_at") / F.lit(86400)) * F.lit(86400)).cast("bigint").alias("day_start")
        return start_changelog(rows, out_dir, publish, lambda batch: batch.groupBy(day_start, "user_id").agg(*counts), **trigger)
    rows = rows.withColumn("event_time", F.timestamp_seconds("rated_at")).withWatermark("event_time", lateness)
    updates = rows.groupBy(F.window("event_time", "1 day"), "user_id").agg(*counts)
    updates = updates.select(F.unix_seconds(F.col("window.start")).alias("day_start"), "user_id", "n", "k", "s")
    return start_changelog(updates, out_dir, publish, **trigger)


def daily_rating_counts_result(spark: SparkSession, out_dir: str, changed: DataFrame | None = None) -> DataFrame:
    """Per-day counts from the current (day, user) state; with ``changed``
    rows, only for their days."""
    d = _state(spark, out_dir, DAY_USER_STATE, ["day_start", "user_id"])
    d = _touched(d, changed, "day_start") if changed else d
    return (
        d.groupBy(utc_day("day_start").alias("day"))
        .agg(
            F.sum("n").cast("bigint").alias("num_rows"),
            F.sum("k").cast("bigint").alias("num_ratings"),
            F.try_divide(F.sum("s"), F.sum("k").cast("double")).alias("avg_rating"),
            F.count(F.lit(1)).alias("num_users"),
        )
    )


# --- per-movie statistics ------------------------------------------------------

MOVIE_USER_STATE = _schema(
    ("movie_id", L), ("user_id", L), ("n", L), ("k", L), ("s", D), ("lo", D), ("hi", D), ("first", L), ("last", L)
)


def start_movie_user_stats(ratings_stream: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Keep, per (movie, user), rows, ratings, sum, extremes and time span."""

    def per_pair(rows: DataFrame) -> DataFrame:
        return rows.groupBy("movie_id", "user_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.count("rating").alias("k"),
            F.sum("rating").alias("s"),
            F.min("rating").alias("lo"),
            F.max("rating").alias("hi"),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )

    rated = ratings_stream.where(F.col("movie_id").isNotNull())
    return start_changelog(rated, out_dir, lambda changed: movie_rating_stats_result(changed.sparkSession, out_dir, changed), per_pair, **trigger)


def movie_rating_stats_result(spark: SparkSession, out_dir: str, changed: DataFrame | None = None) -> DataFrame:
    """Per-movie statistics from the current (movie, user) state; with
    ``changed`` rows, only for their movies."""
    m = _state(spark, out_dir, MOVIE_USER_STATE, ["movie_id", "user_id"])
    m = _touched(m, changed, "movie_id") if changed else m
    return m.groupBy("movie_id").agg(
        F.sum("n").cast("bigint").alias("num_rows"),
        F.sum("k").cast("bigint").alias("num_ratings"),
        F.count(F.lit(1)).alias("num_users"),
        F.try_divide(F.sum("s"), F.sum("k").cast("double")).alias("avg_rating"),
        F.min("lo").alias("min_rating"),
        F.max("hi").alias("max_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
