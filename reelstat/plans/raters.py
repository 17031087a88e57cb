"""How users rate over time: each rating beside its history, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions import utc_day
from reelstat.operators.joins import hot_keys
from reelstat.schemas import RATING_COLUMNS

# Movies and users with this share of all ratings are cut into days; the others are at most so large.
HOT_SHARE = 0.001
DAY_SECONDS = 86_400


def _with_history(rows: DataFrame, ratings: DataFrame, key: str, prefix: str) -> DataFrame:
    """``rows`` with the number and mean of the ``ratings`` of the same ``key`` before their second.

    The rows are dealt once, by key.  Only for the few hot keys, totals of earlier
    days are added to those within the day.  Rows without history are spread out.
    """
    hot = hot_keys(ratings, [key], HOT_SHARE)
    day = F.floor(F.col("rated_at") / DAY_SECONDS)
    days = ratings.where(F.col("rated_at").isNotNull()).join(hot, key).groupBy(key, day.alias("__part"))
    days = days.agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "__part", F.sum("n").over(earlier).alias("__days_n"), F.sum("s").over(earlier).alias("__days_s"))

    known = F.col(key).isNotNull() & F.col("rated_at").isNotNull()
    spread = F.pmod(F.xxhash64("user_id", "movie_id", "rating", "rated_at"), F.lit(4096))
    part = F.when(~known, spread).when(F.col("__n").isNotNull(), day).otherwise(F.lit(0))
    before = Window.partitionBy(key, "__part").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    # Rows without a time may share a part with others, but never count.
    value = F.when(known, F.col("rating"))
    placed = rows.join(hot, key, "left").withColumn("__part", part).drop("__n")
    inside = placed.select("*", F.count(value).over(before).alias("__in_n"), F.sum(value).over(before).alias("__in_s"))
    n = F.col("__in_n") + F.coalesce("__days_n", F.lit(0))
    s = F.coalesce("__in_s", F.lit(0.0)) + F.coalesce("__days_s", F.lit(0.0))
    return inside.join(days, [key, "__part"], "left").select(
        *rows.columns, F.when(known, n).alias(f"{prefix}_prior_ratings"), F.when(known, F.try_divide(s, n)).alias(f"{prefix}_prior_mean")
    )


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Every rating with the count and mean of its user's and its movie's earlier ratings.

    Tells habit (what the user always gives) and reputation (what the movie
    always gets) from surprise, and uses nothing that a model could not have known
    at the time.  Ratings of the same second are not in each other's history.
    A row without a time has no history, one without a movie no movie history.
    """
    ratings = ratings.select(*RATING_COLUMNS)
    return _with_history(_with_history(ratings, ratings, "user_id", "user"), ratings, "movie_id", "movie")


def _prior_sql(key: str) -> str:
    window = f"OVER (PARTITION BY {key}, rated_at IS NULL ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    known = f"{key} IS NOT NULL AND rated_at IS NOT NULL"
    return f"CASE WHEN {known} THEN count(rating) {window} END, CASE WHEN {known} THEN avg(rating) {window} END"


RATINGS_WITH_HISTORY_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {_prior_sql("user_id")}, {_prior_sql("movie_id")} FROM ratings
"""


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Of the users who began rating in one month, how many rate again in each later month.

    A user's active months are gathered first, one entry for each month however
    many ratings it holds, so the ratings are shuffled once and by user.
    """
    day = utc_day("rated_at")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    users = ratings.where(F.col("rated_at").isNotNull()).select("user_id", month).groupBy("user_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months").alias("first")
    active = users.select(first, F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_users"))
    since = (F.col("month") - F.col("first")).cast("int")
    cohort = F.max(F.when(F.col("month") == F.col("first"), F.col("active_users"))).over(Window.partitionBy("first"))
    return active.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        since.alias("months_since"),
        cohort.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort).alias("retention"),
    )


RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER)) AS m
           FROM ratings WHERE rated_at IS NOT NULL),
f AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
n AS (SELECT c, count(*) AS users FROM f GROUP BY c)
SELECT CAST(c AS DATE), CAST(date_diff('month', c, m) AS INTEGER), users, count(*), count(*) / users
FROM a JOIN f USING (user_id) JOIN n USING (c) GROUP BY c, m, users
"""
