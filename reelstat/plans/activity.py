"""Who is active when: audiences by day, sudden bursts, and each user's year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.functions import utc_day, utc_year
from reelstat.operators.joins import catalogue_entry, dealt_by, genre_links
from reelstat.operators.ranking import first_per_group
from reelstat.operators.running import count_below
from reelstat.plans.ratings import current_rating_per_user_movie
from reelstat.plans.sql_fragments import CATALOGUE_ENTRY_SQL, LINKS_SQL, UTC_DAY_SQL
from reelstat.session import materialize


def active_raters_by_day(ratings: DataFrame) -> DataFrame:
    """Per day with ratings, the distinct users of that day, of its week and of its 30 days.

    A user enters a period's audience on an active day and leaves it when the
    period has passed without another one.  Adding up these steps by day gives
    exact counts without repeating a user's rows for every day of the period.
    """
    active = ratings.where(F.col("rated_at").isNotNull()).select("user_id", utc_day("rated_at").alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def step(day, today: int, week: int, month: int):
        return F.struct(day.alias("day"), F.lit(today).alias("today"), F.lit(week).alias("week"), F.lit(month).alias("month"))

    leaves = lambda days: F.least(F.date_add("day", days), F.col("again"))
    steps = F.array(step(F.col("day"), 1, 1, 1), step(leaves(7), 0, -1, 0), step(leaves(30), 0, 0, -1))
    changes = active.select("day", again.alias("again")).select(F.inline(steps))
    # One row for each calendar day from here on.
    days = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("today", "week", "month")])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("day", F.col("today").alias("raters_1d"), F.sum("week").over(upto).alias("raters_7d"), F.sum("month").over(upto).alias("raters_30d"))
    return totals.where(F.col("raters_1d") > 0)


ACTIVE_RATERS_BY_DAY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {UTC_DAY_SQL} AS day FROM ratings WHERE rated_at IS NOT NULL),
d AS (SELECT DISTINCT day FROM a)
SELECT d.day, count(DISTINCT CASE WHEN a.day = d.day THEN user_id END),
       count(DISTINCT CASE WHEN a.day > d.day - 7 THEN user_id END), count(DISTINCT user_id)
FROM d JOIN a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""


def rating_bursts(ratings: DataFrame, before_days: int = 28, times: int = 5, min_users: int = 5) -> DataFrame:
    """Days on which at least ``times`` as many users as usual rate a movie.

    Usual is the mean of the ``before_days`` days before, and a movie needs that
    much history.  The ratings of the day stand beside those of the time before,
    so a campaign for or against a movie shows.  Users are counted, not rows:
    nobody makes a burst alone.
    """
    daily = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull())
        .groupBy("movie_id", utc_day("rated_at").alias("day"), "user_id")
        .agg(F.sum("rating").alias("s"), F.count("rating").alias("n"))
        .groupBy("movie_id", "day")
        .agg(F.count("user_id").alias("num_users"), F.sum("s").alias("s"), F.sum("n").alias("n"))
    )
    # At most one row for each day of a movie.
    movie = Window.partitionBy("movie_id")
    earlier = movie.orderBy(F.unix_date("day")).rangeBetween(-before_days, -1)
    placed = daily.select(
        "*",
        F.coalesce(F.sum("num_users").over(earlier), F.lit(0)).alias("users_before"),
        F.try_divide(F.sum("s").over(earlier), F.sum("n").over(earlier)).alias("usual_rating"),
        F.min("day").over(movie).alias("first_day"),
    )
    burst = (F.col("num_users") >= min_users) & (F.col("num_users") * before_days >= F.col("users_before") * times)
    return placed.where(burst & (F.date_diff("day", "first_day") >= before_days)).select(
        "movie_id",
        "day",
        "num_users",
        (F.col("users_before") / before_days).alias("usual_users"),
        F.try_divide("s", "n").alias("avg_rating"),
        "usual_rating",
    )


RATING_BURSTS_SQL = f"""
WITH r AS (SELECT *, {UTC_DAY_SQL} AS day FROM ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL),
d AS (SELECT movie_id, day, count(DISTINCT user_id) AS users, avg(rating) AS mean FROM r GROUP BY ALL),
f AS (SELECT movie_id, min(day) AS first_day FROM d GROUP BY movie_id),
c AS (SELECT d.* FROM d JOIN f USING (movie_id) WHERE users >= 5 AND day - first_day >= 28)
SELECT c.movie_id, c.day, users, usual, mean, (SELECT avg(rating) FROM r WHERE r.movie_id = c.movie_id AND r.day BETWEEN c.day - 28 AND c.day - 1)
FROM (SELECT c.*, coalesce((SELECT sum(users) FROM d WHERE d.movie_id = c.movie_id AND d.day BETWEEN c.day - 28 AND c.day - 1), 0) / 28 AS usual FROM c) c
WHERE users >= 5 * usual
"""


def user_year_in_review(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's year: movies rated, main genre, favourite movie, and the share of users who rated fewer.

    A movie counts once in each year, with its latest rating of the year.  Genres are
    gathered for each movie first, so the ratings meet them in one join; titles
    join the chosen movies only.  Rows are dealt to parts of bounded size before each
    step that sorts them.
    """
    known = ratings.where(F.col("rated_at").isNotNull() & F.col("movie_id").isNotNull())
    rows = ratings.count()
    rated = first_per_group(
        dealt_by(known, "user_id", "movie_id", rows=rows).withColumn("rating_year", utc_year("rated_at")),
        ["user_id", "rating_year", "movie_id"],
        [("rated_at", "desc", "last"), ("rating", "desc", "last")],
        ["rating"],
    )
    genres = genre_links(movie_genres).groupBy("movie_id").agg(F.collect_list("genre").alias("genres"))
    about = materialize(catalogue_entry(movies, ["popularity"]).join(genres, "movie_id", "full"), "movie_details")
    rated = materialize(rated.join(about.hint("shuffle_hash"), "movie_id", "left"), "rated_by_year")

    year = ["user_id", "rating_year"]
    best = first_per_group(
        dealt_by(rated.drop("genres"), "user_id", rows=rows),
        year,
        [("rating", "desc", "last"), ("popularity", "desc", "last"), ("movie_id", "asc", "last")],
        ["movie_id"],
        where=F.col("rating").isNotNull(),
        extra={"num_movies": F.count(F.lit(1)), "avg_rating": F.avg("rating")},
    )
    by_genre = dealt_by(rated.select(*year, "genres"), "user_id", rows=rows).select(*year, F.explode("genres").alias("genre"))
    by_genre = by_genre.groupBy(*year, "genre").agg(F.count(F.lit(1)).alias("n"))
    top = first_per_group(by_genre, year, [("n", "desc", "last"), ("genre", "asc", "last")], ["genre", "n"])
    users = best.join(top, year, "left").join(catalogue_entry(movies, ["title"]), "movie_id", "left")
    users = materialize(users, "user_years")
    everyone = F.broadcast(users.groupBy("rating_year").agg(F.count(F.lit(1)).alias("users")))  # one row a year
    return (
        count_below(users, ["rating_year"], "num_movies", 1000, "less_active")
        .join(everyone, "rating_year")
        .select(
            *year,
            "num_movies",
            "avg_rating",
            F.col("genre").alias("top_genre"),
            F.col("n").alias("top_genre_movies"),
            F.col("movie_id").alias("best_movie_id"),
            F.col("title").alias("best_title"),
            (F.col("less_active") / F.col("users")).alias("less_active_share"),
        )
    )


USER_YEAR_IN_REVIEW_SQL = f"""
WITH r AS (SELECT user_id, CAST(year({UTC_DAY_SQL}) AS INTEGER) AS y, movie_id, rating, rated_at
           FROM ratings WHERE movie_id IS NOT NULL AND rated_at IS NOT NULL),
m AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY user_id, y, movie_id ORDER BY rated_at DESC, rating DESC NULLS LAST) = 1),
n AS (SELECT user_id, y, count(*) AS num, avg(rating) AS mean FROM m GROUP BY ALL),
g AS (SELECT user_id, y, genre, count(*) AS num FROM m JOIN {LINKS_SQL} l USING (movie_id) GROUP BY user_id, y, genre
      QUALIFY row_number() OVER (PARTITION BY user_id, y ORDER BY num DESC, genre) = 1),
b AS (SELECT user_id, y, movie_id, title FROM m LEFT JOIN {CATALOGUE_ENTRY_SQL} c USING (movie_id) WHERE rating IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, y ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id) = 1)
SELECT user_id, y, n.num, n.mean, g.genre, g.num, b.movie_id, b.title,
       (rank() OVER (PARTITION BY y ORDER BY n.num) - 1) / count(*) OVER (PARTITION BY y)
FROM n LEFT JOIN g USING (user_id, y) LEFT JOIN b USING (user_id, y)
"""


def genre_movie_ranking(ratings: DataFrame, movie_genres: DataFrame, movies: DataFrame, prior: int = 25) -> DataFrame:
    """Every rated movie of each genre, best first.

    A movie's score is its mean rating with ``prior`` further ratings at the
    overall mean, so a few top marks do not beat thousands of good ones.
    A user counts once for each movie, with the latest rating.
    """
    current = current_rating_per_user_movie(ratings).where(F.col("rating").isNotNull())
    rated = materialize(current.groupBy("movie_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")), "rated_movies")
    overall = rated.agg(F.sum("s") / F.sum("n")).scalar()
    score = (F.col("s") + prior * overall) / (F.col("n") + prior)
    # Ranks count smaller values, so the best score becomes the smallest.
    scored = rated.select("movie_id", F.col("n").alias("num_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"), (-score).alias("below"))
    scored = scored.join(catalogue_entry(movies, ["title"]), "movie_id", "left")
    linked = materialize(scored.join(genre_links(movie_genres), "movie_id"), "scored_links")
    return count_below(linked, ["genre"], "below", 0.01, "better").select(
        "genre", (F.col("better") + 1).alias("rank"), "movie_id", "title", "num_ratings", "avg_rating", (-F.col("below")).alias("score")
    )


GENRE_MOVIE_RANKING_SQL = f"""
WITH c AS (SELECT user_id, movie_id, rating FROM ratings WHERE movie_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC NULLS LAST) = 1),
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean,
             (sum(rating) + 25 * (SELECT sum(rating) / count(rating) FROM c)) / (count(*) + 25) AS score
      FROM c WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, rank() OVER (PARTITION BY genre ORDER BY score DESC), movie_id, title, n, mean, score
FROM s JOIN {LINKS_SQL} l USING (movie_id) LEFT JOIN {CATALOGUE_ENTRY_SQL} e USING (movie_id)
"""
