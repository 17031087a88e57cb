"""What movies cost and earn: profit by genre, and revenue estimates where it is unknown."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.functions import release_year
from reelstat.operators.filters import valid_financials
from reelstat.operators.joins import genre_links
from reelstat.plans.catalogue import CATALOGUE_ONE_ROW_PER_MOVIE_SQL, catalogue_one_row_per_movie
from reelstat.plans.sql_fragments import LINKS_SQL, RELEASE_DATE_SQL
from reelstat.session import materialize


def genre_profitability(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Per genre, what its movies cost and earned together, the profit on that, and the share that lost money.

    Large productions weigh as much as they cost, unlike in a mean of profit
    percentages.  A movie counts in full in each of its genres.
    """
    priced = valid_financials(catalogue_one_row_per_movie(movies)).select("movie_id", "cost", "revenue")
    # Whole amounts are added exactly, in any order and beyond 64 bits.
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).cast("double").alias(f"total_{c}")
    lost = F.avg((F.col("revenue") < F.col("cost")).cast("int")).alias("loss_share")
    sums = priced.join(genre_links(movie_genres), "movie_id").groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies"), total("cost"), total("revenue"), lost)
    profit = F.try_divide((F.col("total_revenue") - F.col("total_cost")) * 100, F.col("total_cost"))
    return sums.select("genre", "num_movies", "total_cost", "total_revenue", profit.alias("profit_pct"), "loss_share")


GENRE_PROFITABILITY_SQL = f"""
SELECT genre, count(*), CAST(sum(cost) AS DOUBLE) AS c, CAST(sum(revenue) AS DOUBLE) AS r,
       CASE WHEN c <> 0 THEN (r - c) * 100 / c END, avg(CASE WHEN revenue < cost THEN 1 ELSE 0 END)
FROM ({CATALOGUE_ONE_ROW_PER_MOVIE_SQL}) JOIN {LINKS_SQL} l USING (movie_id)
WHERE cost <> 0 AND revenue <> 0 AND {RELEASE_DATE_SQL} IS NOT NULL GROUP BY genre
"""


def _features() -> dict[str, Column]:
    """What the revenue model learns from.  A missing or unreadable value counts as 0 and sets its own flag."""
    cost = F.ln("cost")
    number = lambda c: F.when(~F.isnan(c) & (F.abs(c) < 1e9), F.greatest(F.col(c), F.lit(0.0)))
    optional = {"popularity": F.log1p(number("popularity")), "runtime": F.log1p(number("runtime")), "year": (release_year() - 2000) / 100}
    features = {"ln_cost": cost, "ln_cost_squared": cost * cost}
    for name, value in optional.items():
        features |= {f"f_{name}": F.coalesce(value, F.lit(0.0)), f"no_{name}": value.isNull().cast("double")}
    return features


def predict_revenue(taught: DataFrame, asked: DataFrame) -> DataFrame:
    """``movie_id`` and ``expected_revenue`` of the movies ``asked``, learned from all movies ``taught``.

    Both hold one row for each movie, with a cost above 0.  The logarithm of
    revenue is fitted by ridge regression.  Estimates stay within the revenues
    seen; without any movie to learn from they are null.
    """
    features = _features()
    inputs = lambda df, *more: df.select("movie_id", *more, *[c.alias(n) for n, c in features.items()])
    known = materialize(inputs(taught, F.ln("revenue").alias("ln_revenue")), "known_revenue")
    low, high = known.agg(F.min("ln_revenue"), F.max("ln_revenue")).first()
    if low is None:
        return asked.select("movie_id", F.lit(None).cast("double").alias("expected_revenue"))
    vector = VectorAssembler(inputCols=list(features), outputCol="features")
    ridge = LinearRegression(labelCol="ln_revenue", regParam=0.001, solver="normal")
    model = Pipeline(stages=[vector, ridge]).fit(known)
    guess = F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction")))
    return model.transform(inputs(asked)).select("movie_id", F.exp(guess).alias("expected_revenue"))


def expected_revenue(movies: DataFrame) -> DataFrame:
    """An estimate of revenue for every movie that has a budget but no known revenue."""
    budgeted = catalogue_one_row_per_movie(movies).where(F.col("cost") > 0)
    return predict_revenue(budgeted.where(F.col("revenue") > 0), budgeted.where(F.coalesce("revenue", F.lit(0)) == 0))
