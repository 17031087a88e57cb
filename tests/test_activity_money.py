"""Made-up bursts, audiences, spellings and budgets with known answers, and held-out revenue."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.operators.running import count_below
from reelstat.plans import activity, catalogue, money
from reelstat.sources import read_table

DAY = 86400


def test_one_user_makes_no_burst(spark):
    quiet = [(u, 1, 3.0, d * DAY) for u, d in ((1, 0), (2, 20), (3, 39))]
    crowd = [(100 + u, 1, 5.0, 40 * DAY + u) for u in range(6)]
    alone = [(7, 2, 1.0, 0)] + [(7, 2, 1.0, 40 * DAY + i) for i in range(50)]
    young = [(200 + u, 3, 5.0, 40 * DAY) for u in range(9)]
    got = activity.rating_bursts(spark.createDataFrame(quiet + crowd + alone + young, schemas.RATINGS)).collect()
    assert [tuple(r) for r in got] == [(1, datetime.date(1970, 2, 10), 6, 2 / 28, 5.0, 3.0)]


def test_audience_counts_a_returning_user_once(spark):
    rows = [(1, 1, 4.0, d * DAY) for d in (0, 3, 40)] + [(2, 1, None, 6 * DAY), (2, None, 1.0, 6 * DAY + 5), (3, 1, 1.0, None)]
    got = activity.active_raters_by_day(spark.createDataFrame(rows, schemas.RATINGS)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 1), (1, 1, 1), (1, 2, 2), (1, 1, 1)]


def test_counts_below_do_not_depend_on_block_width(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), rng.randrange(-40, 40) / 4) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v double")
    want = sorted((k, v, sum(a == k and b < v for a, b in rows)) for k, v in rows)
    for width in (0.1, 3, 1000):
        assert sorted((r.k, r.v, r.n) for r in count_below(df, ["k"], "v", width, "n").collect()) == want


def test_genres_are_spelt_one_way(spark):
    rows = [(1, "Drama"), (1, " drama\t"), (2, "Drama"), (2, "Docu-Drama"), (3, "sci  fi"), (3, "SCI  FI"), (4, " "), (4, None), (5, "")]
    cleaned = catalogue.movie_genres_cleaned(spark.createDataFrame(rows, schemas.MOVIE_GENRES))
    want = [(1, "Drama", 2), (2, "Docu-Drama", 1), (2, "Drama", 1), (3, "SCI  FI", 2)]
    assert sorted(tuple(r) for r in cleaned.collect()) == want
    again = catalogue.movie_genres_cleaned(cleaned.select("movie_id", "genre"))
    assert sorted((r.movie_id, r.genre) for r in again.collect()) == [w[:2] for w in want]


def test_revenue_of_held_out_movies(spark, medium_dir):
    movies = catalogue.catalogue_one_row_per_movie(read_table(spark, medium_dir, "movies")).where((F.col("cost") > 0) & (F.col("revenue") > 0))
    held_out = F.pmod(F.xxhash64("movie_id"), F.lit(5)) == 0
    guessed = {r.movie_id: math.log(r.expected_revenue) for r in money.predict_revenue(movies.where(~held_out), movies.where(held_out)).collect()}
    logs = {r.movie_id: math.log(r.revenue) for r in movies.collect()}
    mean = sum(v for k, v in logs.items() if k not in guessed) / (len(logs) - len(guessed))
    squares = lambda guess: sum((logs[k] - guess(k)) ** 2 for k in guessed)
    assert len(guessed) > 50
    assert math.sqrt(squares(guessed.get)) <= 0.9 * math.sqrt(squares(lambda k: mean))


def test_every_budget_without_revenue_gets_an_estimate(spark):
    """Also with odd values in other columns, one or no movie to learn from, and repeated rows."""
    nan = float("nan")
    asked = [(1, None, None, "TBA", nan, 5, None, nan), (2, None, None, None, None, 10**15, 0, -3.0), (2, None, None, None, None, 10**15, 0, -3.0)]
    other = [(3, None, None, "2001-01-01", 90.0, 0, None, 1.0), (4, None, None, "2001-01-01", 90.0, None, 7, 1.0)]
    taught = [(5, None, None, "2001-01-01", 90.0, 100, 300, 1.0)]
    run = lambda rows: sorted(tuple(r) for r in money.expected_revenue(spark.createDataFrame(rows, schemas.MOVIES)).collect())
    assert run(asked + other) == [(1, None), (2, None)]
    got = run(asked + other + taught)
    assert [m for m, _ in got] == [1, 2] and all(abs(v - 300) < 1e-6 for _, v in got)
    assert run([]) == []
