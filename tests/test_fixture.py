"""Golden answers on the hand-made tables, at one and at seven partitions."""

from __future__ import annotations

import pytest

from reelstat.plans import headline
from reelstat.operators.joins import broadcast_join, repartition_join
from tests.fixture_tables import tables


@pytest.fixture(params=[1, 7], ids=["1part", "7parts"])
def fx(spark, request):
    return tables(spark, request.param)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_profit_per_year_keeps_ties(fx):
    movies, _, _ = fx
    got = sorted(rows(headline.top_profit_per_year(movies)))
    assert got == [
        (2000, 1, "Alpha, Part One", 200.0),
        (2000, 2, "Beta", 200.0),
        (2005, 4, "Delta", 299900.0),
        (2019, 7, "Eta", -75.0),
    ]


def test_top_profit_single_lowest_id_newest_first(fx):
    movies, _, _ = fx
    got = rows(headline.top_profit_per_year_single(movies))
    assert [(r[0], r[1]) for r in got] == [(2019, 7), (2005, 4), (2000, 1)]


def test_high_rater_share_excludes_mean_of_exactly_three(fx):
    _, _, ratings = fx
    assert rows(headline.high_rater_share(ratings)) == [(2, 5, 0.4, 40.0)]


def test_genre_summary_is_mean_of_movie_means(fx):
    _, genres, ratings = fx
    got = sorted(rows(headline.genre_rating_summary(ratings, genres)))
    assert got == [("Action", 4, 3.625), ("Docu-Drama", 1, 3.0), ("Drama", 4, 2.875)]


def test_summary_length_contains_and_exact(fx):
    movies, genres, _ = fx
    got = {p: round(v, 9) for p, v in rows(headline.summary_length_by_period(movies, genres))}
    assert got == {"2000-2004": round(7 / 3, 9), "2005-2009": 1.0, "2015-2019": 4.0}
    got = {p: round(v, 9) for p, v in rows(headline.summary_length_by_period_exact(movies, genres))}
    assert got == {"2000-2004": round(8 / 3, 9), "2005-2009": 1.0}


def test_top_reviewer_tie_goes_to_smallest_user(fx):
    movies, genres, ratings = fx
    got = sorted(rows(headline.top_reviewer_per_genre(ratings, genres, movies)))
    assert got == [("Action", 10, 2), ("Docu-Drama", 30, 1), ("Drama", 10, 4)]


def test_best_worst_prefers_popular_movie_on_both_sides(fx):
    movies, genres, ratings = fx
    got = rows(headline.top_reviewer_best_worst(ratings, genres, movies))
    assert got == [
        ("Action", 10, 2, 2, "Beta", 5.0, 2, "Beta", 5.0),
        ("Docu-Drama", 30, 1, 7, "Eta", 3.0, 7, "Eta", 3.0),
        ("Drama", 10, 4, 2, "Beta", 5.0, 4, "Delta", 1.0),
    ]


def test_favourite_counts_uncatalogued_movies(fx):
    movies, genres, ratings = fx
    got = rows(headline.top_reviewer_favourite(ratings, genres, movies))
    assert got == [
        ("Action", 20, 3, 1, "Alpha, Part One", 4.0),
        ("Docu-Drama", 30, 1, 7, "Eta", 3.0),
        ("Drama", 10, 4, 2, "Beta", 5.0),
    ]


def test_join_strategies_agree_on_many_to_many(fx):
    _, genres, ratings = fx
    b = broadcast_join(ratings, genres, "movie_id")
    r = repartition_join(ratings, genres, "movie_id")
    assert b.count() == 15
    assert sorted(rows(b)) == sorted(rows(r))
    # Keying ratings by their first field instead of the movie id matches once.
    by_user = ratings.withColumnRenamed("movie_id", "rated_movie").withColumnRenamed("user_id", "movie_id")
    assert broadcast_join(by_user, genres, "movie_id").count() == 1


def test_duplicate_genre_row_changes_contains_weight_not_summary(spark):
    movies, genres, ratings = tables(spark)
    extra = genres.unionByName(spark.createDataFrame([(1, "Drama")], genres.schema))
    assert sorted(rows(headline.genre_rating_summary(ratings, extra))) == sorted(
        rows(headline.genre_rating_summary(ratings, genres))
    )
    got = dict(rows(headline.summary_length_by_period(movies, extra)))
    assert got["2000-2004"] == pytest.approx(2.5)


def test_empty_ratings(spark):
    movies, genres, ratings = tables(spark)
    empty = ratings.limit(0)
    assert rows(headline.high_rater_share(empty)) == [(0, 0, None, None)]
    assert headline.genre_rating_summary(empty, genres).count() == 0
    assert headline.top_reviewer_best_worst(empty, genres, movies).count() == 0


def test_equal_rating_and_popularity_goes_to_lower_movie_id(spark):
    from reelstat import schemas

    # Made-up movies 11 and 12 tie on rating and popularity for user 1.
    movies = spark.createDataFrame(
        [(11, "Twin B", None, "2001-01-01", 1.0, 1, 2, 5.0), (12, "Twin A", None, "2001-01-01", 1.0, 1, 2, 5.0)],
        schemas.MOVIES,
    )
    genres = spark.createDataFrame([(11, "Drama"), (12, "Drama")], schemas.MOVIE_GENRES)
    ratings = spark.createDataFrame([(1, 12, 4.0, 1), (1, 11, 4.0, 2)], schemas.RATINGS)
    (row,) = rows(headline.top_reviewer_best_worst(ratings, genres, movies))
    assert row[3] == 11 and row[6] == 11


def test_winner_without_rated_candidates_gets_null_picks(spark):
    from reelstat import schemas

    # Made-up rows: user 1 leads Horror with two null ratings; user 2 rates once.
    movies = spark.createDataFrame(
        [(1, "One", None, "2001-01-01", 1.0, 1, 2, 1.0), (2, "Two", None, "2001-01-01", 1.0, 1, 2, 2.0)],
        schemas.MOVIES,
    )
    genres = spark.createDataFrame([(1, "Horror"), (2, "Horror")], schemas.MOVIE_GENRES)
    ratings = spark.createDataFrame([(1, 1, None, 1), (1, 2, None, 2), (2, 2, 4.0, 3)], schemas.RATINGS)
    assert rows(headline.top_reviewer_best_worst(ratings, genres, movies)) == [
        ("Horror", 1, 2, None, None, None, None, None, None)
    ]


def test_favourite_skips_top_counter_without_catalogued_movie(spark):
    from reelstat import schemas

    # Made-up rows: user 1 rates the uncatalogued movie 9 three times; user 2
    # rates catalogued movie 1 twice, so user 2's rating is the favourite.
    movies = spark.createDataFrame([(1, "One", None, "2001-01-01", 1.0, 1, 2, 1.0)], schemas.MOVIES)
    genres = spark.createDataFrame([(1, "Drama"), (9, "Drama")], schemas.MOVIE_GENRES)
    ratings = spark.createDataFrame(
        [(1, 9, 5.0, 1), (1, 9, 5.0, 2), (1, 9, 4.0, 3), (2, 1, 3.0, 4), (2, 1, 3.5, 5)], schemas.RATINGS
    )
    assert rows(headline.top_reviewer_favourite(ratings, genres, movies)) == [("Drama", 2, 2, 1, "One", 3.5)]
