"""A small hand-made catalogue, genre bridge and ratings with known answers.

All titles, summaries and ids are made up for the tests.  The rows pin ties,
boundaries, empty summaries, uncatalogued movies and large amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat import schemas

MOVIES = [
    (1, "Alpha, Part One", "one two three", "2000-01-01", 100.0, 100, 300, 9.5),
    (2, "Beta", 'say "hi",  twice', "2000-12-31", 90.0, 50, 150, 10.5),
    (3, "Gamma", None, "2004-06-15", 95.0, 0, 500, 3.0),
    (4, "Delta", "solo", "2005-01-01", 120.0, 1000000, 3000000000, 7.0),
    (5, "Epsilon", "no date here", None, 80.0, 10, 20, 1.0),
    (6, "Zeta", "too early", "1999-12-31", 85.0, 10, 1000, 2.0),
    (7, "Eta", "a loss maker indeed", "2019-03-03", 110.0, 200, 50, 4.0),
    (8, "Theta", "too late", "2020-01-01", 105.0, 10, 0, 5.0),
]

GENRES = [
    (1, "Drama"),
    (1, "Action"),
    (2, "Drama"),
    (2, "Action"),
    (3, "Drama"),
    (4, "Drama"),
    (5, "Drama"),
    (6, "Action"),
    (7, "Docu-Drama"),
    (8, "Drama"),
    (99, "Action"),
]

RATINGS = [
    (10, 1, 5.0, 1000000001),
    (10, 2, 5.0, 1000000002),
    (10, 3, 1.0, 1000000003),
    (10, 4, 1.0, 1000000004),
    (20, 1, 4.0, 1000000005),
    (20, 6, 2.5, 1000000006),
    (20, 99, 4.0, 1000000007),
    (30, 2, 2.0, 1000000008),
    (30, 7, 3.0, 1000000009),
    (40, 4, 4.5, 1000000010),
    (5, 3, 0.5, 1000000011),
]


def tables(spark: SparkSession, partitions: int = 1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(movies, movie_genres, ratings) as DataFrames with ``partitions`` each."""
    m = spark.createDataFrame(MOVIES, schemas.MOVIES).repartition(partitions)
    g = spark.createDataFrame(GENRES, schemas.MOVIE_GENRES).repartition(partitions)
    r = spark.createDataFrame(RATINGS, schemas.RATINGS).repartition(partitions)
    return m, g, r
