"""SQL text over named views, positional tables and plain CSV scans."""

from __future__ import annotations

import pytest

from reelstat import schemas
from reelstat.functions import register_functions
from reelstat.functions.sql_functions import register_views
from reelstat.plans import headline, ingest
from reelstat.sources import conform, csv_io, read_positional_parquet, read_table
from tests.conftest import normalise


def test_sql_over_views_with_period_function(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    genres = read_table(spark, small_dir, "movie_genres")
    register_views(spark, movies=movies, movie_genres=genres)
    register_functions(spark)
    got = spark.sql(
        """
        SELECT period, avg(words) AS avg_words FROM (
            SELECT period_label(year(m.d)) AS period,
                   CASE WHEN m.summary IS NULL OR length(m.summary) = 0 THEN 0
                        ELSE length(m.summary) - length(replace(m.summary, ' ', '')) + 1 END AS words
            FROM (SELECT *, CASE WHEN substr(release_date, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
                                 THEN try_to_date(substr(release_date, 1, 10), 'yyyy-MM-dd') END AS d
                  FROM movies) m
            JOIN movie_genres g ON m.movie_id = g.movie_id
            WHERE g.genre LIKE '%Drama%' AND year(m.d) BETWEEN 2000 AND 2019) t
        GROUP BY period
        """
    )
    assert normalise(got.collect()) == normalise(headline.summary_length_by_period(movies, genres).collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan


def test_positional_parquet_conforms_to_typed_ratings(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "rating_lines")
    ingest.ratings_csv_to_parquet(spark, lines, f"{scratch}/text", f"{scratch}/q")
    typed = read_positional_parquet(spark, f"{scratch}/text", "ratings")
    assert typed.schema == schemas.RATINGS
    assert normalise(typed.collect()) == normalise(
        ingest.conform_ratings_text(spark.read.parquet(f"{scratch}/text")).collect()
    )
    with pytest.raises(Exception):
        read_positional_parquet(spark, f"{scratch}/text", "ratings", strict=True).collect()


def test_plain_and_inferred_csv_scans(spark, small_dir, scratch):
    ratings = read_table(spark, small_dir, "ratings").where("rating IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL")
    ratings.write.options(header="false").csv(f"{scratch}/ratings_csv")
    plain = csv_io.read_csv(spark, f"{scratch}/ratings_csv", schemas.RATINGS, quoted=False)
    assert normalise(plain.collect()) == normalise(ratings.collect())
    inferred = csv_io.read_csv_inferred(spark, f"{scratch}/ratings_csv")
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "int", "double", "int"]
    assert normalise(conform(inferred, schemas.RATINGS).collect()) == normalise(ratings.collect())
