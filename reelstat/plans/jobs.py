"""Standalone jobs: read the inputs from a data directory, run one query.

Every job has the signature ``job(spark, data_dir, fmt="parquet")`` where
``data_dir`` holds one ``<table>.parquet`` or ``<table>.csv`` entry per input
table, read with the fixed typed schema.  Jobs return a lazy DataFrame; the
caller chooses the action (write, collect, count).  Jobs that write take the
shared work folder from the session (``reelstat.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat import schemas
from reelstat.plans import catalogue as catalogue_plans
from reelstat.plans import genres as genre_plans
from reelstat.plans import activity, deliveries, headline, ingest, money, profiles, raters
from reelstat.plans import models as model_plans
from reelstat.plans import ratings as rating_plans
from reelstat.functions import register_functions
from reelstat.session import new_run_dir
from reelstat.sources import read_table, table_path
from reelstat.streaming import aggregates as stream_aggs
from reelstat.streaming import ingest as stream_ingest
from reelstat.streaming import sources as stream_sources


def _t(spark: SparkSession, data_dir: str, fmt: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n, fmt) for n in names]


# Headline analyses -----------------------------------------------------------


def top_profit_per_year(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return headline.top_profit_per_year(movies)


def top_profit_per_year_single(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return headline.top_profit_per_year_single(movies)


def high_rater_share(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return headline.high_rater_share(ratings)


def genre_rating_summary(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return headline.genre_rating_summary(ratings, genres)


def summary_length_by_period(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    movies, genres = _t(spark, data_dir, fmt, "movies", "movie_genres")
    return headline.summary_length_by_period(movies, genres)


def summary_length_by_period_exact(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    movies, genres = _t(spark, data_dir, fmt, "movies", "movie_genres")
    return headline.summary_length_by_period_exact(movies, genres)


def top_reviewer_per_genre(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return headline.top_reviewer_per_genre(ratings, genres, movies)


def top_reviewer_best_worst(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return headline.top_reviewer_best_worst(ratings, genres, movies)


def top_reviewer_favourite(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return headline.top_reviewer_favourite(ratings, genres, movies)


def top_reviewer_ratings(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return headline.top_reviewer_ratings(ratings, genres, movies)


# Catalogue and genre bridge --------------------------------------------------


def movie_financials(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.movie_financials(movies)


def valid_financial_movies(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.valid_financial_movies(movies)


def movies_released_between(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.movies_released_between(movies)


def genre_exact_filter(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (genres,) = _t(spark, data_dir, fmt, "movie_genres")
    return catalogue_plans.genre_exact_filter(genres)


def genre_contains_filter(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (genres,) = _t(spark, data_dir, fmt, "movie_genres")
    return catalogue_plans.genre_contains_filter(genres)


def summary_word_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.summary_word_counts(movies)


def release_periods(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Period labels of the catalogue; also registers ``period_label(year)``
    for SQL text in this session."""
    (movies,) = _t(spark, data_dir, fmt, "movies")
    register_functions(spark)
    return catalogue_plans.release_periods(movies)


def catalogue_one_row_per_movie(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.catalogue_one_row_per_movie(movies)


def movies_sorted_by_release(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.movies_sorted_by_release(movies)


def most_popular_movies(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    return catalogue_plans.most_popular_movies(movies)


def genres_by_movie(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (genres,) = _t(spark, data_dir, fmt, "movie_genres")
    return catalogue_plans.genres_by_movie(genres)


# Rating statistics -----------------------------------------------------------


def generous_raters(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.generous_raters(ratings)


def movie_rating_stats(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.movie_rating_stats(ratings)


def user_rating_stats(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.user_rating_stats(ratings)


def global_rating_mean(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.global_rating_mean(ratings)


def ratings_distinct_rows(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.ratings_distinct_rows(ratings)


def ratings_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.ratings_counts(ratings)


def daily_rating_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.daily_rating_counts(ratings)


def current_rating_per_user_movie(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.current_rating_per_user_movie(ratings)


def most_rated_movies(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, movies = _t(spark, data_dir, fmt, "ratings", "movies")
    return rating_plans.most_rated_movies(ratings, movies)


def uncatalogued_ratings(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, movies = _t(spark, data_dir, fmt, "ratings", "movies")
    return rating_plans.uncatalogued_ratings(ratings, movies)


def movie_rating_trend(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.movie_rating_trend(ratings)


def user_activity_sessions(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.user_activity_sessions(ratings)


def rater_agreement(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.rater_agreement(ratings)


def rating_value_drift(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.rating_value_drift(ratings)


def heavy_hitter_movies(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return rating_plans.heavy_hitter_movies(ratings)


# Genre-level analyses and joins ----------------------------------------------


def ratings_with_history(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return raters.ratings_with_history(*_t(spark, data_dir, fmt, "ratings"))


def rater_retention(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return raters.rater_retention(*_t(spark, data_dir, fmt, "ratings"))


def genre_words(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return profiles.genre_words(*_t(spark, data_dir, fmt, "movies", "movie_genres"))


def release_month_profile(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return profiles.release_month_profile(*_t(spark, data_dir, fmt, "movies"))


def active_raters_by_day(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return activity.active_raters_by_day(*_t(spark, data_dir, fmt, "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return activity.rating_bursts(*_t(spark, data_dir, fmt, "ratings"))


def user_year_in_review(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return activity.user_year_in_review(*_t(spark, data_dir, fmt, "ratings", "movie_genres", "movies"))


def genre_movie_ranking(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return activity.genre_movie_ranking(*_t(spark, data_dir, fmt, "ratings", "movie_genres", "movies"))


def movie_genres_cleaned(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return catalogue_plans.movie_genres_cleaned(*_t(spark, data_dir, fmt, "movie_genres"))


def genre_profitability(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return money.genre_profitability(*_t(spark, data_dir, fmt, "movies", "movie_genres"))


def expected_revenue(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return money.expected_revenue(*_t(spark, data_dir, fmt, "movies"))


def user_genre_rating_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.user_genre_rating_counts(ratings, genres)


def ratings_enriched(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return genre_plans.ratings_enriched(ratings, genres, movies)


def genre_rating_by_period(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return genre_plans.genre_rating_by_period(ratings, genres, movies)


def rating_distribution_by_genre(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.rating_distribution_by_genre(ratings, genres)


def genre_rating_by_rating_year(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.genre_rating_by_rating_year(ratings, genres)


def user_favourite_genre(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.user_favourite_genre(ratings, genres)


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.approx_distinct_raters_per_genre(ratings, genres)


def approx_rating_quantiles_per_genre(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.approx_rating_quantiles_per_genre(ratings, genres)


def orphan_reference_counts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return genre_plans.orphan_reference_counts(ratings, genres, movies)


def broadcast_join_ratings_genres(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.broadcast_join_ratings_genres(ratings, genres)


def repartition_join_ratings_genres(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.repartition_join_ratings_genres(ratings, genres)


def ratings_genres_tagged_union(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.ratings_genres_tagged_union(ratings, genres)


def genre_share_by_rating_year(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.genre_share_by_rating_year(ratings, genres)


def user_genre_drift(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.user_genre_drift(ratings, genres)


def popularity_rating_correlation(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres, movies = _t(spark, data_dir, fmt, "ratings", "movie_genres", "movies")
    return genre_plans.popularity_rating_correlation(ratings, genres, movies)


def ratings_genres_cogroup_chunked(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.ratings_genres_cogroup_chunked(ratings, genres)


def ratings_genres_pair_expand_chunked(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, genres = _t(spark, data_dir, fmt, "ratings", "movie_genres")
    return genre_plans.ratings_genres_pair_expand_chunked(ratings, genres)


# Ingest, conversion and export -----------------------------------------------
# Jobs that write take ``out_dir``; by default a fresh folder under the shared
# work folder named by the session (``spark.checkpoint.dir``).


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def ratings_csv_to_parquet(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    (lines,) = _t(spark, data_dir, fmt, "rating_lines")
    out = _out(spark, "ratings_csv_to_parquet", out_dir)
    return ingest.ratings_csv_to_parquet(spark, lines, f"{out}/ratings_text", f"{out}/quarantine")


def ratings_string_conform(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    """Convert the rating lines to the text table, then type that table."""
    (lines,) = _t(spark, data_dir, fmt, "rating_lines")
    out = _out(spark, "ratings_string_conform", out_dir)
    ingest.ratings_csv_to_parquet(spark, lines, f"{out}/ratings_text", f"{out}/quarantine")
    text = spark.read.schema(schemas.RATINGS_TEXT).parquet(f"{out}/ratings_text")
    return ingest.conform_ratings_text(text)


def ratings_typed_ingest(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    (lines,) = _t(spark, data_dir, fmt, "rating_lines")
    out = _out(spark, "ratings_typed_ingest", out_dir)
    return ingest.ratings_typed_ingest(spark, lines, f"{out}/ratings", f"{out}/quarantine")


def movies_csv_ingest(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    (lines,) = _t(spark, data_dir, fmt, "movie_lines")
    out = _out(spark, "movies_csv_ingest", out_dir)
    return ingest.movies_csv_ingest(spark, lines, f"{out}/movies", f"{out}/quarantine")


def catalogue_upsert(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    movies, lines = _t(spark, data_dir, fmt, "movies", "movie_lines")
    out = _out(spark, "catalogue_upsert", out_dir)
    version = ingest.new_version_name()
    return ingest.catalogue_upsert(spark, movies, lines, f"{out}/movies/{version}", f"{out}/quarantine/{version}")


def split_movie_records(spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    (lines,) = _t(spark, data_dir, fmt, "movie_lines")
    return deliveries.split_movie_records(spark, lines, f"{_out(spark, 'split_movie_records', out_dir)}/quarantine")


def catalogue_history(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return deliveries.catalogue_history(*_t(spark, data_dir, fmt, "movies", "movie_lines"))


def delivery_genre_impact(spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None) -> DataFrame:
    tables = _t(spark, data_dir, fmt, "movies", "movie_genres", "ratings", "movie_lines", "rating_lines")
    return deliveries.delivery_genre_impact(spark, *tables, _out(spark, "delivery_genre_impact", out_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    movie_lines, rating_lines = _t(spark, data_dir, fmt, "movie_lines", "rating_lines")
    return ingest.ingest_quality_report(movie_lines, rating_lines)


def catalogue_csv_roundtrip(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    (movies,) = _t(spark, data_dir, fmt, "movies")
    out = _out(spark, "catalogue_csv_roundtrip", out_dir)
    return ingest.catalogue_csv_roundtrip(spark, movies, f"{out}/movies_csv")


def ratings_by_year_export(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    out = _out(spark, "ratings_by_year_export", out_dir)
    return ingest.ratings_by_year_export(spark, ratings, f"{out}/ratings_by_year")


# Streaming --------------------------------------------------------------------
# Each job streams the ratings table (or the rating lines) as it is, processes
# everything available, stops, and returns the result the stream maintains.
# Checkpoints and outputs go to ``out_dir`` (default: a fresh folder under the
# shared work folder); rerunning with the same ``out_dir`` resumes.


def _finish(queries) -> None:
    for q in queries:
        q.awaitTermination()


def high_rater_share_stream(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    out = _out(spark, "high_rater_share_stream", out_dir)
    ratings = stream_sources.rating_stream(spark, stream_sources.exact_glob(table_path(data_dir, "ratings", fmt)))
    _finish([stream_aggs.start_user_means(ratings, out)])
    return stream_aggs.published(spark, out, stream_aggs.high_rater_share_result(spark, out), [])


def genre_rating_summary_stream(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    out = _out(spark, "genre_rating_summary_stream", out_dir)
    ratings = stream_sources.rating_stream(spark, stream_sources.exact_glob(table_path(data_dir, "ratings", fmt)))
    (genres,) = _t(spark, data_dir, fmt, "movie_genres")
    _finish([stream_aggs.start_movie_means(ratings, genres, out)])
    return stream_aggs.published(spark, out, stream_aggs.genre_rating_summary_result(spark, out, genres), ["genre"])


def top_reviewer_per_genre_stream(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    out = _out(spark, "top_reviewer_per_genre_stream", out_dir)
    ratings = stream_sources.rating_stream(spark, stream_sources.exact_glob(table_path(data_dir, "ratings", fmt)))
    genres, movies = _t(spark, data_dir, fmt, "movie_genres", "movies")
    _finish([stream_aggs.start_genre_user_counts(ratings, genres, movies, out)])
    return stream_aggs.published(spark, out, stream_aggs.top_reviewer_per_genre_result(spark, out), ["genre"])


def daily_rating_counts_stream(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    out = _out(spark, "daily_rating_counts_stream", out_dir)
    ratings = stream_sources.rating_stream(spark, stream_sources.exact_glob(table_path(data_dir, "ratings", fmt)))
    _finish([stream_aggs.start_daily_user_counts(ratings, out)])
    return stream_aggs.published(spark, out, stream_aggs.daily_rating_counts_result(spark, out), ["day"])


def movie_rating_stats_stream(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    out = _out(spark, "movie_rating_stats_stream", out_dir)
    ratings = stream_sources.rating_stream(spark, stream_sources.exact_glob(table_path(data_dir, "ratings", fmt)))
    _finish([stream_aggs.start_movie_user_stats(ratings, out)])
    return stream_aggs.published(spark, out, stream_aggs.movie_rating_stats_result(spark, out), ["movie_id"])


def rating_lines_stream_ingest(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", out_dir: str | None = None
) -> DataFrame:
    out = _out(spark, "rating_lines_stream_ingest", out_dir)
    lines = stream_sources.line_stream(spark, stream_sources.exact_glob(table_path(data_dir, "rating_lines", fmt)))
    _finish([stream_ingest.start_rating_ingest(lines, out)])
    return stream_ingest.ingested_ratings(spark, out)


# Models -----------------------------------------------------------------------


def rating_bias_model(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return model_plans.rating_bias_model(ratings)


def unseen_movie_recommendations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return model_plans.unseen_movie_recommendations(*_t(spark, data_dir, fmt, "ratings", "movies"))


def rating_prediction_factors(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, movies = _t(spark, data_dir, fmt, "ratings", "movies")
    return model_plans.rating_prediction_factors(ratings, movies)


def similar_movies(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    ratings, movies = _t(spark, data_dir, fmt, "ratings", "movies")
    return model_plans.similar_movies(ratings, movies)


def rating_prediction_error(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    (ratings,) = _t(spark, data_dir, fmt, "ratings")
    return model_plans.rating_prediction_error(ratings)
