"""Each query against its DuckDB statement, over the small tables and over
the copy with nulls, repeats and dirty keys."""

from __future__ import annotations

import os

import pytest

from reelstat.plans import activity, catalogue, genres, headline, ingest, jobs, money, profiles, raters, ratings
from tests.conftest import duck_over, normalise

CASES = [
    ("top_profit_per_year", headline.TOP_PROFIT_PER_YEAR_SQL),
    ("top_profit_per_year_single", headline.TOP_PROFIT_PER_YEAR_SINGLE_SQL),
    ("high_rater_share", headline.HIGH_RATER_SHARE_SQL),
    ("genre_rating_summary", headline.GENRE_RATING_SUMMARY_SQL),
    ("summary_length_by_period", headline.SUMMARY_LENGTH_BY_PERIOD_SQL),
    ("summary_length_by_period_exact", headline.SUMMARY_LENGTH_BY_PERIOD_EXACT_SQL),
    ("top_reviewer_per_genre", headline.TOP_REVIEWER_PER_GENRE_SQL),
    ("top_reviewer_best_worst", headline.TOP_REVIEWER_BEST_WORST_SQL),
    ("top_reviewer_favourite", headline.TOP_REVIEWER_FAVOURITE_SQL),
    ("top_reviewer_ratings", headline.TOP_REVIEWER_RATINGS_SQL),
    ("movie_financials", catalogue.MOVIE_FINANCIALS_SQL),
    ("valid_financial_movies", catalogue.VALID_FINANCIAL_MOVIES_SQL),
    ("movies_released_between", catalogue.MOVIES_RELEASED_BETWEEN_SQL),
    ("genre_exact_filter", catalogue.GENRE_EXACT_FILTER_SQL),
    ("genre_contains_filter", catalogue.GENRE_CONTAINS_FILTER_SQL),
    ("summary_word_counts", catalogue.SUMMARY_WORD_COUNTS_SQL),
    ("release_periods", catalogue.RELEASE_PERIODS_SQL),
    ("catalogue_one_row_per_movie", catalogue.CATALOGUE_ONE_ROW_PER_MOVIE_SQL),
    ("movies_sorted_by_release", catalogue.MOVIES_SORTED_BY_RELEASE_SQL),
    ("most_popular_movies", catalogue.MOST_POPULAR_MOVIES_SQL),
    ("genres_by_movie", catalogue.GENRES_BY_MOVIE_SQL),
    ("generous_raters", ratings.GENEROUS_RATERS_SQL),
    ("movie_rating_stats", ratings.MOVIE_RATING_STATS_SQL),
    ("user_rating_stats", ratings.USER_RATING_STATS_SQL),
    ("global_rating_mean", ratings.GLOBAL_RATING_MEAN_SQL),
    ("ratings_distinct_rows", ratings.RATINGS_DISTINCT_ROWS_SQL),
    ("ratings_counts", ratings.RATINGS_COUNTS_SQL),
    ("daily_rating_counts", ratings.DAILY_RATING_COUNTS_SQL),
    ("current_rating_per_user_movie", ratings.CURRENT_RATING_PER_USER_MOVIE_SQL),
    ("most_rated_movies", ratings.MOST_RATED_MOVIES_SQL),
    ("uncatalogued_ratings", ratings.UNCATALOGUED_RATINGS_SQL),
    ("heavy_hitter_movies", ratings.HEAVY_HITTER_MOVIES_SQL),
    ("movie_rating_trend", ratings.MOVIE_RATING_TREND_SQL),
    ("user_activity_sessions", ratings.USER_ACTIVITY_SESSIONS_SQL),
    ("rater_agreement", ratings.RATER_AGREEMENT_SQL),
    ("rating_value_drift", ratings.RATING_VALUE_DRIFT_SQL),
    ("user_genre_rating_counts", genres.USER_GENRE_RATING_COUNTS_SQL),
    ("ratings_enriched", genres.RATINGS_ENRICHED_SQL),
    ("genre_rating_by_period", genres.GENRE_RATING_BY_PERIOD_SQL),
    ("rating_distribution_by_genre", genres.RATING_DISTRIBUTION_BY_GENRE_SQL),
    ("genre_rating_by_rating_year", genres.GENRE_RATING_BY_RATING_YEAR_SQL),
    ("user_favourite_genre", genres.USER_FAVOURITE_GENRE_SQL),
    ("orphan_reference_counts", genres.ORPHAN_REFERENCE_COUNTS_SQL),
    ("broadcast_join_ratings_genres", genres.BROADCAST_JOIN_RATINGS_GENRES_SQL),
    ("repartition_join_ratings_genres", genres.REPARTITION_JOIN_RATINGS_GENRES_SQL),
    ("ratings_genres_tagged_union", genres.RATINGS_GENRES_TAGGED_UNION_SQL),
    ("genre_share_by_rating_year", genres.GENRE_SHARE_BY_RATING_YEAR_SQL),
    ("user_genre_drift", genres.USER_GENRE_DRIFT_SQL),
    ("popularity_rating_correlation", genres.POPULARITY_RATING_CORRELATION_SQL),
    ("ratings_csv_to_parquet", ingest.RATINGS_CSV_TO_PARQUET_SQL),
    ("ratings_string_conform", ingest.RATINGS_STRING_CONFORM_SQL),
    ("ratings_typed_ingest", ingest.RATINGS_TYPED_INGEST_SQL),
    ("movies_csv_ingest", ingest.MOVIES_CSV_INGEST_SQL),
    ("catalogue_upsert", ingest.CATALOGUE_UPSERT_SQL),
    ("ingest_quality_report", ingest.INGEST_QUALITY_REPORT_SQL),
    ("catalogue_csv_roundtrip", ingest.CATALOGUE_CSV_ROUNDTRIP_SQL),
    ("ratings_by_year_export", ingest.RATINGS_BY_YEAR_EXPORT_SQL),
    ("ratings_with_history", raters.RATINGS_WITH_HISTORY_SQL),
    ("rater_retention", raters.RATER_RETENTION_SQL),
    ("genre_words", profiles.GENRE_WORDS_SQL),
    ("release_month_profile", profiles.RELEASE_MONTH_PROFILE_SQL),
    ("active_raters_by_day", activity.ACTIVE_RATERS_BY_DAY_SQL),
    ("rating_bursts", activity.RATING_BURSTS_SQL),
    ("user_year_in_review", activity.USER_YEAR_IN_REVIEW_SQL),
    ("genre_movie_ranking", activity.GENRE_MOVIE_RANKING_SQL),
    ("movie_genres_cleaned", catalogue.MOVIE_GENRES_CLEANED_SQL),
    ("genre_profitability", money.GENRE_PROFITABILITY_SQL),
    ("high_rater_share_stream", headline.HIGH_RATER_SHARE_SQL),
    ("genre_rating_summary_stream", headline.GENRE_RATING_SUMMARY_SQL),
    ("top_reviewer_per_genre_stream", headline.TOP_REVIEWER_PER_GENRE_SQL),
    ("daily_rating_counts_stream", ratings.DAILY_RATING_COUNTS_SQL),
    ("movie_rating_stats_stream", ratings.MOVIE_RATING_STATS_SQL),
    ("rating_lines_stream_ingest", ingest.RATINGS_TYPED_INGEST_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, test_data_dir):
    d = f"{test_data_dir}/{request.param}"
    if not os.path.isdir(d):
        pytest.skip(f"{d} not present")
    return d


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, name, sql):
    got = normalise(getattr(jobs, name)(spark, data_dir).collect())
    want = normalise(duck_over(data_dir).execute(sql).fetchall())
    assert got == want


def test_sorted_export_order(spark, small_dir):
    got = [tuple(r) for r in jobs.movies_sorted_by_release(spark, small_dir).collect()]
    want = duck_over(small_dir).execute(catalogue.MOVIES_SORTED_BY_RELEASE_SQL).fetchall()
    # Rows equal in date and id may come in any order: compare the ids in sequence.
    assert [r[0] for r in got] == [r[0] for r in want]


def test_ranked_results_come_in_rank_order(spark, small_dir):
    for job in (jobs.most_rated_movies, jobs.most_popular_movies):
        ranks = [r["rank"] for r in job(spark, small_dir).collect()]
        assert ranks == list(range(1, len(ranks) + 1))
    years = [r["release_year"] for r in jobs.top_profit_per_year_single(spark, small_dir).collect()]
    assert years == sorted(years, reverse=True)
    genres_ = [r["genre"] for r in jobs.top_reviewer_best_worst(spark, small_dir).collect()]
    assert genres_ == sorted(genres_)
