"""Join strategies agree; plans have the intended shape."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from reelstat.operators.joins import broadcast_join, cogroup_chunks, dealt_by, explode_pairs, repartition_join
from reelstat.plans import genres, headline, jobs
from reelstat.plans import ratings as rating_plans
from reelstat.sources import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairs(df):
    return collections.Counter(tuple(r) for r in df.select("user_id", "movie_id", "rating", "rated_at", "genre").collect())


def test_broadcast_repartition_and_chunked_expand_agree(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    g = read_table(spark, small_dir, "movie_genres")
    want = pairs(genres.broadcast_join_ratings_genres(r, g))
    assert pairs(genres.repartition_join_ratings_genres(r, g)) == want
    # Tiny chunks force hot movies over many chunk rows.
    assert pairs(genres.ratings_genres_pair_expand_chunked(r, g, chunk_rows=7)) == want


def test_chunks_are_bounded_and_complete(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    g = read_table(spark, small_dir, "movie_genres")
    c = cogroup_chunks(r, g, "movie_id", ["user_id", "rating", "rated_at"], "genre", "ratings", "genres", chunk_rows=50)
    sizes = [row[0] for row in c.select(F.size("ratings")).collect()]
    assert max(sizes) <= 200
    n_ratings = r.where(F.col("movie_id").isNotNull()).count()
    assert sum(sizes) == n_ratings
    ids = {row[0] for row in c.select("movie_id").distinct().collect()}
    want = {row[0] for row in r.select("movie_id").union(g.select("movie_id")).where("movie_id is not null").distinct().collect()}
    assert ids == want
    one = explode_pairs(c, "ratings", "genres").count()
    assert one == r.join(g, "movie_id").count()


def test_broadcast_join_plans(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    g = read_table(spark, small_dir, "movie_genres")
    b = broadcast_join(r, g, "movie_id")
    b.collect()
    assert "BroadcastHashJoin" in plan_text(b)
    m = repartition_join(r, g, "movie_id")
    m.collect()
    text = plan_text(m)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    # Over its bound the call fails and names the other join.
    with pytest.raises(ValueError, match="repartition_join"):
        broadcast_join(r, g, "movie_id", max_rows=10)
    # Left columns come first whichever side is copied.
    assert broadcast_join(r, g, "movie_id", side="left").columns == b.columns


def test_chunks_do_not_depend_on_partitioning(spark, small_dir):
    r = read_table(spark, small_dir, "ratings").where("movie_id = 2")
    g = read_table(spark, small_dir, "movie_genres")
    chunks = lambda df: sorted(map(str, cogroup_chunks(df, g, "movie_id", ["user_id", "rating", "rated_at"], "genre", chunk_rows=50).where("movie_id = 2").collect()))
    assert chunks(r) == chunks(r.repartition(7))


def test_headline_plans_stay_in_the_jvm(spark, small_dir):
    for name in [
        "top_profit_per_year",
        "high_rater_share",
        "genre_rating_summary",
        "summary_length_by_period",
        "top_reviewer_best_worst",
        "top_reviewer_favourite",
        "movies_csv_ingest",
    ]:
        df = getattr(jobs, name)(spark, small_dir)
        df.collect()
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_scans_are_pruned_and_filtered(spark, small_dir):
    movies = read_table(spark, small_dir, "movies")
    df = headline.top_profit_per_year(movies)
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    # The summary and runtime columns are never read; money filters reach the scan.
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("summary" not in s and "runtime" not in s for s in scan)
    assert "IsNotNull(cost)" in text or "isnotnull(cost" in text.lower()


def test_partition_count_does_not_change_answers(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    g = read_table(spark, small_dir, "movie_genres")
    m = read_table(spark, small_dir, "movies")

    def run(parts):
        rr, gg, mm = r.repartition(parts), g.repartition(parts), m.repartition(parts)
        return [
            sorted(map(tuple, headline.high_rater_share(rr).collect())),
            sorted(map(tuple, headline.genre_rating_summary(rr, gg).select("genre", "num_movies", F.round("avg_rating", 9)).collect())),
            sorted(map(tuple, headline.top_reviewer_best_worst(rr, gg, mm).collect())),
            sorted(map(tuple, headline.top_reviewer_favourite(rr, gg, mm).collect())),
            sorted(map(tuple, headline.top_profit_per_year_single(mm).collect())),
        ]

    assert run(1) == run(7)


def test_salted_repartition_join_spreads_hot_keys(spark, small_dir):
    from reelstat.operators.joins import hot_keys

    r = read_table(spark, small_dir, "ratings")
    g = read_table(spark, small_dir, "movie_genres")
    hot = {row[0] for row in hot_keys(r, ["movie_id"], 0.01).collect()}
    counts = dict(r.where("movie_id IS NOT NULL").groupBy("movie_id").count().collect())
    total = sum(counts.values())
    assert hot == {m for m, c in counts.items() if c >= 0.01 * total} and hot
    salted = repartition_join(r, g, "movie_id", salt_hot_keys=True, salt_buckets=5)
    assert pairs(salted) == pairs(repartition_join(r, g, "movie_id"))
    salted.collect()
    text = plan_text(salted)
    assert "SortMergeJoin" in text
    assert pairs(repartition_join(r, g, "movie_id", salt_hot_keys=True, bucket_rows=20)) == pairs(salted)


def test_hot_movie_is_split_over_tasks(spark):
    # Made-up tables: half of the ratings are of movie 1, movies from 40 on are not in the catalogue.
    n = 60_000
    ratings = spark.range(0, n, 1, 12).select(
        (F.col("id") % 5000).alias("user_id"),
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 60).cast("long").alias("movie_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"),
        F.xxhash64("id").alias("rated_at"),
    )
    movies = spark.range(2, 40).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"), F.lit(1.0).alias("popularity"))
    hot = spark.range(1, 2).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"), F.lit(1.0).alias("popularity"))
    links = spark.range(1, 40).select(F.col("id").alias("movie_id"), F.lit("Drama").alias("genre"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # a single map task could not be split
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        full = movies.union(hot)
        one_each = ratings.withColumn("user_id", F.col("rated_at"))  # ratings of one pair count once there
        results = {
            "top reviewer": (headline.top_reviewer_per_genre(ratings, links, full), 1),
            "favourite": (headline.top_reviewer_favourite(one_each, links, full), 1),
            "enriched": (genres.ratings_enriched(ratings, links, full), ratings.where("movie_id BETWEEN 1 AND 39").count()),
            "uncatalogued": (rating_plans.uncatalogued_ratings(ratings, movies), ratings.where("movie_id NOT BETWEEN 2 AND 39").count()),
            "chunks": (genres.ratings_genres_pair_expand_chunked(ratings, links, chunk_rows=1000), ratings.where("movie_id BETWEEN 1 AND 39").count()),
        }
        for name, (df, count) in results.items():
            assert len(df.collect()) == count, name
            if name != "chunks":
                assert "skew=true" in plan_text(df), name
        # Dealt by chunk, the hot movie's lists lie in several partitions without any splitting.
        chunks = genres.ratings_genres_cogroup_chunked(ratings, links, chunk_rows=1000).where("movie_id = 1")
        assert chunks.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_reviewer_per_genre,
        jobs.user_genre_rating_counts,
        jobs.ratings_enriched,
        jobs.user_favourite_genre,
        jobs.approx_distinct_raters_per_genre,
        jobs.user_genre_drift,
    ],
)
def test_ratings_meet_links_unsorted(spark, small_dir, job):
    """No task sorts or holds the ratings that it joins to genres."""
    text = plan_text(job(spark, small_dir))
    assert "ShuffledHashJoin" in text


@pytest.mark.parametrize(
    "job",
    [
        jobs.top_reviewer_per_genre,
        jobs.user_genre_rating_counts,
        jobs.user_favourite_genre,
        jobs.user_genre_drift,
    ],
)
def test_genres_are_counted_by_user(spark, small_dir, job):
    """Rows are dealt by user before counting, so a task's counts are few."""
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L?, \d+\)", plan_text(job(spark, small_dir)))


def test_more_rows_make_more_partitions(spark):
    dealt = dealt_by(spark.range(1000), "id", rows=1000, part_rows=10)
    assert dealt.rdd.getNumPartitions() == 100


def test_sessions_are_found_once(spark, small_dir):
    """Both branches of the result read the written sessions, not the ratings again."""
    assert "ratings.parquet" not in plan_text(jobs.user_activity_sessions(spark, small_dir))
