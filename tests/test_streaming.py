"""Streams stopped and restarted part-way end with the batch answer."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.plans import headline
from reelstat.plans import ratings as rating_plans
from reelstat.sources.lines import parse_rating_lines
from reelstat.sources import read_table
from reelstat.streaming import aggregates as agg
from reelstat.streaming import ingest as stream_ingest
from reelstat.streaming import sources


def land_in_order(df, landing, start, stop):
    """Append arrival-ordered slices ``start..stop-1`` of ``df`` as files."""
    for k in range(start, stop):
        df.where(F.col("__slice") == k).drop("__slice").coalesce(1).write.mode("append").parquet(landing)


def rows(df, places=9):
    return sorted(
        tuple(round(x, places) if isinstance(x, float) else x for x in r) for r in df.collect()
    )


@pytest.fixture(scope="module")
def ratings_slices(spark, small_dir):
    r = read_table(spark, small_dir, "ratings")
    # Arrival order: table order, cut into four slices.
    ordered = r.withColumn("__pos", F.monotonically_increasing_id())
    n = ordered.count()
    return ordered.withColumn("__slice", F.floor(F.col("__pos") * 4 / F.lit(n)).cast("int")).drop("__pos").cache()


CASES = [
    ("user_means", lambda s, g, m, out, **t: agg.start_user_means(s, out, **t), lambda sp, out, g, m: agg.high_rater_share_result(sp, out),
     lambda r, g, m: headline.high_rater_share(r), []),
    ("movie_means", lambda s, g, m, out, **t: agg.start_movie_means(s, g, out, **t), lambda sp, out, g, m: agg.genre_rating_summary_result(sp, out, g),
     lambda r, g, m: headline.genre_rating_summary(r, g), ["genre"]),
    ("genre_users", lambda s, g, m, out, **t: agg.start_genre_user_counts(s, g, m, out, **t), lambda sp, out, g, m: agg.top_reviewer_per_genre_result(sp, out),
     lambda r, g, m: headline.top_reviewer_per_genre(r, g, m), ["genre"]),
    ("daily", lambda s, g, m, out, **t: agg.start_daily_user_counts(s, out, **t), lambda sp, out, g, m: agg.daily_rating_counts_result(sp, out),
     lambda r, g, m: rating_plans.daily_rating_counts(r), ["day"]),
    ("movie_stats", lambda s, g, m, out, **t: agg.start_movie_user_stats(s, out, **t), lambda sp, out, g, m: agg.movie_rating_stats_result(sp, out),
     lambda r, g, m: rating_plans.movie_rating_stats(r), ["movie_id"]),
]


@pytest.mark.parametrize("name,start,result,batch,keys", CASES, ids=[c[0] for c in CASES])
def test_stream_resumes_to_batch_answer(spark, small_dir, ratings_slices, scratch, name, start, result, batch, keys):
    g = read_table(spark, small_dir, "movie_genres")
    m = read_table(spark, small_dir, "movies")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land_in_order(ratings_slices, landing, 0, 2)
    stream = sources.rating_stream(spark, landing, max_files_per_trigger=1)
    start(stream, g, m, out).awaitTermination()
    # What the micro-batches wrote so far is the answer for the ratings so far.
    so_far = batch(ratings_slices.where("__slice < 2").drop("__slice"), g, m)
    assert rows(agg.published(spark, out, so_far, keys)) == rows(so_far)
    # Stopped here; more files arrive; a new run resumes from the checkpoint.
    land_in_order(ratings_slices, landing, 2, 4)
    stream = sources.rating_stream(spark, landing, max_files_per_trigger=1)
    start(stream, g, m, out).awaitTermination()
    want = batch(read_table(spark, small_dir, "ratings"), g, m)
    assert rows(result(spark, out, g, m)) == rows(want)
    assert rows(agg.published(spark, out, want, keys)) == rows(want)


def test_only_touched_days_are_written(spark, scratch):
    day = 86400
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up ratings: two days, then one more rating of the first.
    for arrived in ([(1, 1, 4.0, day), (1, 1, 4.0, 5 * day)], [(2, 1, 3.0, day + 9)]):
        spark.createDataFrame(arrived, schemas.RATINGS).coalesce(1).write.mode("append").parquet(landing)
        agg.start_daily_user_counts(sources.rating_stream(spark, landing), out).awaitTermination()
    written = spark.read.parquet(f"{out}/results").groupBy("batch_id").count().collect()
    assert sorted(map(tuple, written)) == [(0, 2), (1, 1)]


def test_many_keys_need_no_running_state(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up ratings: the same pair in both files, and one micro-batch written twice as after a failure.
    for arrived in ([(1, 1, 4.0, 9), (2, 1, 2.0, 5)], [(1, 1, 3.0, 7)]):
        spark.createDataFrame(arrived, schemas.RATINGS).coalesce(1).write.mode("append").parquet(landing)
        query = agg.start_movie_user_stats(sources.rating_stream(spark, landing), out)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    for name in ("changes", "complete"):
        spark.read.parquet(f"{out}/{name}/batch_id=0").drop("attempt").write.parquet(f"{out}/{name}/batch_id=0/attempt=again")
    assert [tuple(r) for r in agg.movie_rating_stats_result(spark, out).collect()] == [(1, 3, 3, 2, 3.0, 2.0, 4.0, 5, 9)]


def test_ingest_stream_resumes_without_loss_or_repeats(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "rating_lines")
    # Two deliveries a file: the lines up to 500, and the later ones under another name.
    lines = lines.withColumn("file_name", F.concat("file_name", F.when(F.col("line_no") <= 500, "").otherwise("_2")))
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    first = lines.where(F.col("line_no") <= 500)
    rest = lines.where(F.col("line_no") > 500)
    # Delivered again under new paths: the first files with more lines, which are not taken in.
    longer = first.unionByName(first.withColumn("line_no", F.col("line_no") + 1000))
    for arrived in (first, rest, None, longer):
        if arrived:
            arrived.coalesce(1).write.mode("append").parquet(landing)
        stream_ingest.start_rating_ingest(sources.line_stream(spark, landing), out).awaitTermination()
    got = collections.Counter(map(tuple, stream_ingest.ingested_ratings(spark, out).collect()))
    parsed = parse_rating_lines(lines)
    want = collections.Counter(map(tuple, parsed.where("valid").select("user_id", "movie_id", "rating", "rated_at").collect()))
    assert got == want
    quarantine = stream_ingest.quarantined_lines(spark, out)
    q_rows = collections.Counter(map(tuple, quarantine.collect()))
    bad = collections.Counter(map(tuple, parsed.where("not valid").select("file_name", "line_no", "line").collect()))
    assert q_rows == bad and max(q_rows.values(), default=1) == 1


def test_daily_watermark_keeps_rows_within_lateness(spark, scratch):
    day = 86400
    # Made-up ratings: a first file on day 100, then one 30 and one 95 days late.
    first = [(1, 1, 4.0, 100 * day + 5)]
    second = [(2, 1, 3.0, 70 * day), (3, 1, 2.0, 5 * day)]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for rows_ in (first, second):
        spark.createDataFrame(rows_, schemas.RATINGS).coalesce(1).write.mode("append").parquet(landing)
        stream = sources.rating_stream(spark, landing, max_files_per_trigger=1)
        agg.start_daily_user_counts(stream, out, lateness="60 days").awaitTermination()
    days = {r["day"].toordinal() - 719163: r["num_rows"] for r in agg.daily_rating_counts_result(spark, out).collect()}
    assert days == {100: 1, 70: 1}
