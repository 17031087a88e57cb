"""Line parsing against plain-Python parsing, and the writing jobs' laws."""

from __future__ import annotations

import collections
import csv
import io
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.plans import catalogue, ingest, jobs
from reelstat.sources import csv_io, read_table
from reelstat.sources.lines import parse_movie_lines, parse_rating_lines
from tests.conftest import normalise

INT = re.compile(r"[+-]?[0-9]+\Z")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?\Z")

# Made-up delivered lines, dirty on purpose.
RATING_LINES = [
    "1,2,4.5,1000",
    "1,2,4,1000",
    " 7 , 8 ,3.0 , 9 ",
    "1,2,4.5,1000\r",
    "1,2,4.5,1000\r\r",
    "userId,movieId,rating,timestamp",
    "",
    "1,2,NA,1000",
    "1,movie123,3.5,1000",
    "1,2,7.0,1000",
    "1,2,0,1000",
    "1,2,-1,1000",
    "1,2,0.5,1000",
    "1,2,5.0,1000",
    "1,2,5.5,1000",
    "1,2,3.5",
    "1,2,3.5,1000,x",
    "1,2,1e1,1000",
    "99999999999999999999,2,3.0,1",
    "+3,-4,2.5,5",
    '"1",2,3.0,4',
    "1,2,3.,4",
]

MOVIE_LINES = [
    '1,"Alpha, Part One",one two three,2000-01-01,100,100,300,9.5',
    '2,Beta,"say ""hi"",  twice",2000-12-31,90,50,150,10.5',
    "3,Gamma,,2004-06-15,95,0,500,3.0",
    "id,title,overview,release_date,runtime,budget,revenue,popularity",
    "4,Delta,solo,2005-01-01,120,abc,300,1.0",
    "5,Eps,x,2005-01-01,120,1.5e6,300,1.0",
    '6,Zeta,x,2005-01-01,120,"$12,000",300,1.0',
    "7,Eta,x,2005-01-01,120,n/a,300,1.0",
    "8,Theta,x,2005-01-01,120,1,300",
    "9,Iota,x,2005-01-01,120,1,300,1.0,extra",
    '10,Kappa,"unclosed quote,2005-01-01,120,1,300,1.0',
    "",
    'Second paragraph of a summary.",2012-08-21,160,1,2,5.4',
    "11, Spaced Title ,  two  spaces ,TBA,,,,",
    "12,Ünïcödé,ß,2001-05-12T00:00:00.000+02:00,1.5,-5,-6,0",
    '13,"",empty quoted title,2001-01-01,1,2,3,4.0',
    "14,x,y,2001,1,99999999999999999999,3,4.0",
]


def py_rating(line):
    if line.endswith("\r"):
        line = line[:-1]
    f = line.split(",")
    if len(f) != 4:
        return None
    f = [x.strip(" ") for x in f]
    if not (INT.match(f[0]) and INT.match(f[1]) and DEC.match(f[2]) and INT.match(f[3])):
        return None
    u, m, r, t = int(f[0]), int(f[1]), float(f[2]), int(f[3])
    if any(abs(v) >= 2**63 for v in (u, m, t)) or not 0.5 <= r <= 5.0:
        return None
    return (u, m, r, t)


def py_movie(line):
    if not re.fullmatch(",".join([r'("(?:[^"]|"")*"|[^",]*)'] * 8), line):
        return None
    (f,) = list(csv.reader(io.StringIO(line)))
    t = [x if x != "" else None for x in f]
    if t[0] is None or not INT.match(t[0]) or abs(int(t[0])) >= 2**63:
        return None
    for i in (5, 6):
        if t[i] is not None and (not INT.match(t[i]) or abs(int(t[i])) >= 2**63):
            return None
    for i in (4, 7):
        if t[i] is not None and not DEC.match(t[i]):
            return None
    def num(v, k):
        return None if v is None else k(v)

    return (int(t[0]), t[1], t[2], t[3], num(t[4], float), num(t[5], int), num(t[6], int), num(t[7], float))


def lines_df(spark, lines, name):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], schemas.LINES)


def test_rating_lines_match_plain_python(spark):
    got = parse_rating_lines(lines_df(spark, RATING_LINES, "r.csv")).orderBy("line_no").collect()
    for row, line in zip(got, RATING_LINES):
        want = py_rating(line)
        assert row["valid"] == (want is not None), line
        if want:
            assert (row["user_id"], row["movie_id"], row["rating"], row["rated_at"]) == want


def test_movie_lines_match_plain_python(spark):
    got = parse_movie_lines(lines_df(spark, MOVIE_LINES, "m.csv")).orderBy("line_no").collect()
    for row, line in zip(got, MOVIE_LINES):
        want = py_movie(line)
        assert row["valid"] == (want is not None), line
        if want:
            assert tuple(row[c] for c in schemas.MOVIE_COLUMNS) == want, line


def test_delivered_feeds_match_plain_python(spark, small_dir):
    for table, parse, py in (("rating_lines", parse_rating_lines, py_rating), ("movie_lines", parse_movie_lines, py_movie)):
        lines = read_table(spark, small_dir, table)
        raw = [r["line"] for r in lines.collect()]
        want = collections.Counter(x for x in map(py, raw) if x)
        cols = schemas.RATING_COLUMNS if table == "rating_lines" else schemas.MOVIE_COLUMNS
        got = collections.Counter(tuple(r) for r in parse(lines).where("valid").select(*cols).collect())
        assert got == want


def test_converter_keeps_text_and_refuses_existing_target(spark, scratch):
    lines = lines_df(spark, RATING_LINES, "r.csv")
    out = ingest.ratings_csv_to_parquet(spark, lines, f"{scratch}/t", f"{scratch}/q")
    want = collections.Counter(tuple(s.split(",")) for s in RATING_LINES if len(s.split(",")) == 4)
    assert collections.Counter(tuple(r) for r in out.collect()) == want
    quarantined = spark.read.parquet(f"{scratch}/q").count()
    assert out.count() + quarantined == len(RATING_LINES)
    with pytest.raises(Exception):
        ingest.ratings_csv_to_parquet(spark, lines, f"{scratch}/t", f"{scratch}/q2")
    assert not os.path.exists(f"{scratch}/q2")


def test_conform_turns_unreadable_text_into_nulls(spark):
    text = spark.createDataFrame(
        [(" 1\t", "2\r", " 4.5 ", "10"), ("userId", "movie123", "NA", ""), ("1", "2", "7.0", "3")], schemas.RATINGS_TEXT
    )
    assert [tuple(r) for r in ingest.conform_ratings_text(text).collect()] == [
        (1, 2, 4.5, 10),
        (None, None, None, None),
        (1, 2, 7.0, 3),
    ]


def test_typed_ingest_law(spark, scratch):
    lines = lines_df(spark, RATING_LINES, "r.csv")
    out = ingest.ratings_typed_ingest(spark, lines, f"{scratch}/t", f"{scratch}/q")
    q = spark.read.parquet(f"{scratch}/q")
    assert out.count() + q.count() == len(RATING_LINES)
    assert q.columns == ["file_name", "line_no", "line"]


def test_csv_round_trip_is_exact(spark, scratch):
    # Made-up catalogue rows with awkward text.
    rows = [
        (1, 'Quote "in" title, and comma', "line one\nline two", "2001-01-01", 1.5, 1, 2, 0.1),
        (2, "  spaced  ", "\ttabbed\t", "", 0.0, 0, 0, 0.0),
        (3, "", None, None, None, None, None, None),
        (4, None, "", "TBA", 1e-300, -(2**62), 2**62, 1.7976931348623157e308),
        (5, "Ünïcödé ß 漢字", "crlf\r\nend", "2001-05-12T00:00:00.000+02:00", 2.0, 3, 4, 5.0),
        (5, "Ünïcödé ß 漢字", "crlf\r\nend", "2001-05-12T00:00:00.000+02:00", 2.0, 3, 4, 5.0),
        (6, '"', '""', ",", -0.5, -1, -2, 3.25),
    ]
    movies = spark.createDataFrame(rows, schemas.MOVIES).repartition(3)
    back = ingest.catalogue_csv_roundtrip(spark, movies, f"{scratch}/csv")
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(rows)


def test_by_year_export_folders_hold_one_year(spark, small_dir, scratch):
    ratings = read_table(spark, small_dir, "ratings")
    out = ingest.ratings_by_year_export(spark, ratings, f"{scratch}/y")
    assert out.count() == ratings.count()
    years = [d for d in os.listdir(f"{scratch}/y") if d.startswith("rating_year=")]
    assert years
    for d in years:
        part = spark.read.schema(schemas.RATINGS).parquet(f"{scratch}/y/{d}")
        value = d.split("=", 1)[1]
        got = {r[0] for r in part.select(F.year(F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int")))).distinct().collect()}
        assert got == ({None} if value == "__HIVE_DEFAULT_PARTITION__" else {int(value)})


def test_upsert_rerun_changes_nothing(spark, small_dir, scratch):
    movies = read_table(spark, small_dir, "movies")
    lines = read_table(spark, small_dir, "movie_lines")
    first = ingest.catalogue_upsert(spark, movies, lines, f"{scratch}/v1", f"{scratch}/q1")
    second = ingest.catalogue_upsert(spark, first, lines, f"{scratch}/v2", f"{scratch}/q2")
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in second.collect())
    assert first.select("movie_id").distinct().count() == first.count()


def test_quality_report_law(spark, small_dir):
    rep = jobs.ingest_quality_report(spark, small_dir)
    for r in rep.collect():
        assert r["valid"] + r["invalid"] == r["lines"]
        assert r["blank"] <= r["invalid"]


def test_csv_and_parquet_inputs_agree(spark, small_dir, scratch):
    """Format parity: the catalogue queries give the same answer from CSV."""
    movies = read_table(spark, small_dir, "movies")
    csv_io.write_csv(movies, f"{scratch}/movies.csv")
    from_csv = read_table(spark, scratch, "movies", fmt="csv")
    for fn in (catalogue.movie_financials, catalogue.summary_word_counts, catalogue.catalogue_one_row_per_movie):
        assert sorted(map(tuple, fn(from_csv).collect()), key=str) == sorted(map(tuple, fn(movies).collect()), key=str)


def test_jobs_give_the_same_answer_from_csv_tables(spark, small_dir, scratch):
    """Format parity for whole jobs: the three tables exported as headerless
    CSV and read back by the jobs with ``fmt='csv'``."""
    for name in ("movies", "ratings", "movie_genres"):
        csv_io.write_csv(read_table(spark, small_dir, name), f"{scratch}/{name}.csv")
    for job in (
        jobs.top_profit_per_year,
        jobs.high_rater_share,
        jobs.genre_rating_summary,
        jobs.summary_length_by_period,
        jobs.top_reviewer_best_worst,
        jobs.top_reviewer_favourite,
    ):
        # Means of means may differ in the last bit with the summation order.
        from_csv = normalise(job(spark, scratch, fmt="csv").collect(), places=9)
        from_parquet = normalise(job(spark, small_dir).collect(), places=9)
        assert from_csv == from_parquet, job.__name__


def test_latest_catalogue_version_is_read(spark, small_dir, scratch):
    import time

    movies = read_table(spark, small_dir, "movies")
    lines = read_table(spark, small_dir, "movie_lines")
    root = f"{scratch}/catalogue"
    first = ingest.catalogue_upsert(spark, movies, lines.where("line_no <= 10"), f"{root}/{ingest.new_version_name()}", f"{scratch}/q1")
    time.sleep(0.01)
    second = ingest.catalogue_upsert(spark, first, lines, f"{root}/{ingest.new_version_name()}", f"{scratch}/q2")
    got = ingest.latest_catalogue_version(spark, root)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)


@pytest.mark.parametrize("line_break", ["\r", "\r\n", "\n"])
def test_line_breaks_in_the_first_title_lose_no_rows(spark, scratch, line_break):
    titles = [f"one{line_break}two", "three", f"four{line_break}", "", None, "six"]
    df = spark.createDataFrame([*enumerate(titles)], "movie_id long, title string").coalesce(1)
    csv_io.write_csv(df, f"{scratch}/titles")
    back = csv_io.read_csv(spark, f"{scratch}/titles", df.schema)
    assert sorted(map(tuple, back.collect())) == [*enumerate(titles)]
    assert csv_io.read_csv_inferred(spark, f"{scratch}/titles").count() == 6


def test_one_large_file_is_read_by_several_tasks(spark, scratch):
    # Titles made up for the test, many of them with line breaks, quotes and commas.
    pick = random.Random(3)
    titles = ["".join(pick.choice('ab",\n ') for _ in range(pick.randrange(1, 60))) for _ in range(4000)]
    df = spark.createDataFrame([*enumerate(titles)], "movie_id long, title string").coalesce(1)
    csv_io.write_csv(df, f"{scratch}/titles")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert spark.read.text(f"{scratch}/titles").rdd.getNumPartitions() > 5
        back = csv_io.read_csv(spark, f"{scratch}/titles", df.schema)
        assert sorted(map(tuple, back.collect())) == [*enumerate(titles)]
        inferred = csv_io.read_csv_inferred(spark, f"{scratch}/titles")
        assert inferred.dtypes == [("_c0", "int"), ("_c1", "string")] and inferred.count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quoted_numbers_are_valid(spark):
    lines = ['"15","T",s,2001-01-01,"90","1","2","3.5"', '16,T,s,,"","",,""', '"",T,s,,,,,', '"1x",T,s,,,,,', '17,T,s,,,"1.5",,']
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r.line_no: r for r in parse_movie_lines(table).collect()}
    assert [got[i].valid for i in range(5)] == [True, True, False, False, False]
    assert (got[0].movie_id, got[0].runtime, got[0].cost, got[0].revenue, got[0].popularity) == (15, 90.0, 1, 2, 3.5)
    assert (got[1].runtime, got[1].cost, got[1].popularity) == (None, None, None)
