"""Deliveries against plain-Python versions, over the small tables, the copy with odd rows, and made-up lines."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from reelstat.plans import deliveries, headline, ingest, jobs
from reelstat.schemas import MOVIE_COLUMNS
from reelstat.sources.lines import parse_movie_lines
from tests.conftest import duck_over, normalise

LINES = "file_name string, line_no bigint, line string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, test_data_dir):
    return f"{test_data_dir}/{request.param}"


def recover(rows: list[tuple[str, int, str]], valid) -> list[tuple[str, int, int]]:
    """Greedy search over all runs of invalid lines, as (file, first line, last line)."""
    files, found = defaultdict(dict), []
    for file, number, line in rows:
        files[file][number] = line
    for file, lines in files.items():
        taken = 0
        for first in sorted(lines):
            if first <= taken or valid(lines[first]):
                continue
            text, last = lines[first], first
            while (last := last + 1) in lines and not valid(lines[last]) and text.count('"') % 2:
                text += "\n" + lines[last]
                if valid(text) and text.count('"') % 2 == 0:
                    found.append((file, first, last))
                    taken = last
                    break
    return sorted(found)


def check_recovered(spark, lines, quarantine: str) -> int:
    got = deliveries.split_movie_records(spark, lines, quarantine).collect()
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    # Which texts are records is the parser's decision; every run that could be one is put to it.
    runs = set()
    by_place = {(f, n): line for f, n, line in rows}
    for f, n, line in rows:
        text = line
        runs.add(text)
        for more in range(1, 12):
            if (f, n + more) not in by_place:
                break
            text += "\n" + by_place[f, n + more]
            runs.add(text)
    judged = parse_movie_lines(spark.createDataFrame([(t,) for t in runs], "line string")).where("valid").collect()
    records = {r.line: tuple(r[c] for c in MOVIE_COLUMNS) for r in judged}
    want = recover(rows, records.__contains__)
    assert sorted((r.file_name, r.first_line_no, r.last_line_no) for r in got) == want
    for r in got:
        text = "\n".join(by_place[r.file_name, n] for n in range(r.first_line_no, r.last_line_no + 1))
        assert tuple(r[c] for c in MOVIE_COLUMNS) == records[text]
    used = {(f, n) for f, a, b in want for n in range(a, b + 1)}
    left = {(r.file_name, r.line_no, r.line) for r in spark.read.parquet(quarantine).collect()}
    assert left == {(f, n, line) for f, n, line in rows if line not in records and (f, n) not in used}
    return len(got)


def test_cut_records_are_recovered(spark, data_dir, scratch):
    check_recovered(spark, spark.read.parquet(f"{data_dir}/movie_lines.parquet"), f"{scratch}/bad")


def test_cut_records_in_random_pieces(spark, scratch, monkeypatch):
    # Lines made up for the test: records cut at every break, stray quotes, and lines that could end one record or begin another.
    monkeypatch.setattr(deliveries, "BLOCK_LINES", 3)
    pick = random.Random(9)
    kinds = ['{n},"a {n}', 'middle', 'end",2001-01-01,,,,,', 'end","x",,,,,', '{n},plain,text,,,,,', 'a "quoted" word', '', '{n},"t","s', '",,1,2,3,4']
    rows = [(f"f{f}", n, pick.choice(kinds).format(n=n)) for f in range(12) for n in range(1, 80) if pick.random() > 0.03]
    assert check_recovered(spark, spark.createDataFrame(rows, LINES).repartition(3), f"{scratch}/bad") > 20


def test_history_lists_every_version(spark, data_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "BLOCK_LINES", 50)
    con = duck_over(data_dir)
    records = defaultdict(list)
    for row in jobs.catalogue_one_row_per_movie(spark, data_dir).collect():
        records[row.movie_id].append((None, None, tuple(row)[1:]))
    delivered = ingest.typed_movie_records(spark.read.parquet(f"{data_dir}/movie_lines.parquet")).collect()
    for row in sorted(delivered, key=lambda r: (r.file_name, r.line_no)):
        records[row.movie_id].append((row.file_name, row.line_no, tuple(row)[3:]))
    want = []
    for movie, found in records.items():
        kept = [r for i, r in enumerate(found) if not i or r[2] != found[i - 1][2]]
        for i, (file, line, values) in enumerate(kept):
            changed = [c for c, a, b in zip(MOVIE_COLUMNS[1:], values, kept[i - 1][2], strict=True) if a != b] if i else []
            want.append((movie, i + 1, file, line, *values, changed, i == len(kept) - 1))
    got = jobs.catalogue_history(spark, data_dir).collect()
    assert normalise(got) == normalise(want)
    current = [(r.movie_id, *tuple(r)[4:11]) for r in got if r.is_current]
    assert normalise(current) == normalise(con.execute(ingest.CATALOGUE_UPSERT_SQL).fetchall())


def test_delivery_changes_genres(spark, data_dir, scratch):
    con = duck_over(data_dir)
    ask = lambda: [{r[0]: r[1:] for r in con.execute(sql).fetchall()} for sql in (headline.GENRE_RATING_SUMMARY_SQL, headline.TOP_REVIEWER_PER_GENRE_SQL)]
    before = ask()
    con.execute(f"CREATE TABLE new_movies AS {ingest.CATALOGUE_UPSERT_SQL}")
    con.execute(f"CREATE TABLE new_ratings AS SELECT user_id, movie_id, rating, rated_at FROM ratings UNION ALL {ingest.RATINGS_TYPED_INGEST_SQL.replace('WITH', 'SELECT * FROM (WITH', 1)})")
    con.execute("CREATE OR REPLACE VIEW movies AS SELECT * FROM new_movies")
    con.execute("CREATE OR REPLACE VIEW ratings AS SELECT * FROM new_ratings")
    after = ask()
    want = []
    for genre in after[0].keys() | after[1].keys():
        (n0, a0), (n1, a1) = (state[0].get(genre, (None, None)) for state in (before, after))
        (u0, c0), (u1, c1) = (state[1].get(genre, (None, None)) for state in (before, after))
        want.append((genre, n0, n1, a0, a1, u0, u1, c0, c1))
    assert normalise(jobs.delivery_genre_impact(spark, data_dir, out_dir=scratch).collect()) == normalise(want)
    tables = [os.path.join(root, "ratings") for root, names, _ in os.walk(scratch) if "ratings" in names]
    assert normalise(spark.read.parquet(tables[0]).drop("file_name").collect()) == normalise(con.execute("SELECT * FROM ratings").fetchall())


def test_a_delivery_is_taken_in_once(spark, small_dir, scratch):
    tables = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("movies", "movie_genres", "ratings", "movie_lines", "rating_lines")}
    first = deliveries.delivery_genre_impact(spark, **tables, target=f"{scratch}/first").collect()
    tables |= {"movies": spark.read.parquet(f"{scratch}/first/catalogue"), "ratings": spark.read.parquet(f"{scratch}/first/ratings")}
    again = deliveries.delivery_genre_impact(spark, **tables, target=f"{scratch}/again").collect()
    for name in ("catalogue", "ratings"):
        assert normalise(spark.read.parquet(f"{scratch}/again/{name}").collect()) == normalise(spark.read.parquet(f"{scratch}/first/{name}").collect())
    state = lambda rows, s: normalise([(r.genre, *[r[f"{c}_{s}"] for c in ("num_movies", "avg_rating", "top_user_id", "top_num_ratings")]) for r in rows])
    assert state(again, "before") == state(again, "after") == state(first, "after")
