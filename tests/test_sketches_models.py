"""Approximate answers within their bounds; models against direct solutions."""

from __future__ import annotations

import collections

import duckdb
import numpy as np
import pytest
from reelstat.plans import genres, jobs
from reelstat.sources import read_table
from tests.conftest import duck_over


def test_distinct_raters_within_five_percent(spark, medium_dir):
    got = dict(jobs.approx_distinct_raters_per_genre(spark, medium_dir).collect())
    exact = dict(duck_over(medium_dir).execute(genres.EXACT_DISTINCT_RATERS_PER_GENRE_SQL).fetchall())
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, g


def test_quantiles_within_one_percent_of_rank(spark, medium_dir):
    got = {r["genre"]: r for r in jobs.approx_rating_quantiles_per_genre(spark, medium_dir).collect()}
    con = duck_over(medium_dir)
    values = collections.defaultdict(list)
    sql = """SELECT l.genre, r.rating FROM ratings r JOIN
             (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL) l
             ON r.movie_id = l.movie_id WHERE r.rating IS NOT NULL"""
    for g, v in con.execute(sql).fetchall():
        values[g].append(v)
    assert set(got) == set(values)
    for g, vs in values.items():
        arr = np.sort(np.array(vs))
        n = len(arr)
        assert got[g]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[g][col]
            assert v in set(vs)
            below = np.searchsorted(arr, v, side="left")
            at_or_below = np.searchsorted(arr, v, side="right")
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (g, q)


def test_heavy_hitters_set(spark, medium_dir):
    got = dict(jobs.heavy_hitter_movies(spark, medium_dir).collect())
    rows = duckdb.sql(
        f"SELECT movie_id, count(*) FROM read_parquet('{medium_dir}/ratings.parquet') WHERE movie_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    n = sum(c for _, c in rows)
    must = {m for m, c in rows if c >= 0.01 * n}
    may = {m for m, c in rows if c >= 0.009 * n}
    assert must <= set(got) <= may
    counts = dict(rows)
    assert all(abs(got[m] - counts[m]) <= 0.001 * n for m in got)


def direct_biases(rows, reg=10.0):
    """Solve the bias model's normal equations directly (dense)."""
    rows = [(u, m, r) for u, m, r in rows if m is not None and r is not None]
    users = sorted({u for u, _, _ in rows})
    items = sorted({m for _, m, _ in rows})
    ui = {u: 1 + i for i, u in enumerate(users)}
    mi = {m: 1 + len(users) + i for i, m in enumerate(items)}
    d = 1 + len(users) + len(items)
    a = np.zeros((d, d))
    b = np.zeros(d)
    for u, m, r in rows:
        idx = [0, ui[u], mi[m]]
        for i in idx:
            b[i] += r
            for j in idx:
                a[i, j] += 1
    for i in range(1, d):
        a[i, i] += reg
    x = np.linalg.solve(a, b)
    out = {("global", 0): x[0]}
    out.update({("user", u): x[0] + x[ui[u]] for u in users})
    out.update({("movie", m): x[0] + x[mi[m]] for m in items})
    return out


def test_bias_model_on_table(spark, small_dir):
    got = {(r["kind"], r["id"]): r["baseline"] for r in jobs.rating_bias_model(spark, small_dir).collect()}
    rows = duckdb.sql(f"SELECT user_id, movie_id, rating FROM read_parquet('{small_dir}/ratings.parquet')").fetchall()
    want = direct_biases(rows)
    assert set(got) == set(want)
    assert max(abs(got[k] - v) / abs(v) for k, v in want.items()) < 1e-4


def test_recommendations_shape(spark, small_dir):
    recs = jobs.rating_prediction_factors(spark, small_dir)
    users = read_table(spark, small_dir, "ratings").select("user_id").distinct().count()
    per_user = recs.groupBy("user_id").count().collect()
    assert len(per_user) <= users and all(r["count"] == 10 for r in per_user)


def test_prediction_error_ranks_models(spark, medium_dir):
    got = {r["model"]: r for r in jobs.rating_prediction_error(spark, medium_dir).collect()}
    assert set(got) == {"global_mean", "bias_model", "factor_model"}
    assert got["bias_model"]["rmse"] < got["global_mean"]["rmse"]
    assert got["global_mean"]["num_predicted"] == got["bias_model"]["num_predicted"] > 0
