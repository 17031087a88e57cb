"""Whitened embeddings against a dense eigenvalue decomposition; the vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelstat.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def check(found: list, rows: list[tuple[int, list[float]]], components: int = 16) -> None:
    """Compare ``found`` with whitening by ``numpy.linalg.eigh`` of the distinct vectors' covariance."""
    x = {i: [math.floor(float(np.float32(c)) * 64) + 1_000_000 for c in v] for i, v in rows}
    fitted = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = np.array(fitted * n - sums, float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int((values > values[0] * 1e-15).sum()))
    assert len(found) == len(rows) * kept
    signs = {}
    for r in found:
        away = np.array(x[r.vec_id], object) * n - sums
        k = r.component - 1
        want = float(np.array(away / n, float) @ vectors[:, k]) / math.sqrt(values[k])
        if k not in signs and abs(want) > 1e-3:
            signs[k] = 1 if want * r.whitened > 0 else -1
        assert (r.n, r.deviation) == (n, int((away**2).sum()))
        assert r.whitened == pytest.approx(want * signs.get(k, 1), abs=1e-6)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-6)
        assert r.identity_error < 1e-8


def test_coordinates_match_an_eigenvalue_decomposition(spark):
    pick = np.random.default_rng(3)
    data = pick.normal(size=(400, 20)) @ np.diag(np.geomspace(8, 0.2, 20)) + 3
    rows = [(i, v) for i, v in enumerate(data.tolist())] + [(1000 + i, data[0].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [None] * 20), (2003, [math.nan] * 20), (2004, [math.inf] * 20), (2005, [1.0, 2.0]), (2006, [1e30] * 20)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], SCHEMA).repartition(3)
    check(whitening.whiten(table).collect(), rows)


def test_dependent_dimensions_have_no_component(spark):
    pick = np.random.default_rng(5)
    base = pick.integers(-50, 50, size=(200, 3)) / 64
    rows = [(i, [*v, v[0], v[1], 0.5]) for i, v in enumerate(base.tolist())]
    found = whitening.whiten(spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2, 3}
    check(found, rows)


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "x") for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == 0


def test_job_covers_every_embedding(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    check(jobs.whitened_embeddings(spark, small_dir).collect(), [(r.vec_id, r.embedding) for r in table.collect()])
