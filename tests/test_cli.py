"""The command-line runner lists jobs, writes results and refuses to overwrite."""

from __future__ import annotations

import pytest

from reelstat.__main__ import available, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "top_reviewer_best_worst" in names and "ratings_typed_ingest" in names
    assert set(names) == set(available())


def test_writes_result_once(spark, small_dir, scratch):
    out = f"{scratch}/summary"
    assert main(["genre_rating_summary", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["genre_rating_summary", "--data", small_dir, "--out", out])
