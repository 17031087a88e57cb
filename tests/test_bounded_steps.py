"""What large tables depend on: which tables a query writes on its way, and that its shortcuts are exact."""

from __future__ import annotations

import pytest
from reelstat.plans import  jobs, raters
from tests.conftest import duck_over, normalise


@pytest.mark.parametrize("share", [0.0, 2.0])
def test_history_is_the_same_for_hot_and_other_keys(spark, small_dir, monkeypatch, share):
    monkeypatch.setattr(raters, "HOT_SHARE", share)
    want = duck_over(small_dir).execute(raters.RATINGS_WITH_HISTORY_SQL).fetchall()
    assert normalise(jobs.ratings_with_history(spark, small_dir).collect()) == normalise(want)
