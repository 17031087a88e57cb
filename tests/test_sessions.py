"""Rating sessions against a plain-Python sessionization."""

from __future__ import annotations

import collections

import duckdb
import pytest

from reelstat import schemas
from reelstat.plans import ratings as rating_plans
from reelstat.sources import read_table
from tests.conftest import normalise


def py_sessions(rows, gap):
    by_user = collections.defaultdict(list)
    for u, _, r, t in rows:
        if t is not None:
            by_user[u].append((t, r))
    out = []
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((u, cur))
                cur = [e]
            else:
                cur.append(e)
        out.append((u, cur))
    res = []
    for u, s in out:
        rs = [r for _, r in s if r is not None]
        res.append((u, s[0][0], s[-1][0], s[-1][0] - s[0][0], len(s), sum(rs) / len(rs) if rs else None))
    return res


# Made-up rating times: a run crossing several day boundaries, ties, a null
# rating, a null time and isolated ratings.
DAY = 86400
ROWS = (
    [(1, 1, 4.0, DAY - 600 + 500 * i) for i in range(5 * DAY // 500)]
    + [(1, 2, 3.0, 10 * DAY), (1, 3, None, 10 * DAY), (1, 4, 5.0, 10 * DAY + 1800)]
    + [(2, 1, 2.0, 3 * DAY - 1), (2, 2, 2.5, 3 * DAY + 1799), (2, 3, 1.0, 3 * DAY + 3600)]
    + [(3, 1, 4.5, None), (3, 2, 4.5, 5)]
)


@pytest.mark.parametrize("bucket", [DAY, 3601, 10 * DAY])
def test_sessions_cross_buckets(spark, bucket):
    df = spark.createDataFrame(ROWS, schemas.RATINGS).repartition(3)
    got = rating_plans.user_activity_sessions(df, gap_seconds=1800, bucket_seconds=bucket).collect()
    assert normalise(got) == normalise(py_sessions(ROWS, 1800))


def test_sessions_on_table_with_small_buckets(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{small_dir}/ratings.parquet')").fetchall()
    for gap, bucket in ((1800, 3601), (30 * DAY, 61 * DAY)):
        got = rating_plans.user_activity_sessions(ratings, gap_seconds=gap, bucket_seconds=bucket).collect()
        assert normalise(got) == normalise(py_sessions(rows, gap))
