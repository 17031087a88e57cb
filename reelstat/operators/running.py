"""Running totals for keys of any size.

A plain window over a key sorts all of its rows in one task.  Here the rows of a
key are cut into blocks of ``width`` positions: totals run inside each block,
over the block totals, and are then put together.  No task sees more than one
block of a key, or one row for each of its blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(
    df: DataFrame,
    keys: Sequence[str],
    at: str,
    width: int,
    sums: Mapping[str, Column | str] | None = None,
    latest: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """``df`` with totals over the rows of the same ``keys`` at smaller ``at``.

    ``sums`` names running sums (0 before the first row) and ``latest`` running
    maxima (null before the first value).  ``at`` is a whole number that no two
    rows of a key share.
    """
    sums = {name: F.expr(c) if isinstance(c, str) else c for name, c in (sums or {}).items()}
    latest = {name: F.expr(c) if isinstance(c, str) else c for name, c in (latest or {}).items()}
    totals = {name: F.sum(c) for name, c in sums.items()} | {name: F.max(c) for name, c in latest.items()}
    blocked = df.withColumn("__block", F.floor(F.col(at) / width))
    before = lambda *partition, order: Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    inside = blocked.select("*", *[c.over(before(*keys, "__block", order=at)).alias(f"__in_{name}") for name, c in totals.items()])
    blocks = blocked.groupBy(*keys, "__block").agg(*[c.alias(f"__of_{name}") for name, c in totals.items()])
    over = {name: (F.sum if name in sums else F.max)(f"__of_{name}").over(before(*keys, order="__block")) for name in totals}
    blocks = blocks.select(*keys, "__block", *[c.alias(f"__before_{name}") for name, c in over.items()])
    joined = inside.join(blocks, [*keys, "__block"])
    zero = F.lit(0)
    return joined.select(
        *df.columns,
        *[(F.coalesce(f"__in_{n}", zero) + F.coalesce(f"__before_{n}", zero)).alias(n) for n in sums],
        *[F.greatest(f"__in_{n}", f"__before_{n}").alias(n) for n in latest],
    )


def count_below(df: DataFrame, keys: Sequence[str], value: str, width: float, name: str) -> DataFrame:
    """``df`` with the number of rows of the same ``keys`` whose ``value`` is smaller.

    ``keys`` and ``value`` are never null.  Rows of equal ``value`` are counted first.  The running count then goes
    over blocks of ``width`` of the value, so neither a large group nor a
    value that many rows share lies in one task.  ``df`` is read twice.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")).withColumn("__block", F.floor(F.col(value) / width))
    before = lambda *partition, order: Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy(*keys, "__block").agg(F.sum("__n").alias("__of"))
    blocks = blocks.select(*keys, "__block", F.sum("__of").over(before(*keys, order="__block")).alias("__before"))
    inside = counts.select("*", F.sum("__n").over(before(*keys, "__block", order=value)).alias("__in"))
    below = F.coalesce("__in", F.lit(0)) + F.coalesce("__before", F.lit(0))
    placed = inside.join(blocks, [*keys, "__block"]).select(*keys, value, below.alias(name))
    return df.join(placed, [*keys, value])
