"""Pick-one-row-per-group with a total order, as a partial aggregate.

``first_per_group`` keeps, per group, the row that sorts first under an
explicit multi-column order.  It is written as ``min`` over a struct whose
leading fields encode the order (null flags, negated values for descending
numbers) and whose last field carries the payload.  Unlike a ranking window,
which must shuffle every row of a group to one task, the aggregate is reduced
map-side first, so a hot group holding a third of the rows costs one partial
row per input partition in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One sort term: (column, "asc" | "desc", "first" | "last") for nulls placement.
OrderTerm = tuple[str | Column, str, str]


def sort_key(order: Sequence[OrderTerm]) -> list[Column]:
    """Struct fields that sort ascending in the same order as ``order``.

    Descending terms must be numeric; they are negated.
    """
    fields: list[Column] = []
    for i, (c, direction, nulls) in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        flag = col.isNull() if nulls == "last" else col.isNotNull()
        value = col if direction == "asc" else -col
        fields.append(flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return fields


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderTerm],
    payload: Sequence[str],
    where: Column | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the ``payload`` columns of the row that
    sorts first under ``order`` (ties beyond ``order`` go to the smallest
    payload).

    ``where`` limits the rows that may be picked (a group without such a row
    gets null payload); ``extra`` names further aggregates over all of the
    group's rows, computed in the same pass.
    """
    candidate = F.struct(*sort_key(order), F.struct(*[F.col(p) for p in payload]).alias("p"))
    if where is not None:
        candidate = F.when(where, candidate)
    extra = dict(extra or {})
    aggs = [F.min(candidate).alias("best"), *[c.alias(n) for n, c in extra.items()]]
    return df.groupBy(*keys).agg(*aggs).select(*keys, *[F.col(f"best.p.{p}").alias(p) for p in payload], *extra)


def last_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row whose non-null ``order`` columns
    are greatest, compared left to right (text by code point).  A partial
    ``max`` over a struct, like ``first_per_group``."""
    last = F.max(F.struct(*[F.col(c) for c in order], F.struct(*[F.col(p) for p in payload]).alias("p")))
    return df.groupBy(*keys).agg(last.alias("last")).select(*keys, *[F.col(f"last.p.{p}").alias(p) for p in payload])


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str, bounded_groups: bool = False) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; all ties kept.

    The maxima are one row per group.  ``bounded_groups=True`` states that
    the number of groups has a known small bound, and the maxima are then
    copied to every executor so ``df`` is never shuffled by group; otherwise
    adaptive execution chooses the join once their real size is known.
    """
    top = df.groupBy(*keys).agg(F.max(value).alias("__max"))
    if bounded_groups:
        top = F.broadcast(top)
    return df.join(top, list(keys), "inner").where(F.col(value) == F.col("__max")).drop("__max")
