"""Joins between ratings, the genre bridge and the catalogue.

Two explicit strategies are offered for a many-to-many equi-join:

* ``broadcast_join`` copies the side with fewer rows to every executor and
  streams the other side through without a shuffle.  Both sides are counted
  and the copied side's bytes measured first; past either limit the call
  fails instead of risking executor memory.
* ``repartition_join`` hash-partitions both sides on the key (sort-merge or
  shuffled hash join).  Adaptive execution splits a skewed key's partition,
  and hot keys can also be salted explicitly over several partitions.

The other helpers express gather/expand patterns (tagged union, cogroup,
pair expansion) with built-in operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.operators.ranking import first_per_group
from reelstat.session import materialize

# Upper bounds for a side copied to every executor.
MAX_BROADCAST_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _text_bytes(df: DataFrame) -> int:
    """Estimated in-memory bytes of ``df``: 8 per fixed-width value plus the
    UTF-8 length of text and the JSON length of nested values, plus a row
    header.  One aggregate pass; call it only on a table whose row count is
    already known to be bounded."""
    aggs = [F.count(F.lit(1)).alias("n")]
    fixed = 0
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(f.name)), F.lit(0)).alias(f"b_{f.name}"))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.to_json(F.col(f.name)))), F.lit(0)).alias(f"b_{f.name}"))
        else:
            fixed += 8
    row = df.agg(*aggs).first()
    n = int(row["n"])
    return n * (fixed + 24) + sum(int(v) for k, v in row.asDict().items() if k.startswith("b_"))


def broadcast_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    side: str = "auto",
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner equi-join that copies one side whole to every executor and
    streams the other through without a shuffle.

    ``side``: 'left', 'right' or 'auto' (the side with fewer rows; the right
    side on a tie).  Output columns are always the join keys and the left
    columns, then the right columns, whichever side is copied.

    The sides are counted first (for a table scan, a Parquet count reads
    only row-group metadata).  The chosen side is copied only if it has at
    most ``max_rows`` rows and, measured in one pass over those rows, at
    most ``max_bytes``; otherwise the call fails and names ``repartition_join``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if side == "auto":
        n_left, n_right = left.count(), right.count()
        chosen, n = ("right", n_right) if n_right <= n_left else ("left", n_left)
    elif side in ("left", "right"):
        chosen = side
        n = (left if side == "left" else right).count()
    else:
        raise ValueError("side must be 'auto', 'left' or 'right'")
    small = left if chosen == "left" else right
    if n > max_rows or _text_bytes(small) > max_bytes:
        raise ValueError(f"the {chosen} side has {n} rows, over the bound for copying it to every executor; use repartition_join")
    out_cols = list(dict.fromkeys(keys + left.columns + [c for c in right.columns if c not in keys]))
    if chosen == "right":
        joined = left.join(F.broadcast(right), keys, "inner")
    else:
        joined = F.broadcast(left).join(right, keys, "inner")
    return joined.select(*out_cols)


def repartition_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | str,
    strategy: str = "merge",
    salt_hot_keys: bool = False,
    hot_share: float = 0.01,
    salt_buckets: int = 16,
    bucket_rows: int = 1_000_000,
) -> DataFrame:
    """Inner equi-join that hash-partitions both sides on the key.

    ``strategy`` is 'merge' (sort-merge join) or 'shuffle_hash'.  Neither side
    is copied whole.  Adaptive execution splits skewed partitions at run
    time; with ``salt_hot_keys`` the join also splits hot keys itself: keys
    holding at least ``hot_share`` of the left rows (so at most
    ``1 / hot_share`` keys) are spread over at least ``salt_buckets`` partitions
    on the left, more where these would hold over ``bucket_rows`` rows each, and
    their right rows are repeated once per bucket.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if strategy not in ("merge", "shuffle_hash"):
        raise ValueError("strategy must be 'merge' or 'shuffle_hash'")
    out_cols = list(dict.fromkeys(keys + left.columns + [c for c in right.columns if c not in keys]))
    if salt_hot_keys:
        needed = F.greatest(F.lit(salt_buckets), F.ceil(F.col("__n") / bucket_rows)).alias("__buckets")
        hot = hot_keys(left, keys, hot_share).select(*keys, needed)
        row = F.xxhash64(*[F.col(c) for c in left.columns], F.monotonically_increasing_id())
        left = left.join(hot, keys, "left").withColumn("__salt", F.coalesce(F.pmod(row, F.col("__buckets")), F.lit(0)))
        buckets = F.sequence(F.lit(0).cast("long"), F.coalesce("__buckets", F.lit(1)) - 1)
        right = right.join(hot, keys, "left").withColumn("__salt", F.explode(buckets))
        keys = keys + ["__salt"]
    return left.hint(strategy).join(right.hint(strategy), keys, "inner").select(*out_cols)


def hot_keys(df: DataFrame, keys: Sequence[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows with non-null keys, with
    their row counts ``__n``, marked for broadcast.  At most ``1 / share`` keys can each hold that share, so
    the list is bounded by construction; it is written once (so the joins
    that use it do not recompute it)."""
    present = df.dropna(subset=list(keys))
    total = present.agg(F.count(F.lit(1)))
    counts = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col("__n") >= total.scalar() * F.lit(share))
    return F.broadcast(materialize(hot, "hot_keys"))


def genre_links(movie_genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) links with a non-null genre, compared exactly
    as stored (case and spaces matter)."""
    return movie_genres.where(F.col("genre").isNotNull() & F.col("movie_id").isNotNull()).select(
        "movie_id", "genre"
    ).distinct()


def with_links(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Each of ``ratings`` once for every row of ``links`` of its movie.

    Both sides are dealt by movie and each task hashes its share of the links,
    which grow with the catalogue.  The many more ratings stream past them
    unsorted, so a task holds none, and a hot movie's ratings can be split.
    """
    return ratings.where(F.col("movie_id").isNotNull()).join(links.hint("shuffle_hash"), "movie_id")


def dealt_by(df: DataFrame, *keys: str, rows: int, part_rows: int = 500_000) -> DataFrame:
    """``df`` dealt by ``keys`` to one partition for each ``part_rows`` of its source's ``rows``.

    For steps that sort or hold their whole partition: what a task needs then
    stays the same however large the tables are."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // part_rows)), *keys)


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct movie ids present in the catalogue."""
    return movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()


def unmatched(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null ``key`` that the distinct keys ``known`` lack.

    A left join to the written keys, marked, rather than an anti-join: there
    adaptive execution splits the rows of a hot key over several tasks."""
    marked = materialize(known.select(key, F.lit(True).alias("__known")), "known_keys")
    return rows.where(F.col(key).isNotNull()).join(marked, key, "left").where(F.col("__known").isNull()).drop("__known")


def catalogue_entry(movies: DataFrame, columns: Sequence[str] = ("title", "popularity")) -> DataFrame:
    """One row per movie id: the catalogue row with the greatest popularity
    (nulls last), then the smallest title (nulls last)."""
    payload = list(dict.fromkeys(["title", "popularity", *columns]))
    return first_per_group(
        movies.where(F.col("movie_id").isNotNull()),
        ["movie_id"],
        [("popularity", "desc", "last"), ("title", "asc", "last")],
        payload,
    ).select("movie_id", *columns)


def union_tagged(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str, tag: str = "side") -> DataFrame:
    """Bag union of two differently shaped inputs; ``tag`` records each row's
    origin and columns missing on one side are null."""
    return left.withColumn(tag, F.lit(left_tag)).unionByName(
        right.withColumn(tag, F.lit(right_tag)), allowMissingColumns=True
    )


def explode_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row per (element of array ``a``, element of array ``b``) of the same
    row; an empty array on either side gives no rows.  The pairs are produced
    lazily by two generators, so a row's pairs are never materialised as one
    array."""
    return df.withColumn("__a", F.explode(a)).withColumn("__b", F.explode(b)).drop(a, b)


def cogroup_chunks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_cols: Sequence[str],
    right_col: str,
    left_name: str = "left_rows",
    right_name: str = "right_values",
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Gather, per key, the left rows and the right values side by side.

    A key's left rows are split into chunks of about ``chunk_rows`` (by a
    hash of each row's values, so a retried task chunks alike), so no single row of the result, and
    no task building it, holds an unbounded list however hot the key is.  Each
    chunk carries the key's full list of right values; a side without the key
    gives an empty list.  Lists are sorted ascending, nulls first, and keep
    repeats and nulls.  Expanding every chunk into (left row, right value)
    pairs gives exactly the inner join on ``key``.
    """
    lk = left.where(F.col(key).isNotNull())
    counts = materialize(lk.groupBy(key).agg(F.count(F.lit(1)).alias("__n")), "key_counts")
    chunked = lk.join(counts, key).withColumn(
        "chunk",
        F.pmod(
            F.xxhash64(*[F.col(c) for c in left_cols]),
            F.ceil(F.col("__n") / F.lit(chunk_rows)),
        ).cast("int"),
    )
    # Dealt anew by chunk: after a join on the key alone a hot key would stay in one task.
    lg = chunked.repartition(key, "chunk").groupBy(key, "chunk").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in left_cols]))).alias(left_name)
    )
    # Right values are counted per (key, value) first, so each key's
    # aggregate holds one entry per distinct value; repeats are restored
    # with array_repeat.  Null values sort first.
    rg = (
        right.where(F.col(key).isNotNull())
        .groupBy(key, F.col(right_col).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("__vals"))
        .select(key, F.flatten(F.transform("__vals", lambda x: F.array_repeat(x["v"], x["n"].cast("int")))).alias(right_name))
    )
    # The right list goes with each chunk, so the join deals a hot key's chunks to several tasks.
    chunks = F.sequence(F.lit(0), F.ceil(F.col("__n") / F.lit(chunk_rows)).cast("int") - 1)
    repeated = rg.join(counts, key).withColumn("chunk", F.explode(chunks)).drop("__n")
    empty_left = F.array().cast(lg.schema[left_name].dataType)
    empty_right = F.array().cast(rg.schema[right_name].dataType)
    both = lg.join(repeated, [key, "chunk"], "left").select(key, "chunk", left_name, F.coalesce(right_name, empty_right).alias(right_name))
    alone = rg.join(counts, key, "left_anti").select(key, F.lit(0).alias("chunk"), empty_left.alias(left_name), right_name)
    return both.unionByName(alone)
