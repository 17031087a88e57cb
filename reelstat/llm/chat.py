"""Chat logs: drop snapshots that a longer conversation continues, then render the rest.

Chat services often log a conversation anew after every reply, so most logged
conversations are beginnings of others.  Each turn hashes to 128 bits together
with its place; the running XOR of those hashes identifies every beginning of a
conversation.  A conversation whose full hash is a proper beginning of another
is dropped by an anti-join, as are repeats of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import materialize

# Long conversations are hashed and rendered in blocks of this many turns.
BLOCK_TURNS = 256
_KEY = ["h1", "h2"]


def _xor(column: str) -> Column:
    return F.bit_xor(column).alias(column)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids (``conv_id``) of conversations that no other one continues or repeats earlier.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Conversations
    agree up to a turn when they hold the same (turn, role, text) rows up to
    it.  Of equal conversations the smallest id stays.  Rows without a
    conversation id or turn number are ignored; repeated rows count once; rows
    that share a turn number form one turn; missing roles and texts are values
    like any other.
    """
    rows = _clean(turns)
    # The seed comes first, so that texts which agree in one hash need not agree in the other.
    seeds = [F.xxhash64(F.lit(seed), "turn", F.isnull("role"), F.isnull("text"), "role", "text").alias(k) for seed, k in enumerate(_KEY)]
    hashed = rows.select("conv_id", "turn", *seeds)
    steps = hashed.groupBy("conv_id", "turn").agg(*map(_xor, _KEY))
    steps = steps.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))

    # Running hashes: over the turns of a block, and over the blocks before it.
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select("conv_id", "block", "turn", *[F.bit_xor(k).over(inside).alias(k) for k in _KEY])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("conv_id", "block").agg(*map(_xor, _KEY))
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in _KEY])

    whole = materialize(
        hashed.groupBy("conv_id").agg(*map(_xor, _KEY), F.max("turn").alias("last_turn")), "conversations"
    )
    ends = whole.select("conv_id", "last_turn")
    beginnings = (
        running.join(blocks, ["conv_id", "block"])
        .join(ends, "conv_id")
        .where("turn < last_turn")
        .select(*[F.col(k).bitwiseXOR(F.col(f"before_{k}")).alias(k) for k in _KEY])
        .distinct()
    )
    first = whole.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"))
    return first.join(beginnings, _KEY, "left_anti").select("conv_id")


def _clean(turns: DataFrame) -> DataFrame:
    """Distinct turns that have a conversation and a number."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").where("conv_id is not null and turn is not null").distinct()


def render_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Maximal conversations as text: ``conv_id``, ``part``, ``n_turns``, ``text``.

    Every turn becomes ``opening`` with its role, the text, and ``closing``.  A
    conversation is one row, or one per ``BLOCK_TURNS`` turn numbers (``part``
    0, 1, ...) so that no row grows without bound.  A missing role reads
    ``unknown`` and a missing text is empty.  Rows with one turn number count as
    one turn and stand in order of role.
    """
    before, after = opening.split("{role}")
    line = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(after), F.coalesce("text", F.lit("")), F.lit(closing))
    return (
        _clean(turns)
        .join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", line.alias("line")))).alias("lines"))
        .select("conv_id", "part", F.size(F.array_distinct("lines.turn")).cast("long").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
    )
