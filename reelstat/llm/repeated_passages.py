"""Removal of passages of 100 bytes or more that already stand earlier in the corpus.

Every 100-byte string has an anchor: the smallest hash among its short
substrings.  Neighbouring strings mostly share theirs, so a document falls into
segments of one anchor each, and equal strings always lie in segments of equal
anchor.  Only segments whose anchor occurs again are looked at:

1. Of segments with equal bytes, all but the earliest are repeats as a whole.
2. Segments that differ but share an anchor meet in a shard.  A suffix array,
   refined by doubling in the manner of Larsson and Sadakane, groups the equal
   100-byte strings of the shard; all but the earliest of a group are repeats.
3. An anchor with very many different segments is spread over several shards;
   what is left of these is matched across shards by the strings' hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import mix, small_batches, utf8
from reelstat.session import discard, materialize

MATCH = 100
ANCHOR = 24
_CHUNK = 1 << 20
SHARD_BYTES = 1 << 20
SHARD_SEGMENTS = 2000  # most different segments of one anchor in a shard
_ODD = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))

_KEY = ["order_id", "text_id"]


@functools.cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes, from which ``slice_hashes`` takes those of any slice."""
    size = max(_CHUNK, 1 << int(len(data)).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _powers(_ODD, size)[: len(data)], dtype=np.uint64)])


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each slice, independent of where it lies."""
    size = max(_CHUNK, 1 << int(len(prefix) - 1).bit_length())
    return mix((prefix[ends] - prefix[starts]) * _powers(pow(_ODD, -1, 2**64), size)[starts])


def anchored_segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of joined texts that end at ``ends``: start, number of strings, anchor and content hash."""
    count = len(data) - MATCH + 1
    empty = np.empty(0, np.int64)
    if count <= 0:
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = least = slice_hashes(prefix, at, at + ANCHOR)
    span, width = 1, MATCH - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    inside = np.ones(count + 1, bool)  # strings that do not cross the end of their text
    for end in ends:
        inside[max(0, end - MATCH + 1) : min(end, count)] = False
    inside[count] = False
    # A new segment begins with a new anchor, or with the next place of the same one: the string before opened with it.
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (hashes[: count - 1] == least[:-1]) | ~inside[: count - 1], [True]])
    edges = np.flatnonzero(change)
    starts, stops = edges[:-1], edges[1:]
    good = inside[starts]
    starts, stops = starts[good], stops[good]
    # A run may end where its text does.
    stops = np.minimum(stops, ends[np.searchsorted(ends, starts, side="right")] - MATCH + 1)
    return starts, stops - starts, least[starts], slice_hashes(prefix, starts, stops + MATCH - 1)


def _segments(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "body", _CHUNK):
            bodies = batch.column("body").to_pylist()
            data, ends = np.frombuffer(b"".join(bodies), np.uint8), np.cumsum([len(b) for b in bodies])
            firsts = ends - [len(b) for b in bodies]
            keys = [batch.column(k).to_numpy() for k in _KEY]
            # A long text is cut with an overlap, so that no string is lost or seen twice.
            for base in range(0, max(len(data), 1), 4 * _CHUNK):
                part = data[base : base + 4 * _CHUNK + MATCH - 1]
                inner = np.unique(np.clip(ends - base, 0, len(part)))
                start, strings, anchor, content = anchored_segments(part, np.append(inner[inner < len(part)], len(part)))
                doc = np.searchsorted(ends, start + base, side="right")
                columns = [k[doc] for k in keys] + [start + base - firsts[doc], strings, anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_KEY, "start", "strings", "anchor", "content"])

    return docs.select(*_KEY, "body").mapInArrow(run, "order_id long, text_id long, start long, strings long, anchor long, content long")


def equal_strings(data: np.ndarray, length: int = MATCH) -> np.ndarray:
    """A rank for every position; equal ranks mean equal next ``length`` bytes.

    Suffixes are first ordered by eight bytes; each round then orders those
    still tied by the rank of what follows, doubling the ordered depth, and
    leaves alone those already told apart.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    _, rank = np.unique(np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64), return_inverse=True)
    counts = np.bincount(rank)
    rank = (np.cumsum(counts) - counts)[rank]  # the place of the first suffix of its group
    size, depth = len(data), 8
    tied = np.arange(size)
    while depth < length:
        step = min(depth, length - depth)
        group = np.bincount(rank[tied], minlength=size)
        tied = tied[group[rank[tied]] > 1]
        if not len(tied):
            break
        after = tied + step
        following = np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
        key = rank[tied] * (size + 1) + following
        order = np.argsort(key, kind="stable")
        key, tied = key[order], tied[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        old = rank[tied]
        place = np.arange(len(tied))
        group_start = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), place, 0))
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - group_start
        depth += step
    return rank


def _match_shard(segments: pd.DataFrame) -> pd.DataFrame:
    """Repeats among the segments of a shard, as byte runs; strings left of spread anchors, as hashes."""
    segments = segments.sort_values([*_KEY, "start"], ignore_index=True)  # so that the first place is the earliest
    data = np.frombuffer(b"".join(segments["body"]), np.uint8)
    strings = segments["strings"].to_numpy()
    bases = np.cumsum(strings + MATCH - 1) - (strings + MATCH - 1)
    owner = np.repeat(np.arange(len(segments)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    places = bases[owner] + within
    _, first = np.unique(equal_strings(data)[places], return_index=True)
    repeat = np.ones(len(places), bool)
    repeat[first] = False

    at = np.flatnonzero(repeat)
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(owner[at]) != 0)) + 1 if len(at) else np.empty(0, int)
    heads, tails = (at[np.concatenate([[0], breaks])], at[np.concatenate([breaks - 1, [len(at) - 1]])]) if len(at) else (at, at)
    left = np.flatnonzero(~repeat & (segments["spread"].to_numpy() > 1)[owner])
    one, two = _string_hashes(data, places[left])
    rows = np.concatenate([heads, left])
    start = segments["start"].to_numpy()[owner[rows]] + within[rows]
    return pd.DataFrame(
        {
            **{k: segments[k].to_numpy()[owner[rows]] for k in _KEY},
            "start": start,
            "end": start + MATCH + np.concatenate([tails - heads, np.zeros(len(left), np.int64)]),
            "repeat": np.arange(len(rows)) < len(heads),
            "hash_a": np.concatenate([np.zeros(len(heads), np.int64), one]),
            "hash_b": np.concatenate([np.zeros(len(heads), np.int64), two]),
        }
    )


def _string_hashes(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for the string at each place: hashes of the whole and of its halves together."""
    prefix = prefix_hashes(data)
    middle = places + MATCH // 2
    halves = slice_hashes(prefix, places, middle) * np.uint64(_ODD) + slice_hashes(prefix, middle, places + MATCH)
    return slice_hashes(prefix, places, places + MATCH).view(np.int64), mix(halves).view(np.int64)


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """``order_id``, ``text_id``, ``start``, ``end`` of byte runs covered by earlier strings; runs may overlap."""
    segments = _segments(docs)
    anchors = segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = materialize(segments.join(materialize(anchors, "anchors"), "anchor"), "shared_segments")

    same = ["anchor", "content", "strings"]
    first = shared.groupBy(*same).agg(F.min(F.struct(*_KEY, "start")).alias("first"), F.count(F.lit(1)).alias("copies"))
    first = materialize(first, "first_segments")
    whole = (
        shared.join(first.where("copies > 1").select(*same, "first"), same)
        .where(F.struct(*_KEY, "start") != F.col("first"))
        .select(*_KEY, "start", (F.col("start") + F.col("strings") + MATCH - 1).alias("end"))
    )

    variants = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    spread = F.ceil(F.col("n") / SHARD_SEGMENTS)
    partial = materialize(
        first.join(materialize(variants, "anchor_variants"), "anchor").select(
            "first.*", "strings", spread.alias("spread"), F.xxhash64("anchor", F.pmod("content", spread)).alias("unit")
        ),
        "partial_segments",
    )
    size = partial.agg(F.sum(F.col("strings") + MATCH - 1)).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    wanted = partial.groupBy(*_KEY).agg(
        F.collect_list(F.struct("start", "strings", "spread", F.pmod("unit", F.lit(shards)).alias("shard"))).alias("wanted")
    )
    with_body = lambda s: F.struct(
        s["start"].alias("start"), s["strings"].alias("strings"), s["spread"].alias("spread"), s["shard"].alias("shard"),
        F.substring("body", (s["start"] + 1).cast("int"), (s["strings"] + MATCH - 1).cast("int")).alias("body"),
    )
    bodies = docs.select(*_KEY, "body").join(wanted, _KEY).select(*_KEY, F.explode(F.transform("wanted", with_body)).alias("s"))
    bodies = bodies.select(*_KEY, "s.*").dropDuplicates([*_KEY, "start"])  # repeated rows
    found = materialize(
        bodies.groupBy("shard").applyInPandas(
            _match_shard, "order_id long, text_id long, start long, end long, repeat boolean, hash_a long, hash_b long"
        ),
        "shard_matches",
    )
    rest = found.where("not repeat")
    earliest = rest.groupBy("hash_a", "hash_b").agg(F.min(F.struct(*_KEY, "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    earliest = materialize(earliest.where("n > 1").drop("n"), "spread_strings")
    across = rest.join(earliest, ["hash_a", "hash_b"]).where(F.struct(*_KEY, "start") != F.col("first"))
    runs = materialize(
        whole.unionByName(found.where("repeat").select(*_KEY, "start", "end")).unionByName(across.select(*_KEY, "start", "end")), "repeated_runs"
    )
    discard(shared, first, partial, found, earliest)
    return runs


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) without the bytes of passages that stand earlier.

    A byte goes when it lies in a 100-byte string that also starts earlier: in
    a document with a smaller id, or before it in the same document.  Returns
    ``doc_id``, ``n_bytes``, ``spans`` (the removed runs, as ``start`` and
    ``end``) and ``kept``, the remaining bytes, which may cut a character.

    A missing text is empty.  A missing id comes before all others.  Rows that
    repeat an id and a text are the same document and keep the same bytes; of
    different texts with one id, one counts as the earlier.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("order_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"),
        utf8().alias("body"),
    )
    runs = _repeated_runs(keyed).groupBy(*_KEY).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "body"):
            spans, kept = [], []
            for body, starts, ends in zip(*(batch.column(c) for c in ("body", "starts", "ends")), strict=True):
                body = body.as_py()
                cuts = []
                if starts.is_valid:
                    start, end = starts.values.to_numpy(), ends.values.to_numpy()
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order])
                    opens = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
                    cuts = [*zip(start[opens].tolist(), reach[np.append(opens[1:], len(start)) - 1].tolist(), strict=True)]
                edges = [0, *(x for cut in cuts for x in cut), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in cuts])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array([len(b) for b in batch.column("body").to_pylist()], pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    joined = keyed.join(materialize(runs, "document_runs"), _KEY, "left").select("doc_id", "body", "starts", "ends")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")
