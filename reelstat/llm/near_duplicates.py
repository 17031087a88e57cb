"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

One permutation scrambles the shingles of a document; a second permutation,
circularly shifted by 1, 2, 3, ... places, gives every coordinate of its
signature.  Documents that agree on all coordinates of a band become
candidates, and a link counts only after the full shingle sets are compared.

A bucket with many documents is never expanded into all its pairs.  Its members
are compared with its hub, the most central of them.  That comparison also
bounds how much two members can have in common: shingles of the hub that both
kept, and shingles outside the hub that other members may have too.  Only members
still in different components, whose bound reaches the threshold, are compared
with each other, so no link is lost.  Such pairs are formed from the members
outside a bucket's largest component, so one large component costs no square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.components import connected_components
from reelstat.llm.text import LOWER_ASCII, WordHashes, keep_rows, mix, shingle_set, small_batches, utf8
from reelstat.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# A pair at the threshold shares no band with probability (1 - 0.75**6)**56, about 2 in 100,000.
BANDS = 56
BAND_ROWS = 6

_BLOCK = 1 << 14


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty shingle sets, one row per set.

    Both permutations act on the ring of 32-bit numbers.  The first is fixed by
    the scrambled shingle hash; the second is a one-to-one mix, applied to the
    ring shifted by the coordinate's number.
    """
    out = np.empty((len(sets), size), np.uint32)
    first = 0
    while first < len(sets):
        last, held = first, 0
        while last < len(sets) and (last == first or held + len(sets[last]) <= _BLOCK):
            held += len(sets[last])
            last += 1
        group = sets[first:last]
        ring = (np.concatenate(group) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, group[:-1])])
        for part in range(0, len(ring), _BLOCK) if len(group) == 1 else [0]:
            piece = ring[part : part + _BLOCK] if len(group) == 1 else ring
            x, y = np.empty_like(piece), np.empty_like(piece)
            for k in range(size):
                np.add(piece, np.uint32(k + 1), out=x)
                np.right_shift(x, np.uint32(16), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(0x85EBCA6B), out=x)
                np.right_shift(x, np.uint32(13), out=y)
                np.bitwise_xor(x, y, out=x)
                np.multiply(x, np.uint32(0xC2B2AE35), out=x)
                if len(group) > 1:
                    out[first:last, k] = np.minimum.reduceat(x, starts)
                else:
                    out[first, k] = x.min() if part == 0 else min(out[first, k], x.min())
        first = last
    return out


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One signed 64-bit hash for each band of each signature; equal bands at different places differ."""
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return total.view(np.int64)


def sketch(docs: DataFrame, shingle: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """Per document: shingle count, two 64-bit sums that identify its set, and its band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in small_batches(batches, "body"):
            sets = [shingle_set(memo.of(b.translate(LOWER_ASCII).split()), shingle) for b in batch.column("body").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            hashed: list = [[]] * len(sets)
            if full:
                for i, row in zip(full, band_hashes(signatures([sets[i] for i in full], bands * rows), bands, rows), strict=True):
                    hashed[i] = row
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(hashed, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("body")).mapInArrow(run, schema)


def _compare(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of document pairs (``a``, ``b``).

    Adds ``size_b``, the number of shingles in ``both``, and whether the pair is
    ``similar``; ``extra`` lists those of ``b`` alone where half or more agree.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        words = lambda body: shingle_set(memo.of(body.translate(LOWER_ASCII).split()), shingle)
        last, left = None, None
        for batch in small_batches(batches, "body_b"):
            rows = []
            for a, body_a, body_b in zip(*(batch.column(c) for c in ("a", "body_a", "body_b")), strict=True):
                if a.as_py() != last:  # pairs arrive sorted by a
                    last, left = a.as_py(), words(body_a.as_py())
                right = words(body_b.as_py())
                extra = right[~np.isin(right, left, assume_unique=True)]
                both = len(right) - len(extra)
                either = len(left) + len(extra)
                rows.append((len(right), both, 100 * both >= percent * either, extra.view(np.int64) if 2 * both >= either else None))
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], names=["a", "b", "size_b", "both", "similar", "extra"])

    side = lambda c: texts.select(F.col("id").alias(c), F.col("body").alias(f"body_{c}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "body_a", "body_b")
    return joined.mapInArrow(run, "a long, b long, size_b long, both long, similar boolean, extra array<long>")


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """Near-duplicate groups of ``docs`` (``doc_id``, ``text``), one row per row.

    A document's set holds the distinct ``shingle``-word shingles of its text
    with A-Z lower-cased.  Two documents are linked when
    ``100 * |intersection| >= percent * |union|``.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the document itself).

    Texts that are missing or have no words are linked with nothing.  Rows
    without an id take no part in linking and are kept.  Rows that repeat an
    id count as one document: they share its component.
    """
    sketches = materialize(sketch(docs, shingle, bands, rows), "sketches")
    linked = sketches.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one node: the copy with the smallest id stands for all.
    set_key = ["n_shingles", "set_a", "set_b"]
    nodes = materialize(linked.groupBy(*set_key).agg(F.min(F.struct("doc_id", "bands")).alias("m")).select(*set_key, "m.*"), "nodes")
    entries = nodes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = materialize(entries.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "shared_bands")
    found = materialize(entries.join(shared, "band"), "bucket_members")
    # The hub of a bucket is the member that shares most bands with others: the original among its edited copies.
    weights = found.groupBy("id").agg((-F.sum("members")).alias("place"))
    weighed = materialize(found.drop("members").join(weights, "id"), "bucket_members")
    first = weighed.groupBy("band").agg(F.min(F.struct("place", "id", "n")).alias("h"))
    hubs = materialize(first.select("band", F.col("h.id").alias("hub"), F.col("h.n").alias("hub_n")), "hubs")
    members = materialize(weighed.drop("place").join(hubs, "band"), "bucket_members")
    involved = members.select("id").distinct()
    bodies = docs.select(F.col("doc_id").cast("long").alias("id"), utf8().alias("body"))
    texts = materialize(bodies.join(involved, "id", "left_semi").dropDuplicates(["id"]), "candidate_texts")

    reach = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)
    stars = members.where((F.col("id") != F.col("hub")) & reach(F.col("n"), F.col("hub_n"))).select(F.col("hub").alias("a"), F.col("id").alias("b"))
    compared = materialize(_compare(stars.distinct(), texts, shingle, percent), "hub_pairs")
    links = compared.where("similar").select("a", "b")
    groups = materialize(connected_components(links), "groups")

    # Of each member: what it shares with its hub, and what else it may share with another member.
    extra = compared.select("a", "b", F.explode("extra").alias("shingle"))
    repeated = materialize(extra.groupBy("a", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared_extras")
    counted = extra.join(repeated, ["a", "shingle"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("others"))
    others = F.when(F.col("extra").isNotNull(), F.coalesce("others", F.lit(0)))
    outside = F.col("size_b") - F.col("both")
    facts = compared.join(counted, ["a", "b"], "left").select(F.col("a").alias("hub"), F.col("b").alias("id"), "both", outside.alias("outside"), others.alias("others"))
    facts = materialize(facts, "hub_facts")

    labelled = _labelled(members.where("id != hub").select("band", "hub", "n", "id"), groups, "id")
    split = labelled.groupBy("band").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low != high")
    unsettled = materialize(
        labelled.join(split.select("band"), "band")
        .join(facts, ["hub", "id"], "left")
        .select("band", "id", "n", F.col("group_id").alias("group"), F.coalesce("both", "n").alias("both"), F.coalesce("outside", "n").alias("outside"), "others"),
        "unsettled_members",
    )
    x, y = _outsiders(unsettled).alias("x"), unsettled.alias("y")
    # What repeats among listed extras says nothing of a member whose extras are not listed.
    listed = F.col("x.others").isNotNull() & F.col("y.others").isNotNull()
    most = F.least("x.both", "y.both") + F.when(listed, F.least("x.others", "y.others")).otherwise(F.least("x.outside", "y.outside"))
    possible = (100 * most >= percent * (F.col("x.n") + F.col("y.n") - most)) & reach(F.col("x.n"), F.col("y.n"))
    once = (F.col("y.group") == F.col("x.largest")) | (F.col("x.id") < F.col("y.id"))
    open_pairs = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.group") != F.col("y.group")) & once & possible)
    open_pairs = open_pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    more = _compare(open_pairs, texts, shingle, percent).where("similar").select("a", "b")
    groups = materialize(connected_components(links.unionByName(more)), "groups")

    named = _labelled(nodes.select(*set_key, F.col("doc_id").alias("a")), groups, "a")
    by_set = materialize(named.select(*set_key, F.col("group_a").alias("component")), "set_groups")
    component = F.coalesce("component", "doc_id")
    placed = sketches.select("doc_id", *set_key).join(by_set, set_key, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), component).otherwise(F.col("doc_id"))
    return placed.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _outsiders(members: DataFrame) -> DataFrame:
    """The members (``band``, ``group``) outside the ``largest`` group of their band: one of them is in every pair of two groups."""
    sizes = members.groupBy("band", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("size", "group")).alias("m")).select("band", F.col("m.group").alias("largest"))
    return members.join(largest, "band").where(F.col("group") != F.col("largest"))


def _labelled(rows: DataFrame, groups: DataFrame, column: str) -> DataFrame:
    """``rows`` with the group of the id in ``column``; an id without links is its own group."""
    names = groups.select(F.col("id").alias(column), F.col("component").alias("found"))
    return rows.join(names, column, "left").withColumn(f"group_{column}", F.coalesce("found", column)).drop("found")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate group, with all the columns of ``docs``."""
    kept = near_duplicates(docs, **options).where("kept").select("doc_id", F.lit(0).alias("text_key"))
    return keep_rows(docs, F.lit(0), kept)
