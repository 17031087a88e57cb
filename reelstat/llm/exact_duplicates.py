"""Exact duplicates after white space is unified, found with counting quotient filters.

Every partition builds a filter of its documents' 64-bit fingerprints: the high
bits (quotient) select a run, the low bits (remainder) are stored sorted within
it, each with a count.  Filters merge without loss by merging the sorted
remainders of equal runs and adding their counts.  Only documents whose
fingerprint counts more than one are compared, by the SHA-256 of all their
bytes, so no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import SPACE_RUN, keep_rows
from reelstat.session import materialize

# A filter is split into slices of neighbouring quotients; one task merges one slice.
SLICE_DOCUMENTS = 1 << 16
_FILTER = "slice long, quotients binary, remainders binary, counts binary"


def build_filter(fingerprints: np.ndarray, slice_bits: int) -> pd.DataFrame:
    """The quotient filter of some fingerprints, one row per slice that has any.

    ``quotients`` are the 16 bits below the slice number, ``remainders`` the
    rest; entries are in fingerprint order, so remainders are sorted in each run.
    """
    values, counts = np.unique(fingerprints, return_counts=True)
    slices = (values >> np.uint64(64 - slice_bits)).astype(np.int64) if slice_bits else np.zeros(len(values), np.int64)
    rest = 48 - slice_bits
    runs = ((values >> np.uint64(rest)) & np.uint64(0xFFFF)).astype(np.uint16)
    remainders = values & np.uint64((1 << rest) - 1)
    names, starts = np.unique(slices, return_index=True)
    cut = [*zip(starts, [*starts[1:], len(values)], strict=True)] if len(values) else []
    return pd.DataFrame(
        {
            "slice": names,
            "quotients": [runs[a:b].tobytes() for a, b in cut],
            "remainders": [remainders[a:b].tobytes() for a, b in cut],
            "counts": [counts[a:b].astype(np.int64).tobytes() for a, b in cut],
        }
    )


def merge_filters(parts: pd.DataFrame, slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and summed counts of one slice's filters."""
    rest = np.uint64(48 - slice_bits)
    head = np.uint64(int(parts["slice"].iloc[0]) << (64 - slice_bits)) if slice_bits else np.uint64(0)
    runs = np.frombuffer(b"".join(parts["quotients"]), np.uint16).astype(np.uint64)
    values = head | (runs << rest) | np.frombuffer(b"".join(parts["remainders"]), np.uint64)
    counts = np.frombuffer(b"".join(parts["counts"]), np.int64)
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(fingerprints: DataFrame, slice_bits: int) -> DataFrame:
    """The values of the one long column that occur more than once."""
    name = fingerprints.columns[0]

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield build_filter(frame[name].to_numpy(np.int64).view(np.uint64), slice_bits)

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge_filters(parts, slice_bits)
        return pd.DataFrame({name: values[counts > 1].view(np.int64)})

    return fingerprints.mapInPandas(build, _FILTER).groupBy("slice").applyInPandas(merge, f"{name} long")


def _unified() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which row stays for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when identical after each run of white space becomes one
    space.  Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size``, ``kept`` and ``text_sha256`` of the unified text.

    A missing text is empty.  A missing id sorts last, so it stays only where
    the whole group has none.  Rows that repeat an id with an equal text count
    in ``group_size`` and share the verdict.
    """
    digests = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), _unified().alias("t")).select(
            "doc_id", F.xxhash64("t").alias("fingerprint"), F.unhex(F.sha2("t", 256)).alias("digest")
        ),
        "exact_duplicates",
    )
    slices = max(1, digests.count() // SLICE_DOCUMENTS)
    repeated = repeated_fingerprints(digests.select("fingerprint"), (slices - 1).bit_length())
    groups = materialize(
        digests.join(repeated, "fingerprint", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "duplicate_groups",
    )
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all the columns of ``docs``.

    Rows that repeat both the id and the text are reduced to one as well.
    """
    stays = exact_duplicates(docs).where("kept").select("doc_id", F.col("text_sha256").alias("text_key"))
    return keep_rows(docs, F.sha2(_unified(), 256), stays, once=True)
