"""Words, lines and window hashes of UTF-8 texts, vectorised with NumPy inside tasks.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, which is exactly what ``bytes.split()`` yields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Odd multipliers that give each place in a window its own weight.
_PLACES = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1) + (i << 33)) % 2**64 | 1 for i in range(64)], np.uint64)
_MEMO_WORDS = 400_000


def bytes_to_characters() -> dict[int, str]:
    """How byte-level tokenizer files write bytes: visible ones as themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordHashes(dict):
    """64-bit hashes of words, remembered because a few words make up most text.

    The memory is emptied when it holds ``_MEMO_WORDS`` words, so a task's size
    does not follow its vocabulary.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none for shorter inputs."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n] * _PLACES[0]
    for i in range(1, size):
        total += words[i : i + n] * _PLACES[i]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    if 0 < len(words) < size:
        return mix((words * _PLACES[: len(words)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(words)))
    return np.unique(window_hashes(words, size))


def utf8(column: str = "text") -> Column:
    """The text as bytes; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def keep_rows(docs: DataFrame, text_key: Column, kept: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` whose id and text key are in ``kept`` (``doc_id``, ``text_key``).

    Columns of ``docs`` pass through whatever their names.  ``once`` keeps a
    single row of those that repeat both id and key.
    """
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")
    keys = kept.select(id_key, "text_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), id_key, text_key.alias("text_key")).join(keys, ["id_key", "text_key"], "left_semi")
    if once:
        rows = rows.dropDuplicates(["id_key", "text_key"])
    return rows.select("row.*")


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches holding about ``limit`` bytes of ``column``, or one longer value.

    Keeps a task's working arrays bounded when some texts are very long.
    """
    for batch in batches:
        if not len(batch):
            continue
        sizes = pc.binary_length(batch.column(column)).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
