"""Token counts by greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie.  Where a word leaves the trie, a failure link leads
to the node that spells what remains after the longest matching pieces are
taken off, and the link knows how many those are.  A word is thus counted in
one pass over its bytes, however its pieces overlap.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import small_batches, utf8

_MEMO_WORDS = 600_000


class PieceCounter(dict):
    """Number of word pieces by word, remembered per word.

    ``pieces`` are byte strings; those that may open a word begin with
    ``start``.  A word that the pieces cannot spell counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[bytes], start: bytes = b" "):
        self.start = start
        self.step: dict[int, int] = {}  # node * 256 + byte -> node
        ends, parent = [False], [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                child = self.step.get(node * 256 + byte)
                if child is None:
                    child = self.step[node * 256 + byte] = len(ends)
                    ends.append(False)
                    parent.append((node, byte))
                node = child
            ends[node] = node > 0
        # Shorter strings first, so that links only point at finished nodes.
        depth = [0] * len(ends)
        for node in range(1, len(ends)):
            depth[node] = depth[parent[node][0]] + 1
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        for node in sorted(range(1, len(ends)), key=depth.__getitem__):
            if ends[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            above, byte = parent[node]
            link, count = self.fail[above], self.popped[above]
            while link >= 0 and link * 256 + byte not in self.step:
                count += self.popped[link]
                link = self.fail[link]
            if link >= 0:
                self.fail[node], self.popped[node] = self.step[link * 256 + byte], count

    def count(self, word: bytes) -> int:
        node = total = 0
        step, fail, popped = self.step, self.fail, self.popped
        for byte in self.start + word:
            child = step.get(node * 256 + byte)
            while child is None:
                if fail[node] < 0:
                    return 1
                total += popped[node]
                node = fail[node]
                child = step.get(node * 256 + byte)
            node = child
        while node:
            if fail[node] < 0:
                return 1
            total += popped[node]
            node = fail[node]
        return total

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = n = self.count(word)
        return n


@functools.cache
def load_counter(path: str) -> PieceCounter:
    """The counter for a rank file: one base64 piece and its number per line."""
    with open(path, "rb") as lines:
        return PieceCounter([base64.b64decode(line.split()[0]) for line in lines if line.strip()])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by white space and spelled with the pieces of the
    ``vocabulary`` file, the longest first.  A missing text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = load_counter(vocabulary).__getitem__
        for batch in small_batches(batches, "body"):
            words = [body.split() for body in batch.column("body").to_pylist()]
            counts = [pa.array([len(w) for w in words], pa.int64()), pa.array([sum(map(lookup, w)) for w in words], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts], names=["doc_id", "n_words", "n_tokens"])

    body = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("body"))
    return body.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
