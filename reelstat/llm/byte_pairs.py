"""Byte-pair encoding that encodes text shared by several documents once.

A rolling hash over the bytes cuts texts into chunks, so equal passages give
equal chunks wherever they stand.  Documents are ordered by their smallest
hash, which brings copies and edited copies together, and each task encodes a
chunk once and remembers its ids.

Where two chunks meet, the ids may differ from those of the whole text.  No
token reaches across the border in front of a space that a visible character
follows, whatever stands around it.  A join is therefore encoded anew from the
last such border before it to the first one after it, over as many chunks as it
takes; beyond both borders the chunks' own ids agree with those of the whole.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import bytes_to_characters, small_batches, utf8

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 512
_WINDOW = 16  # bytes under the rolling hash
_SHORTEST_CHUNK = 64
_MEMO_BYTES = 32 << 20
_MEMO_WORDS = 400_000
_FACTOR = 0x9E3779B97F4A7C15
_BORDER = re.compile(r" (?=\S)")


def rolling_hashes(text: bytes) -> np.ndarray:
    """A hash of every run of 16 bytes in ``text``; none for shorter texts."""
    hashes, span = np.frombuffer(text, np.uint8).astype(np.uint64), 1
    while span < _WINDOW:
        # The hash of twice the span is that of its first half, shifted, plus that of its second.
        hashes = hashes[:-span] * np.uint64(pow(_FACTOR, span, 1 << 64)) + hashes[span:]
        span *= 2
    return hashes


def cut_chunks(text: bytes, average: int = CHUNK_BYTES) -> list[bytes]:
    """``text`` cut after characters where the rolling hash is low."""
    chunks, start = [], 0
    for end in (np.flatnonzero(rolling_hashes(text) < np.uint64((1 << 64) // average)) + _WINDOW).tolist():
        if end - start >= _SHORTEST_CHUNK and end < len(text) and text[end] & 0xC0 != 0x80:
            chunks.append(text[start:end])
            start = end
    return [*chunks, text[start:]]


class Chunk(NamedTuple):
    """The ids of a chunk between its first and last border, and the text outside them."""

    head: bytes
    ids: bytes
    tail: bytes


class ChunkEncoder:
    """A byte-level BPE tokenizer file of the ``tokenizers`` library, with a memory of encoded chunks and words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte_of = {c: b for b, c in bytes_to_characters().items()}
        vocabulary = {bytes(byte_of[c] for c in name): i for name, i in content["model"]["vocab"].items()}
        self.special = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        self.tokens = {i: name for name, i in (vocabulary | self.special).items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[[*self.tokens]] = [*map(len, self.tokens.values())]
        self.bpe = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        names = b"|".join(re.escape(name) for name in sorted(self.special, key=len, reverse=True))
        self.specials = re.compile(b"(" + (names or b"(?!)") + b")")
        self.chunks: dict[bytes, Chunk | None] = {}
        self.held = 0
        self.words: dict[bytes, bytes | None] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.bpe.encode_ordinary(text.decode()), "<i4")

    def _learn_words(self, words: set[bytes]) -> None:
        """Encode words that follow a space; none for those that leave no border in front of it."""
        if len(self.words) + len(words) > _MEMO_WORDS:
            self.words.clear()
        unseen = words.difference(self.words)
        self.words.update(dict.fromkeys(unseen))
        new = [w for w in unseen if w[:1] > b" " and (w[:1] < b"\x7f" or not w.decode()[0].isspace())]
        ids = self._ids(b"".join(b" " + word for word in new))
        # Words end where tokens do, so the bytes that tokens stand for tell where to cut.
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(word) + 1 for word in new]), side="left") + 1
        raw, start = ids.tobytes(), 0
        for word, end in zip(new, (4 * ends).tolist(), strict=True):
            self.words[word] = raw[start:end]
            start = end

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode new chunks, each word of theirs once; none for a chunk without a border."""
        parts = {}
        for chunk in chunks:
            text = chunk.decode()
            first = _BORDER.search(text)
            if first:
                last = text.rindex(" ", 0, -1)
                while text[last + 1].isspace():
                    last = text.rindex(" ", 0, last)
                head, tail = text[: first.start()].encode(), text[last:].encode()
                parts[chunk] = head, chunk[len(head) : len(chunk) - len(tail)], tail
        self._learn_words(set().union(*(middle[1:].split(b" ") for _, middle, _ in parts.values() if middle)))
        for chunk, (head, middle, tail) in parts.items():
            try:
                ids = b"".join(map(self.words.__getitem__, middle[1:].split(b" "))) if middle else b""
            except TypeError:  # several spaces in a row
                ids = self._ids(middle).tobytes()
            self.chunks[chunk] = Chunk(head, ids, tail)
        self.chunks.update(dict.fromkeys(chunks.difference(parts)))
        self.held += 4 * sum(map(len, chunks))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, equal to those of the ``tokenizers`` library."""
        cut = [[cut_chunks(run) for run in self.specials.split(text)] for text in texts]
        chunks = {chunk for runs in cut for run in runs[::2] for chunk in run}
        if self.held > _MEMO_BYTES:
            self.chunks.clear()
            self.held = 0
        self._learn(chunks.difference(self.chunks))
        return [
            b"".join(self.special[b"".join(run)].to_bytes(4, "little") if i % 2 else self._join(run) for i, run in enumerate(runs))
            for runs in cut
        ]

    def _join(self, chunks: list[bytes]) -> bytes:
        """The ids of neighbouring chunks as one text; what lies between the borders around a join is encoded anew."""
        out, between = [], b""
        for chunk in chunks:
            found = self.chunks[chunk]
            if found:
                out += [self._ids(between + found.head).tobytes(), found.ids]
                between = found.tail
            else:
                between += chunk
        return b"".join([*out, self._ids(between).tobytes()])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.cache
def load_encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def similar_together(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``body`` of ``docs``, so that texts with common passages tend to meet in a task.

    Two texts have the same smallest hash as likely as they share 16-byte runs.
    The order goes on by ``doc_id``, so a large group of copies spreads over as
    many tasks as its share of the rows asks for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "body"):
            lowest = [int(h.min() >> np.uint64(1)) if len(h := rolling_hashes(body)) else 0 for body in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lowest, pa.int64())], names=["doc_id", "body", "lowest"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("body"))
    hashed = texts.mapInArrow(run, "doc_id long, body binary, lowest long")
    return hashed.repartitionByRange("lowest", "doc_id").sortWithinPartitions("lowest").drop("lowest")


def encode_texts(docs: DataFrame, tokenizer: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library; special tokens that a text spells out get their own ids, as there.
    A missing or empty text has no ids; repeated rows each have their row.
    ``decoded`` adds the ``text`` that the ids spell, from the same worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in small_batches(batches, "body", 1 << 20):
            ids = encoder.encode(batch.column("body").to_pylist())
            ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(ends, flat)}
            if decoded:
                columns["text"] = pa.array((encoder.decode(np.frombuffer(one, "<i4")) for one in ids), pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    return similar_together(docs).mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids spell, special tokens included.

    Missing ids give an empty text; bytes that are no UTF-8 become replacement characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            lists = batch.column("ids")
            flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            text = pa.array((encoder.decode(flat[a:b]) for a, b in zip(ends, ends[1:], strict=False)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, "doc_id long, ids array<int>, text string")
