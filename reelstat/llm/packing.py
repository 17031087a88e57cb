"""Mixture-controlled packing of documents into fixed-length token sequences.

Every source is a queue of packets (runs of at most ``PACKET`` tokens of one
document).  Deficit round-robin serves the queues: each round credits a source
with its share of one window, a packet is sent once the credit covers it, and
what is left is carried on.  A queue that always has packets waiting has
earned ``rounds * quantum`` tokens in all, so the packet that ends at queue
position ``e`` leaves in round ``ceil(e / quantum)``.  Queue positions are
running totals, which makes the carried deficits exact across windows and
partitions without any task seeing a whole queue.

The packets form one stream in order of round and source, and the stream is
cut every ``window`` tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm.text import bytes_to_characters, small_batches, utf8
from reelstat.session import materialize

WINDOW = 2048
PACKET = 256
_MEMO_WORDS = 1_000_000
# Unseen words are encoded this many to a call, with a control character between them.
_JOINED_WORDS = 100
_MARK = "\x01"
_UNLIKE_TEXT = (b"\x01", b"<|")  # the mark itself, and what special tokens begin with

_PACKETS = """part int, number long, source string, before long, doc_id long, start long, length long,
    doc_tokens long, ids binary"""
_PIECES = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    source string, ids binary"""


def _latin_words(path: str) -> tuple[re.Pattern, tiktoken.Encoding] | None:
    """The word pattern and the merges of a lower-casing tokenizer file, for Latin text; none for other kinds.

    Such a file writes the last byte of a word with a suffix.  Here a mark behind
    the word takes its place, and merging it with that byte comes first.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    try:
        steps = [step["type"] for step in content["normalizer"]["normalizers"]]
        pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        suffix = content["model"]["end_of_word_suffix"]
        byte_of = {c: b for b, c in bytes_to_characters().items()}
        ranks = {}
        for name, i in content["model"]["vocab"].items():
            word = name.removesuffix(suffix)
            ranks[bytes(map(byte_of.__getitem__, word)) + _MARK.encode() * (word != name)] = i
    except (KeyError, TypeError):
        return None
    if steps != ["NFC", "Replace", "Lowercase"] or len(ranks) != len(content["model"]["vocab"]):
        return None
    for name, letters in ((r"\p{L}", "a-zªµºß-öø-ɏ"), (r"\p{N}", "0-9²³¹¼½¾"), (r"\s", " \t-\r\x85\xa0")):
        pattern = pattern.replace(name, letters)
    return re.compile(f"({pattern})"), tiktoken.Encoding("words", pat_str=rf"\n|[^\n{_MARK}]*{_MARK}", mergeable_ranks=ranks, special_tokens={})


class WordEncoder:
    """Token ids of white-space separated words, as packed integers, remembered per word.

    Only for tokenizers that drop white space and never join text across it:
    there, a text's ids are those of its words one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        (self.mark,) = self._ids([_MARK])
        self.latin = _latin_words(path)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, self.dtype) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _remember(self, words: list[bytes], ids: np.ndarray, between: int) -> bool:
        """Cut ``ids`` where ``between`` stands and keep them by word, if they add up."""
        cuts = np.flatnonzero(ids == between) * ids.itemsize
        if len(cuts) != len(words) - 1:
            return False
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, [*cuts.tolist(), len(raw)], strict=True):
            self.known[word] = raw[start:end]
            start = end + ids.itemsize
        return True

    def _learn_joined(self, words: list[bytes]) -> None:
        """Encode new words together; one by one where the marks between them do not add up."""
        texts = [w.decode() for w in words]
        (ids,) = self._ids([f" {_MARK} ".join(texts)])
        if len(self.mark) != 1 or not self._remember(words, ids, self.mark[0]):
            self.known.update(zip(words, (found.tobytes() for found in self._ids(texts)), strict=True))

    def _learn_latin(self, words: list[bytes]) -> None:
        """Encode new words of Latin letters, numbers and signs in one call."""
        pattern, merges = self.latin
        text = pattern.sub(rf"\1{_MARK}", b"\n".join(words).decode().lower()).replace("\xa0", "").replace("\x85", "")
        ids = np.array(merges.encode_ordinary(text), self.dtype)
        self._remember(words, ids, merges.encode_single_token(b"\n"))

    def _learn(self, words: set[bytes]) -> None:
        latin = [w for w in words if w.isascii() or max(w.decode()) < "\u0250"] if self.latin else []
        if any(sign in b" ".join(latin) for sign in _UNLIKE_TEXT):
            latin = [w for w in latin if not any(sign in w for sign in _UNLIKE_TEXT)]
        if latin:
            self._learn_latin(latin)
        others = [*words.difference(latin)] if len(latin) < len(words) else []
        for at in range(0, len(others), _JOINED_WORDS):
            self._learn_joined(others[at : at + _JOINED_WORDS])

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """The ids of each text, given as its words."""
        words = set().union(*texts)
        new = words.difference(self.known)
        if len(self.known) + len(new) > _MEMO_WORDS:
            self.known = {}
            new = words
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, text)) for text in texts]


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_packets(docs: DataFrame, tokenizer: str, source: str = "source", end_id: int = 1, packet: int = PACKET) -> DataFrame:
    """Documents as packets of token ids, each followed by ``end_id``.

    ``before`` counts the tokens of the same source earlier in the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        size, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        part, number, before = TaskContext.get().partitionId(), 0, {}
        for batch in small_batches(batches, "body", 2 << 20):
            rows = []
            encoded = encoder.encode([body.split() for body in batch.column("body").to_pylist()])
            for doc_id, origin, ids in zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(), encoded, strict=True):
                ids += end
                total = len(ids) // size
                for start in range(0, total, packet):
                    length = min(packet, total - start)
                    rows.append((part, number, origin, before.get(origin, 0), doc_id, start, length, total, ids[start * size : (start + length) * size]))
                    before[origin] = before.get(origin, 0) + length
                    number += 1
            types = [pa.int32(), pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()]
            names = ["part", "number", "source", "before", "doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    origin = F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), origin, utf8().alias("body")).mapInArrow(run, _PACKETS)


def sequence_edges(total: int, window: int) -> tuple[int, np.ndarray]:
    """The number of full windows, and where the sequences after them end.

    The rest of the stream is cut into powers of two, which need no padding.
    """
    full, rest = divmod(total, window)
    sizes = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return full, full * window + np.cumsum(np.array(sizes, np.int64), dtype=np.int64)


def pack(
    docs: DataFrame,
    tokenizer: str,
    source: str = "source",
    mixture: dict[str, float] | None = None,
    window: int = WINDOW,
    end_id: int = 1,
) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``, ``source``) into sequences of ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and
    ``length`` in the document's ids, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (where the piece lies), ``source``, and ``ids`` as little-endian
    32-bit integers.  Each id lies in exactly one piece.

    ``mixture`` gives target weights by source, as fractions of a window; a
    source it leaves out, and every source by default, aims at its own share of
    the tokens.  When a source runs dry the others fill the windows; a source of
    weight 0 is packed after all others.  A missing text is empty and yields only
    ``end_id``; a missing source counts as the source ``""``; repeated rows are
    packed as often as they occur.
    """
    packets = materialize(token_packets(docs, tokenizer, source, end_id), "packets")
    here = packets.groupBy("part", "source").agg(F.sum("length").alias("tokens"))
    totals = materialize(here.groupBy("source").agg(F.sum("tokens").alias("source_tokens")), "source_tokens")
    total = totals.agg(F.sum("source_tokens")).first()[0] or 0
    share = F.col("source_tokens") / F.lit(max(total, 1))
    if mixture:
        targets = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])
        share = F.coalesce(F.try_element_at(targets, F.col("source")), share)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = here.join(totals, "source").select(
        "part", "source", (share * window).alias("quantum"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base")
    )
    queued = materialize(
        packets.drop("ids").join(queues, ["part", "source"]).select(
            "part", "number", "source", "length", (F.col("base") + F.col("before")).alias("queued"),
            F.ceil(F.try_divide(F.col("base") + F.col("before") + F.col("length"), "quantum")).alias("round"),
        ),
        "queued_packets",
    )

    # The stream position of each (round, source): totals within blocks of rounds, then over the blocks.
    last = F.lit(queued.agg(F.max("round")).first()[0] or 0)
    queued = queued.withColumn("round", F.coalesce("round", last + F.ceil((F.col("queued") + F.col("length")) / window)))
    rounds = queued.agg(F.max("round")).first()[0] or 1
    served = queued.groupBy("round", "source").agg(F.sum("length").alias("tokens"), F.min("queued").alias("first"))
    served = materialize(served.withColumn("block", F.floor(F.col("round") / F.ceil(F.sqrt(F.lit(rounds))))), "served")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = served.groupBy("block").agg(F.sum("tokens").alias("t")).select("block", F.coalesce(F.sum("t").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("block").orderBy("round", "source").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("base") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)) - F.col("first")
    turns = materialize(served.join(blocks, "block").select("round", "source", at.alias("shift")), "turns")
    placed = queued.join(turns, ["round", "source"]).select("part", "number", (F.col("queued") + F.col("shift")).alias("position"))

    full, edges = sequence_edges(total, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = _encoder(tokenizer).dtype
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                ids, done = np.frombuffer(r["ids"], dtype).astype("<u4"), 0
                while done < len(ids):
                    at = r["position"] + done
                    if at < full * window:
                        sequence, first, last = at // window, at // window * window, (at // window + 1) * window
                    else:
                        k = int(np.searchsorted(edges, at, side="right"))
                        sequence, first, last = full + k, int(edges[k - 1]) if k else full * window, int(edges[k])
                    n = min(len(ids) - done, last - at)
                    rows.append((r["doc_id"], r["start"] + done, n, r["doc_tokens"], sequence, at - first, r["source"], ids[done : done + n].tobytes()))
                    done += n
            if rows:
                types = [*[pa.int64()] * 6, pa.string(), pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "source", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return packets.drop("before", "length").join(placed, ["part", "number"]).mapInArrow(cut, _PIECES)
