"""SentencePiece encoding and decoding with a suffix array.

Texts are cut where no piece can reach across, and the distinct cuts of a batch
are joined into one text.  A suffix array over it finds all occurrences of
every piece by binary search; the occurrences, sorted by position, are the
edges of a lattice.  Relaxing the edges from left to right, in all cuts at once,
keeps at each position the one last piece that byte-pair merging would leave
there, so the result equals that of merging pair by pair.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import small_batches

SPACE_MARK = "▁"
# Marks open a piece and never follow another character within one; no piece holds a line feed.
_CUTS = re.compile(f"\n|{SPACE_MARK}*[^{SPACE_MARK}\n]+|{SPACE_MARK}+")
_MEMO_CUTS = 400_000
_BLOCK_CHARS = 100_000
_LONG_CUT = 200  # characters from which a cut is relaxed by itself


class PieceModel:
    """The vocabulary of a byte-pair SentencePiece model, with its merge order."""

    def __init__(self, path: str):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_file=path)
        size = p.vocab_size()
        special = [p.is_control(i) or p.is_unknown(i) or p.is_unused(i) or p.is_byte(i) for i in range(size)]
        self.names = {p.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|{SPACE_MARK * 2}[^{SPACE_MARK}]|\n", name) for name in self.names):
            raise ValueError("the model has pieces that reach across spaces or lines")
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b"" if special[i] else p.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in range(size)]
        for value, i in enumerate(self.bytes):
            self.text[i] = bytes([value])
        self.score = [p.get_score(i) for i in range(size)]
        self.longest = max(map(len, self.names))
        # How merging builds each piece: the two pieces of its last merge, or none for a single character.
        self.parts = {i: self._last_merge(name) for name, i in self.names.items() if len(name) > 1}
        # Characters by their place among those of all pieces; 0 stands for every other one.
        self.places = np.zeros(0x110000, ">u2")
        letters = sorted({ord(c) for name in self.names for c in name})
        self.places[letters] = np.arange(1, len(letters) + 1)
        codes = np.zeros((len(self.names), self.longest), ">u2")
        for row, name in enumerate(self.names):
            codes[row, : len(name)] = self.places[[*map(ord, name)]]
        self.first = codes.copy().view(f"S{2 * self.longest}").ravel()
        codes[codes == 0] = 0xFFFF
        self.last = codes.view(f"S{2 * self.longest}").ravel()
        self.ids = np.array(list(self.names.values()))
        self.lengths = np.array([len(name) for name in self.names])
        self.fits: dict[tuple[int, int], bool] = {}
        # The same as arrays: when each piece is merged, of what, and which two pieces make a third.
        self.time = np.array([3 * int(-score) if i in self.parts else -1 for i, score in enumerate(self.score)])
        self.left, self.right = (np.array([(self.parts.get(i) or (0, 0))[side] for i in range(size)]) for side in (0, 1))
        pairs = {
            self.names[name[:cut]] * size + self.names[name[cut:]]: i
            for name, i in self.names.items()
            for cut in range(1, len(name))
            if name[:cut] in self.names and name[cut:] in self.names
        }
        self.pairs = np.array(sorted(pairs))
        self.pair_time = np.array([3 * int(-self.score[pairs[key]]) + 1 for key in self.pairs.tolist()])
        self.memo: dict[str, bytes] = {}

    def _last_merge(self, name: str) -> tuple[int, int] | None:
        parts = self.merge(name, stop=2)
        return (self.names[parts[0]], self.names[parts[1]]) if len(parts) == 2 else None

    def merge(self, name: str, stop: int = 1) -> list[str]:
        """Merge the best-scored neighbours of ``name``, leftmost first, down to ``stop`` parts."""
        parts = list(name)
        while len(parts) > stop:
            pairs = [(-self.score[self.names[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.names]
            if not pairs:
                break
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging ``left + right`` ends with just these two pieces.

        Walks back through their last merges, the later one first: a merge
        across the border must not have come before it.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, before, answer = left, right, (np.inf, 0), True
        while True:
            joined = self.names.get(self._name(a) + self._name(b))
            if joined is not None and (-self.score[joined], 1) < before:
                answer = False
                break
            split_a, split_b = self.parts.get(a), self.parts.get(b)
            if not split_a and not split_b:
                break
            # Equal merges go left to right: one in ``a`` comes before the border, one in ``b`` after it.
            time_a = (-self.score[a], 0) if split_a else (-np.inf, 0)
            time_b = (-self.score[b], 2) if split_b else (-np.inf, 0)
            if time_a > time_b:
                before, a = time_a, split_a[1]
            else:
                before, b = time_b, split_b[0]
        if len(self.fits) > 2_000_000:
            self.fits.clear()
        self.fits[left, right] = answer
        return answer

    def all_stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``stay_apart`` for many pairs."""
        pairs, again = np.unique(left * len(self.time) + right, return_inverse=True)
        a, b = np.divmod(pairs, len(self.time))
        answer, live, before = np.ones(len(pairs), bool), np.arange(len(pairs)), np.full(len(pairs), np.iinfo(np.int64).max)
        while len(live):
            key = a * len(self.time) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            merged = (self.pairs[at] == key) & (self.pair_time[at] < before)
            answer[live[merged]] = False
            # Merges are counted in threes: one in ``a`` comes before an equal one across the border, one in ``b`` after it.
            time_a, time_b = self.time[a], np.where(self.time[b] < 0, -1, self.time[b] + 2)
            in_a = time_a > time_b
            before = np.maximum(time_a, time_b)
            a, b = np.where(in_a, self.right[a], a), np.where(in_a, b, self.left[b])
            more = ~merged & (before >= 0)
            a, b, before, live = a[more], b[more], before[more], live[more]
        return answer[again]

    def _name(self, piece: int) -> str:
        return self.text[piece].decode().replace(" ", SPACE_MARK)

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every occurrence of every piece, by start; line feeds separate cuts."""
        codes = self.places[np.frombuffer((text + "\n" * self.longest).encode("utf-32-le"), "<u4")]
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[: len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"S{2 * self.longest}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.first), np.searchsorted(suffixes, self.last, side="right")
        counts = high - low
        rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        start = order[rank]
        by_start = np.argsort(start, kind="stable")
        return start[by_start], np.repeat(self.lengths, counts)[by_start], np.repeat(self.ids, counts)[by_start]

    def _learn(self, cuts: list[str]) -> None:
        """Encode cuts that are not known yet, one character position of all of them after the other."""
        text = "\n".join(cuts) + "\n"
        start, length, piece = self.edges(text)
        sizes = np.array([*map(len, cuts)])
        base = np.cumsum(sizes + 1) - sizes - 1
        offset = start - np.repeat(base, sizes + 1)[start]
        order = np.argsort(offset, kind="stable")
        start, stop, piece = start[order], (start + length)[order], piece[order]
        # The piece that ends at each place and its start; characters outside the vocabulary never merge.
        last, since = np.full(len(text) + 1, -1), np.arange(-1, len(text))
        steps = np.searchsorted(offset[order], np.arange(sizes.max() + 1)).tolist()
        for low, high in zip(steps, steps[1:], strict=False):
            before, here = last[start[low:high]], piece[low:high]
            fits = np.ones(high - low, bool)
            if low:
                known = np.flatnonzero(before >= 0)
                fits[known] = self.all_stay_apart(before[known], here[known])
            ends = stop[low:high][fits]
            last[ends], since[ends] = here[fits], start[low:high][fits]

        used = np.zeros(len(text) + 1, bool)
        at, first = base + sizes, base
        while len(at):
            used[at] = True
            at = since[at]
            at, first = at[at > first], first[at > first]
        (places,) = np.nonzero(used)
        found = last[places]
        raw, ends = found.astype("<i4").tobytes(), (4 * np.searchsorted(places, base + sizes, side="right")).tolist()
        for cut, low, high in zip(cuts, [0, *ends], ends, strict=False):
            self.memo[cut] = raw[low:high]
        for i in np.unique(np.searchsorted(base, places[found < 0]) - 1).tolist():
            low, high = ([0, *ends][i] // 4, ends[i] // 4)
            spelt = [[p] if p >= 0 else [self.bytes[b] for b in text[at - 1].encode()] for p, at in zip(found[low:high].tolist(), places[low:high].tolist(), strict=True)]
            self.memo[cuts[i]] = np.array(sum(spelt, []), "<i4").tobytes()

    def _learn_long(self, cut: str) -> None:
        """Encode one long cut, character by character."""
        starts, lengths, ids = (x.tolist() for x in self.edges(cut))
        last = [(-1, at - 1) for at in range(len(cut) + 1)]
        for start, length, piece in zip(starts, lengths, ids, strict=True):
            before = last[start][0]
            if before < 0 or self.stay_apart(before, piece):
                last[start + length] = (piece, start)
        found, at = [], len(cut)
        while at:
            piece, start = last[at]
            found += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(cut[start:at].encode())]
            at = start
        self.memo[cut] = np.array(found[::-1], "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text, equal to those of the SentencePiece library."""
        cuts = [_CUTS.findall(self.processor.normalize(text)) if text else [] for text in texts]
        if len(self.memo) > _MEMO_CUTS:
            self.memo.clear()
        new = {c for row in cuts for c in row if c not in self.memo}
        indented = [c for c in new if c.startswith(SPACE_MARK * 2)]
        new.update(SPACE_MARK + word for c in indented if (word := c.lstrip(SPACE_MARK)))
        block, held = [], 0
        for cut in (c for c in new if c not in self.memo and c != "\n" and not c.startswith(SPACE_MARK * 2)):
            if len(cut) >= _LONG_CUT:
                self._learn_long(cut)
                continue
            block.append(cut)
            held += len(cut)
            if held >= _BLOCK_CHARS:
                self._learn(block)
                block, held = [], 0
        if block:
            self._learn(block)
        if "\n" in new:
            self.memo["\n"] = np.array([self.bytes[10]], "<i4").tobytes()
        for cut in indented:
            self.memo[cut] = self._indent(cut)
        return [np.frombuffer(b"".join(map(self.memo.__getitem__, row)), "<i4") for row in cuts]

    def _indent(self, cut: str) -> bytes:
        """Several marks and maybe a word: marks merge with each other last, into the longest runs.

        The word has taken the last mark, unless it left it alone.
        """
        word = cut.lstrip(SPACE_MARK)
        marks = len(cut) - len(word)
        rest = np.frombuffer(self.memo[SPACE_MARK + word], "<i4") if word else np.empty(0, "<i4")
        if len(rest) and rest[0] == self.names[SPACE_MARK]:
            rest = rest[1:]
        elif word:
            marks -= 1
        runs = []
        while marks:
            run = next(n for n in range(min(marks, self.longest), 0, -1) if SPACE_MARK * n in self.names)
            repeat = marks // run if run == self.longest else 1
            runs += [self.names[SPACE_MARK * run]] * repeat
            marks -= run * repeat
        return np.concatenate([np.array(runs, "<i4"), rest]).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of some piece ids, without the space that encoding puts in front."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.cache
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of every row of ``docs`` (``doc_id``, ``text``).

    A missing or empty text has no pieces; repeated rows each have their row.  A
    very long text, or a word of a million characters, is encoded whole.
    ``model`` is the path of a byte-pair SentencePiece model with byte fallback.
    ``decoded`` adds the ``text`` that the ids spell, from the same worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in small_batches(batches, "text", 1 << 20):
            ids = pieces.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)])
            flat = pa.array(np.concatenate(ids), pa.int32())
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)}
            if decoded:
                columns["text"] = pa.array((pieces.decode(one.tolist()) for one in ids), pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return text.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids spell; missing ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            text = pa.array([pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
