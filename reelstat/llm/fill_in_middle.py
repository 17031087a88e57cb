"""Fill-in-the-middle training texts by rotating blocks in place.

A text is cut into prefix, middle and suffix.  Sentinels are inserted in front
of the three parts, and two neighbouring blocks are exchanged by three
reversals: each block by itself, then both together.  The same rotation
backwards, and the sentinels taken out, restore the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import small_batches

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def rotate(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the blocks ``start:cut`` and ``cut:end`` of ``data`` by three reversals."""
    with memoryview(data) as view:
        for a, b in ((start, cut), (cut, end), (start, end)):
            view[a:b] = bytes(view[a:b])[::-1]


def transform(text: str, first: int, second: int, suffix_first: bool) -> bytearray:
    """``text`` cut after ``first`` and ``second`` characters, with sentinels, the middle part last."""
    data = bytearray(text.encode())
    a = len(text[:first].encode())
    b = a + len(text[first:second].encode())
    data[b:b] = SUFFIX
    data[a:a] = MIDDLE
    data[0:0] = PREFIX
    a += len(PREFIX)
    b += len(PREFIX) + len(MIDDLE)
    rotate(data, 0 if suffix_first else a, b, len(data))
    return data


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``transform`` made ``output`` from; ``form`` is ``plain``, ``psm`` or ``spm``."""
    data = bytearray(output)
    if form == "plain":
        return data
    start = data.index(SUFFIX)
    cut = data.index(PREFIX if form == "spm" else MIDDLE)
    rotate(data, start, cut, len(data))
    for sentinel in SENTINELS:
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]
    return data


def _draw(group: int, seed: int) -> Column:
    """An unsigned 32-bit number drawn from the document's id: one of the 8-digit groups of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long").alias(f"draw{group}")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange every text of ``docs`` (``doc_id``, ``text``) for infilling.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars``, and ``output`` and ``restored`` as UTF-8.  Both cuts and the
    form are drawn from ``seed`` and ``doc_id`` alone, so a rerun gives the same
    texts.  A tenth of the texts stay ``plain``, as do empty and missing ones and
    those that hold a sentinel themselves; of the rest a fifth put the suffix
    first (``spm``), the others the prefix (``psm``).  Rows with equal ids are cut
    by the same draws, and a missing id counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = []
            for doc_id, text, *draws in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                n = len(text)
                raw = text.encode()
                if not n or draws[2] % 100 >= 100 - PLAIN_PERCENT or any(s in raw for s in SENTINELS):
                    rows.append((doc_id, n, "plain", None, None, raw, bytes(restore(raw, "plain"))))
                    continue
                first, second = sorted(draw % (n + 1) for draw in draws[:2])
                form = "spm" if draws[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
                output = transform(text, first, second, form == "spm")
                rows.append((doc_id, n, form, first, second - first, bytes(output), bytes(restore(output, form))))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary, restored binary"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *[_draw(g, seed) for g in range(4)])
    return texts.mapInArrow(run, schema)
