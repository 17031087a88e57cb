"""Document quality rules, including lines that repeat across a host's documents.

Boilerplate (menus, licence headers, cookie notices) shows as the same line in
many documents of one host.  Lines are hashed, the documents of each (host,
line) counted, and lines above the limit cut out of the texts; a document
left with too few words is rejected together with those that fail the
in-document rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.text import SPACE, WordHashes, small_batches, utf8, window_hashes
from reelstat.session import materialize

_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_left"]


def repeated_window_words(words: np.ndarray, size: int = 5) -> int:
    """How many words lie in a ``size``-word window that occurs at least twice in the text."""
    windows = window_hashes(words, size)
    if len(windows) < 2:
        return 0
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + size, 1)
    return int((np.cumsum(edges) > 0).sum())


def _line_key(line: bytes) -> int:
    """A hash of the line that ignores case and spacing."""
    return xxhash.xxh3_64_intdigest(b" ".join(line.lower().split())) - 2**63


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "body"):
        found = []
        for body in batch.column("body").to_pylist():
            found.append(list({_line_key(line) for line in set(body.split(b"\n")) if line and not line.isspace()}))
        columns = [batch.column(k) for k in ("id_key", "host", "text_id", "doc_id")] + [pa.array(found, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["id_key", "host", "text_id", "doc_id", "lines"])


def _measure(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Measures of each text, and the text without the given lines (null if it has none of them)."""
    memo = WordHashes()
    for bodies, above in columns:
        rows, rests = [], []
        for value, keys in zip(bodies, above.to_pylist(), strict=True):
            body = value.as_py()
            words, lines, rest = body.split(), body.split(b"\n"), None
            full = [line for line in lines if line and not line.isspace()]
            left = len(words)
            if keys:
                cut = {line for line in set(full) if _line_key(line) in keys}
                rest = b"\n".join([line for line in lines if line not in cut])
                left = len(rest.split())
            n_symbols = len(body) - len(body.translate(None, _SYMBOLS))
            word_chars = len(body.translate(None, SPACE + _CONTINUATION))
            rows.append((len(words), word_chars, n_symbols, len(full) - len(set(full)), repeated_window_words(memo.of(words)), left))
            rests.append(rest)
        measures = [pa.array(c) for c in np.array(rows, np.int64).reshape(-1, len(_MEASURES)).T]
        yield pa.StructArray.from_arrays([*measures, pa.array(rests, pa.binary())], names=[*_MEASURES, "rest"])


def _judged(
    docs: DataFrame, host: str = "source", max_documents: int = 50, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its measures ``m``, ``text_id``, ``base_failed`` and ``kept``."""
    keys = [
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id"),
    ]
    body = docs.select(*keys, F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("body"))
    found = body.mapInArrow(_line_keys, "id_key string, host string, text_id long, doc_id long, lines array<long>")
    lines = materialize(found, "document_lines").withColumn("line", F.explode("lines")).drop("lines")
    per_text = lines.groupBy("host", "line", "text_id").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    common = materialize(
        per_text.groupBy("host", "line")
        .agg(F.sum("n").alias("documents"), F.min(F.struct("doc_id", "text_id")).alias("first"))
        .where(F.col("documents") > max_documents)
        .select("host", "line", F.col("first.text_id").alias("first_text")),
        "common_lines",
    )
    # By document and not by text, so that many copies of a text are spread over tasks.
    above = (
        lines.join(common, ["host", "line"])
        .where("text_id != first_text")
        .groupBy("id_key", "host", "text_id")
        .agg(F.collect_set("line").alias("above"))
    )
    # Shuffled at every size: the lists grow with the corpus, and hashing them leaves the texts unsorted.
    above = materialize(above, "lines_above_limit").hint("shuffle_hash")
    rows = docs.select(F.struct("*").alias("row"), *keys).join(above, ["id_key", "host", "text_id"], "left")
    # Not deterministic for the planner, which would otherwise run it again for every filter on its result.
    measure = F.arrow_udf(_measure, f"{', '.join(f'{k} long' for k in _MEASURES)}, rest binary").asNondeterministic()
    failed = (F.col("m.n_words") < min_words) | (100 * F.col("m.n_repeat_words") > max_repeat_percent * F.col("m.n_words"))
    return (
        rows.select("row", "text_id", measure(utf8("row.text"), "above").alias("m"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("m.n_left") >= min_words))
    )


def judge_documents(docs: DataFrame, **limits) -> DataFrame:
    """Quality measures, verdict and cleaned text, one row per row of ``docs`` (``doc_id``, ``text``, ``host``).

    Limits and their defaults: ``host="source"`` (the column that names it),
    ``max_documents=50``, ``min_words=10``, ``max_repeat_percent=20``.

    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of the words in repeated 5-word windows.
    * ``text``: the text without the lines that more than ``max_documents``
      documents of the host hold, copies of a text included.  Of the texts holding such a line, the one with the smallest document id keeps it,
      in all its copies, so no content is lost whole and copies stay equal.
    * ``kept``: false if ``base_failed`` or if ``text`` has fewer than
      ``min_words`` words (``n_left``).

    A missing text is empty and fails; a missing host is a host of its own;
    repeated rows get equal results; an empty table gives an empty result.
    """
    measures = [f"m.{k}" for k in _MEASURES if k != "n_left"]
    return _judged(docs, **limits).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), *measures, "base_failed", "kept", "m.n_left", "text_id", _cleaned().alias("text")
    )


def _cleaned() -> Column:
    return F.coalesce(F.col("m.rest").cast("string"), F.col("row.text"))


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns and the cleaned text.

    ``n_chars``, where there is one, follows the new text.
    """
    columns = []
    for c in docs.columns:
        value = F.col("row").getField(c)
        if c == "text":
            value = _cleaned()
        elif c == "n_chars":
            value = F.when(F.col("m.rest").isNull(), value).otherwise(F.length(_cleaned())).cast(docs.schema[c].dataType)
        columns.append(value.alias(c))
    return _judged(docs, **limits).where("kept").select(*columns)
