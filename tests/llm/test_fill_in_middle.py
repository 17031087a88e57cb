"""Rearranged texts against slicing, and their exact restoration; the texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

from reelstat.llm import fill_in_middle, jobs

TEXTS = [None, "", "a", "two words", "ends in <", "<P", "holds <S> itself", "é日本語 text 🙂 " * 30, "x" * 50_000, "same", "same"]


def expected(doc_id: int | None, text: str) -> tuple:
    """Form, parts and output, by slicing."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS * 20)] + [(None, "no id at all", 1, "x"), (3, "a second row with one id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, draw0 int, form string").repartition(3)
    found = fill_in_middle.fill_in_middle(docs).collect()
    got = sorted((str(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode(), r.restored.decode()) for r in found)
    want = sorted((str(i), *expected(i, t or ""), t or "") for i, t, *_ in rows)
    assert got == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_rotations_exchange_blocks_and_undo_each_other():
    pick = random.Random(2)
    for _ in range(200):
        data = bytes(pick.randrange(256) for _ in range(pick.randrange(40)))
        a, b, c = sorted(pick.randrange(len(data) + 1) for _ in range(3))
        turned = bytearray(data)
        fill_in_middle.rotate(turned, a, b, c)
        assert turned == data[:a] + data[b:c] + data[a:b] + data[c:]
        fill_in_middle.rotate(turned, a, a + c - b, c)
        assert turned == data


def test_empty_table(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_returns_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = jobs.infilling_documents(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id])]
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *digests)
