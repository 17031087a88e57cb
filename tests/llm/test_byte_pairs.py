"""Chunk-wise encoding against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Random strings over alphabets that blur the borders of words, and long texts that share passages."""
    pick = random.Random(4)
    alphabets = ["a ", "ab", "a\n  ", "- =", "0 1", " \n\t", "é 　", "日本 語", "\x1c  \xa0\x85a'srevmdlt", "A<|endoftext|> ", "🙂 x"]
    texts = ["".join(pick.choice(a) for _ in range(pick.randrange(1, 900))) for a in alphabets for _ in range(25)]
    words = ["".join(pick.choice("abcdefghé") for _ in range(pick.randrange(1, 9))) for _ in range(300)]
    shared = " ".join(pick.choice(words) for _ in range(3000))
    texts += [shared, shared, f"first {shared}", shared[7:9000], f"<|endoftext|>{shared[:50]}<|endoftext|>", "x" * 100_000, " " * 5000]
    return texts


def test_ids_equal_the_library(spark, path):
    texts = [None, "", *odd_texts()]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (2, "a repeated id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lowest int, ids string").repartition(3)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    expected = Tokenizer.from_file(path).encode_batch([t or "" for _, t, *_ in rows], add_special_tokens=False)
    want = sorted((str(i), t or "", e.ids) for (i, t, *_), e in zip(rows, expected, strict=True))
    assert sorted((str(r.doc_id), r.text, r.ids) for r in found) == want
    found = byte_pairs.encode_texts(docs, path, decoded=True).collect()
    assert sorted((str(r.doc_id), r.text, r.ids) for r in found) == want


def test_decoding_equals_the_library(spark, path):
    lists = [[], [220, 50256, 300], [160, 255, 95], [50256]]
    encoded = spark.createDataFrame([*enumerate(lists), (9, None)], "doc_id long, ids array<int>")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded, path).collect()}
    assert found == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(lists)} | {9: ""}


def test_chunks_are_the_same_wherever_a_passage_stands():
    passage = " ".join(odd_texts()[-7].split()[:1500]).encode()
    alone, inside = byte_pairs.cut_chunks(passage), byte_pairs.cut_chunks(b"something else in front " + passage)
    assert b"".join(alone) == passage
    assert len(alone) > 5 and len(set(alone) - set(inside)) <= 2


def test_a_shared_chunk_is_encoded_once(path, monkeypatch):
    encoder = byte_pairs.ChunkEncoder(path)
    text = odd_texts()[-7].encode()
    first = encoder.encode([text])
    monkeypatch.setattr(encoder, "_learn_words", lambda words: pytest.fail("encoded again") if words else None)
    assert encoder.encode([text, text]) == first * 2


def test_copies_meet_and_large_groups_spread(spark):
    copies = [(i, "the same words in every copy of this text") for i in range(3000)]
    others = [(10_000 + i, f"{i} is another text with words {i * 7} of its own {i * i}") for i in range(3000)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions would be merged
    try:
        found = byte_pairs.similar_together(docs).select(F.spark_partition_id().alias("part"), "doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = Counter(r.part for r in found if r.doc_id < 10_000)
    assert parts.total() == 3000 and 2 <= len(parts) <= 3


def test_empty_table(spark, path):
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), path), path).count() == 0


def test_job_returns_digests(spark, small_dir, path):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    library = Tokenizer.from_file(path)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.byte_pair_documents(spark, small_dir).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert tuple(r) == (r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts.pop(r.doc_id)))
    assert not texts
