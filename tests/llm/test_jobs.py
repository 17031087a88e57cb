"""The corpus jobs over a folder of tables, and the pipeline from documents to packed sequences.

All texts, addresses and credentials are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelstat.llm import jobs, url_rules


def packing_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def sentence(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choice("aeioulmnrst") for _ in range(pick.randrange(3, 9))) for _ in range(n))


def write_documents(spark, folder: str, texts: list[str | None]) -> str:
    """A folder with a ``documents`` table holding ``texts`` under ids from 0."""
    rows = [(i, t, "en", f"source{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder


def fitting_rule(url: str | None, rules: dict[str, str]) -> str | None:
    """The longest rule that fits, by trying every rule on the address."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    if not found:
        return None
    host, path = found[1].lower(), found[2]
    fits = []
    for rule in rules:
        rule_host, _, rest = rule.partition("/")
        if (host == rule_host or host.endswith(f".{rule_host}")) and path.startswith(f"/{rest}"):
            fits.append((len(rule), len(rule_host), rule))
    return max(fits)[2] if fits else None


def test_url_verdicts_match_trying_every_rule(spark):
    pick = random.Random(3)
    host = lambda: ".".join(pick.choice("abC") for _ in range(pick.randrange(1, 5)))
    path = lambda: "".join(pick.choice(["/", "/x", "/y", "/xy"]) for _ in range(pick.randrange(0, 4)))
    rules = {f"{host().lower()}/{path()[1:]}": pick.choice(["allow", "block"]) for _ in range(40)}
    urls = [f"http://{host()}{path()}{pick.choice(['', '?/x', '#/y'])}" for _ in range(600)] + [None, "", "a/x", "://", "http:///x"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    # Extra columns named like those the lookup makes itself.
    pages = pages.selectExpr("*", "'h' as host", "'r' as rule", "'p' as prefix", "'d' as digest")
    judged = url_rules.judge_urls(pages, spark.createDataFrame([*rules.items()], "rule string, action string")).collect()
    expected = {i: fitting_rule(u, rules) for i, u in enumerate(urls)}
    assert {r.page_id: r.rule for r in judged} == expected
    assert {r.page_id: r.verdict for r in judged} == {i: rules.get(r, "allow") for i, r in expected.items()}
    assert sum(r is not None for r in expected.values()) > 100


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(11)
    shared = sentence(pick, 60)
    return [None, "", "é ß\n\t x", *(f"{sentence(pick, 20)} {shared} {sentence(pick, 9)}" for _ in range(4)), sentence(pick, 2500)]


def test_packed_documents_carry_checksums_of_their_ids(spark, scratch, texts):
    folder = write_documents(spark, scratch, texts)
    tokenizer = packing_tokenizer()
    found = jobs.packed_documents(spark, folder).collect()
    covered = defaultdict(int)
    for r in found:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        piece = np.array(ids[r.start : r.start + r.length], "<u4")
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids))
        covered[r.doc_id] += r.length
    assert covered == {r.doc_id: r.doc_tokens for r in found} and len(covered) == len(texts)


def test_repeated_passage_digests(spark, scratch, texts):
    folder = write_documents(spark, scratch, texts)
    seen: set[bytes] = set()
    expected = {}
    for i, t in enumerate(texts):
        body = (t or "").encode()
        covered: set[int] = set()
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(body[at : at + 100])
        kept = bytes(b for at, b in enumerate(body) if at not in covered)
        runs = sum(at - 1 not in covered for at in covered)
        expected[i] = (len(body), len(covered), runs, hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:5] for r in jobs.repeated_passage_removal(spark, folder).collect()}
    assert got == expected and sum(e[2] for e in expected.values()) >= 3


def test_sentence_pieces_decode_to_the_library_text(spark, scratch, texts):
    import sentencepiece

    folder = write_documents(spark, scratch, texts)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in jobs.document_pieces(spark, folder).collect():
        ids = model.encode(texts[r.doc_id] or "")
        assert (list(r.ids), r.n_ids) == (ids, len(ids))
        assert r.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_pipeline_packs_clean_documents_once(spark, scratch):
    pick = random.Random(23)
    clean = [sentence(pick, n) for n in (40, 90, 300, 2600)]
    edited = clean[2].split()
    edited[150] = "changed"
    key = hashlib.sha1(b"made up for the test").hexdigest()
    leak = f"{sentence(pick, 30)} {key} {sentence(pick, 30)}"
    junk = [None, "", "too short", "again and again " * 40]
    folder = write_documents(spark, scratch, [*clean, clean[0].replace(" ", "  "), " ".join(edited), leak, *junk])

    tokenizer = packing_tokenizer()
    pieces = defaultdict(list)
    for p in corpus_pipeline.run(spark, folder).collect():
        pieces[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    packed = {i: [x for _, ids in sorted(own) for x in ids] for i, own in pieces.items()}
    # Of the two texts that differ in one word either may stay.
    near = packed.keys() & {2, 5}
    assert packed.keys() - near == {0, 1, 3, 6} and len(near) == 1
    kept = {0: clean[0], 1: clean[1], 3: clean[3], 6: leak.replace(key, "[SECRET]")} | {i: {2: clean[2], 5: " ".join(edited)}[i] for i in near}
    assert packed == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in kept.items()}
