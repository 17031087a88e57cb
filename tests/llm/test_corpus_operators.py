"""Every corpus operator against a plain-Python version, on small texts made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstat.llm import (
    chat,
    exact_duplicates,
    line_quality,
    near_duplicates,
    packing,
    repeated_passages,
    secrets,
    sentence_pieces,
    token_counts,
    url_rules,
)
from reelstat.llm.components import connected_components
from reelstat.llm.text import WordHashes, shingle_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, component_id int, text_key int"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[tuple[int, str | None, str | None]]:
    """Random words with copies, edited copies, shared passages, odd characters, and a key that is not a real one."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdefghiéß") for _ in range(pick.randrange(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, base = text(40), text(120)
    rows = [None, "", " \t\n ", "one two", "a b c d e", "a  b c\td e", "A b C d E", "ab" * 400, "x y " * 90, text(3000)]
    rows += [base] * 3 + [f"{text(30)} {passage} {text(20)}" for _ in range(6)]
    for _ in range(12):
        edited = base.split()
        for _ in range(pick.randrange(1, 6)):
            edited[pick.randrange(len(edited))] = pick.choice(words)
        rows.append(" ".join(edited))
    key = hashlib.sha1(b"made up for the test").hexdigest()
    rows += [f'{text(12)}\nToken = "{key}" # é {text(4)}', f"secret=token:abcdef AKIA{'Q7' * 9} pass {text(9)}", "line one here\n" * 4 + text(30)]
    return [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, s, "x", 1, 2) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(found) < 5:
        return frozenset([tuple(found)] if found else [])
    return frozenset(zip(*(found[i:] for i in range(5)), strict=False))


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len(set(group.values())) < len(group) - 10


def test_members_far_from_their_hub_are_linked(spark):
    # x and y share 70 of 80 words, but only 60 and 50 of them with the hub, which has 100.
    for seed in range(1000):
        w = [f"w{seed}x{i}" for i in range(120)]
        texts = [" ".join(t) for t in (w[:100], w[40:], w[50:])]
        memo = WordHashes()
        sets = [shingle_set(memo.of(t.encode().split()), 1) for t in texts]
        if len(set(near_duplicates.signatures(sets, 1).ravel().tolist())) == 1:
            break
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, shingle=1, bands=1, rows=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 1}


def test_pairs_start_outside_the_largest_group(spark):
    members = [(1, 7, i) for i in range(5)] + [(1, 9, 5), (2, 7, 0), (2, 9, 5), (2, 9, 6)]
    found = near_duplicates._outsiders(spark.createDataFrame(members, "band long, group long, id long")).collect()
    assert {(r.band, r.id, r.largest) for r in found} == {(1, 5, 7), (2, 0, 9)}


def test_circulant_signatures_estimate_similarity():
    pick = np.random.default_rng(3)
    shared, left, right = (pick.integers(0, 2**63, n).astype(np.uint64) for n in (600, 200, 200))
    a, b = near_duplicates.signatures([np.concatenate([shared, left]), np.concatenate([shared, right])], 1024)
    assert abs((a == b).mean() - 0.6) < 0.06


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 150)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 150: 100, 200: 100}


def test_exact_duplicates(docs, rows):
    unified = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in rows}
    groups = defaultdict(list)
    for i, t in unified.items():
        groups[t].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert got == {
        i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in unified.items()
    }
    kept = exact_duplicates.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_quotient_filters_merge_without_loss():
    pick = np.random.default_rng(1)
    parts = [pick.integers(0, 2**64, 500, dtype=np.uint64) for _ in range(3)]
    parts.append(parts[0][:40])
    for bits in (0, 3):
        slices = pd.concat([exact_duplicates.build_filter(p, bits) for p in parts]).groupby("slice")
        merged = {}
        for _, same in slices:
            merged |= dict(zip(*(x.tolist() for x in exact_duplicates.merge_filters(same, bits)), strict=True))
        assert merged == Counter(np.concatenate(parts).tolist())


def test_repeated_passages_are_removed(docs, rows):
    seen: set = set()
    expected = {}
    for i, t, _ in rows:
        body = (t or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - 99):
            if body[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(body[at : at + 100])
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        expected[i] = (len(body), spans, bytes(c for c, g in zip(body, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got == expected


def test_spread_anchors_give_the_same_result(docs, monkeypatch):
    result = lambda: {r.doc_id: bytes(r.kept) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    whole = result()
    monkeypatch.setattr(repeated_passages, "SHARD_SEGMENTS", 2)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    assert result() == whole


def test_packing_is_gapless_and_exact(docs, rows):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    pieces = packing.pack(docs, path).collect()
    for i, expected in ids.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in np.frombuffer(p.ids, "<u4").tolist()] == expected
        assert {p.doc_tokens for p in own} == {len(expected)}
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    lengths = []
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed[:-1])]).tolist()
        lengths.append(sum(n for _, n in placed))
    assert all(n & (n - 1) == 0 and n <= 2048 for n in lengths)


def test_words_encode_alike_together_and_alone():
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up words: a control character, combining accents, a no-break space, punctuation, digits, letters whose
    # lower case or composed form holds a mark, and the name of a special token in capitals.
    odd = ["a\x01b", "\x01", "\u0301e", "\u00a0", "it's", "'s", "x,y;", "1234", "\U0001f600", "Ärger"]
    odd += ["H\u0331.", "\u0130.", "\u0958.", "Été!!", "Stem's.", "STEM'", "a1B2...", "<|ENDOFTEXT|>", "x<|endoftext|>."]
    plain = [f"w{i}rd{i * i}" for i in range(250)]
    for words in (plain, odd, odd[2:], plain + odd, []):
        (ids,) = packing.WordEncoder(path).encode([[w.encode() for w in words]])
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(" ".join(words), add_special_tokens=False).ids


def test_mixture_weights_fill_windows(spark):
    pick = random.Random(2)
    text = lambda: " ".join(pick.choice(["red", "green", "blue"]) for _ in range(200))
    docs = spark.createDataFrame([(i, text(), "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), mixture={"a": 0.75, "b": 0.25}).where("sequence_id < 20").collect()
    share = sum(p.length for p in pieces if p.source == "a") / sum(p.length for p in pieces)
    assert abs(share - 0.75) < 0.02


def test_a_source_of_weight_zero_comes_last(spark):
    docs = spark.createDataFrame([(i, "one two three " * 300, "ab"[i % 2]) for i in range(60)], "doc_id long, text string, source string")
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), mixture={"a": 1.0, "b": 0.0}).collect()
    place = lambda source: [(p.sequence_id, p.offset) for p in pieces if p.source == source]
    assert max(place("a")) < min(place("b"))
    assert sum(p.length for p in pieces) == 60 * 901


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    for i, t, _ in rows:
        t = t or ""
        words = WORD.findall(t)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [line for line in t.split("\n") if WORD.search(line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t)
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_boilerplate_only_documents_are_rejected_but_one(spark):
    menu = "home products about contact help search cart login terms privacy imprint"
    texts = [f"{menu}\n{'x' * i} y" for i in range(1, 9)] + ["these are more than ten words that no other document has " + str(i) for i in range(3)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in line_quality.keep_good_documents(docs, max_documents=4).collect()}
    assert kept == {0, 8, 9, 10}


def test_lines_above_the_limit_are_cut_out(spark):
    menu, own = "Home  products", "thése are more than ten words that no other document has: "
    texts = [f"{menu}\n{own}{i}\n\n{menu.upper() if i % 2 else menu}" for i in range(6)]
    rows = [(i, t, "host", len(t)) for i, t in enumerate([*texts, texts[0]])] + [(9, texts[1], "other", len(texts[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    expected = {i: t for i, t, _, _ in rows} | {i: f"{own}{i}\n" for i in range(1, 6)}
    kept = line_quality.keep_good_documents(docs, max_documents=4)
    assert kept.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {i: (t, len(t)) for i, t in expected.items()}
    assert {r.doc_id: r.text for r in line_quality.judge_documents(docs, max_documents=4).collect()} == expected


def test_lines_above_the_limit_match_a_count_over_documents(spark):
    # Random lines made up for the test, some texts in many copies.
    pick = random.Random(10)
    lines = [f"Line  {i} of the made up text here" for i in range(30)]
    texts = ["\n".join(pick.sample(lines[: pick.randrange(4, 31)], 3)) for _ in range(60)]
    rows = [(i, pick.choice(texts[: 1 + i % 60]), f"host{i % 3}") for i in range(240)]
    key = lambda line: " ".join(line.lower().split())
    holders = defaultdict(list)
    for i, text, host in rows:
        for line in {*map(key, text.split("\n"))}:
            holders[host, line].append((i, text))
    above = {k: min(found)[1] for k, found in holders.items() if len(found) > 12}
    want = {i: "\n".join(x for x in text.split("\n") if above.get((host, key(x)), text) == text) for i, text, host in rows}
    found = line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=12, min_words=9)
    got = {r.doc_id: r for r in found.collect()}
    assert {i: r.text for i, r in got.items()} == want and want != {i: t for i, t, _ in rows}
    assert all(r.kept == (not r.base_failed and len(want[i].split()) >= 9) for i, r in got.items())


def test_repeats_of_a_line_do_not_count_as_left_words(spark):
    # Each text holds the same notice in two letter cases, which no repeated window covers whole.
    notice = "all rights reserved by the makers of this fine site"
    docs = spark.createDataFrame([(i, f"{notice}\n{i}\n{notice.upper()}", "host") for i in range(6)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.base_failed, r.n_left, r.kept) for r in line_quality.judge_documents(docs, max_documents=4).collect()}
    assert got == {0: (False, 21, True)} | {i: (False, 1, False) for i in range(1, 6)}


def test_secrets_have_exact_positions(docs, rows):
    got = {r.doc_id: r for r in secrets.secret_digest(secrets.find_secrets(docs)).collect()}
    named = re.compile(secrets.ASSIGN.replace("(?i:", "(?:"), re.IGNORECASE | re.ASCII)
    found = 0
    for i, t, _ in rows:
        t = t or ""
        spans = [(m.start(), 0, m.end(), "assign") for m in named.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        listed = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        found += len(spans)
    assert found >= 3


def test_ownership_separates_examples_from_live_values(spark):
    # Values made up for the test; none opens anything.
    pick = random.Random(12)
    values = [f"AKIA{hashlib.sha1(str(i).encode()).hexdigest().upper()}" for i in range(12)]
    texts = [(i, " and ".join(pick.sample(values[: pick.randrange(3, 13)], 2)), f"owner{pick.randrange(1 + i % 7)}") for i in range(60)]
    owners, places = defaultdict(set), defaultdict(set)
    for i, text, owner in texts:
        for value in text.split(" and "):
            owners[value].add(owner)
            places[value].add(i)
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"), max_owners=2, max_repositories=4).collect()
    text_of, live = {i: t for i, t, _ in texts}, Counter()
    for r in found:
        for s in r.spans:
            value = text_of[r.doc_id][s.start : s.end]
            assert (s.owners, s.repositories) == (len(owners[value]), len(places[value]))
            assert s.live == (s.owners <= 2 and s.repositories <= 4)
            live[s.live] += 1
    assert len(live) == 2


def test_only_live_secrets_are_redacted(spark):
    # Values made up for the test: one is published by four owners, one by a single owner.
    example, own = "a1b2" * 8, "c3d4" * 8
    texts = [f"é key {example} end" for _ in range(4)] + [f"é token='{own}' end", "nothing here", None]
    docs = spark.createDataFrame([(i, t, f"owner{i}", 5) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert got[0].text == texts[0] and got[4].text == "é [SECRET]' end" and got[4].n_chars == len(got[4].text)
    assert got[5].text == "nothing here" and got[5].n_chars == 5 and got[6].text is None


def test_url_rules(spark):
    urls = [
        "http://a.net/x", "https://WWW.Example.NET/en/1?q", "http://example.com/de/#a", "http://example.com/den", "http://my.org/fr/",
        "http://notnet/", "http://net", "example.net/en/", "x://net?/", "http://a.b.c.d.net/" + "e/" * 3000, None, "", "http://a.net/x",
    ]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    expected = ["net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, None, None, None, "net/", None, None, "net/"]
    table = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    judged = url_rules.judge_urls(table, spark.createDataFrame([*rules.items()], "rule string, action string"))
    got = {r.page_id: r for r in judged.collect()}
    assert [got[i].rule for i in range(len(urls))] == expected
    assert [got[i].verdict for i in range(len(urls))] == [rules.get(r, "allow") for r in expected]
    assert (got[1].host, got[1].path, got[6].path, got[10].host) == ("www.example.net", "/en/1", "", "")


def test_token_counts_equal_greedy_matching(docs, rows):
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}

    def greedy(word: bytes) -> int:
        rest, n = b" " + word, 0
        while rest:
            rest, n = rest[max(k for k in range(1, min(len(rest), 140) + 1) if rest[:k] in pieces) :], n + 1
        return n

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    words = {i: (t or "").encode().split() for i, t, _ in rows}
    assert got == {i: (len(w), sum(map(greedy, w))) for i, w in words.items()}
    counter = token_counts.PieceCounter([b" a", b" abcdx", b"b", b"c", b"cdy", b"d"])
    assert [counter[w] for w in (b"abcd", b"abcdz", b"abcdy")] == [4, 1, 3]


def test_sentence_pieces_equal_the_library(docs, rows):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode_texts(docs, path)
    got = {r.doc_id: r for r in sentence_pieces.decode_ids(encoded, path).collect()}
    for i, t, _ in rows:
        assert got[i].ids == library.encode(t or "")
        assert got[i].text == (t or "")
    pick, model = random.Random(4), sentence_pieces.load_model(path)
    odd = ["".join(pick.choice(["a", "  ", "the", "\n", "é", "ﬁ", "▁", "執", "ing", "\0", "=="]) for _ in range(30)) for _ in range(300)]
    assert [x.tolist() for x in model.encode(odd)] == library.encode(odd)
    assert [(r.doc_id, r.ids, r.text) for r in sentence_pieces.encode_texts(docs, path, decoded=True).orderBy("doc_id").collect()] == [
        (i, library.encode(t or ""), t or "") for i, t, _ in rows
    ]


def test_very_long_words_are_encoded_in_linear_time():
    path = vocabulary("piece_bpe_32k.model")
    pick, model = random.Random(6), sentence_pieces.load_model(path)
    word = "".join(pick.choice("abcdefghijé🙂") for _ in range(20_000))
    assert model.encode([word])[0].tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(word)
    seconds = []
    for times in (5, 40):
        start = time.process_time()
        model.encode([word * times + str(times)])
        seconds.append(time.process_time() - start)
    assert seconds[1] < 30 * seconds[0]


def test_only_maximal_conversations_are_rendered(spark):
    # Turns made up for the test: 2 continues 1, 3 repeats 2, 4 differs in its first turn.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(1, t, *talk[t]) for t in range(2)] + [(c, t, *talk[t]) for c in (2, 3) for t in range(3)] + [(4, 0, "user", "ho"), (4, 1, "assistant", "hello")]
    rows += [(4, 1, "assistant", "hello"), (None, 0, "user", "lost"), (5, None, "user", "lost"), (6, 0, None, "x"), (6, 300, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): r.text for r in chat.render_conversations(table).collect()}
    assert set(got) == {(2, 0), (4, 0), (6, 0), (6, 1)}
    assert got[2, 0] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n"


def test_maximal_conversations_match_all_pairs(spark):
    # Random talk made up for the test; many conversations begin alike, and some repeat.
    pick = random.Random(8)
    logs = {c: tuple((pick.choice("ua"), pick.choice("xy")) for _ in range(pick.randrange(1, 6))) for c in range(300)}
    rows = [(c, t, *turn, "x") for c, log in logs.items() for t, turn in enumerate(log)] + [(0, 0, *logs[0][0], "x"), (900, 1, "u", "p", "x"), (900, 1, "a", "p", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, h1 string")
    first = {log: min(c for c in logs if logs[c] == log) for log in logs.values()}
    want = {c for log, c in first.items() if not any(len(other) > len(log) and other[: len(log)] == log for other in first)}
    found = chat.render_conversations(table).collect()
    assert {r.conv_id for r in found} == want | {900}
    assert all(r.n_turns == (1 if r.conv_id == 900 else len(logs[r.conv_id])) for r in found)


def test_empty_tables(spark, empty):
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert exact_duplicates.exact_duplicates(empty).count() == 0
    assert line_quality.judge_documents(empty).count() == 0
    assert repeated_passages.drop_repeated_passages(empty).count() == 0
    assert secrets.redact_secrets(empty).count() == 0
    assert packing.pack(empty, vocabulary("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    assert chat.render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, spark.createDataFrame([], "rule string, action string")).count() == 0


def test_rows_without_ids_and_repeated_rows(spark, docs):
    odd = docs.where("doc_id in (10, 11)").union(docs.where("doc_id = 10")).selectExpr("if(doc_id = 11, null, doc_id) doc_id", "text", "source")
    assert near_duplicates.near_duplicates(odd).where("kept").count() == 3
    assert near_duplicates.drop_near_duplicates(odd).count() == 3
    assert exact_duplicates.drop_exact_duplicates(odd).count() == 1
    assert line_quality.keep_good_documents(odd).count() == 3
    assert secrets.redact_secrets(odd).count() == 3
    assert {r.n_bytes - len(r.kept) for r in repeated_passages.drop_repeated_passages(odd).where("doc_id is null").collect()} == {0}
