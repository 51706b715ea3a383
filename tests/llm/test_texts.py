"""Encoding, fingerprints and decontamination against plain versions."""

import base64
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm import byte_bpe, decontaminate, syncmers
from llm.texts import ODD, documents, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
CONTENT = open(VOCABULARY, "rb").read()
PLAIN = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(CONTENT), special_tokens={})


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aetsrvlmdé北1½ '!\n\t 　🙂"), max_size=40), max_size=5))
def test_ids_equal_those_of_the_merge_loop(texts):
    encoder = byte_bpe._encoder(CONTENT)[0]
    found = [ids[a:b].tolist() for ids, ends in encoder(pa.array(texts, pa.string())) for a, b in zip(ends[:-1], ends[1:])]
    assert found == [PLAIN.encode_ordinary(t) for t in texts]


def test_encoding_digests(spark):
    texts = [*ODD, prose(1, 300)]
    found = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoding_digests(documents(spark, texts), VOCABULARY).collect()}
    for i, text in enumerate(texts):
        ids = PLAIN.encode_ordinary(text or "")
        digests = (hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode()))
        assert found[i] == (len(ids), *digests)


def test_fingerprints_follow_the_shared_part():
    text, other = prose(1, 2000).encode(), prose(2, 2000).encode()
    marks = [syncmers.fingerprint(np.frombuffer(t, np.uint8)) for t in (text, text[:7000] + other[:7000], other)]
    assert syncmers.likeness(marks[0], marks[0]) == 1
    assert 0.15 < syncmers.likeness(marks[0], marks[1]) < 0.6
    assert syncmers.likeness(marks[0], marks[2]) < 0.1


def test_a_passage_shared_by_long_texts_is_found():
    for i in range(20):
        passage = prose(3 * i, 50)
        texts = [f"{prose(3 * i + 1, 2500)} {passage} {prose(3 * i + 2, 2500)}", f"{prose(-3 * i - 1, 4000)} {passage} {prose(-3 * i - 2, 1000)}"]
        marks = [np.frombuffer(base64.b64decode(syncmers.fingerprint(np.frombuffer(t.encode(), np.uint8))), syncmers._ANCHOR) for t in texts]
        _, *at = np.intersect1d(marks[0]["hash"], marks[1]["hash"], return_indices=True)
        places = [m["place"][x].astype(int) - t.index(passage) for m, x, t in zip(marks, at, texts)]
        assert ((places[0] == places[1]) & (places[0] >= 0) & (places[0] < len(passage))).sum() >= 3


def test_fingerprints_of_odd_texts(spark):
    found = syncmers.with_fingerprints(documents(spark, [*ODD, "word"]), {"text": "mark"}).collect()
    marks = {r.doc_id: r.mark for r in found}
    assert marks[0] == marks[1] == "" and marks[3] == marks[len(ODD)] != ""
    assert syncmers.likeness("", marks[3]) == 0


def test_contamination_equals_a_search_for_every_window(spark):
    items = [("b", prose(1, 30)), ("a", prose(1, 30)), ("c", prose(2, 6)), ("d", ""), ("e", None), ("f", "Cat cat cat"), ("g", prose(1, 30)[40:] + " tail")]
    inside = prose(1, 30).split()
    texts = [*ODD, " ".join(inside[3:13]), " ".join(inside[3:12]), f"x {prose(2, 6).upper()}!", "cat CAT-cat cat", " ".join([*inside[:15], "gap", *inside[5:25]]), prose(3, 50)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: tuple(r)[1:] for r in decontaminate.contamination_report(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for window, users in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= users
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert found[i] == (len(own), len(hit), len(names), digest, bool(hit)), text


def test_items_beyond_one_automaton(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 20)
    benchmark = spark.createDataFrame([(i, prose(i, 15)) for i in range(5)], "item_id long, text string")
    docs = documents(spark, [f"{prose(1, 15)} and {prose(4, 15)}"])
    assert tuple(decontaminate.contamination_report(docs, benchmark).first())[1:4] == (31, 30, 2)


def test_passages_are_cut_out(spark):
    item, rest = prose(1, 12), prose(2, 30)
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontaminate.decontaminate(documents(spark, [f"é {item}, {rest}", item, rest, None]), benchmark)
    assert {r.doc_id: r.text for r in clean.collect()} == {0: f"é , {rest}", 2: rest, 3: None}
    assert clean.columns == ["doc_id", "text", "set_id", "n_tokens"]
    assert decontaminate.decontaminate(documents(spark, [item]), benchmark.where("false")).count() == 1
