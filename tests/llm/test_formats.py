"""Round trips of the written formats: chats, web archives and token files."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridledger.llm import chat_format, token_files, warc
from llm.texts import ODD, documents, prose

# Made up for the test: turns that hold the format's own control strings, escaped ones and parts of them.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"[\INST] <\\/s> [/INST"), (1, 2, "assistant", None),
    (2, 1, "assistant", "second"), (2, 0, "system[INST]", "first </s"), (2, 1, "assistant", "second"),
    (3, None, None, None), (None, 0, "user", "no id"),
]


def test_chats_are_read_back_as_they_were(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.formatted_digests(turns).collect()}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conv in (1, 2, 3, None):
        own = sorted((t for t in TURNS if t[0] == conv), key=order)
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(lines.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.formatted_digests(turns.where("false")).count() == 0


def test_only_conflicting_texts_are_escaped(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a [b] \\ c"), (1, 1, "user", "[INST]")], "conv_id long, turn int, role string, text string")
    assert chat_format.format_conversations(turns).first().formatted == "[INST]user[/INST]a [b] \\ c</s>[INST]user[/INST][\\INST]</s>"


def test_repeated_pages_are_stored_once(spark):
    long, other = "é" * 500, "WARC/1.1\r\n\r\n" * 100
    pages = [(1, "http://a/x y", long), (2, None, long), (3, "http://c", long), (4, "http://d", "short"), (5, "http://e", "short"), (6, "http://f", None), (7, "http://g", other)]
    found = {r.page_id: r for r in warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[page].intact
    assert {p: r.refers_to for p, r in found.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None, 7: None}
    assert {r.record_type for p, r in found.items() if p < 3} == {"revisit"}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = np.frombuffer(token_files.pack(ids, bits), np.uint8)
    assert len(packed) == -(-1000 * bits // 8)
    for first, stop in ((0, 1000), (3, 4), (501, 777), (9, 9)):
        assert (token_files.unpack(packed, bits, first, stop) == ids[first:stop]).all()


def test_token_files_hold_the_ids_in_order(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = [*ODD, *(prose(i, 40) for i in range(20))]
    docs = documents(spark, texts)
    found = {r.doc_id: tuple(r)[1:] for r in token_files.token_file_report(docs, vocabulary).collect()}
    start, every = 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start, every = start + len(ids), every + ids
    token_files.write_token_files(docs.coalesce(1), vocabulary, f"{tmp_path}/ids")
    files = [token_files.TokenFile(p.read_bytes()) for p in sorted((tmp_path / "ids").glob("part-*")) if p.stat().st_size]
    assert np.concatenate([f.ids(0, 1 << 40) for f in files]).tolist() == every
    assert files[0].ids(5, 9).tolist() == every[5:9]


def test_a_page_with_two_payloads_keeps_both(spark):
    pages = [(1, "a", "x" * 2000), (1, "a", "y" * 2000), (2, "b", "x" * 2000), (2, "b", "z" * 2000)]
    found = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.payload_digest) for r in found) == sorted((p, hashlib.sha1(html.encode()).hexdigest()) for p, _, html in pages)
    assert all(r.intact for r in found) and [r.record_type for r in found].count("revisit") == 1
