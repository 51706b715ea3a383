"""Training sequences and vocabularies against plain versions of the same work."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.llm import divergence, infilling, packing
from llm.texts import ODD, WORDS, documents, prose

# Made up for the test: texts with markers and with parts of them.
MARKED = ["a <P> b", "<S>", "x<M>", "<", "<P", "P>a<", "><S", "é<M"]


def _arranged(doc_id: int, text: str) -> tuple:
    """(form, prefix_chars, middle_chars, output) by string slices."""
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h4 % 100 < 20:
        return "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = [*ODD, *MARKED * 5, *(prose(i, 9) + "é🙂" * (i % 3) for i in range(60))]
    docs = documents(spark, texts)
    rows = infilling.rearranged(docs).withColumn("restored", infilling.restored_text("output", "form")).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == _arranged(r.doc_id, text)
        assert (r.n, r.restored) == (len(text), text)
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
    digests = {r.doc_id: r.restored_sha256 for r in infilling.rearranged_digests(docs).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_infilling_of_rows_without_an_id_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    assert infilling.rearranged_digests(docs).count() == 3
    assert infilling.rearranged_digests(docs.where("false")).count() == 0


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_make_up_the_documents(spark, monkeypatch):
    # With few sequences open, they also close before a partition ends.
    monkeypatch.setattr(packing, "OPEN", 3)
    tokenizer = Tokenizer.from_file(_vocabulary())
    tokenizer.encode_special_tokens = True
    texts = [*ODD, "a-b 123's H̱ <|endoftext|>", *(prose(i, 5 + 17 * (i % 9)) for i in range(80))]
    sequences = packing.packed_sequences(documents(spark, texts).repartition(3), _vocabulary(), capacity=128).collect()
    total, found = 0, defaultdict(list)
    for s in sequences:
        ids, at = memoryview(s.ids).cast("I").tolist(), 0
        assert len(ids) == sum(p.length for p in s.pieces) <= 128
        for p in s.pieces:
            found[p.doc_id].append((p.piece, p.start, ids[at : at + p.length]))
            at += p.length
        total += at
    assert len({s.sequence_id for s in sequences}) == len(sequences) <= -(-total // 128) * 1.05 + 1
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(found[doc_id]) == [(k, 128 * k, ids[128 * k : 128 * (k + 1)]) for k in range(-(-len(ids) // 128))]


def test_packing_of_repeated_rows_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    rows = packing.packing_report(docs, _vocabulary()).collect()
    assert sorted(r.offset for r in rows)[0] == 0 and len({r.sequence_id for r in rows}) == 1 and len(rows) == 3
    assert packing.packing_report(docs.where("false"), _vocabulary()).count() == 0


def _divergence(rows: list, least: int, top: int) -> set:
    """The same report from plain counters and loops over all terms."""
    times, documents, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), set()
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        times[lang, source].update(own)
        times[lang,].update(own)
        documents[lang].update(set(own))
        sources[lang].add(source)
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(key):
            total = sum(times[key][t] for t in kept)
            return {t: 1 + 10**9 * (times[key][t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, every = {s: shares((lang, s)) for s in names}, shares((lang,))
        for s in names:
            pair = [(sum((own[s][t] - own[o][t]) ** 2 // (own[s][t] + own[o][t]) for t in kept), o) for o in names - {s}]
            term = [((own[s][t] - every[t]) ** 2 // (own[s][t] + every[t]), t) for t in kept if times[lang, s][t] and own[s][t] > every[t]]
            for part, found in (("pair", pair), ("term", term)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= top}
    return out


@pytest.mark.parametrize("sources", [250, 2])
def test_divergence_equals_plain_counting(spark, monkeypatch, sources):
    # Small blocks, so that sources and terms are compared in several cells.
    monkeypatch.setattr(divergence, "SOURCES", sources)
    monkeypatch.setattr(divergence, "TERMS", 5)
    monkeypatch.setattr(divergence, "HELD", 20)
    words = [w + "É"[: i % 2] for i, w in enumerate(WORDS)]
    rows = [(" ".join(words[(i * j) % (5 + i % 11)] for j in range(1, 30)), ("en", "fr", None)[i % 3], f"s{i % 7}") for i in range(90)]
    rows += [(t, "en", None) for t in ODD] + [(None, None, "only"), ("Zwei zwei_ZWEI", "de", "a"), ("", "de", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).withColumn("p", F.lit("x"))
    found = divergence.source_divergence(docs, least_documents=3, top=4).collect()
    assert {tuple(r) for r in found} == _divergence(rows, 3, 4) and len(found) == len(set(found))


def test_divergence_of_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0
