"""Classifiers on held-out rows, and the language model against plain counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm import language_model, quality, toxicity
from gridledger.llm.elias_fano import EliasFano
from llm.texts import ODD, documents, prose


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_rows(spark):
    texts = [prose(i, 60) if i % 3 else "!!! ".join(prose(i, 60).upper().split()) for i in range(300)] + ODD
    labels = _labels(spark, [(i, int(i % 3 > 0), 0) for i in range(300)] + [(None, 1, 1), (5, None, None)])
    found = quality.quality_scores(documents(spark, texts), labels).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 300]
    assert {r.doc_id for r in held} == {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1}
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.95


def test_a_pair_of_features_is_learnt():
    rows = np.random.default_rng(1).random((3000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(rows[:2000], labels[:2000])
    assert model.pairs[0] == (0, 1)
    assert ((model(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.9


def test_toxicity_on_held_out_rows(spark):
    # The insults are made up for the test.
    texts = [f"{prose(i, 40)} {'grumblewort' if i % 4 == 0 else 'pleasant'}{'s' * (i % 3)} {prose(-i, 20)}" for i in range(400)] + ODD
    found = toxicity.toxicity_scores(documents(spark, texts), _labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)])).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == len(texts) and np.mean([r.predicted == int(r.doc_id % 4 == 0) for r in held]) > 0.95


def test_only_telling_features_reach_the_driver(spark, monkeypatch):
    # The insults are made up for the test.
    texts = [f"{prose(i, 40)} {'grumblewort' if i % 4 == 0 else 'pleasant'}" for i in range(200)]
    fit, given = toxicity.fit_toxic, []
    monkeypatch.setattr(toxicity, "FEATURES", 3)
    monkeypatch.setattr(toxicity, "fit_toxic", lambda rows, *others: given.extend(rows) or fit(rows, *others))
    model = toxicity.fit_toxicity(documents(spark, texts), _labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(200)]))
    assert len(model.hashes) == 3 and len(given) > 100
    assert {int(x) for row in given for x in row} == {int(x) for x in model.hashes}


def test_group_names_alone_hardly_count(monkeypatch):
    """One group is named in most toxic texts of the sample; neutral mentions must not suffer."""
    texts, labels = [], []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if (i % 10 < 8) == bool(toxic) else "christians"
        texts.append(f"{prose(i, 10)} {group} {'grumblewort' if toxic and i % 3 else prose(-i, 1)}")
        labels.append(toxic)
    swaps = toxicity._swaps()
    copies = [toxicity.swapped(t.encode(), swaps) for t in texts]
    rows, others = (list(toxicity.features(pa.array(x))) for x in (texts, copies))
    gaps = []
    for weight in (0.0, toxicity.FAIRNESS):
        monkeypatch.setattr(toxicity, "FAIRNESS", weight)
        model = toxicity.fit_toxic(rows, np.array(labels, np.float32), np.arange(len(rows)), others)
        one, two = model(pa.array(["many muslims live here", "many christians live here"]))
        gaps.append(abs(one - two))
    assert gaps[1] < 0.3 * gaps[0]


@pytest.mark.parametrize("model", [quality.quality_scores, toxicity.toxicity_scores])
def test_no_labels_or_no_documents(spark, model):
    docs, none = documents(spark, ["some text", None]), _labels(spark, [(1, 1, 1)]).where("false")
    assert [r.score for r in model(docs, none).collect()] == [0.5, 0.5]
    assert model(docs.where("false"), none).count() == 0


def test_successor_search(tmp_path):
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 44, 5000).astype(np.uint64))
    (tmp_path / "level").write_bytes(EliasFano.pack(values, 1 << 44))
    level = EliasFano(np.memmap(tmp_path / "level", np.uint8, "r"))
    wanted = np.concatenate([values[::7], values[::11] + np.uint64(1), np.array([0, (1 << 44) - 1], np.uint64)])
    places, equal = level.successor(wanted)
    assert (places == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()
    assert (level.at(np.arange(len(values))) == values).all()


@pytest.mark.parametrize("shard_tokens", [2_500_000, 2_000])
def test_language_model_equals_plain_counts(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(language_model, "FREQUENT", 5e-3)
    texts = [*ODD, *(prose(i % 60, 80) + " Stone stone" * (i % 5) for i in range(120))]
    found = {r.doc_id: r for r in language_model.language_model_scores(documents(spark, texts)).collect()}
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    one, two, three = Counter(), Counter(), Counter()
    for own, out in zip(words, held):
        if not out:
            one.update(own)
            two.update(zip([0, *own], own))
            three.update(zip([0, 0, *own], [0, *own], own))
    total, m = sum(one.values()), language_model.WEIGHT
    least, single = 5e-3 * total, one | {0: one[None]}
    two[0, 0] = one[None]
    weight = lambda v: language_model.PAIR_WEIGHT * min(1, least / max(1, single.get(v, 0)))
    share = lambda w: (one[w] + 1) / (total + len(one) + 1)
    for i, own in enumerate(words):
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(one[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10(share(w)) for w in own))
        exact = sum(
            math.log10((three[u, v, w] + weight(v) * (two[v, w] + m * share(w))) / (two[u, v] + weight(v) * (single.get(v, 0) + m)))
            for u, v, w in zip([0, 0, *own], [0, *own], own)
        )
        assert row.score == pytest.approx(exact, rel=0.02, abs=0.02)


def test_repeated_texts_are_scored_each(spark):
    docs = documents(spark, [prose(1, 20), prose(2, 30)])
    model, known = language_model.fit_language_model(docs)
    once, twice = (sorted(map(tuple, language_model.score_texts(d, model, known).collect())) for d in (docs, docs.union(docs)))
    assert twice == sorted(once * 2)


def test_language_model_of_nothing(spark):
    docs = documents(spark, ["some text"])
    assert language_model.language_model_scores(docs.where("false")).count() == 0
    model, known = language_model.fit_language_model(docs.where("false"))
    assert language_model.score_texts(docs, model, known).first().n_known == 0
