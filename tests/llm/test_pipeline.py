"""The corpus pipeline and its filters."""

import pytest

import corpus_pipeline
from gridledger.llm import decontaminate, quality, toxicity
from gridledger.llm.storage import read_table
from llm.texts import ODD, documents, prose


def test_stages_keep_the_columns_of_documents(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    done = corpus_pipeline.run(spark, tiny_dir)
    assert done.columns == [*docs.columns, "token_ids"]
    assert 0.5 * docs.count() < done.count() < docs.count()


@pytest.mark.parametrize("labelled", [[], [(0, 0, 1), (1, 0, 1), (3, 0, 1)], [(None, 1, 0), (2, None, None)]])
def test_filters_keep_all_without_telling_labels(spark, labelled):
    docs = documents(spark, [*ODD, "a", "a"])
    labels = spark.createDataFrame(labelled, "doc_id long, quality int, toxic int")
    assert quality.good_documents(docs, labels).count() == toxicity.clean_documents(docs, labels).count() == len(ODD) + 2


def test_filters_drop_what_they_score_so(spark):
    # The insult is made up for the test.
    texts = [f"{prose(i, 30)} {'grumblewort' if i % 4 == 0 else 'pleasant'}" for i in range(300)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    left = {r.doc_id for r in toxicity.clean_documents(docs, labels).select("doc_id").collect()}
    assert left == {i for i in range(300) if i % 4}
    scores = quality.quality_scores(docs, labels).collect()
    assert {r.doc_id for r in quality.good_documents(docs, labels).collect()} == {r.doc_id for r in scores if r.predicted}


def test_decontamination_keeps_columns_of_any_name(spark, monkeypatch):
    # Small blocks, so that the documents are scanned for each item in turn.
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 10)
    items = spark.createDataFrame([(1, prose(1, 12)), (2, prose(2, 12)), (3, None)], "item_id long, text string")
    rows = [(7, f"{prose(9, 40)} {prose(1, 12)} {prose(8, 5)} {prose(2, 12)}", 77, "kept", 5, 6), (8, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit int, contamination string, latest int, _hit int")
    clean = {r.doc_id: r for r in decontaminate.decontaminate(docs, items).collect()}
    assert clean[7][2:] == rows[0][2:] and clean[8][1:] == rows[1][1:]
    assert prose(1, 12) not in clean[7].text and prose(9, 40) in clean[7].text and prose(8, 5) in clean[7].text
