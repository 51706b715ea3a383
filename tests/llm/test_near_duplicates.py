import numpy as np
from pyspark.sql import functions as F

from gridledger.llm import near_duplicates as N
from gridledger.llm.components import connected_components, joined_components
from llm.texts import ODD, documents, prose


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(texts, width):
    """Components by comparing every pair."""
    sets, root = [shingles(t, width) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}


def test_groups_equal_those_of_all_pairs(spark):
    texts = [*ODD, "word", "THE THE the the the"]
    for seed in range(6):
        words = prose(seed, 80).split()
        # Each copy changes one more word of the one before: a chain whose ends are unlike.
        for step in range(8):
            texts.append(" ".join(words))
            words[5 * step] = f"new{step}"
        texts.append(texts[-1])
    found = N.near_duplicates(documents(spark, texts), shingle_words=2)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(texts, 2)


def test_unlike_texts_in_large_buckets_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr(N, "CELL", 4)
    passage = prose(99, 60)
    texts = [f"{passage} {prose(100 + i, 12 + i % 5)}" for i in range(40)]
    found = N.near_duplicates(documents(spark, texts), shingle_words=2)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(texts, 2)


def test_one_document_of_each_group_stays(spark):
    texts = [prose(1, 50), prose(2, 50), prose(1, 50), None, None]
    kept = N.without_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4]
    assert N.without_near_duplicates(documents(spark, [prose(1, 9)]).where("false")).count() == 0


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(path, "a long, b long"), "a", "b")
    assert {tuple(r) for r in found.where(F.col("node") != F.col("root")).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_parity_sketches_never_reject_alike_sets():
    random = np.random.default_rng(5)
    for shared in (8, 80, 800, 8_000, 80_000):
        for _ in range(20):
            values = random.integers(0, 2**63, shared + shared // 4, np.uint64)
            one, two = values[: shared + shared // 8], np.concatenate([values[:shared], values[shared + shared // 8 :]])
            differing = np.bitwise_count(N.parities(one) ^ N.parities(two)).sum()
            assert differing <= N.most_differing_bits(np.array([len(one) + len(two)]), 0.8)[0]


def test_unlike_sets_of_usual_size_differ_in_more_bits():
    values = np.random.default_rng(6).integers(0, 2**63, 400, np.uint64)
    differing = np.bitwise_count(N.parities(values[:300]) ^ N.parities(values[100:])).sum()
    assert differing > N.most_differing_bits(np.array([600]), 0.8)[0]


def _components_of(edges):
    groups = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_components_of_chains_stars_and_later_edges(spark):
    chain = [(i, i + 1) for i in range(40, 60)]
    star = [(7, i) for i in range(8, 20)]
    first = chain + star + star[:3] + [(70, 71), (5, 5), (None, 3)]
    later = [(60, 19), (71, 90), (91, 92), (92, 91), (8, 9), (93, 93)]
    frames = [spark.createDataFrame(edges, "a long, b long") for edges in (first, later)]
    roots = connected_components(frames[0], "a", "b")
    assert sorted(map(tuple, roots.collect())) == sorted(_components_of(first).items())
    joined = {r.node: r.root for r in joined_components(roots, frames[1], "a", "b").collect()}
    assert {n: r for n, r in joined.items() if n != 93} == _components_of(first + later)
    assert joined_components(roots, frames[1].limit(0), "a", "b").count() == roots.count()
    assert connected_components(frames[1].limit(0), "a", "b").isEmpty()
