"""Classes and link counts equal those of comparing all pairs."""

from __future__ import annotations

import random

from rollcall.llm import jaccard_join
from rollcall.llm.components import components


def brute_force(texts):
    """(class, links) of every text by comparing all pairs."""
    words = [tuple((t or "").split()) for t in texts]
    sets = [{w[i : i + 5] for i in range(len(w) - 4)} or {w} for w in words]
    near = lambda a, b: len(a & b) * 10 >= 8 * len(a | b)
    links = [[k for k in range(len(sets)) if k != i and near(sets[i], sets[k])] for i in range(len(sets))]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[k] for k in links[i])]) for i in range(len(sets))]
    return {i: (root[i], len(links[i])) for i in range(len(sets))}


def made_up_texts(seed, count):
    """Random texts, copies, and copies with a few words changed."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.6:
            words = rng.choice(texts[-40:]).split()
            for _ in range(rng.choice([0, 1, 2, 5])):
                if words:
                    words[rng.randrange(len(words))] = f"n{rng.randrange(1000)}"
            texts.append(rng.choice([" ", "\n"]).join(words))
        else:
            texts.append(" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.choice([1, 3, 5, 8, 60, 150, 300]))))
    return texts


def test_classes_equal_all_pairs(documents, monkeypatch):
    texts = [None, "", " ", "a b", "a b", "a b c", *made_up_texts(1, 400), "x y " * 20_000, "x y " * 19_000]
    for block in (500, 5):  # the second spreads every larger group over several blocks
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        rows = jaccard_join.near_duplicates(documents(texts)).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == brute_force(texts)
        assert len(rows) == len(texts)


def test_one_document_of_each_class_stays(spark, documents):
    texts = made_up_texts(2, 100)
    kept = jaccard_join.keep_one_of_each(spark, documents(texts), "")
    assert {r.doc_id for r in kept.collect()} == {root for root, _ in brute_force(texts).values()}
    assert kept.columns == documents(["x"]).columns


def test_one_row_stays_where_ids_repeat_or_are_null(spark):
    text, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, text), (1, text), (2, text), (2, other), (None, other), (None, third), (None, third), (None, None), (3, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS class_id").repartition(3)
    kept = jaccard_join.keep_one_of_each(spark, frame, "")
    assert kept.columns == frame.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == [(0, third), (1, text), (2, other), (3, "")]


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(1, text), (1, text), (1, "other"), (None, text + " z"), (None, "alone in here"), (4, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS root")
    found = sorted((r.doc_id or 0, r.n_links) for r in jaccard_join.near_duplicates(frame).collect())
    assert found == [(0, 0), (0, 2), (1, 0), (1, 2), (1, 2), (4, 0)]
    assert jaccard_join.near_duplicates(frame.where("doc_id > 9")).collect() == []


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, k) for k in range(1001, 1200)] + [(5000, 5000)]
    random.Random(1).shuffle(links)
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1200), 1000)}


def test_prefix_is_the_longest_that_reaches_the_recall():
    length = jaccard_join.prefix_length()
    chance = lambda k: 1 - (1 - jaccard_join.THRESHOLD**k) ** jaccard_join.TREES
    assert chance(length) >= jaccard_join.RECALL > chance(length + 1)
