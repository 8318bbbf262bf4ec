"""The mix meets its targets, repeats no document more than twice and deals every block once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rollcall.llm import mixing


def _corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, lang string, extra int").repartition(4)


def _sized(documents):
    return documents.select("doc_id", "source", mixing.word_count("text").alias("size"), mixing.document_key().alias("key"))


def _mix(sized, shards):
    documents = sized.select(F.struct("*").alias("document"), "source", "key")
    return mixing.mix(documents, sized, shards).select("document.*", "source_size", "target", "draws").collect()


def _targets(sizes, weights, total):
    """Cap one source after the other until none is above twice its size."""
    capped = set()
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        free = sum(weights[s] for s in sizes if s not in capped)
        target = {s: 2 * sizes[s] if s in capped else left * weights[s] / free for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 2 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_targets_and_draws(spark):
    rng = random.Random(5)
    sources = {"a": 900, "b": 60, "c": 300, "ä": 40, None: 200}
    rows = [(i, s, "w " * rng.randint(0, 40), "en", 1) for i, s in enumerate(s for s, n in sources.items() for _ in range(n))]
    sized = _sized(_corpus(spark, rows)).checkpoint()
    found = _mix(sized, 8)
    assert len(found) == len(rows)
    sizes = {s: sum(r[2].count("w") for r in rows if r[1] == s) for s in sources}
    weights = dict(zip(["a", "b", "c", "ä", None], [5, 2, 1, 5, 2], strict=True))
    expected = _targets(sizes, weights, 1.5 * sum(sizes.values()))
    for source in sources:
        own = [r for r in found if r.source == source]
        assert abs(own[0].target - expected[source]) < 1e-6 * max(1, expected[source])
        assert own[0].source_size == sizes[source]
        assert abs(sum(r["size"] * len(r.draws) for r in own) - expected[source]) <= 40
    assert max(len(r.draws) for r in found) <= 2
    assert {shard for r in found for shard in r.draws} == set(range(8))
    again = _mix(sized.repartition(7), 8)
    assert sorted((r.doc_id, r.draws) for r in again) == sorted((r.doc_id, r.draws) for r in found)


def test_a_very_long_document_leaves_no_room_unfilled(spark):
    rng = random.Random(6)
    rows = [(i, f"s{i % 12:02}", "w " * rng.randint(1, 40), "en", 1) for i in range(9600)]
    rows += [(10_000 + i, f"s{i:02}", "w " * 12_000, "en", 1) for i in range(12)]
    found = _mix(_sized(_corpus(spark, rows)).checkpoint(), 8)
    assert len(found) == len(rows)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        room = own[0].target - sum(r["size"] * len(r.draws) for r in own)
        assert room > -1e-3
        left_out = [r["size"] for r in own if len(r.draws) <= own[0].target // own[0].source_size]
        assert room < min(left_out), source  # no document that was left out would still fit


def test_splitting_tree_deals_each_block_once(spark):
    quotas = spark.createDataFrame([("a", 500), ("b", 31), (None, 1), ("c", 0)], "source string, quota long")
    rows = mixing.split_blocks(quotas, 13).collect()
    for source, quota in (("a", 500), ("b", 31), (None, 1)):
        draws = sorted(d for r in rows if r.source == source for d in range(r.first, r.first + r.taken))
        assert draws == list(range(quota))
    per_shard = [sum(r.taken for r in rows if r.shard == k) for k in range(13)]
    assert max(per_shard) - min(per_shard) <= 4


def test_odd_rows_and_mixed_corpus(spark):
    rows = [(1, "a", None, None, 1), (1, "a", None, None, 1), (2, None, "", "en", 2), (3, "b", "x " * 5000, "en", 3), (None, "b", "x", "en", 4)]
    documents = _corpus(spark, rows)
    sized = _sized(documents)
    assert len(_mix(sized, 4)) == 5
    assert _mix(sized.where("doc_id < 0"), 4) == []
    mixed = mixing.mix_sources(spark, documents.withColumn("name", F.lit("clash")), "")
    assert mixed.columns == [*documents.columns, "name"]
    assert mixed.where("text like 'x x%'").count() <= 2
