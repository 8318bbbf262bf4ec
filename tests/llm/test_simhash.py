"""Fingerprints follow the texts' likeness, and the search finds every near one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rollcall.llm import simhash


def _words(rng, count):
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def test_likeness_follows_shared_text(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        text, other = _words(rng, 300), _words(rng, 300)
        rows.append((i, " ".join(text), " ".join(text[:150] + other[:150]), " ".join(other), " \n".join(text).upper()))
    frame = spark.createDataFrame(rows, "id long, a string, half string, other string, same string")
    found = simhash.add_fingerprints(frame, {c: c for c in ("a", "half", "other", "same")})
    near = found.select(*(simhash.likeness(F.col("a"), F.col(c)).alias(c) for c in ("half", "other", "same"))).collect()
    assert all(r.same == 1.0 for r in near)
    assert all(r.half > r.other for r in near)
    assert abs(sum(r.half for r in near) / 60 - 2 / 3) < 0.03
    assert abs(sum(r.other for r in near) / 60 - 1 / 2) < 0.03


def test_search_equals_brute_force(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(simhash.BITS) for _ in range(40)]
    for value in values[:30]:
        for _ in range(4):
            changed = value
            for bit in rng.sample(range(simhash.BITS), rng.randint(0, 10)):
                changed ^= 1 << bit
            values.append(changed)
    table = spark.createDataFrame([(f"{v:064x}",) for v in values + values[:5]], "fingerprint string")
    queries = table.limit(1000)
    expected = {(f"{a:064x}", f"{b:064x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= simhash.RADIUS}
    assert {tuple(r) for r in simhash.near_fingerprints(queries, table).collect()} == expected


def test_search_is_complete_up_to_the_radius(spark, monkeypatch):
    """Changes spread evenly over all bits leave no part of a fingerprint alike; small groups deal the tables out."""
    monkeypatch.setattr(simhash, "TABLE_GROUP", 100)
    monkeypatch.setattr(simhash, "QUERY_GROUP", 40)
    rng = random.Random(5)
    pairs = {}
    for i in range(300):
        value, changes = rng.getrandbits(simhash.BITS), simhash.RADIUS - i % 10 + 1
        shift = rng.randrange(simhash.BITS)
        pairs[value] = (value ^ sum(1 << (k * simhash.BITS // changes + shift) % simhash.BITS for k in range(changes)), changes)
    frame = lambda values: spark.createDataFrame([(f"{v:064x}",) for v in values], "fingerprint string")
    found = simhash.near_fingerprints(frame(pairs), frame(near for near, _ in pairs.values())).collect()
    expected = {(f"{a:064x}", f"{b:064x}", changes) for a, (b, changes) in pairs.items() if changes <= simhash.RADIUS}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) == 270


def test_search_finds_texts_with_changed_words(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        text = _words(rng, 248)
        for changes in (1, 4, 13):  # 13 changed words leave about 0.8 of the pairs
            copy = list(text)
            for at in rng.sample(range(248), changes):
                copy[at] = "changed" + copy[at]
            rows.append((i, changes, " ".join(text), " ".join(copy)))
    frame = spark.createDataFrame(rows, "id long, changes int, a string, b string")
    found = simhash.add_fingerprints(frame, {"a": "a", "b": "b"}).checkpoint()
    near = simhash.near_fingerprints(found.selectExpr("a AS fingerprint"), found.selectExpr("b AS fingerprint"))
    hits = found.join(near, (F.col("a") == F.col("query")) & (F.col("b") == F.col("near"))).groupBy("changes").count()
    recall = {r.changes: r["count"] / 300 for r in hits.collect()}
    assert recall[1] == 1 and recall[4] >= 0.99 and recall[13] >= 0.9
    assert near.count() == sum(round(300 * r) for r in recall.values())


def test_search_leaves_out_no_texts_that_share_enough(spark):
    """Made-up texts of which every pair shares a little more than SIMILARITY of its word pairs."""
    rng = random.Random(6)
    rows = []
    for i in range(1000):
        text = _words(rng, 240)
        copy = list(text)
        for at in range(10, 240, 20):  # 12 changed words alter 24 of 240 pairs: 216 of 264 are shared
            copy[at] = "changed" + copy[at]
        rows.append((i, " ".join(text), " ".join(copy)))
    found = simhash.add_fingerprints(spark.createDataFrame(rows, "id long, a string, b string"), {"a": "a", "b": "b"}).checkpoint()
    near = simhash.near_fingerprints(found.selectExpr("a AS fingerprint"), found.selectExpr("b AS fingerprint"))
    assert found.join(near, (F.col("a") == F.col("query")) & (F.col("b") == F.col("near"))).count() == 1000


def test_odd_rows(documents):
    texts = [None, "", "one", "One", " one\t", "one two", "two one", "long text " * 100_000]
    frame = documents(texts).withColumn("fingerprint", F.lit("old"))
    found = {r.doc_id: r.fingerprint for r in simhash.add_fingerprints(frame, {"text": "fingerprint"}).collect()}
    assert len(found) == len(texts) and all(len(f) == simhash.BITS // 4 for f in found.values())
    assert found[0] == found[1] == "0" * 64
    assert found[2] == found[3] == found[4] != found[5] != found[6]
    assert simhash.add_fingerprints(frame.where("doc_id < 0"), {"text": "fingerprint"}).collect() == []


def test_numbers_of_near_texts(documents):
    """Made-up texts: three copies, one with a word changed, and strangers; null and empty ones are copies of each other."""
    words = [f"w{i}" for i in range(400)]
    text, near = " ".join(words), " ".join([*words[:200], "other", *words[201:]])
    texts = [text, text, near, text, *(" ".join(f"{k}x{i}" for i in range(300)) for k in range(20)), None, ""]
    found = simhash.add_fingerprints(documents(texts), {"text": "fingerprint"})
    counts = {r.doc_id: r.n_near for r in simhash.near_counts(found, found.where("doc_id IN (0, 2, 9, 24)")).collect()}
    assert counts == {0: 3, 2: 3, 9: 0, 24: 1}


def test_bits_equal_a_plain_vote():
    """Every bit is the sign of the weighted votes of a text's word pairs, added up one after the other."""
    import numpy as np

    text = [f"w{i * i % 37}" for i in range(100)]
    data = np.frombuffer(" ".join(text).encode(), np.uint8)
    starts = np.cumsum([0, *(len(word) + 1 for word in text[:-1])])
    words = simhash.span_hashes(data, starts, starts + [len(word) for word in text])
    pairs = [int(simhash.mix(words[i : i + 1] + simhash.mix(np.array([words[i - 1] if i else 0], np.uint64)))[0]) for i in range(len(words))]
    votes = np.zeros(simhash.BITS)
    for pair in set(pairs):
        hashes = np.concatenate([simhash.mix(np.array([(pair + k) % 2**64], np.uint64)) for k in range(simhash.WORDS)])
        votes += np.log2(1 + pairs.count(pair)) * (np.unpackbits(hashes.view(np.uint8)) - 0.5)
    clear = np.abs(votes) > 1e-3  # a draw may fall either way
    found = np.unpackbits(simhash.fingerprints(data, np.array([0, len(data)]))[0]).astype(bool)
    assert clear.sum() > 200 and (found == (votes > 0))[clear].all()


def test_search_sends_no_table_to_every_task(spark, capsys):
    found = spark.range(1000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("fingerprint"))
    simhash.near_fingerprints(found.where("doc_id % 50 = 0"), found).explain()
    assert "Broadcast" not in capsys.readouterr().out
