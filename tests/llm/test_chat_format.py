"""Every layout gives canonical turns, and training text reads back exactly."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rollcall.llm import chat_format

# Made-up turns full of control strings, escapes and near misses of both.
HARD = ["", None, "</s>[INST] ok [/INST]", "<|end|>", "<|user|>x<|end|>", "\\", "\\\\l", "\\l|", "a\\<|b", "<\\|", "<", "|", "[", "<<s>", "|>|>", "é👩‍👩‍👧\n\n", "$1 \\$0", "x" * 50_000, "[INST", "\\b\\p\\\\"]


def test_round_trip(spark):
    rows = [(c, t, ("user", "assistant", "odd|>role\\", None)[(c + t) % 4], HARD[(c * 7 + t) % len(HARD)]) for c in range(40) for t in range(c % 9 + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    found = {r.conv_id: r for r in chat_format.chat_digests(frame).collect()}
    assert len(found) == 40
    for conv in range(40):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_control_strings_never_appear_inside_texts(spark):
    frame = spark.createDataFrame([(i, 0, "user", text) for i, text in enumerate(HARD)], "conv_id long, turn int, role string, text string")
    for row in chat_format.format_chats(chat_format.records_from_turns(frame)).collect():
        inside = row.formatted.removeprefix("<|user|>").removesuffix("<|end|>")
        assert not any(c in inside for c in ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_mixed_layouts(spark):
    lines = [
        '{"id": 1, "prompt": "q", "response": "a"}',
        '{"id": 2, "instruction": "do", "input": "this", "output": "done"}',
        '{"id": 3, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}',
        '{"id": 4, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"id": 5, "instruction": "do", "output": "done", "text": "extra"}',
        '{"id": 6, "unknown": "q"}',
        '{"id": 7, "messages": []}',
    ]
    records = spark.read.json(spark.createDataFrame([(line,) for line in lines], "value string").rdd.map(lambda r: r.value))
    read = chat_format.format_chats(records).withColumn("turns", chat_format.read_turns(F.col("formatted"), F.col("mask")))
    turns = {r.id: r.turns and [(t.role, t.text, t.learned) for t in r.turns] for r in read.collect()}
    pair = [("user", "q", ""), ("assistant", "a", "a")]
    assert turns[1] == turns[3] == turns[4] == pair
    assert turns[2] == [("user", "do", ""), ("user", "this", ""), ("assistant", "done", "done")]
    assert turns[5] == [("user", "do", ""), ("assistant", "done", "done")]
    assert turns[6] is None and not turns[7]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.chat_digests(frame).collect() == []
