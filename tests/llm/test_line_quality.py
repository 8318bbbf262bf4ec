"""Text statistics equal a plain count; boilerplate documents go and others stay."""

from __future__ import annotations

import re
from collections import Counter

from rollcall.llm import line_quality


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


# Made-up texts: repeats that overlap, symbols, control characters, lines of white space.
TEXTS = [
    None, "", " \n\t\n", "a", "a b", "a b c", "a a a a a", "a b c x a b c d b c d", "é　b\x0bc\x0c#*$ %&|<>\n\n \r\nx\nx\n x",
    "one two three " * 4000, "👩‍👩‍👧 \\ $1 '' \x1c",
]


def test_statistics_match_plain_counts(documents):
    rows = line_quality.judge(documents(TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = plain_statistics(TEXTS[row.doc_id])
        assert tuple(row[c] for c in line_quality.STATISTICS) == expected, row.doc_id
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_statistics_of_a_table(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = line_quality.document_quality(spark, tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[c] for c in line_quality.STATISTICS) == plain_statistics(texts[row.doc_id])


def test_frequent_lines_leave_the_texts(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, f"Home |  Menu\n\n{own(i)}\r\n  home | menu \n{own(i + 100)}\n", "a") for i in range(20)]
    rows += [(50, "Home | Menu\n" + own(50), "b"), (51, None, "a"), (52, "\n \n", "a")]
    found = line_quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    expected = {i: f"\n{own(i)}\r\n{own(i + 100)}\n" for i in range(20)} | {i: text for i, text, _ in rows[20:]}
    assert {r.doc_id: r.text for r in found} == expected


def test_depleted_documents_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    shared = "Site  menu " + own("menu")
    rows = [(i, own(i), "a") for i in range(40)] + [(100 + i, f"{shared.upper() if i % 2 else shared}\nshort{i}", "a") for i in range(20)]
    rows += [(200 + i, f"{shared}\n{own(500 + i)} {own(600 + i)}", None) for i in range(3)] + [(300, shared, "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS host", "2 AS lines", "3 AS kept")
    kept = {r.doc_id for r in line_quality.judge(frame).where("kept").collect()}
    assert kept == {*range(40), 200, 201, 202, 300}
    assert line_quality.judge(frame.where("doc_id < 0")).collect() == []
