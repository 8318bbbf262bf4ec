"""Removal of long word sequences that an earlier document already holds.

A window is `window` consecutive words of one document. Every word covered by a window
whose sequence also starts in a document with a smaller doc_id is removed; windows are
judged on the input. Each window is assigned the least hash among its short word runs, its
minimiser. Consecutive windows mostly share it and travel as one packed string of window
fingerprints to the minimiser's bucket, where sorting brings equal windows together and
shows the first document of each. Equal windows have equal minimisers, so they meet.

A task first compares the windows of its own documents: of equal ones only those of the
smallest document travel, so large groups of copies shrink before the shuffle.

A minimiser that many documents share (a licence, a slogan) would fill one bucket. Keys
that hold more than HEAVY_SHARE of a task's rows are therefore found first, and their
windows are dealt out one by one by their own fingerprints.

Null and empty texts have no words. A null doc_id counts as smaller than any other. Rows
with the same doc_id never remove words from each other; all other columns pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import (
    binary_column, mix, ragged, read_documents, rolling, sliding_min, span_hashes, text_buffers, text_slices, whole_keys, word_spans,
)

WINDOW = 50
RUN = 8
HEAVY_SHARE = 0.0005
PRINT_BYTES = 6
BUCKET_ROWS = 30_000
LOWEST = -(2**63)


def packed_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Fingerprints of all windows, their minimisers, documents and first words, and where each pack begins."""
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    counts = np.maximum(np.diff(firsts) - window + 1, 0)
    if not counts.sum():
        return (np.empty(0, np.uint64), np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3)
    at = ragged(firsts[:-1], counts)
    run = min(RUN, window)
    least = sliding_min(mix(rolling(words, run)), window - run + 1)[at]
    document = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1])
    return mix(rolling(words, window))[at], least, document, at - firsts[document], np.flatnonzero(new)


def heavy_keys(documents: DataFrame, window: int) -> np.ndarray:
    """Minimisers that hold more than HEAVY_SHARE of the packs, of which there are at most 1 / HEAVY_SHARE.

    Whatever holds that share of all packs holds it in some task, so tasks report only those.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches):
            _, least, _, _, packs = packed_windows(data, offsets, window)
            keys, counts = np.unique(least[packs], return_counts=True)
            often = counts > max(1, HEAVY_SHARE * len(packs))
            total = np.array([len(packs), *counts[often]], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.array([0, *keys[often]], np.uint64).view(np.int64)), pa.array(total)], ["key", "n"])

    found = documents.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    total = found.where("key = 0").select(F.sum("n")).first()[0] or 0
    rows = found.where((F.col("key") != 0) & (F.col("n") > max(20, HEAVY_SHARE * total))).select("key").collect()
    return np.sort(np.array([row.key for row in rows], np.int64).view(np.uint64))


def seen_before(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which values a smaller document among these has too."""
    order = np.argsort(values)
    begins = np.flatnonzero(np.diff(values[order], prepend=~values[order[:1]]) != 0)
    least = np.minimum.reduceat(doc[order], begins) if len(begins) else doc
    seen = np.zeros(len(values), bool)
    seen[order] = doc[order] > np.repeat(least, np.diff(begins, append=len(values)))
    return seen


def runs(row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive words in one row."""
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    return new, np.append(new[1:], len(row))[: len(new)] - 1


def judged(table: pa.Table) -> pa.RecordBatch:
    """Word spans of a bucket's windows that a document with a smaller doc_id holds too."""
    prints, ends = text_buffers(table.column("prints").combine_chunks())
    sizes = np.diff(ends) // PRINT_BYTES
    raw = np.zeros((int(sizes.sum()), 8), np.uint8)
    raw[:, :PRINT_BYTES] = prints.reshape(-1, PRINT_BYTES)
    row = np.repeat(np.arange(len(table)), sizes)
    key, doc, row_key, first, last = (table.column(c).to_numpy() for c in ("key", "doc", "row_key", "first", "last"))
    # Windows are the same if fingerprint and minimiser are; a table has under 65,536 minimisers.
    which = np.cumsum(np.diff(key, prepend=key[:1]) != 0).astype(np.uint64)
    hit = np.flatnonzero(seen_before(raw.view(np.uint64).ravel() | which[row] << np.uint64(8 * PRINT_BYTES), doc[row]))
    at = first[row[hit]] + hit - (np.cumsum(sizes) - sizes)[row[hit]]
    begin, end = runs(row[hit], at)
    known = sizes == 0
    columns = [(doc[row[hit[begin]]], doc[known]), (row_key[row[hit[begin]]], row_key[known]), (at[begin], first[known]), (at[end], last[known])]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["doc", "row_key", "first", "last"])


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, row_key, spans) of the windows that go; each span is the first word of its first and last window.

    `documents` holds (doc, row_key, text), where row_key tells apart rows of one doc_id.
    """
    heavy = documents.sparkSession.sparkContext.broadcast(heavy_keys(documents, window))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs of windows that travel, then the spans already known to repeat, which have no prints."""
        for rows, data, offsets in text_slices(batches):
            prints, least, document, start, packs = packed_windows(data, offsets, window)
            if not len(prints):
                continue
            doc, row_key = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "row_key"))
            seen = seen_before(prints, doc[document])
            begin, end = runs(document[seen], start[seen])
            owner = document[seen][begin]
            spans = [mix(row_key[owner].view(np.uint64)).view(np.int64), doc[owner], row_key[owner], start[seen][begin], start[seen][end]]
            travels = np.flatnonzero(~seen)
            alone = np.isin(least, heavy.value)
            new = alone.copy()
            new[packs] = True
            new[1:] |= seen[:-1]
            packs = np.flatnonzero(new[travels])
            at = travels[packs]
            owner = document[at]
            key = np.where(alone[at], mix(prints[at] ^ least[at]), least[at]).view(np.int64)
            packed = [key, doc[owner], row_key[owner], start[at], start[at]]
            ends = np.concatenate([packs, np.full(len(begin) + 1, len(travels))]) * PRINT_BYTES
            column = binary_column(prints[travels].view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES], ends)
            yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in zip(packed, spans, strict=True)), column], ["key", "doc", "row_key", "first", "last", "prints"])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key", BUCKET_ROWS):
            if len(table):
                yield judged(table)

    packed = documents.mapInArrow(pack, "key long, doc long, row_key long, first long, last long, prints binary")
    found = packed.repartition("key").sortWithinPartitions("key").mapInArrow(judge, "doc long, row_key long, first long, last long")
    return found.groupBy("doc", "row_key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def removed_words(count: int, spans: list[dict], window: int) -> np.ndarray:
    """Which of a document's words its repeated windows cover."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, [span["first"] for span in spans], 1)
    np.add.at(change, [span["last"] + window for span in spans], -1)
    return np.cumsum(change[:-1]) > 0


def with_spans(documents: DataFrame, window: int) -> DataFrame:
    """(others, text, spans): every row, its other columns as a struct, with the repeated spans of its text."""
    keyed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("others"), "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("doc"), F.xxhash64("text").alias("row_key"),
    )
    return keyed.join(repeated_spans(keyed.select("doc", "row_key", "text"), window), ["doc", "row_key"], "left")


def deduplicate(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take the repeated words out of each text, with the white space that follows them.

    Adds n_words and n_removed; existing columns with these names are replaced.
    """
    added = ["n_words", "n_removed"]
    rows = with_spans(documents.drop(*added), window).select("others", "text", "spans")
    schema = T.StructType([rows.schema["others"], T.StructField("text", T.StringType()), *(T.StructField(c, T.LongType()) for c in added)])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            starts, _, firsts = word_spans(data, offsets)
            counts = np.diff(firsts)
            texts, gone = rows.column("text").to_pylist(), np.zeros(len(rows), np.int64)
            for i, spans in enumerate(rows.column("spans").to_pylist()):
                if spans:
                    out = removed_words(counts[i], spans, window)
                    bounds = np.concatenate([[offsets[i]], starts[firsts[i] + 1 : firsts[i + 1]], [offsets[i + 1]]])
                    edges = np.flatnonzero(np.diff(~out, prepend=False, append=False))
                    texts[i] = b"".join(data[bounds[a] : bounds[b]].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                    gone[i] = out.sum()
            yield pa.RecordBatch.from_arrays([rows.column("others"), pa.array(texts, pa.string()), pa.array(counts), pa.array(gone)], schema.names)

    cleaned = rows.mapInArrow(cut, schema)
    kept = [F.col("text" if c == "text" else f"others.`{c}`") for c in documents.columns if c not in added]
    return cleaned.select(*kept, *added)


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the others."""
    found = deduplicate(read_documents(spark, tables_dir).select("doc_id", "text"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            digests = [hashlib.sha256(b" ".join((text or b"").split())).hexdigest() for text in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "n_words", "n_removed")), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return found.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages of earlier documents; documents left without a word go."""
    others = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("document")
    found = deduplicate(documents.select("doc_id", "text", others)).where("n_removed = 0 or n_removed < n_words")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return found.select(*(changed.get(c, F.col("document")[c].alias(c)) for c in documents.columns))
