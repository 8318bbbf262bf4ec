"""Byte-level BPE encoding and decoding that encodes text shared by documents once.

Texts are cut into chunks where a rolling hash of the bytes before a space says so, so
equal passages give equal chunks wherever they stand. A task encodes each distinct chunk
once and reuses its ids. A cut could part white space that the tokenizer reads together;
such joins are repaired by encoding both sides as one until the ids agree. The ids are
those that the tokenizers library gives for the whole text with the same file.

Null texts count as empty and give no ids. Rows are never merged: repeated rows give
repeated results, and all other columns pass through unchanged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import carried, mix, ragged, read_documents, text_slices, unpacked

CUT_BITS = 5
HELD_IDS = 4_000_000
#: How byte-level vocabularies part a text into words, before any merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as in WORDS. A lookahead over very long runs of it overflows the expression's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's file as text; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class IdStore:
    """Runs of token ids under consecutive numbers, in one growing array."""

    def __init__(self) -> None:
        self.ids, self.starts, self.used = np.empty(1 << 16, np.int32), np.zeros(1, np.int64), 0

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + len(ids), np.int32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths)])
        self.used += len(ids)

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs' ids end to end, and the runs' lengths."""
        lengths = self.starts[which + 1] - self.starts[which]
        return self.ids[ragged(self.starts[which], lengths)], lengths


class ChunkEncoder:
    """Encodes slices of documents; remembers the ids of the chunks it has seen."""

    def __init__(self, tokenizer: str) -> None:
        import tiktoken

        table, starts = token_bytes(tokenizer)
        special = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
        tokens = [table[a:b].tobytes() for a, b in pairwise(starts)]
        ranks = {token: i for i, token in enumerate(tokens) if i not in special.values()}
        self.encoding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.one_word = tiktoken.Encoding("word", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.special = set(special)
        self.chunks: dict[bytes, int] = {}
        self.chunk_ids = IdStore()

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where chunks begin: at each text, and before spaces that the hash of the 8 bytes before them picks."""
        spaces = np.flatnonzero(data[8:] == 32) + 8
        if len(spaces):
            before = np.lib.stride_tricks.sliding_window_view(data, 8)[spaces - 8]
            spaces = spaces[mix(np.ascontiguousarray(before).view(np.uint64).ravel()) >> np.uint64(64 - CUT_BITS) == 0]
        return np.union1d(offsets[:-1][offsets[:-1] < len(data)], spaces)

    def encode_text(self, text: str) -> list[int]:
        """The text's ids. Long white space is read as WORDS would: its last character belongs to what follows."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() == len(text) or text.startswith(tuple(self.special), run.end())
            ids += self.encoding.encode(text[at : run.start()], allowed_special=self.special, disallowed_special=())
            at = run.end() if last else run.end() - 1
            ids += self.one_word.encode(text[run.start() : at], disallowed_special=())
        return ids + self.encoding.encode(text[at:], allowed_special=self.special, disallowed_special=())

    def repaired(self, data: bytes, bounds: list[int], ends: set[int]) -> list[int]:
        """Drop each cut whose sides, encoded apart, differ from both encoded as one."""
        kept = bounds[:1]
        for at, after in zip(bounds[1:], [*bounds[2:], len(data)], strict=False):
            if at not in ends and data[at - 1 : at] and (data[at - 1] <= 32 or data[at - 1] >= 128):
                left = data[kept[-1] : at].decode()
                if left[-1].isspace():
                    right = data[at:after].decode()
                    if self.encode_text(left + right) != self.encode_text(left) + self.encode_text(right):
                        continue
            kept.append(at)
        return kept

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and the offset of each document's first id."""
        if self.chunk_ids.used > HELD_IDS:
            self.chunks, self.chunk_ids = {}, IdStore()
        raw = data.tobytes()
        bounds = self.repaired(raw, self.cuts(data, offsets).tolist(), set(offsets.tolist()))
        chunks = [raw[a:b] for a, b in zip(bounds, [*bounds[1:], len(raw)], strict=True)]
        if new := [chunk for chunk in dict.fromkeys(chunks) if chunk not in self.chunks]:
            ids = [self.encode_text(chunk.decode()) for chunk in new]
            self.chunk_ids.add(np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids)))
            self.chunks.update(zip(new, range(len(self.chunks), len(self.chunks) + len(new)), strict=True))
        ids, lengths = self.chunk_ids.take(np.fromiter(map(self.chunks.__getitem__, chunks), np.int64, len(chunks)))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.searchsorted(np.array(bounds, np.int64), offsets)]


def token_bytes(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of every id, end to end, and their offsets.

    Byte-level vocabularies write each byte as one character: printable ones as
    themselves, the others as the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - plain))}
    parsed = json.loads(tokenizer)
    joined = ("".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in parsed["model"]["merges"])
    if any(parsed["model"]["vocab"].get(token) != 256 + i for i, token in enumerate(joined)):
        raise ValueError("the vocabulary must number its tokens in the order of its merges")
    table = {i: bytes(letter[c] for c in token) for token, i in parsed["model"]["vocab"].items() if all(c in letter for c in token)}
    table |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    parts = [table.get(i, b"") for i in range(max(table) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its token ids; an existing column named `ids` is replaced as well."""
    others = [c for c in documents.columns if c not in (text, ids)]
    source = documents.select(carried(others), F.col(f"`{text}`").cast("string").alias("text"))
    schema = T.StructType([source.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value)
        for rows, data, offsets in text_slices(batches, "text", 2 << 20):
            flat, ends = encoder.encode(data, offsets)
            column = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))
            yield pa.RecordBatch.from_arrays([rows.column("row"), column], schema.names)

    return source.mapInArrow(encode, schema).select(*unpacked(others), F.col("ids").alias(ids))


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
    others = [c for c in encoded.columns if c != text]
    source = encoded.select(carried(others), F.col(f"`{ids}`").alias("ids"))
    schema = T.StructType([source.schema["row"], T.StructField("text", T.StringType(), False)])
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts = token_bytes(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                column = rows.column("ids")
                flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                lengths = starts[flat + 1] - starts[flat]
                ends = np.concatenate([[0], np.cumsum(lengths)])[counts]
                raw = table[ragged(starts[flat], lengths)]
                whole = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw)])
                try:
                    texts = whole.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([x.decode(errors="replace") for x in whole.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("row"), texts], schema.names)

    return source.mapInArrow(decode, schema).select(*unpacked(others), F.col("text").alias(text))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every whole document."""
    tokenizer = tokenizer_text()
    ids = encode_texts(read_documents(spark, tables_dir).select("doc_id", "text"), tokenizer)
    return decode_ids(ids, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids in place of their text, as training reads them."""
    return encode_texts(documents, tokenizer_text())
