"""Fill-in-the-middle training texts, made and undone by rotating blocks in place.

Two cuts part a text into prefix, middle and suffix. Sentinels go in at the cuts of a
bytearray, and the block behind one of them changes places with the block before it by
three reversals, so a text never exists in more than one piece too many. There are two
orders: `psm` shows prefix and suffix, then the middle; `spm` begins with the suffix. The
same rotation the other way and taking the sentinels out gives back the exact text.

Cuts stand between units: runs of the letters A to Z in either case, and single other
characters. Where a text is cut, and whether at all, follows from a hash of its id and a
seed alone, so every run and every copy of the table agree. Texts that are null, empty or
hold a sentinel themselves stay as they are (form `plain`); null ids share one hash.
Repeated rows give repeated results. Other columns pass through; existing columns with an
added name are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import carried, read_documents, text_slices, unpacked

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = (PREFIX, SUFFIX, MIDDLE)
SEED = 1
#: Of 100 texts, so many stay plain; of 100 others, so many begin with the suffix.
PLAIN_PERCENT = 10
SPM_PERCENT = 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
ADDED = T.StructType([
    T.StructField("n_units", T.LongType(), False), T.StructField("form", T.StringType(), False),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType(), False),
])


def rotate(block: np.ndarray, by: int) -> None:
    """Exchange the first `by` bytes of a block with the rest of it, in place, by three reversals."""
    for part in (block[:by], block[by:], block):
        half = len(part) // 2
        if half:
            front = part[:half].copy()
            part[:half] = part[: -half - 1 : -1]
            part[-half:] = front[::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with sentinels, cut at two byte positions and put in the order of `psm` or `spm`."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[0:0] = PREFIX
    bytes_of = np.frombuffer(out, np.uint8)
    start = first + len(PREFIX) if form == "psm" else 0
    rotate(bytes_of[start:], second + len(PREFIX) + len(MIDDLE) - start)
    return out


def restore(output: bytes, form: str) -> bytearray:
    """The text that an output of the given form was made from."""
    out = bytearray(output)
    if form == "plain":
        return out
    suffix = out.index(SUFFIX)
    moved = out.index(MIDDLE if form == "psm" else PREFIX, suffix)
    bytes_of = np.frombuffer(out, np.uint8)
    rotate(bytes_of[suffix:], moved - suffix)
    del bytes_of  # a bytearray can't shrink while it is looked at
    for sentinel in (PREFIX, MIDDLE, SUFFIX):
        at = out.index(sentinel)
        del out[at : at + len(sentinel)]
    return out


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of every unit."""
    letter = _LETTER[data]
    goes_on = np.zeros(len(data) + 1, bool)
    np.logical_and(letter[1:], letter[:-1], out=goes_on[1:-1])
    goes_on[offsets] = False
    return np.flatnonzero(~goes_on[:-1] & ((data & 0xC0) != 0x80))


def _text_column(parts: list[bytes | bytearray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int64)
    joined = pa.Array.from_buffers(pa.large_string(), len(parts), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(parts))])
    return joined.cast(pa.string())


def fill_in_middle(
    documents: DataFrame, text: str = "text", key: str = "doc_id", seed: int = SEED,
    plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT,
) -> DataFrame:
    """Replace each text by `output`, with its `form`, number of units, and characters before and between the cuts."""
    others = [c for c in documents.columns if c != text and c not in ADDED.fieldNames()]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))
    source = documents.select(carried(others), F.col(f"`{text}`").cast("string").alias("text"), draws.alias("draws"))
    schema = T.StructType([source.schema["row"], *ADDED])

    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            units = _units(data, offsets)
            firsts = np.searchsorted(units, offsets)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            draws = rows.column("draws").flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
            counts = np.diff(firsts)
            cuts = np.sort(draws[:, :2] % (counts + 1)[:, None], axis=1) + firsts[:-1, None]
            bounds = np.append(units, len(data))[cuts]
            bounds = np.where(cuts == firsts[1:, None], offsets[1:, None], bounds)
            forms, outputs = [], []
            for i in range(len(rows)):
                whole = data[offsets[i] : offsets[i + 1]].tobytes()
                plain = not whole or draws[i, 2] % 100 >= 100 - plain_percent or any(sentinel in whole for sentinel in SENTINELS)
                forms.append("plain" if plain else "spm" if draws[i, 3] % 100 < spm_percent else "psm")
                outputs.append(whole if plain else rearrange(whole, *(bounds[i] - offsets[i]).tolist(), forms[-1]))
            plain = np.array([form == "plain" for form in forms])
            at = characters[bounds]
            yield pa.RecordBatch.from_arrays([
                rows.column("row"), pa.array(counts), pa.array(forms, pa.string()),
                pa.array(at[:, 0] - characters[offsets[:-1]], mask=plain), pa.array(at[:, 1] - at[:, 0], mask=plain), _text_column(outputs),
            ], schema.names)

    return source.mapInArrow(make, schema).select(*unpacked(others), *ADDED.fieldNames())


def undo(filled: DataFrame, output: str = "output", form: str = "form", text: str = "text") -> DataFrame:
    """Add the exact texts that the outputs were made from, read from output and form alone."""
    others = [c for c in filled.columns if c != text]
    source = filled.select(carried(others), F.col(f"`{output}`").alias("output"), F.col(f"`{form}`").alias("form"))
    schema = T.StructType([source.schema["row"], T.StructField("text", T.StringType(), False)])

    def restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "output"):
            raw, ends = data.tobytes(), offsets.tolist()
            texts = [restore(raw[a:b], kind) for a, b, kind in zip(ends, ends[1:], rows.column("form").to_pylist(), strict=False)]
            yield pa.RecordBatch.from_arrays([rows.column("row"), _text_column(texts)], schema.names)

    return source.mapInArrow(restored, schema).select(*unpacked(others), F.col("text").alias(text))


def document_rearrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of the output and of the restored text, for every whole document."""
    filled = fill_in_middle(read_documents(spark, tables_dir).select("doc_id", "text"))
    return undo(filled).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )
