"""Removal of every byte string of a given length that stands more than once in the corpus.

Candidates come from a difference cover, as in suffix sorting. Two positions in two texts can
always be moved on by the same number of bytes, less than the cover's period, to positions
that both belong to the cover. So only cover positions are named, by a hash of the window -
period + 1 bytes that begin there, and names that occur once are discarded, since nothing that
repeats can begin there. The positions less than a period before a name that repeats are then
compared by fingerprints of their whole windows. No suffixes are ranked: equal windows only
have to meet, and hashes bring them together without the rounds that ranks would take.

Sorting happens bucket by bucket: a task sends the names of a slice of texts to each bucket
as one packed row. Equal names within a slice are known to repeat already and only one of
them travels on, so neither copies nor periodic text can fill a bucket. Equal texts are
compared once: all of them repeat wholly if they are long enough for one window.

Texts are UTF-8 bytes; null texts are empty. Matches never cross texts. Repeated rows are
copies of each other. Windows are compared by fingerprints of 56 bits and the bucket's number,
64 bits in all from 129 shuffle partitions on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.arrays import byte_codes, mix, ragged, read_documents, rolling, text_buffers, text_slices, whole_keys

WINDOW = 200
#: Difference covers by period: every number below the period is a difference of two members, modulo the period.
COVERS = {
    7: (1, 2, 4),
    13: (0, 1, 3, 9),
    31: (1, 5, 11, 24, 25, 27),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
WITNESS = 2**32 - 1
SLICE = 2 << 20
SENT = "bucket int, slice long, names binary, places binary, keys binary, starts binary"
Chooser = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def cover_period(window: int) -> int:
    """The longest known period that leaves names of a third of the window."""
    return max((p for p in COVERS if window - p + 1 >= window / 3), default=min(COVERS))


def packed(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest `size` bytes of each value."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)[:, :size]).ravel()


def pack_places(places: np.ndarray) -> bytes:
    """Ascending places as steps, their lowest bytes first: small steps leave the rest zero, which compresses to nothing."""
    return np.ascontiguousarray(np.diff(places.astype(np.uint32), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T).tobytes()


def read_places(packed: bytes) -> np.ndarray:
    """Undo `pack_places`."""
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def groups_of(table: pa.Table, key: str) -> Iterator[pa.Table]:
    """The rows of each value of a sorted column."""
    values = table.column(key).to_numpy()
    begins = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
    for begin, end in zip(begins, np.append(begins[1:], len(values)), strict=True):
        yield table.slice(begin, end - begin)


def cut_rows(data: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def repeats(texts: DataFrame, choose: Chooser, width: int, name_bytes: int, buckets: int) -> DataFrame:
    """(key, places): the chosen positions of each text whose next `width` bytes stand elsewhere too.

    `texts` holds (key, text) and what else `choose` reads; keys are 16 bytes.
    """
    bits = buckets.bit_length() - 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", SLICE):
            at = choose(rows, offsets)
            keys, _ = text_buffers(rows.column("key"))
            if not len(at):
                continue
            names = mix(rolling(byte_codes(data), width)[at])
            order = np.argsort(names)
            names, at = names[order], at[order]
            begins = np.flatnonzero(np.diff(names, prepend=~names[:1]) != 0)
            several = np.diff(begins, append=len(names)) > 1
            known = np.repeat(several, np.diff(begins, append=len(names)))
            places = np.where(several, WITNESS, at[begins]).astype(np.uint32)
            names = names[begins]
            bucket = (names >> np.uint64(64 - bits)).astype(np.int64)
            order = np.lexsort((places, bucket))  # ascending places take little room
            names, places, bucket = names[order], places[order], bucket[order]
            used = np.flatnonzero(np.diff(bucket, prepend=-1))
            bounds = np.append(used, len(names))
            number = int(keys[:8].view(np.int64)[0])
            short = packed((names << np.uint64(bits)) >> np.uint64(64 - 8 * name_bytes), name_bytes)
            columns = [
                pa.array(np.append(bucket[used], number % buckets).astype(np.int32)),
                pa.array(np.full(len(used) + 1, number)),
                pa.array([*cut_rows(short, bounds * name_bytes), b""], pa.binary()),
                pa.array([*(pack_places(places[a:b]) for a, b in pairwise(bounds)), pack_places(np.sort(at[known]))], pa.binary()),
                pa.array([*[None] * len(used), keys.tobytes()], pa.binary()),
                pa.array([*[None] * len(used), offsets.tobytes()], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "names", "places", "keys", "starts"])

    def sort_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each bucket's names, the places of those that stand there more than once."""
        for table in whole_keys(batches, "bucket", 1):
            for group in groups_of(table, "bucket"):
                raw, offsets = text_buffers(group.column("names").combine_chunks())
                names = np.zeros((len(raw) // name_bytes, 8), np.uint8)
                names[:, :name_bytes] = raw.reshape(-1, name_bytes)
                names = names.view(np.uint64).ravel()
                row = np.repeat(np.arange(len(group)), np.diff(offsets) // name_bytes)
                order = np.argsort(names)
                same = names[order][1:] == names[order][:-1]
                again = np.zeros(len(names), bool)
                again[order[1:]] = same
                again[order[:-1]] |= same
                sent = group.column("places").to_pylist()
                table_row = np.flatnonzero(np.diff(offsets) == 0)
                places = np.concatenate([read_places(x) for x, n in zip(sent, np.diff(offsets), strict=True) if n] or [np.empty(0, np.uint32)])
                again &= places != WITNESS
                found, where = places[again], row[again]
                bounds = np.searchsorted(where, np.arange(len(group) + 1))
                out = [pack_places(found[a:b]) for a, b in pairwise(bounds)]
                for i in table_row:
                    out[i] = sent[i]
                result = pa.table({"slice": group.column("slice"), "places": pa.array(out, pa.binary()), "keys": group.column("keys"), "starts": group.column("starts")})
                used = np.array([len(x) > 0 for x in out])
                used[table_row] = True
                yield from result.filter(pa.array(used)).combine_chunks().to_batches()

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bring the places of a slice back to its texts."""
        for table in whole_keys(batches, "slice", 1):
            for group in (rows.to_pydict() for rows in groups_of(table, "slice")):
                places = np.sort(np.concatenate([read_places(x) for x in group["places"]])).astype(np.int64)
                keys, starts = next((k, np.frombuffer(s, np.int64)) for k, s in zip(group["keys"], group["starts"], strict=True) if k)
                text = np.searchsorted(starts, places, "right") - 1
                bounds = np.searchsorted(text, np.arange(len(starts)))
                some = np.flatnonzero(np.diff(bounds))
                out = [pack_places(places[bounds[i] : bounds[i + 1]] - starts[i]) for i in some]
                yield pa.RecordBatch.from_arrays([pa.array([keys[16 * i : 16 * i + 16] for i in some], pa.binary()), pa.array(out, pa.binary())], ["key", "places"])

    sorted_names = texts.mapInArrow(send, SENT).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort_names, "slice long, places binary, keys binary, starts binary")
    return sorted_names.repartition("slice").sortWithinPartitions("slice").mapInArrow(gather, "key binary, places binary")


def cover_positions(window: int) -> Chooser:
    """Positions in the difference cover at which a whole name fits."""
    period = cover_period(window)
    cover = np.array(COVERS[period])

    def choose(rows: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        length = np.diff(offsets)
        room = np.where(length >= window, length - (window - period), 0)
        rounds = -(-room // period)
        text = np.repeat(np.arange(len(length)), rounds)
        within = (ragged(np.zeros(len(rounds), np.int64), rounds)[:, None] * period + cover).ravel()
        text = np.repeat(text, len(cover))
        return (within + offsets[text])[within < room[text]]

    return choose


def window_positions(window: int) -> Chooser:
    """Positions less than a period before a repeated name, at which a whole window fits."""
    period = cover_period(window)

    def choose(rows: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        found = [read_places(x) for x in rows.column("places").to_pylist()]
        names, text = np.concatenate(found).astype(np.int64), np.repeat(np.arange(len(rows)), list(map(len, found)))
        last = np.minimum(names, np.diff(offsets)[text] - window)
        first = np.maximum(names - period + 1, 0)
        fits = first <= last
        change = np.zeros(offsets[-1] + 1, np.int32)
        np.add.at(change, offsets[text[fits]] + first[fits], 1)
        np.add.at(change, offsets[text[fits]] + last[fits] + 1, -1)
        return np.flatnonzero(np.cumsum(change[:-1]) > 0)

    return choose


def covered(length: int, places: np.ndarray, window: int) -> np.ndarray:
    """Which bytes the windows at the given places cover."""
    change = np.zeros(length + 1, np.int32)
    change[places] += 1
    np.add.at(change, places + window, -1)
    return np.cumsum(change[:-1]) > 0


def with_keys(documents: DataFrame) -> DataFrame:
    """The documents with their texts' keys; equal keys mean equal texts."""
    rows = documents.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    # A key that can't be null adds no filter to joins, which would part their scans.
    return rows.withColumn("key", F.coalesce(F.unhex(F.md5("text")), F.lit(b"")))


def clean_texts(keyed: DataFrame, window: int = WINDOW) -> DataFrame:
    """(key, kept, n_bytes, n_removed, n_spans) of every distinct text; `kept` holds the bytes that stay.

    The distinct texts are read three times in one plan, for names, for windows and for the
    cut, always with the same columns, so that Spark shuffles them once.
    """
    buckets = 1 << (max(2, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    texts = keyed.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    period = cover_period(window)
    names = repeats(texts, cover_positions(window), window - period + 1, 4, buckets)
    found = repeats(texts.join(names, "key"), window_positions(window), window, 7, buckets)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", SLICE):
            out = []
            columns = (rows.column(c).to_pylist() for c in ("copies", "places"))
            for i, (copies, places) in enumerate(zip(*columns, strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                gone = np.zeros(len(text), bool)
                if copies > 1 and len(text) >= window:
                    gone[:] = True
                elif places:
                    gone = covered(len(text), read_places(places).astype(np.int64), window)
                spans = np.count_nonzero(gone[:1]) + np.count_nonzero(gone[1:] & ~gone[:-1])
                out.append((text[~gone].tobytes(), len(text), np.count_nonzero(gone), spans))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("key"), *columns], ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(found, "key", "left").mapInArrow(cut, "key binary, kept binary, n_bytes long, n_removed long, n_spans long")


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add kept, n_bytes, n_removed and n_spans to every document; existing columns with these names are replaced."""
    keyed = with_keys(documents.select("text", F.struct("*").alias("document")))
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [F.col(f"document.`{c}`") for c in documents.columns if c not in added]
    return keyed.select("document", "key").join(clean_texts(keyed.select("key", "text"), window), "key").select(*others, *added)


def kept_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document stand elsewhere too, and a digest of the others."""
    keyed = with_keys(read_documents(spark, tables_dir).select("doc_id", "text"))
    digests = clean_texts(keyed.select("key", "text")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return keyed.select("doc_id", "key").join(digests, "key").drop("key")
