"""Document fingerprints: SimHash over word pairs, and a search for all near fingerprints.

Every distinct pair of neighbouring words votes on each bit of the fingerprint with its
own hash, weighted by the logarithm of how often the pair occurs; the sign of the sum is
the bit. Letters A to Z count as small. Texts that share part of their pairs agree in more
than half of the bits, equal texts in all.

The search is for texts that share SIMILARITY of their distinct pairs. Its radius is the
number of bits in which such fingerprints are expected to differ, and five standard
deviations more: fewer than 1 in 100,000 of the pairs at SIMILARITY lie beyond it, while part
of those that are less alike lie within. Within the radius the search is complete. So wide a radius leaves an index nothing to skip, so every query is
compared with every fingerprint: both are dealt into groups, and each task compares one
group of queries with one of fingerprints. Equal fingerprints are searched once.

Null and empty texts have no pairs and the fingerprint 0. Repeated rows get equal
fingerprints; other columns pass through, existing ones with the added names are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import carried, mix, span_hashes, text_slices, unpacked, word_spans

WORDS = 4  # of 64 bits
BITS = 64 * WORDS
SIMILARITY = 0.8
DEVIATIONS = 5
#: Fingerprints and queries that one task holds at most, about, and into how many groups fewer fingerprints are dealt.
TABLE_GROUP, QUERY_GROUP, SPREAD = 1 << 18, 1 << 15, 64
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_TERMS_AT_ONCE = 20_000
_ROWS_AT_ONCE = 1 << 14


def search_radius(similarity: float = SIMILARITY) -> int:
    """In how many bits fingerprints differ at most, but for 1 in 100,000, if the texts share this part (Jaccard) of their pairs."""
    chance = math.acos(2 * similarity / (1 + similarity)) / math.pi  # a bit differs in proportion to the angle
    return math.floor(BITS * chance + DEVIATIONS * math.sqrt(BITS * chance * (1 - chance)))


RADIUS = search_radius()


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of BITS / 8 bytes for every text."""
    data = _SMALL[data]
    starts, ends, firsts = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[: len(words)]
    before[firsts[:-1][np.diff(firsts) > 0]] = 0  # the first word pairs with the start of the text
    pairs = mix(words + mix(before))
    order = np.argsort(mix(pairs ^ mix(document.astype(np.uint64))))
    pairs, document = pairs[order], document[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    weights = np.log2(1.0 + np.diff(at, append=len(pairs))).astype(np.float32)
    pairs, document = pairs[at], document[at]
    order = np.argsort(document, kind="stable")
    pairs, weights = pairs[order], weights[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=len(offsets) - 1))])
    votes = np.zeros((len(offsets) - 1, BITS), np.float64)
    for begin in range(0, len(pairs), _TERMS_AT_ONCE):
        end = min(begin + _TERMS_AT_ONCE, len(pairs))
        hashes = np.stack([mix(pairs[begin:end] + np.uint64(k)) for k in range(WORDS)], 1)
        signs = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
        signs -= 0.5
        for i in range(int(np.searchsorted(bounds, begin, "right")) - 1, int(np.searchsorted(bounds, end, "left"))):
            a, b = max(bounds[i], begin), min(bounds[i + 1], end)
            if a < b:
                votes[i] += weights[a:b] @ signs[a - begin : b - begin]
    return np.packbits(votes > 0, axis=1)


def add_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by the fingerprint of its whole texts, in hexadecimal, under the given name."""
    others = [c for c in documents.columns if c not in {*columns, *columns.values()}]
    source = documents.select(carried(others), *(F.col(f"`{c}`").alias(f"text_{i}") for i, c in enumerate(columns)))
    schema = T.StructType([source.schema["row"], *(T.StructField(f"print_{i}", T.StringType(), False) for i in range(len(columns)))])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array([row.tobytes().hex() for _, data, offsets in text_slices([batch], f"text_{i}", 1 << 20) for row in fingerprints(data, offsets)], pa.string())
                for i in range(len(columns))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found], schema.names)

    return source.mapInArrow(add, schema).select(*unpacked(others), *(F.col(f"print_{i}").alias(name) for i, name in enumerate(columns.values())))


def distance(a: Column, b: Column) -> Column:
    """How many bits of two fingerprints differ."""
    part = lambda x, i: F.conv(F.substring(x, i * 8 + 1, 8), 16, 10).cast("long")
    return sum((F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, 2 * WORDS)), F.bit_count(part(a, 0).bitwiseXOR(part(b, 0))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for texts that have nothing in common."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_counts(found: DataFrame, queries: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_near): how many other rows of `found` have a fingerprint near that of each query row."""
    sizes = found.groupBy(F.col("fingerprint").alias("near")).agg(F.count("*").alias("n"))
    near = near_fingerprints(queries, found).join(sizes.hint("merge"), "near").groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near"))
    return queries.select(key, "fingerprint").join(near, "fingerprint").select(key, "n_near")


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, near, distance) for all pairs of the two tables' fingerprints that differ in at most `radius` bits.

    Fingerprints that are equal count as one on either side.
    """
    rows = table.count()
    across = max(min(SPREAD, rows // 1024 + 1), math.ceil(rows / TABLE_GROUP))
    down = math.ceil(queries.count() / QUERY_GROUP) or 1

    def dealt(prints: DataFrame, asked: bool) -> DataFrame:
        bits = prints.select(F.unhex("fingerprint").alias("bits")).distinct()
        own = lambda groups: F.pmod(F.xxhash64("bits"), F.lit(groups))
        every = lambda groups: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
        place = own(down) + down * F.col("meets") if asked else own(across) * down + F.col("meets")
        return bits.select("bits", every(across if asked else down).alias("meets")).select(place.alias("place"), F.lit(asked).alias("asked"), "bits")

    def compare(group: pa.Table) -> pa.Table:
        prints = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint64).reshape(-1, WORDS)
        asked = group.column("asked").to_numpy()
        query, near, apart = pairs_within(prints[asked], prints[~asked], radius)
        text = lambda found: pa.array([row.tobytes().hex() for row in found], pa.string())
        return pa.table({"query": text(prints[asked][query]), "near": text(prints[~asked][near]), "distance": pa.array(apart, pa.int32())})

    met = dealt(queries, True).unionAll(dealt(table, False)).repartition(across * down, "place")
    return met.groupBy("place").applyInArrow(compare, "query string, near string, distance int")


def pairs_within(queries: np.ndarray, table: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in both tables, and distances, of all pairs of rows (64-bit words) that differ in at most `radius` bits."""
    found = [(np.zeros(0, np.int64),) * 3]
    for begin in range(0, len(table), _ROWS_AT_ONCE):
        part = table[begin : begin + _ROWS_AT_ONCE]
        words = list(np.ascontiguousarray(part.T))
        changed, other = np.empty((2, len(part)), np.uint64)
        for i, query in enumerate(queries):
            # The places at which one word or another differs are no more than all changed bits: one count in place of four.
            np.bitwise_xor(words[0], query[0], out=changed)
            for word, bits in zip(words[1:], query[1:], strict=True):
                np.bitwise_or(changed, np.bitwise_xor(word, bits, out=other), out=changed)
            near = np.flatnonzero(np.bitwise_count(changed) <= radius)
            if len(near):
                apart = np.bitwise_count(part[near] ^ query).sum(1, dtype=np.int64)
                near, apart = near[apart <= radius], apart[apart <= radius]
                found.append((np.full(len(near), i), near + begin, apart))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
