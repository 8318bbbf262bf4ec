"""K-means over a VA-file: exact clusters, with most distances known from a few bits.

Every component of a vector becomes the number of the cell that it lies in, four bits
each, with cells that hold about equally many vectors. For each centroid a lookup table
gives the least and the greatest squared distance that a cell allows; added up over the
cells they bound the distance to the whole vector. Where one centroid's greatest distance
is below the least one of all others, the vector belongs to it. Only vectors whose
intervals overlap are fetched and measured, so the result is that of a plain search.

Vectors are made of whole numbers (components are multiplied by SCALE and rounded down),
so sums, centroids and distances are exact and don't depend on the order of rows. A pass
sends one row of sums per task and centroid; only centroids and cell limits reach the driver.

Rows count as vectors if they have exactly the wanted number of components, all finite and
below 2 ** 27 once scaled; others are left out. Of equally near centroids the smaller number
wins, a centroid without vectors stays where it is, and a table with fewer vectors than
centroids has one centroid for each. Repeated rows count each time; null ids are allowed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.storage import job_dir

SIZE = 64
CENTROIDS = 8
ROUNDS = 10
SEED = 3
SCALE = 1024
CELLS = 16
#: Beyond this, squared distances wouldn't fit 64 bits.
LARGEST = 1 << 27
_ROWS_AT_ONCE = 4096


def whole_vectors(rows: DataFrame, key: str, vector: str, size: int = SIZE) -> DataFrame:
    """(key, vector) with vectors of whole numbers; rows that are no such vector are left out."""
    values = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double") * SCALE)
    usable = (F.size(values) == size) & F.forall(values, lambda x: F.coalesce((x >= -LARGEST) & (x < LARGEST), F.lit(False)))
    return rows.select(F.col(f"`{key}`").alias("key"), F.when(usable, values).alias("vector")).where("vector IS NOT NULL").select(
        "key", F.transform("vector", lambda x: F.floor(x).cast("int")).alias("vector"))


def cell_limits(vectors: DataFrame, size: int = SIZE) -> np.ndarray | None:
    """For every component the CELLS + 1 limits of its cells: least value, quantiles, greatest value and one more."""
    shares = [i / CELLS for i in range(1, CELLS)]
    parts = [F.col("vector")[i] for i in range(size)]
    lows, highs, inner = vectors.select(
        F.array(*(F.min(part) for part in parts)), F.array(*(F.max(part) for part in parts)),
        F.array(*(F.percentile_approx(part, shares, 1000) for part in parts)),
    ).first()
    if lows[0] is None:
        return None
    return np.column_stack([np.array(lows), np.array(inner), np.array(highs) + 1]).astype(np.int64)


def add_cells(vectors: DataFrame, limits: np.ndarray) -> DataFrame:
    """Add `cells`, the numbers of each vector's cells, two to a byte."""
    schema = T.StructType([*vectors.schema, T.StructField("cells", T.BinaryType(), False)])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            cells = np.stack([np.searchsorted(inner, part, "right") for inner, part in zip(limits[:, 1:-1], values.T, strict=True)], 1).astype(np.uint8)
            packed = cells[:, ::2] | cells[:, 1::2] << 4
            column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(packed.shape[1]), len(batch), [None, pa.py_buffer(np.ascontiguousarray(packed))])
            yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(pa.binary())], schema.names)

    return vectors.mapInArrow(add, schema)


def interval_tables(limits: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each byte of cells and each of its values, the least and greatest squared distances to all centroids."""
    low, high = limits[:, None, :-1], np.maximum(limits[:, None, 1:] - 1, limits[:, None, :-1])
    centre = centroids.T[:, :, None]
    ends = np.stack([(low - centre) ** 2, (high - centre) ** 2])
    bounds = np.stack([np.where((low <= centre) & (centre <= high), 0, ends.min(0)), ends.max(0)])  # bound, component, centroid, cell
    first, second = bounds[:, ::2, :, None, :], bounds[:, 1::2, :, :, None]
    both = (first + second).reshape(2, limits.shape[0] // 2, len(centroids), CELLS * CELLS)
    return np.ascontiguousarray(both.transpose(1, 3, 0, 2))


def nearest(cells: np.ndarray, vectors: np.ndarray, tables: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, and which vectors had to be fetched to tell."""
    bounds = np.zeros((len(cells), 2, len(centroids)), np.int64)
    for place, table in enumerate(tables):
        bounds += table[cells[:, place]]
    least, greatest = bounds[:, 0], bounds[:, 1]
    open_to = least <= greatest.min(1, keepdims=True)
    cluster = open_to.argmax(1)
    fetched = np.flatnonzero(open_to.sum(1) > 1)
    if len(fetched):
        values = vectors[fetched].astype(np.int64)
        distances = np.stack([((values - centre) ** 2).sum(1) for centre in centroids], 1)
        cluster[fetched] = distances.argmin(1)
    return cluster, fetched


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS_AT_ONCE):
            rows = batch.slice(at, _ROWS_AT_ONCE)
            cells = np.frombuffer(b"".join(rows.column("cells").to_pylist()), np.uint8).reshape(len(rows), -1)
            yield rows, cells, rows.column("vector").flatten().to_numpy().reshape(len(rows), -1)


def moved_centroids(packed: DataFrame, limits: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down."""
    tables = interval_tables(limits, centroids)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, cells, vectors in _blocks(batches):
            cluster, _ = nearest(cells, vectors, tables, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            for k in np.unique(cluster):
                sums[k] += vectors[cluster == k].sum(0, dtype=np.int64)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    found = packed.select("cells", "vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = found.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each centroid and component
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved


def assigned(packed: DataFrame, limits: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """(key, cluster, distance) for every vector."""
    tables = interval_tables(limits, centroids)
    schema = T.StructType([packed.schema["key"], T.StructField("cluster", T.IntegerType(), False), T.StructField("distance", T.LongType(), False)])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cells, vectors in _blocks(batches):
            cluster, _ = nearest(cells, vectors, tables, centroids)
            distance = ((vectors.astype(np.int64) - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)], schema.names)

    return packed.mapInArrow(assign, schema)


def first_centroids(vectors: DataFrame, count: int, seed: int = SEED) -> np.ndarray:
    """The vectors whose keys have the smallest hashes under the seed; equal hashes go by the vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    return np.array([row.vector for row in vectors.select(digest.alias("digest"), "vector").orderBy("digest", "vector").limit(count).collect()], np.int64)


def cluster_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = SIZE, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """(key, cluster, distance) for every vector, and the final centroids."""
    if size % 2:
        raise ValueError("vectors need an even number of components: cells go two to a byte")
    spark = rows.sparkSession
    vectors = whole_vectors(rows, key, vector, size)
    limits = cell_limits(vectors, size)
    if limits is None:
        return vectors.select("key", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, size), np.int64)
    path = f"{job_dir(spark, 'clusters')}/{uuid.uuid4().hex}"
    add_cells(vectors, limits).write.parquet(path)
    packed = spark.read.parquet(path)
    centroids = first_centroids(packed, count, seed)
    for _ in range(rounds):
        moved = moved_centroids(packed, limits, centroids)
        if np.array_equal(moved, centroids):
            break  # all later rounds would give the same
        centroids = moved
    return assigned(packed, limits, centroids), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    found = found.checkpoint()
    inertia = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    stated = lambda total: total if total < 1 << 63 else None  # null where 64 bits can't hold it
    facts = [
        (k, stated(inertia.get(k, 0)), stated(sum(inertia.values())), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
        for k, centre in enumerate(centroids.tolist())
    ]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")  # one row for each centroid
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
