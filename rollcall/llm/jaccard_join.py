"""Near-duplicate classes: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from MinHash signatures, one for each of TREES tables. Two texts meet where a
signature's first values are equal; how many is worked out beforehand, as the most with which
a pair at the threshold is found with the target recall. Equal signatures are sorted next to
each other and linked to the first of them, so any number of texts gives fewer links than texts.

The linked texts are then compared exactly, all with all within a connected group and in
blocks, so a group of any size is spread over tasks. Copies, texts with equal words, are
compared once and counted with their number.

Texts of one to four words have one shingle, all their words. Null and empty texts are
copies of each other. Other columns don't matter; repeated rows are copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import mix, ragged, read_documents, rolling, span_hashes, text_slices, whole_keys, word_spans
from rollcall.llm.components import components

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9999
TREES = 32
LONGEST_PREFIX = 10
BLOCK = 500
COLUMNS_AT_ONCE = 20_000


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix with which a pair at the threshold is found with the target recall."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, the index of each text's first one, and a hash of each text's words."""
    starts, ends, firsts = word_spans(data, offsets)
    counts = np.diff(firsts)
    words = span_hashes(data, starts, ends)
    n = np.maximum(counts - SHINGLE + 1, 0)
    filled = np.flatnonzero(counts)
    keys = np.zeros(len(counts), np.uint64)
    if len(filled):
        placed = mix(words + np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(words)) - np.repeat(firsts[:-1], counts)).astype(np.uint64))
        keys[filled] = mix(np.add.reduceat(placed, firsts[:-1][filled]))
    short = np.flatnonzero((counts > 0) & (n == 0))
    n[short] = 1
    bounds = np.concatenate([[0], np.cumsum(n)])
    long = n.copy()
    long[short] = 0
    found = np.empty(bounds[-1], np.uint64)
    owner = np.repeat(np.arange(len(n)), n)
    found[~np.isin(owner, short)] = mix(rolling(words, SHINGLE))[ragged(firsts[:-1], long)] if long.any() else 0
    found[bounds[short]] = keys[short]
    return found, bounds, keys


def signatures(found: np.ndarray, bounds: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For every text and tree, a hash of its signature's first `length` MinHash values."""
    filled = np.flatnonzero(np.diff(bounds))
    prefixes = np.zeros((len(bounds) - 1, trees), np.uint64)
    if len(filled):
        factors = np.random.default_rng(11).integers(0, 2**64, (trees, length), np.uint64) | np.uint64(1)
        product = np.empty_like(found)
        for tree in range(trees):
            prefix = np.full(len(filled), tree, np.uint64)
            for factor in factors[tree]:
                np.multiply(found, factor, out=product)
                prefix = mix(prefix ^ np.minimum.reduceat(product, bounds[:-1][filled]))
            prefixes[filled, tree] = prefix
    return prefixes


def text_signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, key, prefixes) of every document; equal keys mean equal words."""
    length = prefix_length()

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            found, bounds, keys = shingles(data, offsets)
            prefixes = signatures(found, bounds, TREES, length).view(np.int64)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * TREES), pa.array(prefixes.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(keys.view(np.int64)), column], ["doc_id", "key", "prefixes"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, key long, prefixes array<long>")


def forest_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) from the texts of each trie node to its first one.

    The tries are dealt out by ranges of (tree, prefix, key), so a node with very many texts
    spans several tasks. Each task links within its range; where a node goes on in the next
    range, the first texts of both are linked afterwards.
    """
    nodes = texts.select("key", F.posexplode("prefixes").alias("tree", "prefix")).withColumn("node", F.xxhash64("tree", "prefix"))
    ranged = nodes.where("key <> 0").select("node", "key").repartitionByRange("node", "key").sortWithinPartitions("node", "key")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links, and the first text of the range's first and last node with that node's hash."""
        node, first, edges = None, None, []
        for batch in batches:
            nodes, keys = (batch.column(c).to_numpy() for c in ("node", "key"))
            if not len(nodes):
                continue
            new = np.diff(nodes, prepend=nodes[:1]) != 0
            new[0] = nodes[0] != node
            at = np.maximum.accumulate(np.where(new, np.arange(len(nodes)), -1))
            firsts = np.where(at >= 0, keys[at], first)
            if node is None:
                edges.append((nodes[0], keys[0]))
            node, first = nodes[-1], firsts[-1]
            linked = firsts != keys
            yield pa.RecordBatch.from_arrays([pa.array(firsts[linked].astype(np.int64)), pa.array(keys[linked]), pa.nulls(int(linked.sum()), pa.int64())], ["a", "b", "node"])
        if node is not None:
            edges.append((node, first))
            yield pa.RecordBatch.from_arrays([pa.array([k for _, k in edges], pa.int64())] * 2 + [pa.array([n for n, _ in edges], pa.int64())], ["a", "b", "node"])

    found = ranged.mapInArrow(link, "a long, b long, node long").where("node is not null or a <> b").distinct().checkpoint()
    ends = found.where("node is not null")  # two rows a range
    across = ends.select(F.min("a").over(Window.partitionBy("node")).alias("a"), "b").where("a <> b")
    return found.where("node is null").select("a", "b").unionAll(across)


def similar_pairs(texts: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> np.ndarray:
    """Which texts, given as (shingles, bounds) parts, are similar: a matrix of booleans."""
    owner = np.concatenate([np.repeat(np.arange(len(b) - 1), np.diff(b)) + sum(len(x[1]) - 1 for x in texts[:i]) for i, (_, b) in enumerate(texts)])
    count = sum(len(b) - 1 for _, b in texts)
    _, which = np.unique(np.concatenate([s for s, _ in texts]), return_inverse=True)
    entries = np.unique(which * np.int64(count) + owner)  # each shingle once a text
    which, owner = entries // count, entries % count
    sizes = np.bincount(owner, minlength=count)
    shared = np.bincount(which) > 1
    keep = shared[which]
    which, owner = (np.cumsum(shared) - 1)[which[keep]], owner[keep]
    common = np.zeros((count, count), np.float32)
    for begin in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(which, [begin, begin + COLUMNS_AT_ONCE]))
        holds = np.zeros((count, min(COLUMNS_AT_ONCE, int(shared.sum()) - begin)), np.float32)
        holds[owner[part], which[part] - begin] = 1
        common += holds @ holds.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def compared(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each pair of blocks in the table: keys, number of links with copies counted, and who is similar to whom."""
    pairs = table.column("pair").to_numpy()
    begins = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]) != 0)
    for begin, end in zip(begins, np.append(begins[1:], len(pairs)), strict=True):
        group = table.slice(begin, end - begin)
        key, copies, side = (group.column(c).to_numpy() for c in ("key", "copies", "side"))
        found = [shingles(data, offsets) for _, data, offsets in text_slices(group.select(["text"]).to_batches(), "text", 1 << 30)]
        # Several rows can have the doc_id under which a text was looked up.
        own = np.flatnonzero(np.concatenate([f[2] for f in found]).view(np.int64) == key)
        own = own[np.unique(key[own], return_index=True)[1]]
        near = similar_pairs([f[:2] for f in found], THRESHOLD)[np.ix_(own, own)]
        key, copies, side = key[own], copies[own], side[own]
        np.fill_diagonal(near, False)
        if (side == 1).any():
            near &= side[:, None] != side[None, :]
        yield key, near @ copies, near


def verified(documents: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, links): for each text a and pair of blocks, its number of links and a text b that links lead to."""
    members = texts.join(groups, F.col("key") == F.col("node")).select("key", "copies", "first_doc", "root")
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # Block i meets every other block, and itself.
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(F.col("block"), k).alias("i"), F.greatest(F.col("block"), k).alias("j")))
    placed = members.join(sizes, "root").withColumn("block", block).withColumn("meets", meets)
    held = documents.select(F.col("doc_id").cast("long").alias("doc"), "text")
    rows = placed.join(held, F.col("doc").eqNullSafe(F.col("first_doc"))).withColumn("meet", F.explode("meets"))
    side = F.when((F.col("meet.i") != F.col("meet.j")) & (F.col("block") == F.col("meet.j")), 1).otherwise(0)
    dealt = rows.select(F.xxhash64("root", "meet.i", "meet.j").alias("pair"), "key", "copies", side.alias("side"), "text").repartition("pair").sortWithinPartitions("pair")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "pair", 2 * BLOCK):
            for key, links, near in compared(table) if len(table) else ():
                root = np.arange(len(key))  # the least text that each can reach inside the block
                while not np.array_equal(lower := np.minimum(root, np.where(near, root[None, :], len(key)).min(1, initial=len(key))), root):
                    root = lower[lower]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(key[root]), pa.array(links.astype(np.int64))], ["a", "b", "links"])

    return dealt.mapInArrow(compare, "a long, b long, links long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every document.

    A class is what links connect; its id is the least doc_id in it. n_links counts the
    other documents that are similar to the document, copies included.
    """
    signed = text_signatures(documents).checkpoint()
    texts = signed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.first("prefixes").alias("prefixes"))
    texts = texts.checkpoint()
    found = verified(documents, texts.drop("prefixes"), components(forest_links(texts))).checkpoint()
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = texts.select("key", "copies", "first_doc").join(links, F.col("key") == F.col("node"), "left").drop("node")
    classes = classes.join(components(found.select("a", "b")), F.col("key") == F.col("node"), "left").withColumn("root", F.coalesce("root", "key"))
    least = classes.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    classes = classes.join(least, "root").select("key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "key").join(classes, "key").select("doc_id", "class_id", "n_links")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every whole document."""
    return near_duplicates(read_documents(spark, tables_dir))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate class: that with the least doc_id, null last.

    Rows are told apart by doc_id and text, so different texts under one doc_id are judged
    each for itself. Of rows that are equal in both, one stays.
    """
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("document"))
    classes = near_duplicates(keyed.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "class_id").distinct()
    rows = keyed.groupBy("row").agg(F.min("document.doc_id").alias("doc_id"), F.count("*").alias("copies")).join(classes, "row").checkpoint()
    first = rows.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("first"))
    marked = rows.join(first, "class_id").where("row <> first or copies > 1").select("row", (F.col("row") == F.col("first")).alias("stays")).checkpoint()
    kept = keyed.join(marked, "row", "left_anti").select("document.*")
    repeated = marked.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionAll(keyed.join(repeated, "row", "left_semi").groupBy("row").agg(F.first("document").alias("document")).select("document.*"))
