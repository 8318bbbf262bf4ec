"""Mixing sources to target weights, with a splitting tree over blocks of documents.

The documents of a source fall into blocks by a hash. The mix takes whole passes over a
source and, for the rest of its target, blocks in a permuted order; the block at which the
target would be passed is taken document by document. Room that it leaves, for instance because a
very long document doesn't fit, is carried on to documents of the later blocks until none fits. The
exact block quotas are then dealt to the output shards by a binary tree: each node draws, without replacement, which of its blocks
go to its left half, so that every shard gets the mixture that a full shuffle would give
it. Each shard takes its own slice of a source's permuted blocks, and its documents are
shuffled within the shard by a hash.

All of it is DataFrame and SQL functions; nothing depends on how rows are partitioned, so
reruns agree. Sizes are in words. Null texts have size 0; they and other empty documents
come along with whole passes. A null source is a source of its own. Repeated rows are
separate documents of the same size; a source whose documents are all empty gets no target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.arrays import read_documents

SHARDS = 64
FILE_WORDS = 20_000_000
MOST_REPEATS = 2
MIX_SHARE = 1.5
WEIGHTS = (5, 2, 1)
#: A mix is planned on the driver's side of one window, so it may name this many sources.
MOST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_order(seed: str, *columns: str | Column) -> Column:
    """A fixed pseudo-random number for the given values."""
    return F.xxhash64(F.lit(seed), *columns)


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Weights that repeat over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))


def source_targets(sizes: DataFrame, share: float = MIX_SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add each source's target from (source, source_size, weight).

    Targets are in proportion to the weights and add up to `share` times all words, but
    none is above `repeats` times its source; what is cut off goes to the others by
    weight. With sources ordered by size over weight, the capped ones come first, and the
    scale of the others follows from running sums.
    """
    ratio = F.when(F.col("weight") > 0, F.col("source_size") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return (
        sizes.withColumn("ratio", ratio)
        .withColumn("capped", F.coalesce(F.sum("source_size").over(before), F.lit(0)) * repeats)
        .withColumn("open_weight", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.try_divide(F.sum("source_size").over(every) * share - F.col("capped"), F.col("open_weight")))
        # The first source that its share doesn't fill sets the level for all after it.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio") * repeats, F.col("level"))).over(every))
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(repeats)), F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")))
        .withColumn("target", F.when(F.col("weight") > 0, F.col("target")).otherwise(0.0))
        .select("source", "source_size", "target", "n_docs")
    )


def split_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal block quotas (source, quota) to `shards` output shards: (shard, source, first, taken).

    A node holds an urn with each source's blocks. For its left child it draws as many
    blocks as the left child's shards are due, one after the other and without putting
    any back, which makes the counts multivariate hypergeometric. Each level of the tree
    is one row-wise step; `first` is where the shard's slice of the source's permuted
    blocks starts.
    """
    entry = F.struct(F.col("source"), F.col("quota").cast("long").alias("count"), F.lit(0).cast("long").alias("first"))
    nodes = quotas.agg(F.sort_array(F.collect_list(entry)).alias("urn")).select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "urn")
    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        total = F.aggregate("urn", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["count"])
        nodes = nodes.withColumn("middle", middle).withColumn("total", total)
        due = F.floor(F.col("total") * (F.col("middle") - F.col("low")) / (F.col("high") - F.col("low")))
        nodes = nodes.withColumn("due", due.cast("long"))

        def draw(state: Column, entry: Column) -> Column:
            """Go through one source's blocks; each is drawn with chance (still due) / (still there)."""

            def step(inner: Column, i: Column) -> Column:
                chance = F.pmod(random_order("draw", F.col("low"), F.col("high"), inner["there"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
                hit = F.when(chance * inner["there"] < inner["due"], 1).otherwise(0).cast("long")
                return F.struct((inner["due"] - hit).alias("due"), (inner["there"] - 1).alias("there"), (inner["got"] + hit).alias("got"))

            start = F.struct(state["due"].alias("due"), state["there"].alias("there"), F.lit(0).cast("long").alias("got"))
            places = F.when(entry["count"] > 0, F.sequence(F.lit(1).cast("long"), entry["count"])).otherwise(F.array().cast("array<long>"))
            done = F.aggregate(places, start, step)
            return F.struct(done["due"].alias("due"), done["there"].alias("there"), F.concat(state["left"], F.array(done["got"])).alias("left"))

        urn = F.struct(F.col("due").alias("due"), F.col("total").alias("there"), F.array().cast("array<long>").alias("left"))
        nodes = nodes.withColumn("left", F.aggregate("urn", urn, draw, lambda state: state["left"]))
        lower = F.transform(F.arrays_zip("urn", "left"), lambda x: F.struct(x["urn"]["source"].alias("source"), x["left"].alias("count"), x["urn"]["first"].alias("first")))
        upper = F.transform(
            F.arrays_zip("urn", "left"),
            lambda x: F.struct(x["urn"]["source"].alias("source"), (x["urn"]["count"] - x["left"]).alias("count"), (x["urn"]["first"] + x["left"]).alias("first")),
        )
        halves = F.array(F.struct(F.col("low"), F.col("middle").alias("high"), lower.alias("urn")), F.struct(F.col("middle").alias("low"), F.col("high"), upper.alias("urn")))
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.*").where("high > low")
    return nodes.select(F.col("low").alias("shard"), F.inline("urn")).where("count > 0").withColumnRenamed("count", "taken")


def edge_documents(documents: Column, room: Column) -> Column:
    """Which documents of a block still fit: those up to `cut` in random order, then single ones; and the room left.

    After the first document that doesn't fit, the later ones that do are listed one by one.
    Together they are shorter than that document.
    """
    none = F.array().cast("array<long>")
    start = F.struct(room.cast("double").alias("room"), F.lit(None).cast("long").alias("cut"), F.lit(True).alias("open"), none.alias("extra"))

    def take(state: Column, document: Column) -> Column:
        fits = document["size"] <= state["room"]
        listed = fits & ~state["open"]
        return F.struct(
            F.when(fits, state["room"] - document["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits & state["open"], document["key"]).otherwise(state["cut"]).alias("cut"),
            (state["open"] & fits).alias("open"),
            F.when(listed, F.concat(state["extra"], F.array(document["key"]))).otherwise(state["extra"]).alias("extra"),
        )

    return F.aggregate(F.sort_array(documents), start, take, lambda state: F.struct(*(state[c].alias(c) for c in ("cut", "extra", "room"))))


def is_taken(fit: Column, key: Column) -> Column:
    """Whether a document is among those that `edge_documents` found to fit."""
    return F.coalesce(fit["cut"] >= key, F.lit(False)) | F.coalesce(F.array_contains(fit["extra"], key), F.lit(False))


def carried_documents(placed: DataFrame, blocks: DataFrame, left: DataFrame) -> DataFrame:
    """(name, in_block, carried): keys of the documents that fill the room left after each source's edge block.

    `left` holds (name, room, last), where `last` is the place of the edge block. Each round
    looks only at later documents that fit the room by themselves, goes through their blocks in
    order as far as the room reaches, and hands on what is left. What is carried is shorter
    than one document of the edge block, so the lists stay small.
    """
    in_source = F.col("source").eqNullSafe(F.col("name"))
    places = blocks.select(F.col("source").alias("of_source"), F.col("block").alias("of_block"), "place")
    carried = left.select("name", F.lit(0).cast("long").alias("in_block"), F.array().cast("array<long>").alias("carried")).limit(0)
    left = left.where("room >= 1").checkpoint()
    while not left.isEmpty():
        fitting = (
            placed.select("source", "block", "key", "size").join(F.broadcast(left), in_source & F.col("size").between(1, F.col("room")))
            .groupBy("name", "block", "key", "room", "last").agg(F.sum("size").alias("size")).where("size <= room")
            .join(places, F.col("name").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block"))).where("place > last")
            .select("name", "block", "place", "key", "size", "room").checkpoint()
        )
        before = Window.partitionBy("name").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        reached = (
            fitting.groupBy("name", "place", "room").agg(F.sum("size").alias("words"))
            .withColumn("open", F.col("room") - F.coalesce(F.sum("words").over(before), F.lit(0))).where("open > 0")
            .select(F.col("name").alias("of_source"), F.col("place").alias("at"), "open")
        )
        found = (
            fitting.join(reached, F.col("name").eqNullSafe(F.col("of_source")) & (F.col("place") == F.col("at")))
            .groupBy("name", "block", "place", "open").agg(F.collect_list(F.struct("key", "size")).alias("documents"))
            .withColumn("fit", edge_documents(F.col("documents"), F.col("open"))).checkpoint()
        )
        keys = F.transform(F.filter("documents", lambda x: is_taken(F.col("fit"), x["key"])), lambda x: x["key"])
        carried = carried.unionAll(found.select("name", "block", keys))
        left = found.groupBy("name").agg(F.max_by("fit.room", "place").alias("room"), F.max("place").alias("last")).where("room >= 1").checkpoint()
    return carried.groupBy("name", "in_block").agg(F.flatten(F.collect_list("carried")).alias("carried"))


def plan_mix(sized: DataFrame, targets: DataFrame, shards: int) -> DataFrame:
    """Per source, what the mix takes of each of its blocks and the shards it goes to.

    `sized` holds (source, key, size) of every document. A source of n documents has about
    sqrt(n) / 4 blocks, so both the list of blocks and the one block that is looked at
    document by document stay small beside the source.
    """
    targets = targets.withColumn("n_blocks", F.greatest(F.floor(F.sqrt("n_docs") / 4), F.lit(1)).cast("long"))
    passes = F.when(F.col("source_size") > 0, F.floor((F.col("target") + 1e-6) / F.greatest("source_size", F.lit(1)))).otherwise(0)
    targets = targets.withColumn("passes", passes.cast("long")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    sources = targets.withColumnRenamed("source", "name")
    in_source = F.col("source").eqNullSafe(F.col("name"))
    placed = sized.join(F.broadcast(sources), in_source).withColumn("block", F.pmod("key", "n_blocks"))
    order = Window.partitionBy("source").orderBy(random_order("block", "source", "block"), "block")
    blocks = (
        placed.groupBy("source", "block").agg(F.sum("size").alias("words"), *(F.first(c).alias(c) for c in ("rest", "passes")))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("after", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("part", F.when(F.col("after") <= F.col("rest") + 1e-6, "whole").when(F.col("after") - F.col("words") < F.col("rest"), "edge").otherwise("none"))
        .checkpoint()
    )
    edge = blocks.where("part = 'edge'").select(F.col("source").alias("name"), F.col("block").alias("edge_block"), "place", (F.col("rest") - F.col("after") + F.col("words")).alias("room"))
    fitting = (
        placed.select("source", "block", "key", "size").join(F.broadcast(edge), in_source & (F.col("block") == F.col("edge_block")))
        .groupBy("source", "block", "place", "room", "key").agg(F.sum("size").alias("size"))  # repeated rows go together
        .groupBy("source", "block", "place", "room").agg(F.collect_list(F.struct("key", "size")).alias("documents"))
        .select(F.col("source").alias("name"), F.col("block").alias("edge_block"), "place", edge_documents(F.col("documents"), F.col("room")).alias("fit"))
        .checkpoint()
    )
    carried = carried_documents(placed, blocks, fitting.select("name", F.col("fit.room").alias("room"), F.col("place").alias("last")))
    fitting = fitting.drop("place")
    quotas = blocks.groupBy("source").agg((F.first("passes") * F.count("*") + F.count_if(F.col("part") != "none")).alias("quota"), F.count("*").alias("filled"))
    dealt = (
        split_blocks(quotas.select("source", "quota"), shards).withColumn("draw", F.explode(F.sequence("first", F.col("first") + F.col("taken") - 1)))
        .join(quotas.select(F.col("source").alias("name"), "filled"), in_source)
        .select(F.col("name"), F.pmod("draw", "filled").alias("at"), F.floor(F.col("draw") / F.col("filled")).alias("round"), "shard")
    )
    drawn = blocks.join(dealt, in_source & (F.col("place") == F.col("at")), "left").groupBy("source", "block").agg(
        F.sort_array(F.collect_list(F.when((F.col("part") != "edge") | (F.col("round") < F.col("passes")), F.col("shard")))).alias("shards"),
        F.max(F.when((F.col("part") == "edge") & (F.col("round") == F.col("passes")), F.col("shard"))).alias("edge_shard"),
    )
    found = drawn.join(fitting, in_source & (F.col("block") == F.col("edge_block")), "left").drop("name")
    found = found.join(carried, in_source & (F.col("block") == F.col("in_block")), "left").drop("name")
    return found.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("block", F.struct("shards", "edge_shard", "fit", "carried")))).alias("blocks")
    ).join(sources, in_source, "right").select("name", "n_blocks", "source_size", "target", "blocks")


def mix(documents: DataFrame, sized: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add source_size, target and draws, the output shards that a document goes to, once for each time it is taken.

    `documents` holds (document, source, key), the first of them a struct of any columns;
    `sized` holds the columns source, key and size of the same rows.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).checkpoint()
    if sizes.count() > MOST_SOURCES:
        raise ValueError(f"a mix names at most {MOST_SOURCES} sources; group smaller ones first")
    plan = plan_mix(sized, source_targets(cyclic_weights(sizes)), shards).checkpoint()
    block = F.element_at("blocks", F.pmod("key", "n_blocks"))
    fits = is_taken(F.col("block.fit"), F.col("key"))
    carried = F.coalesce(F.array_contains("block.carried", F.col("key")), F.lit(False))
    any_shard = F.pmod(random_order("carried", "key"), F.lit(shards)).cast("int")
    none = F.array().cast("array<int>")
    draws = F.concat(F.coalesce("block.shards", none), F.when(fits, F.array("block.edge_shard")).when(carried, F.array(any_shard)).otherwise(none))
    return (
        documents.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")), "left").withColumn("block", block)
        .withColumn("draws", draws).select("document", "source_size", "target", "draws")
    )


def document_key() -> Column:
    """A fixed pseudo-random number for each document; rows that repeat share it."""
    return random_order("document", "doc_id", "text")


def taken_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside the target of its source."""
    sized = read_documents(spark, tables_dir).select("doc_id", "source", word_count("text").alias("size"), document_key().alias("key")).checkpoint()
    found = mix(sized.select(F.struct("doc_id", "source", "size").alias("document"), "source", "key"), sized)
    taken = F.col("document.size") * F.size("draws")
    return found.select("document.doc_id", "document.size", "source_size", "target", taken.alias("taken"), "document.source", "draws")


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus: documents repeated or left out to meet the targets, each shard shuffled."""
    sized = documents.select("source", document_key().alias("key"), word_count("text").alias("size")).checkpoint()
    keyed = documents.select(F.struct("*").alias("document"), "source", document_key().alias("key"))
    taken = mix(keyed, sized).select("document", F.explode("draws").alias("shard"))
    # A shard in random order can be parted by that order into files that are mixed alike.
    words = sized.agg(F.sum("size")).first()[0] or 0
    parts = int(MIX_SHARE * words // (SHARDS * FILE_WORDS)) + 1
    taken = taken.withColumn("place", random_order("place", "shard", "document.doc_id", "document.text"))
    return taken.repartition("shard", F.pmod("place", F.lit(parts))).sortWithinPartitions("shard", "place").select("document.*")
