"""Quality rules over whole documents, with the frequency of lines across each host's documents.

Text statistics come first: words, symbols, repeated lines and repeated three-word
windows. Then every line is normalised and hashed, and the distinct documents that hold
it are counted per host. Lines that more than LINE_SHARE of a host's documents hold (and
more than LEAST_DOCUMENTS of them) are boilerplate and taken out of the texts. A document that keeps less than
LEAST_LEFT of its characters without them is depleted and rejected, as is one that fails
the text statistics.

All of it is DataFrame functions. At most (lines per document) / LINE_SHARE lines of a
host can be that frequent, so each host's list stays small however many documents it has.
Null and empty texts have no words and are rejected; a null host is a host of its own;
repeated rows are separate documents. Existing columns with the added names are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.arrays import read_documents

LINE_SHARE = 0.01
LEAST_DOCUMENTS = 10
LEAST_LEFT = 0.3
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Up to this many frequent lines of all hosts are sent to every executor; more are joined by a shuffle.
MOST_SHARED = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def characters_in(text: Column, characters: str) -> Column:
    """How many characters of the text are among the given ones."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def covered_words(places: Column) -> Column:
    """Words under three-word windows that start at the given ascending places."""
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda state, place: F.struct(place.alias("last"), (state["n"] + F.least(F.lit(3), place - state["last"])).alias("n"))
    return F.aggregate(places, start, step, lambda state: state["n"])


def text_lines(text: Column) -> Column:
    """Every line of a text with its length and the hash of its normalised form; lines without a word have neither."""
    plain = lambda line: F.lower(F.regexp_replace(F.trim(line), r"\s+", " "))
    filled = lambda line: line.rlike(WORD)
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.when(filled(line), F.xxhash64(plain(line))).alias("hash"), F.when(filled(line), F.length(line)).otherwise(0).alias("chars"), line.alias("line"),
    ))


def add_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the text statistics and `lines`, as `text_lines` gives them."""
    body = F.coalesce(F.col(text), F.lit(""))
    filled = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    windows = F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    hashed = F.transform(windows, lambda i: F.struct(F.xxhash64(*(F.get("_words", i + k) for k in range(3))).alias("hash"), i.alias("place")))
    hash_at = lambda i: F.get("_windows", i)["hash"]
    repeated = F.filter("_windows", lambda x, i: (x["hash"] == hash_at(i - 1)) | (x["hash"] == hash_at(i + 1)))
    return (
        documents.withColumn("_words", F.regexp_extract_all(body, F.lit(WORD), F.lit(0)))
        .withColumn("_lines", filled)
        .withColumn("_windows", F.sort_array(hashed))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": (F.length(body) - characters_in(body, " \t\n\x0b\x0c\r")).cast("long"),
            "n_symbols": characters_in(body, SYMBOLS),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": covered_words(F.sort_array(F.transform(repeated, lambda x: x["place"]))),
            "lines": text_lines(body),
        })
        .drop("_words", "_lines", "_windows")
    )


def frequent_lines(documents: DataFrame, host: str, text: str) -> DataFrame:
    """Per host, the hashes of the lines that too many of its documents hold."""
    sizes = documents.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"))
    counts = (
        documents.select(F.col(host).alias("line_host"), F.explode(F.array_distinct(text_lines(F.col(text))["hash"])).alias("hash"))
        .where("hash is not null").groupBy("line_host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > LEAST_DOCUMENTS)
    )
    often = counts.join(F.broadcast(sizes) if sizes.count() <= 100_000 else sizes, F.col("line_host").eqNullSafe(F.col("host")))
    return often.where(F.col("n") > LINE_SHARE * F.col("documents")).groupBy("host").agg(F.collect_list("hash").alias("frequent"))


def judge(documents: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Take each host's frequent lines out of its texts, and add the text statistics, base_failed and kept.

    The statistics are those of the whole text. Rejected documents stay, with `kept` false.
    """
    added = [*STATISTICS, "base_failed", "kept"]
    others = [c for c in documents.columns if c not in (text, *added)]
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("document")
    source = documents.select(row, F.col(f"`{host}`").alias("of_host"), F.col(f"`{text}`").alias("text"))
    frequent = frequent_lines(source, "of_host", "text").checkpoint()
    small = (frequent.agg(F.sum(F.size("frequent") + 1)).first()[0] or 0) <= MOST_SHARED
    found = add_statistics(source).join(F.broadcast(frequent) if small else frequent, F.col("of_host").eqNullSafe(F.col("host")), "left")
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda n, x: n + x)
    # A text meets its host's list once, by hashing; its lines are then compared with the few that both hold.
    boilerplate = F.coalesce(F.array_intersect("frequent", "lines.hash"), F.array().cast("array<bigint>"))
    others_only = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("boilerplate", line["hash"]), F.lit(False)))
    rare = F.when(F.size("boilerplate") == 0, F.col("lines")).otherwise(others_only)
    left = F.aggregate("rare", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    cleaned = F.when(F.col("text").isNotNull(), F.array_join(F.col("rare.line"), "\n")).alias(text)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = found.withColumn("boilerplate", boilerplate).withColumn("rare", rare).withColumn("base_failed", failed)
    return found.select("document.*", cleaned, *STATISTICS, "base_failed", (~F.col("base_failed") & (left >= LEAST_LEFT * total)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict for every whole document; hosts are the documents' sources."""
    return judge(read_documents(spark, tables_dir).select("doc_id", "source", "text")).drop("source", "text")
