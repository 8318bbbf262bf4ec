"""Personal data, and the words that give it away, found in texts and taken out of them.

Mail and IP addresses, card and phone numbers follow patterns. Words near them can reveal
them all the same, so the corpus is asked how strongly: a word's disclosure of an entity
is their pointwise mutual information, and what it leaves open, in bits, is minus the
binary logarithm of the share of the word's occurrences that stand within CONTEXT
characters of that entity. Words that leave at most REMOVED_BITS open are removed, words
that leave at most GENERAL_BITS are replaced by their class. A word counts only if it
stands near the entity in two different surroundings; copies of a text are one.

The work on pairs grows with the number of entities, since each brings only the words
around it. Words and pairs that hold over 1 / HEAVY of all rows number at most HEAVY; they
are joined by sending their facts to every task, all others by a shuffle.

Null texts count as empty and have no spans. Repeated rows get equal spans; ids may be null
or repeat. Other columns pass through; an existing column `spans` is replaced.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import carried, read_documents, text_slices, unpacked
from rollcall.sources.storage import job_dir

#: Kinds of spans in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "removed", "general")
PATTERNS = KINDS[:4]
CONTEXT = 60
REMOVED_BITS = 1.0
GENERAL_BITS = 2.0
HEAVY = 1000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OTHER = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W_]+")

SPAN = "struct<start:int,rank:int,end:int>"
HINT = "struct<term:string,entity:long,start:int,end:int,around:long>"


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of its kind, end) of all addresses and numbers; takes time in proportion to the text."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, 0, last))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _OTHER.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_OTHER.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def covered(spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """The parts of a text that its spans cover, in order and apart from each other."""
    parts: list[tuple[int, int]] = []
    for start, _, end in spans:
        if parts and start <= parts[-1][1]:
            parts[-1] = parts[-1][0], max(end, parts[-1][1])
        else:
            parts.append((start, end))
    return parts


def hints(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, int, int, int, int]]:
    """(term, entity, start, end, surroundings) for the words near each entity, outside all spans."""
    parts, found = covered(spans), {}
    for start, rank, end in spans:
        value = text[start:end].lower() if rank < 2 else _OTHER.sub("", text[start:end])
        entity = int.from_bytes(blake2b(f"{rank}:{value}".encode(), digest_size=8).digest(), "big", signed=True)
        low, high = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
        near = []
        for word in (*_WORD.finditer(text, low, start), *_WORD.finditer(text, end, high)):
            a, b = word.span()
            cut = (a == low and low and text[a - 1].isalnum()) or (b == high < len(text) and text[b].isalnum())
            at = bisect_right(parts, (b - 1, len(text)))
            if not cut and not (at and parts[at - 1][1] > a):
                near.append((word[0].lower(), a, b))
        marks = sorted({crc32(term.encode()) for term, _, _ in near})
        for term, a, b in near:
            others = [mark for mark in marks[:2] if mark != crc32(term.encode())]
            found[entity, a] = term, entity, a, b, others[0] if others else -1
    return list(found.values())


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for rows, _, _ in text_slices(batches):
        yield rows, [text or "" for text in rows.column("text").to_pylist()]


def scan(source: DataFrame) -> DataFrame:
    """(row, place, spans, hints) for rows (row, text); `place` numbers the rows."""
    schema = T.StructType([source.schema["row"], *T.StructType.fromDDL(f"place long, spans array<{SPAN}>, hints array<{HINT}>")])
    types = [pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.struct([("term", pa.string()), ("entity", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("around", pa.int64())]))]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for rows, texts in _texts(batches):
            spans = [pattern_spans(text) for text in texts]
            near = [hints(text, found) if found else [] for text, found in zip(texts, spans, strict=True)]
            columns = [
                pa.array([[dict(zip(("start", "rank", "end"), s, strict=True)) for s in found] for found in spans], types[0]),
                pa.array([[dict(zip(("term", "entity", "start", "end", "around"), h, strict=True)) for h in found] for found in near], types[1]),
            ]
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(range(place, place + len(rows)), pa.int64()), *columns], schema.names)
            place += len(rows)

    return source.mapInArrow(find, schema)


def word_counts(source: DataFrame) -> DataFrame:
    """(term, total): how often every word occurs outside of addresses and numbers; `source` has a column text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _texts(batches):
            written: Counter[str] = Counter()
            for text in texts:
                ends = 0
                for start, end in covered(pattern_spans(text)):
                    written.update(_WORD.findall(text, ends, start))
                    ends = end
                written.update(_WORD.findall(text, ends))
            terms: Counter[str] = Counter()
            for word, n in written.items():
                if len(word) <= CONTEXT:  # longer ones never fit the surroundings of an entity
                    terms[word.lower()] += n
            yield pa.RecordBatch.from_arrays([pa.array(terms.keys(), pa.string()), pa.array(terms.values(), pa.int64())], ["term", "n"])

    return source.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("total"))


def join_facts(rows: DataFrame, facts: DataFrame, on: list[str], heavy: Column) -> DataFrame:
    """Join rows with the one fact row of their key; keys marked `heavy`, few by their definition, go to every task."""
    few = F.broadcast(facts.where(heavy))
    return rows.join(few, on).unionByName(rows.join(few.select(*on), on, "left_anti").join(facts.where(~heavy), on))


def revealing_words(found: DataFrame, source: DataFrame) -> DataFrame:
    """(term, entity, heavy, bits): what each word leaves open about an entity near it, where that is little or the pair is heavy."""
    near = found.select(F.explode("hints").alias("hint")).select("hint.*")
    pairs = near.groupBy("term", "entity").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
    pairs = pairs.checkpoint()
    rows = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    per_term = pairs.groupBy("term").agg(F.count("*").alias("pairs"))
    totals = word_counts(source).join(per_term, "term").checkpoint()
    among = totals.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    rated = join_facts(pairs, totals, ["term"], F.col("pairs") * HEAVY > among).select(
        "term", "entity", (F.col("n") * HEAVY > rows).alias("heavy"),
        F.when(F.col("low") < F.col("high"), F.log2(F.col("total") / F.col("n"))).alias("bits"))
    return rated.where((F.col("bits") <= GENERAL_BITS) | F.col("heavy"))


def personal_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each text by `spans` (kind, start, end), ordered by start and kind; positions count characters."""
    others = [c for c in documents.columns if c not in (text, "spans")]
    source = documents.select(carried(others), F.col(f"`{text}`").cast("string").alias("text"))
    spark = documents.sparkSession
    path = f"{job_dir(spark, 'personal_data')}/{uuid.uuid4().hex}"
    scan(source).write.parquet(path)
    found = spark.read.parquet(path)
    revealing = revealing_words(found, source).checkpoint()
    near = found.select("place", F.explode("hints").alias("hint")).select("place", "hint.term", "hint.entity", "hint.start", "hint.end")
    open_bits = join_facts(near, revealing, ["term", "entity"], F.col("heavy")).where(F.col("bits") <= GENERAL_BITS)
    rank = F.when(F.min("bits") <= REMOVED_BITS, KINDS.index("removed")).otherwise(KINDS.index("general"))
    added = open_bits.groupBy("place", "start", "end").agg(rank.alias("rank")).groupBy("place").agg(F.collect_list(F.struct("start", "rank", "end")).alias("added"))
    some = F.size("hints") > 0  # the others need no join
    spans = found.where(~some).select("row", "spans").unionByName(
        found.where(some).select("place", "row", "spans").join(added, "place", "left").select(
            "row", F.array_sort(F.concat("spans", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("spans")))
    kind = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)
    named = F.transform("spans", lambda s: F.struct(kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.select(*unpacked(others), named.alias("spans"))


def redacted(text: str, spans: list[dict]) -> str:
    """The text with addresses and numbers replaced by their kind, revealing words by their class or by nothing."""
    parts, at = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        if start >= at:
            word = text[start:end]
            label = "NUMBER" if word.isnumeric() else "NAME" if word[:1].isupper() else "WORD"
            parts += [text[at:start], {"removed": "", "general": f"[{label}]"}.get(span["kind"], f"[{span['kind'].upper()}]")]
        at = max(at, end)
    return "".join(parts) + text[at:]


def sanitize(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their texts redacted, and the `spans` that were found in them."""
    columns = [c for c in documents.columns if c != "spans"]
    found = personal_spans(documents.select(carried(columns), F.col(f"`{text}`").cast("string").alias("text"))).select("row", F.col("row")[text].cast("string").alias("text"), "spans")
    schema = T.StructType([found.schema["row"], T.StructField("text", T.StringType()), found.schema["spans"]])

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches):
            texts = [t and redacted(t, spans) for t, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(texts, pa.string()), rows.column("spans")], schema.names)

    done = found.mapInArrow(redact, schema)
    return done.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns), "spans")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of each kind of personal data and all spans, for every whole document."""
    found = personal_spans(read_documents(spark, tables_dir).select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(joined(patterns), 256).alias("base_sha256"), joined("spans").alias("spans"))
