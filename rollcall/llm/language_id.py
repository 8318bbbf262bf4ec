"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte n-grams; a linear layer with softmax
turns the average into a probability per language. Both are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents. A part of the
sample is kept aside to set the temperature of the softmax, so that scores are
probabilities, and the score under which a prediction is rejected.

A text that is null or has no letter is `und` with score 0 and is always rejected.
Repeated rows get equal results; columns other than the ones added pass through, and
existing columns with the added names are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import carried, read_documents, text_buffers
from rollcall.llm.sampling import held_out, labelled_sample

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 600
SAMPLE_CHARS = 20_000
BUCKET_BITS = 16
DIMENSIONS = 12
EPOCHS = 6
#: Share of texts in known languages that rejection may cost.
REJECTED_SHARE = 0.001
#: Texts whose likeliest language is this many times likelier than by chance are never rejected.
CLEARER_THAN_CHANCE = 1.5
_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
ADDED = T.StructType([
    T.StructField("lang_pred", T.StringType(), False),
    T.StructField("score", T.DoubleType(), False),
    T.StructField("accepted", T.BooleanType(), False),
])


@dataclass
class LanguageModel:
    """Per n-gram bucket and language, the logit that an occurrence votes for."""

    languages: list[str]
    votes: np.ndarray
    least_score: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3- and 4-byte n-grams of lower-cased texts, and each text's first one.

    Whatever is no letter counts as one space between words.
    """
    data, offsets = text_buffers(pc.utf8_lower(texts))
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = np.where(letter, data, 32).astype(np.uint32)[keep]
    padded = np.concatenate([data, np.full(3, 32, np.uint32)])
    three = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16
    grams = np.stack([three, three | padded[3:] << 24], 1).ravel()
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), kept * 2


def train(sample: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit a model to (text, language) pairs; every fifth pair only calibrates it."""
    languages = sorted({language for _, language in sample})
    if not languages:
        raise ValueError("no labelled text to learn languages from")
    rng = np.random.default_rng(seed)
    bags = []
    for text, language in sample:
        words = text.split()
        at = int(rng.integers(0, max(1, len(words) - 5)))
        for part in (text, " ".join(words[at : at + int(rng.integers(3, 40))])):  # short texts are to be known too
            buckets, _ = subwords(pa.array([part]))
            if len(buckets):
                unique, counts = np.unique(buckets, return_counts=True)
                bags.append((unique, (counts / counts.sum()).astype(np.float32), languages.index(language)))
    aside = [bag for i, bag in enumerate(bags) if i // 2 % 5 == 0] if len(sample) >= 50 else bags
    learn = [bag for i, bag in enumerate(bags) if i // 2 % 5] if len(sample) >= 50 else bags
    embedding = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    layer = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    steps = EPOCHS * len(learn)
    for step in range(steps):
        if step % len(learn) == 0:
            order = rng.permutation(len(learn))
        buckets, weights, language = learn[order[step % len(learn)]]
        rate = 1.0 * (1 - step / steps)
        mean = weights @ embedding[buckets]
        logits = mean @ layer
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[language] -= 1
        back = layer @ error
        layer -= rate * 0.1 * np.outer(mean, error)
        embedding[buckets] -= rate * len(buckets) ** 0.5 * weights[:, None] * back
    votes = embedding @ layer
    logits = np.stack([weights @ votes[buckets] for buckets, weights, _ in aside])
    truth = np.array([language for *_, language in aside])

    def chances(heat: float) -> np.ndarray:
        scaled = np.exp((logits - logits.max(1, keepdims=True)) * heat)
        return scaled / scaled.sum(1, keepdims=True)

    rows = np.arange(len(truth))

    def surprise(heat: float) -> float:
        """Loss against labels of which one in a hundred may be wrong."""
        found = np.log(chances(heat) + 1e-9)
        return -0.99 * found[rows, truth].mean() - 0.01 * found.mean()

    heat = min(np.geomspace(0.1, 20, 40), key=surprise)
    best = chances(heat).max(1)
    return LanguageModel(languages, (votes * heat).astype(np.float32), float(min(CLEARER_THAN_CHANCE / len(languages), np.quantile(best, REJECTED_SHARE))))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language and its probability, for every text."""
    buckets, firsts = subwords(texts)
    counts = np.diff(firsts)
    logits = np.zeros((len(texts), len(model.languages)))
    filled = counts > 0
    if filled.any():
        for i in range(len(model.languages)):
            sums = np.add.reduceat(model.votes[:, i][buckets], firsts[:-1][filled], dtype=np.float64)
            logits[filled, i] = sums / counts[filled]
    chances = np.exp(logits - logits.max(1, keepdims=True))
    chances /= chances.sum(1, keepdims=True)
    return chances.argmax(1), chances.max(1)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score and accepted to every document, read from its whole text."""
    others = [c for c in documents.columns if c not in ADDED.names]
    source = documents.select(carried(c for c in others if c != text), F.col(f"`{text}`").alias("text"), F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias("accepted"))
    schema = T.StructType([source.schema["row"], source.schema["text"], *ADDED.fields])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes >> 20, prepend=-1)).tolist() if len(batch) else []
            for begin, end in zip(cuts, [*cuts[1:], len(batch)], strict=True):
                rows = batch.slice(begin, end - begin)
                letters = rows.column("accepted").to_numpy(zero_copy_only=False)
                best, score = predict(model, rows.column("text"))
                score = np.where(letters, score, 0.0)
                added = [names[np.where(letters, best, -1)], score, letters & (score >= model.least_score)]
                columns = [pa.array(x, kind) for x, kind in zip(added, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("text"), *columns], schema.names)

    found = source.mapInArrow(label, schema)
    return found.select(*(F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in others), *ADDED.names)


def learned_model(documents: DataFrame) -> LanguageModel:
    """A model learned from the documents' own language labels, outside the held-out third.

    It is fitted on at most about SAMPLE_PER_LANGUAGE texts a language, none longer than
    SAMPLE_CHARS characters. Documents without any label to learn from are an error.
    """
    labelled = documents.where(~held_out() & (F.length("text") <= SAMPLE_CHARS) & F.col("text").rlike(r"\p{L}"))
    rows = labelled_sample(labelled.select("doc_id", "text", "lang"), "lang", SAMPLE_PER_LANGUAGE)
    if not rows and documents.isEmpty():
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32), 1.0)
    return train([(row.text, row.lang) for row in rows])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every whole document, with its probability."""
    documents = read_documents(spark, tables_dir)
    found = identify(documents.select("doc_id", "text", held_out().alias("held_out")), learned_model(documents))
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def keep_identified(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose language can't be told; the others stay as they are."""
    found = identify(documents.select(carried(c for c in documents.columns if c != "text"), "text"), learned_model(documents)).where("accepted")
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
