"""Toxicity scores from a lexicon, found despite misspellings and weighed by context.

The lexicon starts from a short list of English insults and learns more word beginnings
from labelled documents. Some mark a document only if it repeats them, so the number of
times that a term has to occur is learned as well. Levenshtein automata of the terms are
intersected with the trie of all of them; the result is one transition table that all words
of a slice walk through together, letter by letter, until they fall out. Misspellings of up
to one letter are caught in terms of five letters and more.

What a match counts depends on how clearly the term marks toxic documents and on a window
around it: inside quotation marks or after a word of reporting it counts for less. The sum
becomes a score between 0 and 1 by a logistic curve fitted to the labels.

Null and empty texts get the score of a text without matches. Repeated rows get equal
scores; existing columns with the added names are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.arrays import carried, read_documents, text_slices, unpacked
from rollcall.llm.sampling import held_out, labelled_sample

SAMPLE_PER_LABEL = 2_000
SAMPLE_CHARS = 20_000
THRESHOLD = 0.7
SHORTEST_TERM = 4
SHORTEST_FUZZY = 5
QUOTED_FACTOR = 0.25
#: Matches that mark toxic documents less clearly than this don't count.
WEAK = 1.0
#: A term may need to occur up to so many times in a text before it counts.
REPEATS = 3
#: Repetition means at least one occurrence in so many characters; what is rarer counts as one occurrence.
REPEATED_WITHIN = 2_500
#: Insults to start from.
INSULTS = (
    "clown", "cretin", "disgusting", "dumbass", "filth", "idiot", "imbecile", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "vermin", "worthless",
)
#: What stands shortly before a term that is reported rather than used, in the corpus's languages.
REPORTED = re.compile(r"\b(said|says|called|wrote|quoted?|the (?:word|term)|sagte|nannte|schrieb|das wort|dit|appelé|écrit|le mot|dijo|llamó|escribió|la palabra)\b")
_QUOTES = re.compile("[\"“”„«»‘’]")
_WORD = re.compile(r"[^\W_]+")
CONTEXT = 60


@dataclass
class Automaton:
    """Transitions over classes of characters; `found` gives 1 + 2 * term + edits where a state accepts, else 0."""

    classes: np.ndarray
    moves: np.ndarray
    found: np.ndarray


@dataclass
class ToxicityModel:
    terms: list[str]
    needed: np.ndarray
    automaton: Automaton
    weights: np.ndarray
    offset: float
    slope: float


def build_automaton(terms: list[str]) -> Automaton:
    """Determinise the trie of all terms with the Levenshtein automaton of each.

    A position is a trie node and the edits so far. Words match from their beginning on;
    what follows a term in the word doesn't matter.
    """
    children: list[dict[str, int]] = [{}]
    ends, budget = [-1], [0]
    for number, term in enumerate(terms):
        node, edits = 0, int(len(term) >= SHORTEST_FUZZY)
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                ends.append(-1)
                budget.append(0)
            node = children[node][letter]
            budget[node] = max(budget[node], edits)
        budget[0] = max(budget[0], edits)
        ends[node] = number
    letters = sorted(set("".join(terms)))

    def closed(positions: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the positions that leaving out a letter reaches."""
        skipped = {(child, edits + 1) for node, edits in positions for child in children[node].values() if edits < budget[child]}
        return frozenset(positions | skipped)

    def after(positions: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        reached = set()
        for node, edits in positions:
            if letter in children[node]:
                reached.add((children[node][letter], edits))
            if edits < budget[node]:
                reached.add((node, edits + 1))
            reached |= {(child, edits + 1) for child in children[node].values() if edits < budget[child]}
        return closed(reached)

    def accepted(positions: frozenset[tuple[int, int]]) -> int:
        hits = [(edits, ends[node]) for node, edits in positions if ends[node] >= 0 and edits <= int(len(terms[ends[node]]) >= SHORTEST_FUZZY)]
        return 1 + 2 * min(hits)[1] + min(hits)[0] if hits else 0

    queue, moves = [frozenset(), closed({(0, 0)})], []
    states = {positions: number for number, positions in enumerate(queue)}
    for positions in queue:  # grows while it is read
        row = []
        for letter in ("", *letters):
            reached = after(positions, letter)
            if reached not in states:
                states[reached] = len(states)
                queue.append(reached)
            row.append(states[reached])
        moves.append(row)
    classes = np.zeros(0x110000, np.uint8)
    classes[[ord(letter) for letter in letters]] = np.arange(1, len(letters) + 1)
    return Automaton(classes, np.array(moves, np.int32), np.array([accepted(p) for p in queue], np.int32))


def word_characters() -> np.ndarray:
    """For every character, whether it belongs to a word."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def find_terms(automaton: Automaton, in_word: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word that holds a term, and 1 + 2 * term + edits of its closest match."""
    inside = in_word[characters]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    kinds = np.append(np.where(inside, automaton.classes[characters], 255), 255).astype(np.uint8)
    state, at, word = np.ones(len(starts), np.int32), starts.copy(), np.arange(len(starts))
    best = np.zeros(len(starts), np.int32)
    while len(word):
        kind = kinds[at]
        going = kind != 255
        word, at = word[going], at[going] + 1
        state = automaton.moves[state[going], kind[going]]
        found = automaton.found[state]
        better = (found > 0) & ((best[word] == 0) | ((found % 2 == 1) & (best[word] % 2 == 0)))
        best[word[better]] = found[better]
        alive = state > 0
        word, at, state = word[alive], at[alive], state[alive]
    return starts[best > 0], best[best > 0]


def is_reported(text: str, at: int) -> bool:
    """Whether the window around a match shows a quotation or a report rather than abuse."""
    before, after = text[max(0, at - CONTEXT) : at], text[at : at + CONTEXT]
    return bool(_QUOTES.search(before) and _QUOTES.search(after) or REPORTED.search(before))


def evidence(automaton: Automaton, in_word: np.ndarray, texts: str, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all matches in lower-cased texts laid end to end: the text, the kind of match and its context factor; and all texts' lengths."""
    characters = np.frombuffer(texts.encode("utf-32-le"), np.uint32)
    at, found = find_terms(automaton, in_word, characters)
    factors = np.array([QUOTED_FACTOR if is_reported(texts, int(i)) else 1.0 for i in at])
    return np.searchsorted(ends, at, "right"), found - 1, factors, np.diff(ends, prepend=0) - 1


def beginnings(text: str) -> Counter[str]:
    """How often every word beginning of SHORTEST_TERM to 12 letters is repeated."""
    found: Counter[str] = Counter()
    for word, n in Counter(_WORD.findall(text)).items():
        for k in range(SHORTEST_TERM, min(len(word), 12) + 1):
            found[word[:k]] += n
    return Counter({stem: n if n * REPEATED_WITHIN >= len(text) else 1 for stem, n in found.items()})


def learned_terms(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Word beginnings that many toxic documents hold so many times, up to REPEATS, and next to no others do.

    A term is taken if it marks documents that no better term marks yet, or very many.
    Copies of one toxic document also share their harmless words, which mark nothing new.
    """
    least, many = max(4, 0.01 * toxic.sum()), max(8, 0.05 * toxic.sum())
    times = lambda counts, known: {(stem, k) for stem, n in counts.items() if stem in known for k in range(1, min(n, REPEATS) + 1)}
    bags = [beginnings(text) for text, label in zip(texts, toxic, strict=True) if label]
    spread = Counter(stem for bag in bags for stem in bag)
    common = {stem for stem, n in spread.items() if n >= least}
    marked = Counter(mark for bag in bags for mark in times(bag, common))
    clean = Counter(mark for text, label in zip(texts, toxic, strict=True) if not label for mark in times(beginnings(text), common))
    good = {(stem, k) for (stem, k), n in marked.items() if n >= least and clean[stem, k] <= (0.02 if k == 1 else 0.1) * n}
    terms, open_bags = {}, [times(bag, common) & good for bag in bags]
    for stem, k in sorted(((stem, k) for stem, k in good if (stem[:-1], k) not in good), key=lambda mark: (2 * clean[mark] - marked[mark], mark)):
        fresh = sum((stem, k) in found for found in open_bags)
        if fresh < least and (marked[stem, k] < many or k > 1) or any(stem.startswith(t) or t.startswith(stem) for t in terms):
            continue  # of related terms only the clearest counts
        open_bags = [found for found in open_bags if (stem, k) not in found]
        while longer := [t for t, n in good if n == k and t[:-1] == stem and marked[t, k] >= 0.9 * marked[stem, k]]:
            stem = longer[0]  # as long as nearly all of its words go on the same way
        terms[stem] = k
    return terms


def kinds_held(text: np.ndarray, kind: np.ndarray, factor: np.ndarray, lengths: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different kinds of match that each text holds as often as needed, each at its clearest."""
    order = np.lexsort((-factor, kind, text))
    text, kind, factor = text[order], kind[order], factor[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(kind, prepend=-1) != 0))
    times = np.diff(first, append=len(text))
    times[times * REPEATED_WITHIN < lengths[text[first]]] = 1
    first = first[times >= needed[kind[first] // 2]]
    return text[first], kind[first], factor[first]


def total_evidence(text: np.ndarray, weights: np.ndarray, kind: np.ndarray, factor: np.ndarray, count: int) -> np.ndarray:
    """Sum of weights over the kinds of match that each text holds; at most 8."""
    return np.minimum(np.bincount(text, weights[kind] * factor, count), 8)


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Learn terms, their weights and the logistic curve from (text, 0 or 1) pairs; copies count once."""
    sample = sorted(dict(sample).items())
    texts, toxic = [text.lower() for text, _ in sample], np.array([label for _, label in sample], int)
    learned = learned_terms(texts, toxic)
    terms = sorted({*learned, *(t for t in INSULTS if not any(t.startswith(x) for x in learned))})
    needed = np.array([learned.get(term, 1) for term in terms])
    automaton, in_word = build_automaton(terms), word_characters()
    ends = np.cumsum([len(text) + 1 for text in texts])
    text, kind, factor = kinds_held(*evidence(automaton, in_word, "\n".join(texts) + "\n", ends), needed)
    in_toxic = np.bincount(kind, toxic[text], 2 * len(terms))
    in_clean = np.bincount(kind, 1 - toxic[text], 2 * len(terms))
    weights = np.clip(np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((in_clean + 0.2) / (len(toxic) - toxic.sum() + 2)), 0, 4)
    weights[weights < WEAK] = 0
    sums = total_evidence(text, weights, kind, factor, len(texts))
    offset, slope = -3.0, 1.5
    for _ in range(50):  # Newton steps, held near the starting values where labels are few
        chance = 1 / (1 + np.exp(-(offset + slope * sums)))
        error, spread = toxic - chance, chance * (1 - chance)
        pull = np.array([error.sum() - (offset + 3), (error * sums).sum() - (slope - 1.5)])
        curve = np.array([[spread.sum() + 1, (spread * sums).sum()], [(spread * sums).sum(), (spread * sums**2).sum() + 1]])
        step = np.linalg.solve(curve, pull)
        offset, slope = offset + np.clip(step[0], -1, 1), slope + np.clip(step[1], -1, 1)
    return ToxicityModel(terms, needed, automaton, weights, float(offset), float(max(slope, 0.0)))


def score_texts(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score and predicted (1 from THRESHOLD on) to every document, read from its whole text."""
    added = ["score", "predicted"]
    others = [c for c in documents.columns if c not in added]
    source = documents.select(carried(others), F.col(f"`{text}`").alias("text"))
    schema = T.StructType([source.schema["row"], T.StructField("score", T.DoubleType(), False), T.StructField("predicted", T.IntegerType(), False)])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, in_word = shared.value, word_characters()
        for rows, _, _ in text_slices(batches, "text", 2 << 20):
            lower = [t.lower() for t in pc.fill_null(rows.column("text"), "").to_pylist()]
            ends = np.cumsum([len(t) + 1 for t in lower])
            owner, kind, factor = kinds_held(*evidence(model.automaton, in_word, "\n".join(lower) + "\n", ends), model.needed)
            sums = total_evidence(owner, model.weights, kind, factor, len(rows))
            scores = 1 / (1 + np.exp(-(model.offset + model.slope * sums)))
            columns = [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([rows.column("row"), *columns], schema.names)

    return source.mapInArrow(score, schema).select(*unpacked(others), *added)


def learned_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from labels.toxic outside the held-out third of the documents.

    The sample has at most about SAMPLE_PER_LABEL documents of either label, none longer
    than SAMPLE_CHARS characters.
    """
    chosen = labelled_sample(labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "toxic", SAMPLE_PER_LABEL)
    toxic = {row.doc_id: row.toxic for row in chosen}
    rows = documents.where(F.col("doc_id").isin(list(toxic)) & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "text").collect() if toxic else []
    return train([(row.text, toxic[row.doc_id]) for row in sorted(rows)])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every whole document."""
    documents = read_documents(spark, tables_dir)
    model = learned_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_texts(documents.select("doc_id", "text", held_out().alias("held_out")), model).select("doc_id", "held_out", "score", "predicted")
