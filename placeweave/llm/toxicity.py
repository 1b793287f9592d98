"""Toxicity scores from a learned lexicon, tolerant of misspelling.

Words and word stems that mark toxic documents are learned from labelled
ones and put into a trie.  The trie is intersected with the Levenshtein
automata of one edit: a state holds the trie nodes that the letters read so
far can have reached, and the edits used.  States are built when first met.
Words around each match tell whether it is quoted.  A logistic model weighs
the matches; it is trained on other labelled documents than the lexicon.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.arrays import column_bytes, parts, words
from placeweave.llm.linear import logistic_weights, scores
from placeweave.session import save_table
from placeweave.sources.tables import read_table

#: Labelled documents that the model is fitted on, taken by a hash of their id.
TRAINING_ROWS = 20_000
#: The lexicon keeps at most so many terms, those that tell most.
LEXICON_TERMS = 20_000
#: A term is learned from at least so many documents, of which this share is toxic.
LEAST_DOCUMENTS, LEAST_SHARE = 4, 0.8
STEM_LETTERS = (4, 5, 6)
#: Misspellings are looked for in terms of at least this many letters.
FUZZY_LETTERS = 5
#: Documents with this score or more count as toxic.
THRESHOLD = 0.3
#: Bytes on either side of a match that are searched for quotation marks.
CONTEXT_BYTES = 60
#: Words, and states of the automaton, that a task remembers before it starts afresh.
REMEMBERED, STATES = 500_000, 50_000

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = re.compile("[\"“”„«»]")
#: ASCII bytes other than letters separate words; other bytes belong to letters.
_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

NONE, EXACT, STEM, FUZZY = range(4)


class FuzzyLexicon:
    """A trie of terms and stems (ending in ``*``) that accepts words with one edit."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.ends[node] = len(term)
        self._forget()

    def _forget(self) -> None:
        """Start with no other states than those before and after the first letter."""
        self.states: list[frozenset[int]] = []
        self.numbers: dict[frozenset[int], int] = {}
        self.steps: list[dict[str, int]] = []
        self._number({})
        self._number({0: 0})

    def _number(self, nodes: dict[int, int]) -> int:
        """The number of the state with these nodes and edits, and what a missing letter adds."""
        for node, edits in [*nodes.items()]:
            if edits == 0:
                for child in self.children[node].values():
                    nodes.setdefault(child, 1)
        state = frozenset(2 * node + edits for node, edits in nodes.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        """The state after one more letter, where it is not known yet."""
        nodes: dict[int, int] = {}
        for node, edits in (divmod(x, 2) for x in self.states[state]):
            reached = [(self.children[node][letter], edits)] if letter in self.children[node] else []
            if edits == 0:  # one letter too many, or another letter
                reached += [(node, 1), *((child, 1) for child in self.children[node].values())]
            for to, used in reached:
                nodes[to] = min(used, nodes.get(to, used))
        found = self.steps[state][letter] = self._number(nodes)
        return found

    def match(self, word: str) -> int:
        """How a word matches: ``EXACT``, by its ``STEM``, ``FUZZY`` or ``NONE``."""
        if len(self.states) > STATES:
            self._forget()
        state, node = 1, 0
        for letter in word:
            if node is not None:
                if node in self.stems:
                    return STEM
                node = self.children[node].get(letter)
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if state == 0:
                return NONE
        if node in self.ends:
            return EXACT
        if node in self.stems:
            return STEM
        return FUZZY if len(word) >= FUZZY_LETTERS and any(self.ends.get(x // 2, 0) >= FUZZY_LETTERS for x in self.states[state]) else NONE


class ToxicityModel:
    """The lexicon with the weights of its matches."""

    def __init__(self, terms: list[str], weights: np.ndarray):
        self.lexicon, self.weights = FuzzyLexicon(terms), weights
        self.known: dict[int, int] = {}

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: a constant, then whether and how much it has of each kind of match, unquoted and quoted."""
        text, bounds = column_bytes(column)
        found = words(text, bounds, separators=_SEPARATORS)
        distinct, first, same = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        kinds, raw = np.zeros(len(distinct), dtype=np.int64), text.tobytes()
        for k, (name, at) in enumerate(zip(distinct.tolist(), first.tolist())):
            kind = self.known.get(name)
            if kind is None:
                word = raw[found.start[at] : found.end[at]].decode().lower()
                kind = self.known[name] = self.lexicon.match(word)
            kinds[k] = kind
        kind = kinds[same]
        counts = np.zeros((len(column), 6))
        for at in np.flatnonzero(kind).tolist():
            row = np.searchsorted(found.first, at, side="right") - 1
            before = raw[max(bounds[row], found.start[at] - CONTEXT_BYTES) : found.start[at]].decode(errors="ignore")
            after = raw[found.end[at] : min(bounds[row + 1], found.end[at] + CONTEXT_BYTES)].decode(errors="ignore")
            quoted = bool(_QUOTES.search(before) and _QUOTES.search(after))
            counts[row, kind[at] - 1 + 3 * quoted] += 1
        return np.hstack([np.ones((len(column), 1)), counts > 0, np.log1p(counts)])

    def scores(self, column: pa.Array) -> np.ndarray:
        return scores(self.features(column), self.weights)


def terms_of(text: str) -> set[str]:
    """The words of a text in lower case, and their stems with a star."""
    found = set(_WORD.findall(text.lower()))
    return found | {word[:n] + "*" for word in found for n in STEM_LETTERS if len(word) > n}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn the lexicon and its weights from ``labels`` (``doc_id, toxic``).

    At most ``TRAINING_ROWS`` labelled documents are read, half for the
    lexicon and half for the weights.  Without labelled documents every score is 0.
    """
    drawn = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])
    rows = save_table(rows.select("text", F.col("toxic").cast("int").alias("toxic"), half.alias("half")), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                seen, toxic = Counter(), Counter()
                for text, label in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                    found = terms_of(text or "")
                    seen.update(found)
                    if label:
                        toxic.update(found)
                # A term that no toxic text of the part holds still weighs against it.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*seen], pa.string()), pa.array([*seen.values()], pa.int64()), pa.array([toxic[t] for t in seen], pa.int64())],
                    ["term", "seen", "toxic"],
                )

    counted = rows.where("half = 0").select("text", "toxic").mapInArrow(count, "term string, seen long, toxic long")
    counted = counted.groupBy("term").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    telling = counted.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("seen")))
    terms = [r["term"] for r in telling.orderBy(F.desc("toxic"), "term").limit(LEXICON_TERMS).collect()]

    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(terms, np.zeros(13)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([pa.array([*model.value.features(part["text"])]), part["toxic"]], ["x", "toxic"])

    known = rows.where("half = 1").select("text", "toxic").mapInArrow(describe, "x array<double>, toxic int").toArrow()
    return ToxicityModel(terms, logistic_weights(np.array(known["x"].to_pylist()).reshape(-1, 13), known["toxic"].to_numpy().astype(float)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely a document is toxic.

    Null and empty texts get the score of a text without matches.  Repeated
    rows are scored alike; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(model.value.scores(part["text"]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more, all columns as they are."""
    fitted = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield part.filter(pa.array(model.value.scores(part["text"]) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with its toxicity score and verdict."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
