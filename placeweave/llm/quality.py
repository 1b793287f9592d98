"""A quality classifier that needs no labels.

Simple heuristics vote on every document: good, poor or no opinion.  How
often each is right follows from how they agree over the whole corpus, by
expectation-maximisation over the counts of all vote patterns.  The
probabilities that result are the labels on which a linear model over hashed
byte pairs is trained; it scores documents on finer grounds than the votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.arrays import column_bytes, mix, parts, words
from placeweave.llm.linear import logistic_weights, scores
from placeweave.session import save_table
from placeweave.sources.tables import read_table

#: Documents that the linear model is fitted on, taken by a hash of their id.
TRAINING_ROWS = 8_000
#: Hashed features of a text.
FEATURES = 512
#: Documents with at least this score are kept.
LEAST_SCORE = 0.5

_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b"\"#$%&*+/<=>@[\\]^_`{|}~!", dtype=np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:;", dtype=np.uint8))
_PAIR_FEATURE = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(FEATURES - 2)).astype(np.int64)

#: Each heuristic calls a text poor or good when its measure lies in a range, and else has no opinion.
HEURISTICS = {
    "symbols per byte": ((0.06, np.inf), (0.0, 0.02)),
    "words with symbols": ((0.3, np.inf), (0.0, 0.05)),
    "symbols in a row or alone": ((0.1, np.inf), (0.0, 0.02)),
    "capitals per byte": ((0.3, np.inf), (0.0, 0.1)),
    "digits per byte": ((0.15, np.inf), (0.0, 0.05)),
    "bytes per word": ((14.0, np.inf), (3.0, 10.0)),
    "words repeated at once": ((0.15, np.inf), (0.0, 0.05)),
    "distinct words per root of words": ((0.0, 2.0), (3.5, np.inf)),
    "sentence ends per word": ((0.5, np.inf), (0.02, 0.3)),
}


def measures(column: pa.Array) -> np.ndarray:
    """One row for each text, with the measure of each heuristic."""
    text, bounds = column_bytes(column)
    found, size = words(text, bounds), np.maximum(np.diff(bounds), 1)

    def per_row(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[borders])

    count = np.diff(found.first)
    some = np.maximum(count, 1)
    row = found.row
    again = np.zeros(len(row), dtype=bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (row[1:] == row[:-1])
    distinct = np.array([len(np.unique(found.hash[a:b])) for a, b in zip(found.first[:-1], found.first[1:])])
    symbol = _PUNCTUATION[text]
    symbols = np.concatenate(([0], np.cumsum(symbol)))
    within = symbols[found.end] - symbols[found.start]
    return np.column_stack([
        per_row(symbol, bounds) / size,
        per_row(within > 0, found.first) / some,
        per_row((within > 1) | (within == found.end - found.start), found.first) / some,
        per_row(_CAPITAL[text], bounds) / size,
        per_row(_DIGIT[text], bounds) / size,
        size / some,
        per_row(again, found.first) / some,
        distinct / np.sqrt(some),
        per_row(_STOP[text], bounds) / some,
    ])


def votes(column: pa.Array) -> list[str]:
    """One letter for each heuristic: ``g`` good, ``p`` poor, ``-`` no opinion.  Texts without words get no votes."""
    found = measures(column)
    letters = np.full(found.shape, "-")
    for k, (poor, good) in enumerate(HEURISTICS.values()):
        letters[(found[:, k] >= good[0]) & (found[:, k] <= good[1]), k] = "g"
        letters[(found[:, k] >= poor[0]) & (found[:, k] <= poor[1]), k] = "p"
    letters[np.diff(column_bytes(column)[1]) == 0] = "-"
    return ["".join(row) for row in letters]


def label_probabilities(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """How likely documents of each vote pattern are good, by expectation-maximisation.

    Starts from the share of good votes, so that good means what most
    heuristics call good.
    """
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], dtype=float)
    shown = np.array([[[x == k for k in "gp-"] for x in p] for p in patterns], dtype=float)
    good = np.array([(p.count("g") + 1) / (p.count("g") + 3 * p.count("p") + 2) for p in patterns])
    for _ in range(rounds if patterns else 0):
        total = np.zeros(len(patterns)), np.zeros(len(patterns))
        for side, share in ((0, good), (1, 1 - good)):
            mass = weight * share
            chance = (np.einsum("p,plk->lk", mass, shown) + 1) / (mass.sum() + 3)
            total[side][:] = np.log(mass.sum() + 1) + np.einsum("plk,lk->p", shown, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(total[1] - total[0], -30, 30)))
    return dict(zip(patterns, good.tolist()))


def hashed_features(column: pa.Array) -> np.ndarray:
    """A constant, the share of repeated words, and the root share of each hashed byte pair."""
    text, bounds = column_bytes(column)
    out = np.zeros((len(column), FEATURES), dtype=np.float32)
    out[:, 0], out[:, 1] = 1, measures(column)[:, 6]
    if len(text) > 1:
        pairs = _PAIR_FEATURE[text[:-1].astype(np.int64) << 8 | text[1:]]
        for row, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if high - low > 1:
                out[row, 2:] = np.sqrt(np.bincount(pairs[low : high - 1], minlength=FEATURES - 2) / (high - low - 1))
    return out


def fit_quality(docs: DataFrame) -> np.ndarray:
    """The weights of the linear model, from the votes of all documents."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(votes(part["text"]), pa.string())], ["doc_id", "votes"])

    voted = save_table(docs.select("doc_id", "text").mapInArrow(vote, "doc_id long, votes string"), "quality-votes")
    patterns = voted.groupBy("votes").count().collect()  # at most 3 ** len(HEURISTICS) rows
    likely = label_probabilities(dict(map(tuple, patterns)))
    drawn = voted.where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                x = [row.tobytes() for row in hashed_features(part["text"])]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), part["votes"]], ["x", "votes"])

    rows = sample.select("text", "votes").mapInArrow(describe, "x binary, votes string").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES).astype(float)
    return logistic_weights(x, np.array([likely[v] for v in rows["votes"].to_pylist()]), penalty=0.1)


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``: how likely a document is good text.

    Null and empty texts score 0.  Repeated rows are scored alike; other
    columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                found = scores(hashed_features(part["text"]), weights.value)
                found[np.diff(column_bytes(part["text"])[1]) == 0] = 0
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with its quality score and whether it is kept."""
    scored = score_quality(read_table(spark, root, "documents"))
    return scored.withColumn("keep", F.col("score") >= LEAST_SCORE)
