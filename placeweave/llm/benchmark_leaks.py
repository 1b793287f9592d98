"""Benchmark texts found in documents, by latent semantic retrieval.

Benchmark passages are weighted by how rare their words are in the corpus,
and a randomised SVD of these TF-IDF rows gives latent spaces, each for as
many passages as it has dimensions: with more, even a copy would lie far from
its passage.  A window of a document is a point; windows near a passage are candidates, also
where words were changed.  A candidate counts when its longest common
subsequence with the passage is long, or fairly long and it holds the last
words of the passage, where an answer stands.

The benchmark is worked through in blocks of a set number of passages, each
against all documents, so what a task holds does not grow with either table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.arrays import Words, column_bytes, distinct_per_row, parts, words
from placeweave.session import save_table
from placeweave.sources.tables import read_table

#: Passages compared with all documents in one pass.
BLOCK_ITEMS = 2000
#: Most dimensions of a latent space, and so its most passages, and further random directions that make it exact.
RANK, OVERSAMPLING = 256, 16
#: Most times that a passage is as long as the shortest in its latent space.
LENGTH_RATIO = 2
#: Words in more than this share of the documents count only where they are among this share of a passage's rarest.
COMMON_SHARE, RARER_SHARE = 0.05, 0.25
#: Least cosine of a candidate, or least part of the passage's length that it reaches along the passage.
LEAST_COSINE = 0.35
#: Least share of a passage's words in order: alone, and with its last words in full.
COPY_SHARE, PARAPHRASE_SHARE = 0.8, 0.6
ANSWER_WORDS = 3


def randomised_basis(rows: np.ndarray, rank: int = RANK) -> np.ndarray:
    """The leading right singular vectors of ``rows`` as columns, by random projection."""
    start = np.random.Generator(np.random.PCG64(7)).standard_normal((rows.shape[1], min(rank + OVERSAMPLING, *rows.shape)))
    frame = start.astype(np.float32)
    for _ in range(3):
        frame = np.linalg.qr(rows.T @ (rows @ frame))[0]
    right = np.linalg.svd(rows @ frame, full_matrices=False)[2]
    return frame @ right[:rank].T


class LatentSpace:
    """Up to ``RANK`` passages of a block as points, with a dimension for each, so that cosines are exact."""

    def __init__(self, items: np.ndarray, terms: list[np.ndarray], weight: np.ndarray):
        self.items = items
        self.longest = max(map(len, terms))
        own, column = np.unique(np.concatenate(terms), return_inverse=True)
        #: From the block's vocabulary numbers to this space's, with -1 for none.
        self.place = np.full(len(weight) + 1, -1)
        self.place[own] = np.arange(len(own))
        rows = np.zeros((len(items), len(own)), dtype=np.float32)
        np.add.at(rows, (np.repeat(np.arange(len(items)), list(map(len, terms))), column), 1)
        self.weight = weight[own]
        rows *= self.weight
        self.size = np.linalg.norm(rows, axis=1)
        rows /= self.size[:, None]
        basis = randomised_basis(rows)
        self.terms = self.weight[:, None] * basis
        self.points = rows @ basis

    def candidates(self, found: Words, term: np.ndarray) -> pd.DataFrame:
        """``row, item, at, cosine``: windows of words near a passage, each from a weighty word on."""
        term = self.place[term]
        at = np.flatnonzero((term >= 0) & (self.weight[term] > 0))
        row = np.searchsorted(found.first, at, side="right") - 1
        stop = np.searchsorted(at, np.minimum(at + self.longest, found.first[row + 1]))
        point = np.zeros((len(at) + 1, self.terms.shape[1]), dtype=np.float64)
        np.cumsum(self.terms[term[at]], axis=0, out=point[1:])
        mass = np.concatenate(([0], np.cumsum(self.weight[term[at]].astype(np.float64) ** 2)))
        here = np.arange(len(at))
        near = [pd.DataFrame({"row": [], "item": [], "at": [], "cosine": []}, dtype=np.int64)]
        for low in range(0, len(at), 4096):
            k = slice(low, low + 4096)
            size = np.sqrt(mass[stop[k]] - mass[here[k]])
            along = (point[stop[k]] - point[here[k]]).astype(np.float32) @ self.points.T
            cosine = along / size[:, None]
            # Text around a passage lengthens the window, but not its part along the passage.
            window, item = np.nonzero(along >= LEAST_COSINE * np.minimum(size[:, None], self.size))
            near.append(pd.DataFrame({"row": row[k][window], "item": self.items[item], "at": at[k][window], "cosine": cosine[window, item]}))
        return pd.concat(near[1:] or near)


class Passages:
    """A block of benchmark passages, dealt over latent spaces."""

    def __init__(self, ids: list[int], texts: list[str]):
        text, bounds = column_bytes(pa.array(texts, pa.string()))
        found = words(text, bounds)
        self.ids = np.array(ids)
        self.words = [found.hash[a:b].tolist() for a, b in zip(found.first[:-1], found.first[1:])]
        self.vocabulary, term = np.unique(found.hash, return_inverse=True)
        self.terms = np.split(term, found.first[1:-1])
        self.spaces: list[LatentSpace] = []

    def fit(self, seen: np.ndarray, documents: int) -> None:
        """Weight words by the documents that hold them, and find the latent spaces."""
        # Words of a passage that many documents hold are common for that reason alone.
        telling = seen <= COMMON_SHARE * documents
        for terms in self.terms:
            telling[terms[seen[terms] <= np.quantile(seen[terms], RARER_SHARE)]] = True
        weight = np.where(telling, 1 + np.log((1 + documents) / (1 + seen)), 0).astype(np.float32)
        self.spaces = [LatentSpace(items, [self.terms[k] for k in items], weight) for items in self.groups()]

    def groups(self) -> list[np.ndarray]:
        """The numbers of the passages that share a latent space: of similar length, since they share a window length."""
        length = np.array(list(map(len, self.words)))
        numbers = np.argsort(length, kind="stable")
        out = []
        while len(numbers):
            size = min(RANK, int(np.searchsorted(length[numbers], LENGTH_RATIO * length[numbers[0]], side="right")))
            out.append(numbers[:size])
            numbers = numbers[size:]
        return out

    def terms_of(self, found: Words) -> np.ndarray:
        """The vocabulary number of every word, or -1."""
        place = np.minimum(np.searchsorted(self.vocabulary, found.hash), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == found.hash, place, -1)

    def leaks(self, found: Words) -> pd.DataFrame:
        """``row, item, cosine, share`` of every passage that a row holds, at its best window."""
        term = self.terms_of(found)
        near = pd.concat([space.candidates(found, term) for space in self.spaces])
        near = near.sort_values("cosine", ascending=False, kind="stable")
        out = []
        for (row, item), tries in near.groupby(["row", "item"], sort=False):
            passage = self.words[item]
            best = 0.0
            for at in _spread(tries["at"].tolist(), max(1, len(passage) // 4)):
                # The first weighty word can stand anywhere in the passage.
                low, high = max(found.first[row], at - len(passage)), min(found.first[row + 1], at + len(passage) * 5 // 4)
                window = found.hash[low:high].tolist()
                share = common_subsequence(passage, window) / len(passage)
                if share >= COPY_SHARE or share >= PARAPHRASE_SHARE and _holds(window, passage[-ANSWER_WORDS:]):
                    best = max(best, share)
                    break
            if best:
                out.append((row, item, min(1.0, tries["cosine"].iloc[0]), best))
        return pd.DataFrame(out, columns=["row", "item", "cosine", "share"])


def _spread(places: list[int], apart: int) -> list[int]:
    """The places in order, without those close to an earlier one."""
    return [p for p in {p // apart: p for p in reversed(places)}.values()][::-1]


def _holds(window: list[int], tail: list[int]) -> bool:
    return any(window[k : k + len(tail)] == tail for k in range(len(window) - len(tail) + 1))


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def fitted_blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator:
    """Broadcast :class:`Passages` for one block of the benchmark after another."""
    items = benchmark.select("item_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).dropDuplicates()
    items = save_table(items.withColumn("number", F.monotonically_increasing_id()), "benchmark-items")
    while (block := items.orderBy("number").limit(BLOCK_ITEMS).collect()):
        items = items.where(F.col("number") > block[-1]["number"])
        yield _fitted(docs, Passages([r["item_id"] for r in block], [r["text"] for r in block]))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark passage, copied or rephrased.

    Returns ``doc_id, item_id, cosine, share``: the best cosine of a window,
    and the share of the passage's words that stand there in order.  Words
    are split at white space and compared without the case of A-Z.  Null and
    blank texts on either side match nothing.  Repeated documents give a row
    each; passages that repeat an ``item_id`` are read as one with the rest.
    """
    schema = "doc_id long, item_id long, cosine double, share double"
    nothing = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [_block_leaks(docs, x) for x in fitted_blocks(docs, benchmark)], nothing)


def _fitted(docs: DataFrame, passages: Passages):
    """A broadcast of the passages, fitted to how many documents hold their words."""
    context = docs.sparkSession.sparkContext
    plain = context.broadcast(passages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(plain.value.vocabulary), dtype=np.int64), 0
        for batch in batches:
            for part in parts(batch):
                found = words(*column_bytes(part["text"]))
                term = plain.value.terms_of(found)
                held = distinct_per_row(term[term >= 0], found.row[term >= 0], len(part))[0]
                seen += np.bincount(held, minlength=len(seen))
                rows += len(part)
        term = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *term]), pa.array([rows, *seen[term]])], ["term", "documents"])

    counted = docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    totals = dict(map(tuple, counted.collect()))  # one row for each word of the block's passages
    seen = np.array([totals.get(k, 0) for k in range(len(passages.vocabulary))], dtype=np.int64)
    passages.fit(seen, totals.get(-1, 0))
    return context.broadcast(passages)


def _block_leaks(docs: DataFrame, fitted) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                leaks = fitted.value.leaks(words(*column_bytes(part["text"])))
                ids = part["doc_id"].cast(pa.int64()).take(pa.array(leaks["row"].astype("int64")))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(fitted.value.ids[leaks["item"].astype("int64")], pa.int64()),
                        pa.array(leaks["cosine"].astype("float64")), pa.array(leaks["share"].astype("float64")),
                    ],
                    ["doc_id", "item_id", "cosine", "share"],
                )

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, cosine double, share double")


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage, all columns as they are."""

    def without(fitted):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts(batch):
                    leaking = np.zeros(len(part), dtype=bool)
                    leaking[fitted.value.leaks(words(*column_bytes(part["text"])))["row"].astype("int64")] = True
                    yield part.filter(pa.array(~leaking))

        return keep

    kept = docs
    for fitted in fitted_blocks(docs, benchmark):
        kept = kept.mapInArrow(without(fitted), docs.schema)
    return kept


def leaked_passages(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages of ``root`` that its documents hold."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
