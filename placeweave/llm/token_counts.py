"""Token counts of whole texts, without keeping the tokens.

The tokenizer ignores white space and case and never joins letters with the
punctuation after them.  So ASCII white space, and the end of a word before
closing punctuation, are safe boundaries: a text has as many tokens as its
pieces have together.  Texts of any length are cut there, and a task encodes
each piece once.  Pieces are encoded in batches of a set number of bytes, so
one very long text does not make a task's memory grow.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeweave.llm.arrays import column_bytes, row_groups, span_hashes, words
from placeweave.sources.tables import read_table

#: Texts with more tokens than this do not fit into one training sequence.
CONTEXT_TOKENS = 2048
#: Bytes of text that are split at once, and bytes that the tokenizer gets at once.
SPLIT_BYTES = 8 << 20
ENCODE_BYTES = 1 << 19

#: Pieces whose count a task remembers before it starts afresh.
REMEMBERED = 4_000_000

_AS_IS = np.arange(256, dtype=np.uint8)
_LETTER_OR_DIGIT = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
#: Punctuation that can be cut off a word; ``'`` and ``<|>`` have meanings of their own.
_CLOSING = np.isin(np.arange(256), np.frombuffer(b'!"#$%&()*+,-./:;=?@[]^_`{}~', dtype=np.uint8))
_LONGEST_CLOSING = 8

SCHEMA = "doc_id long, n_bytes long, n_tokens long"


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return PieceCounter(found)


class PieceCounter:
    """Counts the tokens of texts and remembers those of their pieces by hash."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int64)

    def count(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of every text of a column; null counts as empty."""
        text, bounds = column_bytes(column)
        tokens = np.zeros(len(column), dtype=np.int64)
        for low, high in row_groups(bounds, SPLIT_BYTES):
            part = text[bounds[low] : bounds[high]]
            found = words(part, bounds[low : high + 1] - bounds[low])
            cut = _word_ends(part, found.start, found.end)
            closed = np.flatnonzero(cut < found.end)
            each = self._pieces(part, found.start, cut)
            each[closed] += self._pieces(part, cut[closed], found.end[closed])
            tokens[low:high] = np.diff(np.concatenate(([0], np.cumsum(each)))[found.first])
        return np.diff(bounds), tokens

    def _pieces(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of every piece of ``text``."""
        hashes = span_hashes(text, start, end)
        angles = np.concatenate(([0], np.cumsum(text == ord("<"))))
        exact = np.flatnonzero(angles[end] > angles[start])  # special strings are found in their own case only
        hashes[exact] = ~span_hashes(text, start[exact], end[exact], _AS_IS)
        same, distinct = pd.factorize(hashes)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        counts = np.zeros(len(distinct), dtype=np.int64)
        counts[known] = self.counts[place[known]]
        if not known.all():
            first = np.zeros(len(distinct), dtype=np.int64)
            first[same[::-1]] = np.arange(len(same))[::-1]
            new = np.flatnonzero(~known)
            raw, at = text.tobytes(), first[new]
            counts[new] = self._encode([raw[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
            self._remember(distinct[new], counts[new])
        return counts[same]

    def _remember(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        if len(self.hashes) < REMEMBERED:
            hashes, counts = np.concatenate((self.hashes, hashes)), np.concatenate((self.counts, counts))
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]

    def _encode(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece, encoded in batches of about ``ENCODE_BYTES``."""
        size = np.cumsum([len(p) for p in pieces])
        out, low = np.zeros(len(pieces), dtype=np.int64), 0
        while low < len(pieces):
            base = size[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(size, base + ENCODE_BYTES, side="right")))
            found = self.tokenizer.encode_batch_fast(pieces[low:high], add_special_tokens=False)
            out[low:high] = [len(x) for x in found]
            low = high
        return out


def _word_ends(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where each piece ends without the punctuation after its last letter or digit."""
    cut = end.copy()
    for _ in range(_LONGEST_CLOSING):
        cut -= (cut > start + 1) & _CLOSING[text[cut - 1]]
    return np.where(_LETTER_OR_DIGIT[text[cut - 1]], cut, end) if len(cut) else cut


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on every machine; its
    tokenizer must drop white space and ignore case.  No begin, end or other token is added.
    Null, empty and blank texts have no tokens.  Repeated rows are counted
    each; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            size, tokens = counter.count(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(size), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"]
            )

    return docs.select("doc_id", "text").mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document of ``root``, and whether it exceeds one sequence."""
    counts = count_tokens(
        read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    return counts.withColumn("over_limit", counts["n_tokens"] > CONTEXT_TOKENS)
