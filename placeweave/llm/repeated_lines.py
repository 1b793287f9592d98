"""Removal of lines that many documents share.

Two Bloom filters of a set size tell which line hashes occur once and which
again.  Every task fills its own pair; bits that two tasks both hold as seen
once count as seen twice in the merged pair.  In a second pass only lines in
the filter of repeats are counted exactly, so lines that occur once, which
are most lines, are never shuffled.  A full filter lets more lines through to
the exact count, which alone decides.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.arrays import WHITE, as_lists, as_signed, column_bytes, distinct_per_row, parts, span_hashes
from placeweave.session import save_table
from placeweave.sources.tables import read_table

#: Bits of each filter, a power of two: enough for some ten million distinct lines at few false repeats.
FILTER_BITS = 1 << 26
#: Filters travel in blocks of this many bits.
BLOCK_BITS = 1 << 20
#: Lines found in at least this many documents are dropped.
MIN_DOCUMENTS = 10

_U = np.uint64
_NEWLINE = ord("\n")


def line_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of every text: start, end, key hash, whether the key is empty, and each row's first line.

    A key is the line without white space at its ends, with A-Z in lower case.
    """
    text, bounds = column_bytes(column)
    breaks = np.flatnonzero(text == _NEWLINE)
    start = np.concatenate((bounds[:-1], breaks + 1))
    order = np.argsort(start, kind="stable")  # a row's first line before the lines after its breaks
    row = np.concatenate((np.arange(len(column)), np.searchsorted(bounds, breaks, side="right") - 1))[order]
    if len(breaks):
        order = order[np.argsort(row, kind="stable")]
        row = np.sort(row, kind="stable")
    start = start[order]
    first = np.searchsorted(row, np.arange(len(column) + 1))
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    end[first[1:] - 1] = bounds[1:]
    solid = np.flatnonzero(~WHITE[text])
    low, high = np.searchsorted(solid, start), np.searchsorted(solid, end)
    empty = low >= high
    keys = np.zeros(len(start), dtype=np.uint64)
    keys[~empty] = span_hashes(text, solid[low[~empty]], solid[high[~empty] - 1] + 1)
    return start, end, keys, empty, first


def _document_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of every text, without the empty one, and the bounds of the texts."""
    _, _, keys, empty, first = line_keys(column)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    return distinct_per_row(keys[~empty], row[~empty], len(column))


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = _U(FILTER_BITS - 1)
    return (keys & mask).astype(np.int64), (keys >> _U(37) & mask).astype(np.int64)


def repeat_filter(docs: DataFrame) -> np.ndarray:
    """The packed bits of the filter of line keys that occur in more than one text."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(FILTER_BITS, dtype=bool), np.zeros(FILTER_BITS, dtype=bool)
        for batch in batches:
            for part in parts(batch):
                keys, count = np.unique(_document_keys(part["text"])[0], return_counts=True)
                a, b = _places(keys)
                again = (count > 1) | (once[a] & once[b])
                twice[a[again]] = twice[b[again]] = True
                once[a] = once[b] = True
        yield from _blocks({k: (once[k : k + BLOCK_BITS], twice[k : k + BLOCK_BITS]) for k in range(0, FILTER_BITS, BLOCK_BITS)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for place, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.unpackbits(np.frombuffer(zlib.decompress(x), np.uint8)).astype(bool) for x in packed)
                if place in merged:
                    before, again = merged[place]
                    once, twice = once | before, twice | again | (once & before)
                merged[place] = once, twice
        yield from _blocks(merged)

    def _blocks(bits: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for place, pair in bits.items():
            if pair[0].any():
                packed = [pa.array([zlib.compress(np.packbits(x).tobytes(), 1)]) for x in pair]
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), *packed], ["place", "once", "twice"])

    schema = "place long, once binary, twice binary"
    blocks = docs.select("text").mapInArrow(fill, schema)
    merged = blocks.repartition(FILTER_BITS // BLOCK_BITS, "place").mapInArrow(merge, schema)
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for place, twice in merged.select("place", "twice").toLocalIterator():  # FILTER_BITS / 8 bytes in all
        bits[place // 8 : (place + BLOCK_BITS) // 8] = np.frombuffer(zlib.decompress(twice), np.uint8)
    return bits


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id, keys``: the hashed keys of a text's lines that ``min_documents`` rows or more hold."""
    bits = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                keys, bounds = _document_keys(part["text"])
                held = np.ones(len(keys), dtype=bool)
                for place in _places(keys):
                    held &= (bits.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
                row = np.repeat(np.arange(len(part)), np.diff(bounds))[held]
                ids = part["doc_id"].cast(pa.int64()).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([ids, as_signed(keys[held])], ["doc_id", "key"])

    suspects = save_table(docs.select("doc_id", "text").mapInArrow(suspect, "doc_id long, key long"), "suspected-lines")
    common = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_documents)
    return suspects.join(common, "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every text without the lines that at least ``min_documents`` documents share.

    Lines are compared without white space at their ends and without regard
    to the case of A-Z; blank lines stay.  Returns ``doc_id, text, n_lines``
    (before dropping) and ``n_dropped``.  A null text is an empty line.  Each
    row counts as a document, also where it repeats a ``doc_id``; other
    columns are ignored.
    """
    common = save_table(repeated_lines(docs, min_documents), "repeated-lines").withColumnRenamed("doc_id", "id")
    # Texts and their common lines meet by a shuffle at every size: the lines grow with the texts.
    marked = docs.select("doc_id", "text").join(common.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")), "left")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield _without_lines(part)

    return marked.select("doc_id", "text", "keys").mapInArrow(drop, "doc_id long, text string, n_lines long, n_dropped long")


def _without_lines(part: pa.RecordBatch) -> pa.RecordBatch:
    start, end, keys, empty, first = line_keys(part["text"])
    raw, texts = column_bytes(part["text"])[0].tobytes(), part["text"].fill_null("").to_pylist()
    dropped = np.zeros(len(part), dtype=np.int64)
    for row, common in enumerate(part["keys"]):
        if common.is_valid:
            lines = slice(first[row], first[row + 1])
            gone = np.isin(keys[lines], common.values.to_numpy().view(np.uint64)) & ~empty[lines]
            dropped[row] = gone.sum()
            left = zip(start[lines][~gone].tolist(), end[lines][~gone].tolist())
            texts[row] = b"\n".join([raw[a:b] for a, b in left]).decode()
    return pa.RecordBatch.from_arrays(
        [part["doc_id"].cast(pa.int64()), pa.array(texts, pa.string()), pa.array(np.diff(first)), pa.array(dropped)],
        ["doc_id", "text", "n_lines", "n_dropped"],
    )


def document_lines_kept(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with its lines, those dropped, and a digest of what is kept."""
    kept = drop_repeated_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What DuckDB returns for the same report.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT row, doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM (SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(regexp_replace(line, '^[\x20\x09-\x0D]+', ''), '[\x20\x09-\x0D]+$', ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT row) >= 10
)
SELECT any_value(doc_id) AS doc_id, count(*) AS n_lines, count(*) FILTER (key IN (FROM common)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (key NOT IN (FROM common)), '')) AS kept_sha256
FROM keyed GROUP BY row
"""
