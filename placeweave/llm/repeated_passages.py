"""Passages that an earlier document holds, removed byte by byte.

Every string of ``length`` bytes that also begins in a document with a smaller
id is removed, wherever it lies.  Comparing all such strings of a corpus would
shuffle it many times over, so they first meet by an anchor: of the 16-byte
strings in a window of ``length`` bytes, the one with the least hash.  Equal
windows have equal anchors, and one anchor serves about eighteen windows, which
together make a piece.

1. Anchors and pieces of all documents are shuffled as hashes.  A piece that a
   smaller document holds as a whole is a copy and goes.
2. Of the others, those whose anchor occurs in different pieces may still share
   some windows.  Their texts go to one task for each anchor.
3. There the suffixes are sorted (:mod:`placeweave.llm.suffix_order`).  Of equal
   ones, those of the smallest document stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.llm.arrays import column_bytes, mix, parts
from placeweave.llm.suffix_order import Suffixes
from placeweave.sources.tables import read_table

#: Bytes of a repeated string, and of the anchors within it.
LENGTH = 50
ANCHOR = 16

#: Windows whose anchors are found at once, and anchors whose texts are sorted at once.
BLOCK_WINDOWS = 1 << 18
SORTED_ANCHORS = 1 << 15

_CODES = np.random.Generator(np.random.PCG64(13)).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15

#: Bits of the hashes of anchors and of pieces; more would cost space in every shuffle.  Anchors that share a hash by
#: chance are told apart by their pieces, so two different pieces pass for copies only if both of their hashes agree.
ANCHOR_BITS, PIECE_BITS = 48, 56

#: A span in one number: bits that tell texts with the same id apart, where it starts, and its bytes.
CHECK_BITS, START_BITS, SIZE_BITS = 20, 31, 12

PIECES = "anchor long, doc_id long, place long, text binary"
SPANS = "doc_id long, span long"
SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, text binary"


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of every string of ``ANCHOR`` bytes."""
    out, size = _CODES[text], 1
    while size < ANCHOR:
        out = out[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + out[size:]
        size *= 2
    return out


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, where its least one first stands."""
    at, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        later = values[step:] < values[:-step]
        at = np.where(later, at[step:], at[:-step])
        values = np.where(later, values[step:], values[:-step])
        size += step
    return at


def anchored_pieces(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: first window, number of windows, hash of the anchor and of the piece.

    A window is ``length`` bytes of one row; rows lie between ``bounds``.
    """
    change = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(change, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(change, bounds[1:], -1)
    whole = np.cumsum(change[:-1]) == 0
    found, low = [], 0
    while low < len(text) - length + 1:
        part = text[low : low + BLOCK_WINDOWS + length - 1]
        hashes = _gram_hashes(part)
        at = _first_least(hashes, length - ANCHOR + 1)
        inside = whole[low : low + len(at)]
        begins = inside.copy()
        begins[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
        first, step = np.flatnonzero(begins), len(at)
        if inside[-1] and low + step < len(text) - length + 1:
            # The last piece may go on.  The next block begins with it, so that a text has the same pieces in any batch.
            step = int(first[-1])
            first, inside = first[:-1], inside[:step]
        if len(first):
            count = np.add.reduceat(inside, first, dtype=np.int64)
            piece = _piece_hashes(hashes, first, count + length - 1)
            found.append((first + low, count, _top_bits(mix(hashes[at[first]]), ANCHOR_BITS), _top_bits(piece, PIECE_BITS)))
        low += step
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 4
    return tuple(map(np.concatenate, zip(*found)))


def _piece_hashes(grams: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, from those of the strings of ``ANCHOR`` bytes that cover them."""
    out, last = size.astype(np.uint64), start + size - ANCHOR
    for offset in range(0, int(size.max()), ANCHOR):
        out = mix(out * np.uint64(_FACTOR) + grams[np.minimum(start + offset, last)])
    return out


def _top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _check(text: np.ndarray) -> int:
    return zlib.crc32(text) >> 32 - CHECK_BITS


def _row_of(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, places, side="right") - 1


def _hashes_of(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, piece, doc_id`` of every piece of every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                text, bounds = column_bytes(part["text"])
                start, _, anchor, piece = anchored_pieces(text, bounds, length)
                row = _row_of(start, bounds)
                # A text that repeats itself holds the same pieces over and over; one of each will do.
                new = ~pd.Series(mix(piece.view(np.uint64)) + row.astype(np.uint64)).duplicated().to_numpy()
                anchor, piece, row = anchor[new], piece[new], row[new]
                ids = part["doc_id"].cast(pa.int64()).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(piece), ids], ["anchor", "piece", "doc_id"])

    return docs.mapInArrow(find, "anchor long, piece long, doc_id long").where("doc_id is not null")


def _marks_of(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, marks``: twice the hash of each piece to compare, and one more for each copy of a smaller document's."""
    copies = Window.partitionBy("anchor", "piece")
    # Ordered, so that one sort serves both windows.
    alike = Window.partitionBy("anchor").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = _hashes_of(docs, length).repartition("anchor").select(
        "*", F.min("doc_id").over(copies).alias("first_held")
    ).select(
        "*",
        (F.min("piece").over(alike) < F.max("piece").over(alike)).alias("varies"),
        (F.min("doc_id").over(alike) < F.max("doc_id").over(alike)).alias("shared"),
    )
    copied = F.col("first_held") < F.col("doc_id")
    marks = found.where(copied | (F.col("varies") & F.col("shared"))).select(
        "doc_id", (2 * F.col("piece") + copied.cast("int")).alias("mark")
    )
    return marks.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))


def _marked(pieces: np.ndarray, row: np.ndarray, marks: pa.Array, copied: int) -> np.ndarray:
    """Which pieces the marks of their row name as copied (1) or as to be compared (0)."""
    out = np.zeros(len(pieces), dtype=bool)
    edges = np.searchsorted(row, np.arange(len(marks) + 1))
    for k, listed in enumerate(marks):
        if listed.is_valid:
            out[edges[k] : edges[k + 1]] = np.isin(2 * pieces[edges[k] : edges[k + 1]] + copied, listed.values.to_numpy())
    return out


def _pieces_of(marked: DataFrame, length: int) -> DataFrame:
    """The text of every piece that may share windows with another."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                text, bounds = column_bytes(part["text"])
                start, count, anchor, piece = anchored_pieces(text, bounds, length)
                row = _row_of(start, bounds)
                held = _marked(piece, row, part["marks"], 0)
                start, count, anchor, row = start[held], count[held], anchor[held], row[held]
                checks = np.array([_check(text[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], dtype=np.int64)
                place = (checks[row] << START_BITS) + start - bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor), part["doc_id"].cast(pa.int64()).take(pa.array(row)), pa.array(place),
                        _slices(text, start, start + count + length - 1),
                    ],
                    ["anchor", "doc_id", "place", "text"],
                )

    return marked.mapInArrow(cut, PIECES)


def _slices(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Spans of a byte buffer, which may overlap, as a binary column."""
    bounds = np.concatenate(([0], np.cumsum(end - start)))
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text[at])]
    )


def _repeats(pieces: pa.Table, length: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Spans that a smaller document holds too, and which pieces hold a string for the first time."""
    column = pieces["text"].combine_chunks()
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    count = np.diff(bounds) - length + 1
    piece = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    within = np.arange(len(piece)) - first[piece]
    found = Suffixes(text, bounds[piece] + within, length)
    doc = pieces["doc_id"].to_numpy()[piece]
    least = np.minimum.reduceat(doc[found.order], np.flatnonzero(found.new))
    repeated = np.empty(len(doc), dtype=bool)
    repeated[found.order] = least[np.cumsum(found.new) - 1] < doc[found.order]
    begins, ends = repeated.copy(), repeated.copy()
    begins[1:] &= ~repeated[:-1] | (piece[1:] != piece[:-1])
    ends[:-1] &= ~repeated[1:] | (piece[1:] != piece[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    owner = piece[begins]
    place, size = pieces["place"].to_numpy()[owner] + within[begins], ends - begins + length
    spans = pa.RecordBatch.from_arrays(
        [pa.array(pieces["doc_id"].to_numpy()[owner]), pa.array((place << SIZE_BITS) + size)], ["doc_id", "span"]
    )
    return spans, np.add.reduceat(~repeated, first, dtype=np.int64) > 0


def _repeated_spans(pieces: DataFrame, length: int) -> DataFrame:
    """``doc_id, span`` of strings that a document with a smaller id holds too."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([t for t in (held, pa.table(batch)) if t is not None])
            if len(held) < SORTED_ANCHORS:
                continue
            spans, first = _repeats(held, length)
            yield spans
            # The next rows may have the last anchor too.  They come by document, so only
            # pieces with a string that no smaller document has can matter to them.
            last = held["anchor"].to_numpy() == held["anchor"][-1].as_py()
            held = held.filter(pa.array(last & first))
        if held is not None and len(held):
            yield _repeats(held, length)[0]

    together = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return together.mapInArrow(search, SPANS)


def _without_repeats(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    text, bounds = column_bytes(batch["text"])
    start, count, _, piece = anchored_pieces(text, bounds, length)
    copied = _marked(piece, _row_of(start, bounds), batch["marks"], 1)
    starts, ends = [start[copied]], [(start + count + length - 1)[copied]]
    for k, spans in enumerate(batch["spans"]):
        if spans.is_valid:
            span = spans.values.to_numpy()
            span = span[span >> START_BITS + SIZE_BITS == _check(text[bounds[k] : bounds[k + 1]])]
            starts.append(bounds[k] + (span >> SIZE_BITS & (1 << START_BITS) - 1))
            ends.append(starts[-1] + (span & (1 << SIZE_BITS) - 1))
    change = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(change, np.concatenate(starts), 1)
    np.add.at(change, np.concatenate(ends), -1)
    gone = np.cumsum(change[:-1]) > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = gone[heads]
    removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (gone, begins))
    size = np.diff(bounds)
    left = np.concatenate(([0], np.cumsum(size - removed))).astype(np.int32)
    kept = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(left), pa.py_buffer(text[~gone])])
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].cast(pa.int64()), pa.array(size), pa.array(removed), pa.array(spans), kept],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "text"],
    )


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the strings of ``length`` bytes that a document with a smaller id holds.

    Returns for every row of ``docs``: ``doc_id``; ``n_bytes`` of the whole
    text in UTF-8; ``n_removed`` bytes in ``n_spans`` separate stretches; and
    ``text``, the bytes left, which may begin or end within a character.
    Strings are compared as they stand in the input and never cross
    documents.  ``length`` is 16 to 2,000.

    Null and empty texts have no bytes.  Rows with the same ``doc_id``, and
    rows without one, take nothing from each other.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    marked = docs.join(_marks_of(docs, length), "doc_id", "left")
    spans = _repeated_spans(_pieces_of(marked, length), length)
    listed = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield _without_repeats(part, length)

    return marked.join(listed, "doc_id", "left").mapInArrow(remove, SCHEMA)


def document_passages_kept(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one holds, and a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
