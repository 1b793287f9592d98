"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Words
that stand near one of these entities in several different places, and
hardly occur in documents without it, disclose it where it is not written
out.  How strongly a word discloses an entity is the share of the word's
documents in which the two stand together, counted over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.arrays import as_signed, column_bytes, distinct_per_row, mix, parts, words
from placeweave.llm.hash_filter import hash_filter, passes
from placeweave.session import save_table
from placeweave.sources.tables import read_table

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: what follows the run is the same from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters on either side of an entity whose words are looked at.
CONTEXT_CHARS = 60
#: A word discloses an entity from this many different surroundings, and this share of its documents, on.
LEAST_CONTEXTS, LEAST_DISCLOSURE = 3, 0.5

_SEPARATORS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            floor = found.end()
        at = text.find("@", max(at + 1, floor))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of every entity, by start and kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if "." in text:
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


SPAN = "array<struct<start: long, kind: int, end: long>>"


def _spans(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    return pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in rows], pa.list_(kind))


def _surroundings(text: str, start: int, end: int) -> str:
    """The whole words within ``CONTEXT_CHARS`` before and after a span."""
    low, high = max(0, start - CONTEXT_CHARS), end + CONTEXT_CHARS
    before = text[low:start].partition(" ")[2] if low else text[:start]
    after = text[end:high].rpartition(" ")[0] if high < len(text) else text[end:]
    return f"{before} {after}"


def _find_entities(docs: DataFrame) -> DataFrame:
    """``row, doc_id, spans`` and the hashed surroundings ``entity, place, term`` of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                texts = part["text"].fill_null("").to_pylist()
                spans = [entity_spans(t) for t in texts]
                owner = [k for k, row in enumerate(spans) for _ in row]
                entities = [f"{kind}:{texts[k][a:b]}" for k, row in enumerate(spans) for a, kind, b in row]
                around = [_surroundings(texts[k], a, b) for k, row in enumerate(spans) for a, _, b in row]
                near = words(*column_bytes(pa.array(around, pa.string())), separators=_SEPARATORS)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(near.hash))))
                place = total[near.first[1:]] - total[near.first[:-1]]
                name = words(*column_bytes(pa.array(entities, pa.string())), separators=np.zeros(256, dtype=bool)).hash
                row = near.row
                found = [[] for _ in texts]
                for k, e, p, t in zip(
                    np.array(owner, dtype=int)[row].tolist(), name[row].view(np.int64).tolist(),
                    place[row].view(np.int64).tolist(), near.hash.view(np.int64).tolist(),
                ):
                    found[k].append({"entity": e, "place": p, "term": t})
                fields = pa.struct([(n, pa.int64()) for n in ("entity", "place", "term")])
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"].cast(pa.int64()), _spans(spans), pa.array(found, pa.list_(fields))],
                    ["row", "doc_id", "spans", "near"],
                )

    return docs.mapInArrow(
        find, f"row long, doc_id long, spans {SPAN}, near array<struct<entity: long, place: long, term: long>>"
    )


def _documents_per_term(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """``term, documents`` for the words that the filter lets through, counted within the tasks first."""
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                found = words(*column_bytes(part["text"]), separators=_SEPARATORS)
                hit = passes(known.value, found.hash)
                code, term = pd.factorize(found.hash[hit])
                held = pd.unique(found.row[hit] * max(1, len(term)) + code)
                documents = np.bincount(held % max(1, len(term)), minlength=len(term))
                yield pa.RecordBatch.from_arrays([as_signed(term), pa.array(documents)], ["term", "documents"])

    return docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def _occurrences(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """``row, term, start, end`` in code points, for the words that the filter lets through."""
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                text, bounds = column_bytes(part["text"])
                found = words(text, bounds, separators=_SEPARATORS)
                hit = np.flatnonzero(passes(known.value, found.hash))
                points = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
                row = np.searchsorted(found.first, hit, side="right") - 1
                base = points[bounds[row]]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"].take(pa.array(row)), as_signed(found.hash[hit]),
                        pa.array(points[found.start[hit]] - base), pa.array(points[found.end[hit]] - base),
                    ],
                    ["row", "term", "start", "end"],
                )

    return docs.select("row", "text").mapInArrow(find, "row long, term long, start long, end long")


def _with_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row``; the row links the results of several passes, and equal rows have equal results."""
    return docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))


def _personal_spans(docs: DataFrame) -> DataFrame:
    """``row, doc_id, spans, disclosing`` of every row of :func:`_with_rows`."""
    entities = save_table(_find_entities(docs), "personal-entities")
    near = entities.select("row", F.explode("near").alias("near")).select("row", "near.*")
    pairs = near.groupBy("term", "entity").agg(F.count_distinct("place").alias("places"), F.count_distinct("row").alias("together"))
    pairs = save_table(pairs.where(F.col("places") >= LEAST_CONTEXTS).groupBy("term").agg(F.max("together").alias("together")), "near-terms")

    # Most words near an entity are common ones.  Only those that disclose it are worth their positions.
    held = _documents_per_term(docs, hash_filter(pairs, "term"))
    telling = held.join(pairs, "term").where(F.col("together") >= LEAST_DISCLOSURE * F.col("documents")).select("term")
    telling = save_table(telling, "disclosing-terms")
    found = _occurrences(docs, hash_filter(telling, "term"))
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    words_found = found.join(telling, "term").groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("words"))

    def free(word):
        return ~F.exists("spans", lambda s: (s["start"] < word["end"]) & (word["start"] < s["end"]))

    disclosing = F.coalesce(F.filter("words", free), F.expr(f"cast(array() as {SPAN})"))
    return entities.drop("near").join(words_found, "row", "left").select("row", "doc_id", "spans", disclosing.alias("disclosing"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every personal span of every text: ``doc_id, spans, disclosing``.

    ``spans`` holds the entities and ``disclosing`` the words that give an
    entity away, outside of those, as ``start, kind, end`` in code points with
    the kind's number in :data:`KINDS`.  Null and empty texts have none.
    Repeated rows give a row each; other columns are ignored.
    """
    return _personal_spans(_with_rows(docs)).drop("row")


def sanitise_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` of every row, with entities named by their kind only and without the words that disclose them.

    Null texts stay null.  Repeated rows give a row each; other columns are ignored.
    """
    rows = _with_rows(docs)
    spans = _personal_spans(rows).select("row", F.concat("spans", "disclosing").alias("spans")).where(F.size("spans") > 0)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                sanitise(text, [(s["start"], s["kind"], s["end"]) for s in spans]) if spans else text
                for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.join(spans.dropDuplicates(["row"]), "row", "left").select("doc_id", "text", "spans").mapInArrow(clean, "doc_id long, text string")


def sanitise(text: str, spans: list[tuple[int, int, int]]) -> str:
    """A text with each span ``start, kind, end`` generalised to the name of its kind; disclosing words go."""
    out, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            out += [text[at:start], "" if KINDS[kind] == "term" else f"[{KINDS[kind]}]"]
            at = end
    return "".join([*out, text[at:]])


def _listed(spans):
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")


def _count_of(kind: int):
    # A second parameter of the lambda would be the place in the list.
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the personal spans of every document of ``root``."""
    found = personal_data(read_table(spark, root, "documents"))
    counts = [_count_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    every = _listed(F.array_sort(F.concat("spans", "disclosing")))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"), every.alias("spans"))
