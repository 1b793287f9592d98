"""Jaccard join of word-shingle sets: classes of near-duplicate documents.

Two sets that are similar enough differ in a bounded number of shingles.
Shingles are hashed into one more group than that number (and a few spare
ones), so similar sets agree completely in at least one group.  Sets that
agree in a group share a bucket, and only those are compared.

A passage that many documents share fills buckets with sets that have little
else in common.  Because of the spare groups, similar sets share several
buckets, so each set may leave its fullest ones: of the buckets that two similar
sets share, both keep the one with the fewest rows.

Each bucket has a hub, one of its members, and every set is compared with one
hub.  The first hubs are the sets that meet most others: in a group of copies
these are the least edited ones, which are similar even to copies that are not
similar to each other.  That joins most copies; sets still apart are compared
with some other hubs.  Sets of one bucket that even so belong to different classes are searched with an R-tree: a set is
a point whose coordinates count its shingles per group, and the summed minima
of two points, or of two boxes around points, bound how many shingles are
common.  Near copies just below the limit pass that bound, so each set also
has one bit for each of ``PARITY_BITS`` finer groups, which tells whether the
group holds an odd number of its shingles: where the bits of two sets differ,
one has a shingle that the other lacks.  Pairs that survive both bounds are
compared shingle by shingle.

No step forms all pairs of a group of copies: equal sets are one point, and
near copies hang on the hubs of their buckets.  Sets are named by
64-bit hashes of their contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.llm.arrays import as_lists, as_signed, column_bytes, distinct_per_row, mix, ngrams, parts, words
from placeweave.llm.hash_filter import hash_filter, passes
from placeweave.operators.graph import connected_components
from placeweave.session import save_table, save_table_observed
from placeweave.sources.tables import read_table

_U = np.uint64

#: Coordinates of a point: the counts of shingles in this many groups.
COORDINATES = 128
#: Finer groups whose odd counts bound how many shingles two sets do not share; a multiple of 64, at most 4096.
PARITY_BITS = 4096
#: Bits of a key; more would cost space in the largest shuffle, and sets that meet by chance are told apart later.
KEY_BITS = 48
#: Sizes of one class of sets lie within this factor.
SIZE_STEP = 1.3
#: Hubs that every set still apart is compared with, in each round before the full search.
HUBS = (1, 4)
#: Rows of a bucket that one task compares with as many others at a time.
BLOCK_ROWS = 2000
#: Bytes of text whose shingles are hashed at once; the arrays for them take about twenty times as much.
PART_BYTES = 1 << 20
#: Boxes of the R-tree hold this many points or boxes.
FANOUT = 16


class Buckets:
    """How many groups sets of each size are hashed into for a similarity of ``percent``."""

    def __init__(self, percent: int, largest: int = 1 << 40):
        step = max(SIZE_STEP, 100 / percent)
        lows = [1]
        while lows[-1] < largest:
            lows.append(max(lows[-1] + 1, int(lows[-1] * step)))
        self.percent = percent
        self.lows = np.array(lows, dtype=np.int64)
        # The most shingles that only one of two similar sets of a size class has.
        self.apart = 2 * (self.lows[1:] - 1) * (100 - percent) // (100 + percent)
        self.groups = self.apart + 1 + np.where(self.apart > 0, 2 + self.apart // 8, 0)

    def visits(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows and size classes to hash them for: their own, and the next if they can be similar to its sets."""
        own = np.searchsorted(self.lows, sizes, side="right") - 1
        rows = np.flatnonzero(sizes > 0)
        near = rows[100 * sizes[rows] >= self.percent * self.lows[own[rows] + 1]]
        return [(rows, own[rows]), (near, own[near] + 1)]

    def keys(self, values: np.ndarray, bounds: np.ndarray, rows: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, ...]:
        """One key for each group of the given rows, the bounds of all rows' keys, and how many each row can spare.

        ``values`` are ascending in each row, so the values of a group, which
        is named by their leading bits, are neighbours.  Empty groups give no
        key unless a row has so many that they could be all it shares.
        """
        count = np.zeros(len(bounds) - 1, dtype=np.int64)
        count[rows] = self.groups[kind]
        first = np.concatenate(([0], np.cumsum(count)))
        size = np.diff(bounds)
        there = np.repeat(count > 0, size)
        group = ((values >> _U(32)) * np.repeat(count, size).astype(np.uint64) >> _U(32)).astype(np.int64)
        place = (np.repeat(first[:-1], size) + group)[there]
        held = np.bincount(place, minlength=first[-1])
        end = np.cumsum(held)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values[there]))))
        owner = np.repeat(np.arange(len(count)), count)
        number = (np.arange(first[-1]) - first[owner]).astype(np.uint64)
        apart = np.zeros(len(count), dtype=np.int64)
        apart[rows] = self.apart[kind]
        keys = mix(total[end] - total[end - held] + mix(number + (count[owner].astype(np.uint64) << _U(32))))
        empty = np.bincount(owner[held == 0], minlength=len(count))
        used = (held > 0) | (empty >= count - apart)[owner]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(owner[used], minlength=len(count)))))
        # Similar sets agree in all groups but ``apart``; empty ones among those have no key.
        spare = np.maximum(count - apart - empty - 1, 0)
        return keys[used] >> _U(64 - KEY_BITS), bounds, spare


def shingle_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of every text in ascending order, and the bounds of the texts."""
    text, bounds = column_bytes(column)
    found, row = ngrams(words(text, bounds), n)
    return distinct_per_row(found, row, len(column))


def odd_groups(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each set, with a bit for every finer group that holds an odd number of shingles."""
    words = PARITY_BITS // 64
    out = np.zeros((len(bounds) - 1) * words, dtype=np.uint64)
    if len(values):
        # Groups follow the leading bits, so the shingles of one word of a set are neighbours.
        group = (values >> _U(52)) * _U(PARITY_BITS) >> _U(12)
        place = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * words + (group >> _U(6)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        out[place[first]] = np.bitwise_xor.reduceat(_U(1) << (group & _U(63)), first)
    return out.reshape(-1, words)


def set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of the contents of every set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(~values))))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def describe_sets(docs: DataFrame, n: int, percent: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``doc_id, size, name, counts, odd, keys, spare, near_keys, near_spare`` of the shingle set of every text.

    ``keys`` are those of the set's own size class and ``near_keys`` those of
    the next, each with the number that can be spared.  With a hash filter
    ``wanted``, only the keys that it lets through are returned, and sets
    that keep a key have their ``counts`` and ``odd`` groups; others meet none.
    """
    bits = docs.sparkSession.sparkContext.broadcast(wanted)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(percent)
        for batch in batches:
            for part in parts(batch, PART_BYTES):
                values, bounds = shingle_sets(part["text"], n)
                size = np.diff(bounds)
                name = set_names(values, bounds)
                own, near = (buckets.keys(values, bounds, *visit) for visit in buckets.visits(size))
                compared = np.zeros(len(size), dtype=bool)
                if bits.value is not None:
                    own, near = ((*_passing(bits.value, *visit[:2]), visit[2]) for visit in (own, near))
                    compared = np.diff(own[1]) + np.diff(near[1]) > 0
                values, bounds = values[np.repeat(compared, size)], np.concatenate(([0], np.cumsum(size[compared])))
                point = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                place = point * COORDINATES + (values % _U(COORDINATES)).astype(np.int64)
                counts = np.bincount(place, minlength=(len(bounds) - 1) * COORDINATES).astype(np.int32)
                odd = odd_groups(values, bounds)
                ends = np.concatenate(([0], np.cumsum(compared)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].cast(pa.int64()), pa.array(size), as_signed(name),
                        as_lists(counts, ends * COORDINATES), as_lists(odd.ravel().view(np.int64), ends * odd.shape[1]),
                        as_lists(own[0].view(np.int64), own[1]), pa.array(own[2]),
                        as_lists(near[0].view(np.int64), near[1]), pa.array(near[2]),
                    ],
                    ["doc_id", "size", "name", "counts", "odd", "keys", "spare", "near_keys", "near_spare"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        describe,
        "doc_id long, size long, name long, counts array<int>, odd array<long>, keys array<long>, spare long, "
        "near_keys array<long>, near_spare long",
    )


def _passing(bits: np.ndarray, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    held = passes(bits, keys)
    return keys[held], np.concatenate(([0], np.cumsum(held)))[bounds]


def _shingles(docs: DataFrame, n: int, wanted: np.ndarray) -> DataFrame:
    """``name, shingles`` of the sets whose names the hash filter lets through, each once."""
    bits = docs.sparkSession.sparkContext.broadcast(wanted)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, PART_BYTES):
                values, bounds = shingle_sets(part["text"], n)
                name = set_names(values, bounds)
                sets = pa.RecordBatch.from_arrays([as_signed(name), as_lists(values.view(np.int64), bounds)], ["name", "shingles"])
                yield sets.filter(pa.array(passes(bits.value, name)))

    return docs.select("text").mapInArrow(collect, "name long, shingles array<long>").dropDuplicates(["name"])


def similar(common: Column | np.ndarray, sizes: Column | np.ndarray, percent: int):
    """Whether sets with ``common`` shingles and ``sizes`` together reach the similarity."""
    return common * (100 + percent) >= sizes * percent


def differ_little(differing: Column | np.ndarray, sizes: Column | np.ndarray, percent: int):
    """Whether sets that differ in ``differing`` shingles, with ``sizes`` together, reach the similarity."""
    return differing * (100 + percent) <= sizes * (100 - percent)


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The class of near-duplicates of every document.

    Texts are sets of distinct ``n``-word shingles; a shorter text is one
    shingle of all its words.  Documents whose sets have a Jaccard similarity
    of ``percent`` or more are linked.  Returns ``doc_id, n_shingles,
    component_id``, the smallest ``doc_id`` that links lead to.  Null, empty
    and blank texts have no shingles and stand alone.  Rows that repeat a
    ``doc_id`` each give a row; other columns are ignored.
    """
    # Keys are many; they are shuffled once and hashed anew for the few buckets that hold different sets.
    keys = describe_sets(docs, n, percent).select(
        F.shiftrightunsigned("name", 64 - KEY_BITS).alias("name"), F.explode(F.concat("keys", "near_keys")).alias("key")
    )
    mixed = keys.groupBy("key").agg(F.min("name").alias("least"), F.max("name").alias("most"), F.count(F.lit(1)).alias("rows"))
    mixed = save_table(mixed.where(F.col("least") < F.col("most")).select("key", "rows"), "mixed-buckets")
    sets = save_table(describe_sets(docs, n, percent, hash_filter(mixed, "key")), "shingle-sets")
    buckets = save_table(_needed_buckets(sets, mixed), "shingle-buckets")

    involved = buckets.join(buckets.groupBy("key").agg(F.count(F.lit(1)).alias("rows")), "key")
    involved = involved.groupBy("name").agg(F.sum("rows").alias("met"))
    points = sets.join(involved, "name").select("name", "size", "counts", "odd", "met").dropDuplicates(["name"])
    points = save_table(points, "shingle-points")
    labels = points.select("name", F.col("name").alias("label"))
    for attempt, hubs in enumerate(HUBS):
        order = F.xxhash64(F.lit(attempt), "name") if attempt else -F.col("met")
        ranked = labels.join(points.select("name", order.alias("order")), "name")
        near = _near_pairs(_hub_pairs(buckets, ranked, hubs), points, percent)
        labels = _joined(labels, _similar_pairs(near, docs, n, percent))
    return _smallest_ids(sets, _joined(labels, _similar_pairs(_open_pairs(buckets, labels, points, percent), docs, n, percent)))


def _needed_buckets(sets: DataFrame, mixed: DataFrame) -> DataFrame:
    """``name, key`` of every set in the buckets with other sets, less the fullest ones that it can spare."""
    once = sets.where(F.size("keys") + F.size("near_keys") > 0).dropDuplicates(["name"])
    visits = F.array(F.struct(F.lit(0).alias("visit"), "spare", "keys"), F.struct(F.lit(1).alias("visit"), F.col("near_spare").alias("spare"), F.col("near_keys").alias("keys")))
    held = once.select("name", F.explode(visits).alias("v")).select("name", "v.visit", "v.spare", F.explode("v.keys").alias("key"))
    fullest = Window.partitionBy("name", "visit").orderBy(F.col("rows").desc(), "key")
    ranked = held.join(mixed, "key").withColumn("rank", F.row_number().over(fullest))
    return ranked.where(F.col("rank") > F.col("spare")).select("name", "key").distinct()


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``name, label`` after joining the classes of the linked sets ``src, dst``."""
    source = labels.select(F.col("name").alias("src"), F.col("label").alias("from"))
    target = labels.select(F.col("name").alias("dst"), F.col("label").alias("to"))
    links = links.join(source, "src").join(target, "dst").select(F.col("from").alias("src"), F.col("to").alias("dst"))
    links, seen = save_table_observed(links, "shingle-links", rows=F.count(F.lit(1)))
    if seen["rows"] == 0:
        return labels
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    joined = connected_components(ends.withColumn("label", F.col("id")), links)
    joined = joined.select(F.col("id").alias("label"), F.col("label").alias("class"))
    joined = labels.join(joined, "label", "left").select("name", F.coalesce("class", "label").alias("label"))
    return save_table(joined, "shingle-classes")


def _hub_pairs(buckets: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Each set with the hubs of other classes that it shares most buckets with, ``most`` at most.

    The hub of a bucket is its member with the least ``order``.
    """
    rows = buckets.select("key", "name").join(labels, "name")
    hubs = rows.groupBy("key").agg(
        F.min(F.struct("order", "name", "label")).alias("hub"), F.min("label").alias("least"), F.max("label").alias("most")
    )
    apart = rows.join(hubs.where(F.col("least") < F.col("most")).select("key", "hub"), "key")
    shared = apart.where(F.col("hub.label") != F.col("label")).groupBy("name", F.col("hub.name").alias("hub")).count()
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("count", "hub")), asc=False), 1, most)
    nearest = shared.groupBy("name").agg(nearest.alias("nearest")).select("name", F.explode("nearest.hub").alias("hub"))
    return nearest.select(F.least("hub", "name").alias("src"), F.greatest("hub", "name").alias("dst")).distinct()


def _smallest_ids(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Name each document's class by its smallest ``doc_id``."""
    full = sets.where(F.col("size") > 0).select("doc_id", "size", "name")
    full = full.join(classes, "name", "left").select("doc_id", "size", F.coalesce("label", "name").alias("class"))
    full = full.join(full.groupBy("class").agg(F.min("doc_id").alias("component_id")), "class")
    alone = sets.where(F.col("size") == 0).select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return full.select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(alone)


def _near_pairs(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose finer groups allow the similarity."""
    one = points.select(F.col("name").alias("src"), F.col("odd").alias("a"), F.col("size").alias("m"))
    two = points.select(F.col("name").alias("dst"), F.col("odd").alias("b"), F.col("size").alias("n"))
    bits = F.zip_with("a", "b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    near = pairs.join(one, "src").join(two, "dst").where(differ_little(differing, F.col("m") + F.col("n"), percent))
    return near.select("src", "dst")


def _similar_pairs(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose sets are similar, compared shingle by shingle."""
    pairs, seen = save_table_observed(pairs, "candidate-pairs", rows=F.count(F.lit(1)))
    if seen["rows"] == 0:
        return pairs
    # Texts are read again rather than shuffled: few sets are left to compare.
    names = pairs.select(F.explode(F.array("src", "dst")).alias("name"))
    sets = save_table(_shingles(docs, n, hash_filter(names, "name")), "shingles")
    one = sets.select(F.col("name").alias("src"), F.col("shingles").alias("a"))
    two = sets.select(F.col("name").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    found = pairs.join(one, "src").join(two, "dst").where(similar(common, F.size("a") + F.size("b"), percent))
    return found.select("src", "dst")


def _open_pairs(buckets: DataFrame, labels: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket but different classes that can be similar by their counts and finer groups."""
    rows = buckets.select("key", "name").join(labels, "name")
    open_keys = rows.groupBy("key").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("rows")
    )
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")
    open_keys = open_keys.where(F.col("least") < F.col("most")).select("key", "rows", blocks)
    open_keys, seen = save_table_observed(open_keys, "open-buckets", rows=F.sum("rows"))
    rows = rows.join(open_keys.select("key", "blocks"), "key").join(points.select("name", "counts", "odd"), "name")
    # A row of a large bucket meets every block, its own too: blocks i <= j share the task (i, j).
    own = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("own", own).withColumn("other", other)
    # Small buckets share tasks of about as many rows as a block.
    together = F.pmod(F.xxhash64("key"), F.lit((seen["rows"] or 0) // BLOCK_ROWS + 1))
    rows = rows.select(
        F.when(F.col("blocks") > 1, F.col("key")).otherwise(together).alias("task"),
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "key", "name", "label", "counts", "odd",
    )

    def search(group: pa.Table) -> pa.Table:
        counts, odd = (np.stack(group[c].to_numpy()) for c in ("counts", "odd"))
        key, name, label = (group[c].to_numpy() for c in ("key", "name", "label"))
        a, b = CountTree(key, counts.astype(np.int64)).similar_pairs(percent)
        a, b = (x[label[a] != label[b]] for x in (a, b))
        size = counts.sum(axis=1)
        near = [
            differ_little(np.bitwise_count((odd[i] ^ odd[j]).view(np.uint64)).sum(axis=1, dtype=np.int64), size[i] + size[j], percent)
            for i, j in ((a[k : k + BLOCK_ROWS], b[k : k + BLOCK_ROWS]) for k in range(0, len(a), BLOCK_ROWS))
        ]
        near = np.concatenate([np.zeros(0, dtype=bool), *near])
        return pa.table({"src": np.minimum(name[a], name[b])[near], "dst": np.maximum(name[a], name[b])[near]})

    return rows.groupBy("task", "i", "j").applyInArrow(search, "src long, dst long").distinct()


class CountTree:
    """An R-tree over points of group counts, for pairs with the same key.

    Points are sorted by key and size and packed into boxes, boxes into
    larger ones.  A box keeps its range of keys, its smallest size and its
    greatest count per coordinate.
    """

    def __init__(self, key: np.ndarray, counts: np.ndarray):
        size = counts.sum(axis=1)
        self.order = np.lexsort((counts[:, 0], size, key))
        low = high = key[self.order]
        size, top = size[self.order], counts[self.order]
        self.levels = [(low, high, size, top)]
        while len(low) > 1:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            size, top = np.minimum.reduceat(size, at), np.maximum.reduceat(top, at, axis=0)
            self.levels.append((low, high, size, top))

    def similar_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Each pair of points, by row number, whose summed minima allow the similarity."""
        a = b = np.zeros(1, dtype=np.int64)
        if len(self.levels) == 1:
            return a[:0], b[:0]
        for low, high, size, top in self.levels[-2::-1]:
            pieces = [self._below(a[k : k + 256], b[k : k + 256], low, high, size, top, percent) for k in range(0, len(a), 256)]
            a, b = (np.concatenate(x) for x in zip(*pieces)) if pieces else (a[:0], b[:0])
        return self.order[a[a < b]], self.order[b[a < b]]

    @staticmethod
    def _below(a, b, low, high, size, top, percent):
        """The pairs of boxes inside the given pairs of larger boxes that can hold similar points."""
        step = np.arange(FANOUT)
        a = (a[:, None, None] * FANOUT + step[None, :, None] + 0 * step[None, None, :]).ravel()
        b = (b[:, None, None] * FANOUT + 0 * step[None, :, None] + step[None, None, :]).ravel()
        keep = (a <= b) & (b < len(low))
        a, b = a[keep], b[keep]
        keep = (low[a] <= high[b]) & (low[b] <= high[a])
        a, b = a[keep], b[keep]
        keep = similar(np.minimum(top[a], top[b]).sum(axis=1), size[a] + size[b], percent)
        return a[keep], b[keep]


def drop_similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of every class of near-duplicates."""
    found = similar_documents(docs, n, percent)
    dropped = save_table(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "dropped-similar")
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root`` with its class of texts alike in nine of ten three-word shingles."""
    return similar_documents(read_table(spark, root, "documents"), n=3, percent=90)
