"""Matching division names from the wanted id list to gazetteer places.

Names are compared on a normal form: accents folded to their base letters,
lower case, a kind word (``city``, ``Town of``, ...) at either end removed, and
everything but letters and digits dropped.  A division first matches places
of its state whose name, ASCII name or any alternate name has the same
normal form (an equi-join).  Divisions left over keep the closest places of
their state by edit distance, when it is small for the name's length; how
small is learned from name pairs that people have reviewed.

A name cut into one piece more than it may have edits keeps a piece whole, so
names are compared only where they share a piece at about the same position.
"""

from __future__ import annotations

import unicodedata
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeweave.functions.divisions import division_level
from placeweave.sources.tables import read_table

# Words that name the kind of place rather than the place.
KIND_WORDS = ["city", "town", "village", "county", "parish", "township", "borough", "municipality", "cdp"]

# Largest edit distance, as a share of a name's length, that is ever accepted.
WIDEST_SHARE = 0.25
# Characters of a piece that two names must share.
PIECE_LENGTH = 3


def _accent_table() -> tuple[str, str]:
    """Characters of the Latin-1 and Latin Extended-A/B blocks that decompose to one ASCII letter."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode()
        if len(base) == 1 and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src) + "øØłŁđĐħĦŧŦ", "".join(dst) + "oOlLdDhHtT"  # letters with a stroke do not decompose


_ACCENTED, _PLAIN = _accent_table()


def fold_accents(c: Column) -> Column:
    """Accented Latin letters replaced by their base letters."""
    return F.translate(c, _ACCENTED, _PLAIN)


def name_key(c: Column) -> Column:
    """The normal form two names are compared on; null for an empty result."""
    folded = F.lower(fold_accents(c))
    kinds = "|".join(KIND_WORDS)
    no_kind = F.regexp_replace(F.trim(folded), f"^({kinds})\\s+of\\s+|\\s+({kinds}|\\(({kinds})\\))$", "")
    key = F.regexp_replace(no_kind, "[^a-z0-9]", "")
    return F.nullif(key, F.lit(""))


def division_names(ids: DataFrame) -> DataFrame:
    """Place-level US divisions with every name they can be known by (``ocd_id, state, key``)."""
    d = ids.select("id", "name").where(
        (division_level("id", "country") == "us")
        & division_level("id", "state").isNotNull()
        & division_level("id", "place").isNotNull()
    )
    forms = d.select(
        F.col("id").alias("ocd_id"),
        F.upper(division_level("id", "state")).alias("state"),
        F.explode(F.array(F.col("name"), F.replace(division_level("id", "place"), F.lit("_"), F.lit(" ")))).alias("text"),
    )
    return forms.select("ocd_id", "state", name_key(F.col("text")).alias("key")).where(F.col("key").isNotNull()).distinct()


def place_names(places: DataFrame) -> DataFrame:
    """US places with every name they are known by (``geonameid, state, key, place_name``); rows may repeat."""
    us = places.where(F.col("country_code") == "US").select("geonameid", "name", "asciiname", "alternatenames", "admin1_code")
    alternates = F.coalesce(F.split("alternatenames", ","), F.array().cast("array<string>"))
    forms = us.select(
        "geonameid",
        F.col("admin1_code").alias("state"),
        F.col("name").alias("place_name"),
        F.explode(F.array_distinct(F.concat(F.array("name", "asciiname"), alternates))).alias("text"),
    )
    return forms.select("geonameid", "state", "place_name", name_key(F.col("text")).alias("key")).where(
        F.col("key").isNotNull() & F.col("state").isNotNull()
    )


def _most_edits(key: Column, share: float) -> Column:
    return F.greatest(F.lit(1), F.floor(F.length(key) * F.lit(share) + F.lit(1e-9))).cast("int")


def _held_pieces(known: DataFrame) -> DataFrame:
    """``state, pkey, at, piece`` of every name; places of one name count once, since a name gives many pieces."""
    sizes = known.select("state", "pkey").distinct().select("*", F.explode(F.sequence(F.lit(1), F.lit(PIECE_LENGTH))).alias("size"))
    return sizes.where(F.length("pkey") >= F.col("size")).select(
        "*", F.explode(F.sequence(F.lit(0), F.length("pkey") - F.col("size"))).alias("at")
    ).select("state", "pkey", "at", F.substring("pkey", F.col("at") + 1, F.col("size")).alias("piece"))


def closest_places(names: DataFrame, known: DataFrame, max_share: float) -> DataFrame:
    """The places of its state that are closest to each of ``names`` (``name_id, state, key``).

    Returns ``name_id, geonameid, place_name, distance, share``, with the edit
    distance and its share of the name's length.  Finds every place within
    ``max_share`` of the length, or one edit; a name of one letter must keep it.
    """
    edits, length = F.col("edits"), F.length("key")
    pieces = names.withColumn("edits", _most_edits(F.col("key"), max_share)).select(
        "*", F.explode(F.sequence(F.lit(0), edits)).alias("piece")
    ).withColumn("start", F.floor(F.col("piece") * length / (edits + 1)).cast("int"))
    size = F.greatest(F.lit(1), F.least(F.lit(PIECE_LENGTH), F.floor(length / (edits + 1)))).cast("int")
    wanted = pieces.select(
        "name_id", "state", "key", "edits",
        F.substring("key", F.col("start") + 1, size).alias("piece"),
        F.explode(F.sequence(F.col("start") - edits, F.col("start") + edits)).alias("at"),
    )
    known = known.withColumnRenamed("key", "pkey")
    pairs = wanted.join(_held_pieces(known), ["state", "piece", "at"]).withColumn("distance", F.levenshtein("key", "pkey"))
    close = pairs.where(F.col("distance") <= edits).select(
        "name_id", "state", "pkey", "distance", (F.col("distance") / length).alias("share")
    )
    best = F.min("distance").over(Window.partitionBy("name_id"))
    closest = close.distinct().withColumn("__best", best).where(F.col("distance") == F.col("__best"))
    return closest.join(known, ["state", "pkey"]).select("name_id", "geonameid", "place_name", "distance", "share").distinct()


def learned_share(pairs: DataFrame, places: DataFrame) -> float:
    """The edit distance, as a share of a name's length, up to which most reviewed ``pairs`` gain a right place.

    A reviewed name counts for a share when its linked place is among the
    closest, and against it when others are, or when it has no link.
    """
    reviewed = pairs.where("reviewed").select(
        F.col("pair_id").alias("name_id"), F.col("state_code").alias("state"), name_key(F.col("division_name")).alias("key"), "geonameid"
    ).where(F.col("key").isNotNull())
    links = reviewed.select("name_id", F.col("geonameid").alias("linked"))
    found = closest_places(reviewed.drop("geonameid"), place_names(places), WIDEST_SHARE).join(links, "name_id")
    right = F.max(F.coalesce(F.col("geonameid") == F.col("linked"), F.lit(False)))
    judged = found.groupBy("name_id").agg(F.min("share").alias("share"), right.alias("right"))
    # One row for each quotient of two small numbers.
    counts = judged.groupBy("share").agg(F.sum(F.when(F.col("right"), 1).otherwise(-1)).alias("gain")).orderBy("share").collect()
    if not counts:
        return WIDEST_SHARE
    gains = list(accumulate(r["gain"] for r in counts))
    return counts[gains.index(max(gains))]["share"]


def match_place_names(ids: DataFrame, places: DataFrame, max_share: float = WIDEST_SHARE) -> DataFrame:
    """Each place-level division with its matched places, or one row with no match.

    Returns ``ocd_id, geonameid, place_name, method, distance``; ``method`` is
    ``exact`` or ``fuzzy`` and ``distance`` the edit distance between the
    normal forms.  A fuzzy match needs a distance of at most ``max_share`` of
    the division name's length (at least 1).
    """
    divs = division_names(ids)
    known = place_names(places)
    exact = divs.join(known, ["state", "key"]).select(
        "ocd_id", "geonameid", "place_name", F.lit("exact").alias("method"), F.lit(0).alias("distance")
    ).distinct()
    left = divs.join(exact.select("ocd_id").distinct(), "ocd_id", "left_anti")
    fuzzy = closest_places(left.withColumnRenamed("ocd_id", "name_id"), known, max_share).select(
        F.col("name_id").alias("ocd_id"), "geonameid", "place_name", F.lit("fuzzy").alias("method"), "distance"
    ).distinct()
    matched = exact.unionByName(fuzzy)
    all_ids = ids.select(F.col("id").alias("ocd_id")).distinct().join(divs.select("ocd_id").distinct(), "ocd_id", "left_semi")
    unmatched = all_ids.join(matched.select("ocd_id").distinct(), "ocd_id", "left_anti").select(
        "ocd_id",
        F.lit(None).cast("bigint").alias("geonameid"),
        F.lit(None).cast("string").alias("place_name"),
        F.lit(None).cast("string").alias("method"),
        F.lit(None).cast("int").alias("distance"),
    )
    return matched.unionByName(unmatched)


def place_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Division ids of places matched to US gazetteer places by tolerant name comparison."""
    places = read_table(spark, root, "geo_places")
    share = learned_share(read_table(spark, root, "division_name_pairs"), places)
    return match_place_names(read_table(spark, root, "division_ids"), places, share)
