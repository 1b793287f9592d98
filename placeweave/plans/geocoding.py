"""Finding the gazetteer place that a postal code or a street address belongs to."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from placeweave.operators.nearest import has_position, nearest, plain_longitude
from placeweave.sources.tables import read_table

# ---------------------------------------------------------------- postal codes


def link_nearest_places(postals: DataFrame, places: DataFrame) -> DataFrame:
    """Every row of ``postals`` with the nearest of ``places`` of its country.

    Adds ``geonameid`` and ``distance_km``, the great-circle distance.
    Countries are compared with their case.  Both are null for a postal code
    without a usable position and where no place of the country has one.
    """

    def positions(df: DataFrame, *more: Column) -> DataFrame:
        lat, lon = F.col("latitude"), F.col("longitude")
        usable = df.where(has_position(lat, lon))
        return usable.select(F.col("country_code").alias("grp"), (lat + 0.0).alias("lat"), plain_longitude(lat, lon).alias("lon"), *more)

    found = nearest(positions(postals), positions(places, F.col("geonameid").alias("id")))
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = has_position(lat, lon)
    keyed = postals.withColumn("__lat", F.when(placed, lat + 0.0)).withColumn("__lon", F.when(placed, plain_longitude(lat, lon)))
    here = (keyed["country_code"] == found["grp"]) & (keyed["__lat"] == found["lat"]) & (keyed["__lon"] == found["lon"])
    return keyed.join(found, here, "left").select(
        *[keyed[c] for c in postals.columns], found["id"].alias("geonameid"), found["distance_km"]
    )


def postal_nearest_place(spark: SparkSession, root: str) -> DataFrame:
    """Every postal code worldwide with the nearest gazetteer place of its country."""
    linked = link_nearest_places(read_table(spark, root, "postal_codes"), read_table(spark, root, "geo_places"))
    return linked.select("country_code", "postal_code", "place_name", "geonameid", "distance_km")


# ---------------------------------------------------------------- addresses


def _decomposed() -> Callable[[Column], Column]:
    """A function of whole columns; it carries its code along, so tasks need no installed package."""

    def plain(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text: str) -> str:
            parted = unicodedata.normalize("NFD", text)
            return "".join(c for c in parted if unicodedata.category(c) != "Mn").lower().strip()

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(plain, StringType())


def plain_name(name: Column) -> Column:
    """Names without accents, case and outer blanks; null where nothing is left.

    Letters that don't decompose, such as ``ł``, stay.  Only names with other
    than ASCII letters leave the JVM.
    """
    ascii_only = name.rlike(r"^\p{ASCII}*$")
    plain = F.when(ascii_only, F.btrim(F.lower(name), F.lit("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "))).otherwise(
        _decomposed()(F.when(~ascii_only, name))
    )
    return F.nullif(plain, F.lit(""))


def geocode_cities(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Each address with the place that its city names, in its state.

    Adds ``geonameid``, ``latitude``, ``longitude`` and ``county_code``, all
    null where no place fits.  A US place fits if its name, ASCII name or an
    alternate name equals the city but for case, accents and outer blanks.
    Of several the one with most people counts, then the smallest id.
    """
    wanted = addresses.select("*", F.upper("state").alias("__state"), plain_name(F.col("city")).alias("__city"))
    asked = wanted.select(F.col("__state").alias("admin1_code"), F.col("__city").alias("key")).dropna().distinct()
    us = places.where((F.col("country_code") == "US") & F.col("admin1_code").isNotNull())
    names = F.concat(F.array("name", "asciiname"), F.coalesce(F.split("alternatenames", ","), F.array().cast("array<string>")))
    place = F.struct(
        F.col("population").isNull().alias("unknown"), (-F.col("population")).alias("fewer"), "geonameid", "latitude", "longitude",
        F.col("admin2_code").alias("county_code"),
    )
    named = us.select("admin1_code", place.alias("place"), F.explode(F.array_distinct(names)).alias("name"))
    fitting = named.select("admin1_code", "place", plain_name(F.col("name")).alias("key")).join(asked, ["admin1_code", "key"])
    best = fitting.groupBy("admin1_code", "key").agg(F.min("place").alias("place"))
    here = (wanted["__state"] == best["admin1_code"]) & (wanted["__city"] == best["key"])
    return wanted.join(best, here, "left").select(
        *[wanted[c] for c in addresses.columns], *[F.col(f"place.{c}") for c in ("geonameid", "latitude", "longitude", "county_code")]
    )


def address_geocoding(spark: SparkSession, root: str) -> DataFrame:
    """The coordinates and county of every lookup address, from the gazetteer place of its city."""
    found = geocode_cities(read_table(spark, root, "lookup_addresses"), read_table(spark, root, "geo_places"))
    return found.select("address_id", "geonameid", "latitude", "longitude", "county_code")
