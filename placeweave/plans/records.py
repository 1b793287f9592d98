"""Record codecs and address-line cleaning over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave import schemas
from placeweave.functions.records import (
    export_json_records,
    export_urlencoded_records,
    ingest_json_records,
    ingest_urlencoded_records,
)
from placeweave.functions.text import register_sql_functions, strip_all_line_endings as strip_all
from placeweave.functions.text import strip_line_endings as strip_pairs
from placeweave.sources.files import scan_tsv_declared
from placeweave.sources.tables import read_table

# Declared fields of a JSON place record and of a URL-encoded address record.
PLACE_RECORD = schemas.ddl("geonameid bigint, name string, population bigint, latitude double, modification_date date")
ADDRESS_RECORD = schemas.ddl("address_id bigint, line1 string, city string, state string, zip string")


def json_records_export(spark: SparkSession, root: str) -> DataFrame:
    """Every place row as a one-line JSON object with ISO-8601 dates."""
    places = read_table(spark, root, "geo_places")
    return places.select("geonameid", export_json_records(places).alias("value"))


def ingest_place_records(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """Typed place fields from JSON lines, plus the lines that are not JSON objects."""
    rows, rejects = ingest_json_records(lines, column, PLACE_RECORD)
    return rows.select(*PLACE_RECORD.fieldNames()), rejects


def urlencoded_export(spark: SparkSession, root: str) -> DataFrame:
    """Every address row as URL-encoded ``name=value`` text."""
    addresses = read_table(spark, root, "lookup_addresses")
    return addresses.select("address_id", export_urlencoded_records(addresses).alias("value"))


def ingest_address_records(lines: DataFrame, column: str = "value") -> DataFrame:
    """Typed address fields from URL-encoded lines."""
    return ingest_urlencoded_records(lines, column, ADDRESS_RECORD).select(*ADDRESS_RECORD.fieldNames())


def read_places_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The places dump as published: headerless tab-separated text, quotes off, 19 declared columns."""
    return scan_tsv_declared(spark, path, schemas.GEO_PLACES, quote="")


def strip_line_endings(spark: SparkSession, root: str) -> DataFrame:
    """Address line 1 with each LF CR pair replaced by a space."""
    a = read_table(spark, root, "lookup_addresses")
    return a.select("address_id", strip_pairs("line1").alias("line1_clean"))


def strip_all_line_endings(spark: SparkSession, root: str) -> DataFrame:
    """Address line 1 with every run of CR and LF replaced by a space."""
    a = read_table(spark, root, "lookup_addresses")
    return a.select("address_id", strip_all("line1").alias("line1_clean"))


def sql_strip_line_endings(spark: SparkSession, root: str) -> DataFrame:
    """The line-ending cleaner registered for SQL and applied in a SQL query."""
    register_sql_functions(spark)
    read_table(spark, root, "lookup_addresses").createOrReplaceTempView("lookup_addresses")
    return spark.sql("SELECT address_id, stripLineEndings(line1) AS line1_clean FROM lookup_addresses")


def with_uuid(df: DataFrame, name: str = "uuid") -> DataFrame:
    """Adds a random version-4 UUID string to each row."""
    return df.withColumn(name, F.expr("uuid()"))


def row_uuids(spark: SparkSession, root: str) -> DataFrame:
    """Every address row with a random unique identifier."""
    return with_uuid(read_table(spark, root, "lookup_addresses").select("address_id"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STRIP_LINE_ENDINGS_SQL = (
    "SELECT address_id, replace(coalesce(line1, ''), chr(10) || chr(13), ' ') AS line1_clean FROM lookup_addresses"
)
STRIP_ALL_LINE_ENDINGS_SQL = (
    "SELECT address_id, regexp_replace(coalesce(line1, ''), '[\\r\\n]+', ' ', 'g') AS line1_clean FROM lookup_addresses"
)
