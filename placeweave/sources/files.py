"""Delimited-text and JSON-lines sources as the gazetteer and the archive publish them.

CSV reads are permissive: a short row is padded with nulls, extra fields are
cut and a field that is not a valid number or date becomes null.  The text
``NA`` (a real continent code) stays text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def _reader(spark: SparkSession, sep: str, header: bool, quote: str | None):
    r = spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if quote is not None:
        r = r.option("quote", quote)
    # Keep "NA" and empty strings apart from nulls only as the CSV rules allow.
    return r.option("nullValue", "").option("nanValue", "NaN")


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A delimited file with a header line and inferred column types."""
    return _reader(spark, sep, True, None).option("inferSchema", "true").csv(path)


def scan_tsv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated file with a header line and inferred column types."""
    return scan_csv_inferred(spark, path, sep="\t")


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = "\t",
    header: bool = False,
    quote: str | None = None,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Delimited text bound to a declared schema by position.

    ``header=True`` discards the first line of each file, whether or not it is
    a header.  ``quote=""`` turns quote handling off, so a stray ``"`` cannot
    swallow the fields after it.
    """
    return _reader(spark, sep, header, quote).option("dateFormat", date_format).schema(schema).csv(path)


def scan_tsv_declared(spark: SparkSession, path: str, schema: StructType, quote: str | None = "") -> DataFrame:
    """Headerless tab-separated text bound to ``schema`` by position, quotes off."""
    return scan_delimited(spark, path, schema, sep="\t", header=False, quote=quote)


def scan_tsv_skip_header(spark: SparkSession, path: str, schema: StructType, quote: str | None = "") -> DataFrame:
    """Tab-separated text whose first line is discarded, bound to ``schema``."""
    return scan_delimited(spark, path, schema, sep="\t", header=True, quote=quote)


def scan_csv_declared(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Comma-separated text with a header line, bound to ``schema``."""
    return scan_delimited(spark, path, schema, sep=",", header=header, quote=None)


LINES = StructType([StructField("value", StringType())])


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One raw document per line, from a file, a folder or a glob of folders."""
    return spark.read.text(path)


def scan_optional_archive(spark: SparkSession, path: str | None) -> DataFrame:
    """Like :func:`scan_json_lines`, but an unset path or one matching nothing is empty.

    An archive that does not exist yet simply means nothing has been fetched.
    Any other read error is raised.
    """
    if not path:
        return spark.createDataFrame([], LINES)
    try:
        return spark.read.text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LINES)
        raise


def read_gazetteer_files(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The six raw gazetteer files as published, bound to the declared table schemas.

    ``paths`` maps ``continent_codes`` (comma-separated with a header),
    ``country_info`` (tab-separated with a header), ``admin1_codes``,
    ``admin2_codes`` and ``geo_places`` (headerless tab-separated) and
    ``postal_codes`` (tab-separated, first line skipped) to their files.
    Header files are bound by position, since their column names contain
    spaces, hyphens and parentheses.
    """
    from placeweave import schemas
    from placeweave.sources.tables import conform_schema

    def by_position(df: DataFrame, schema: StructType) -> DataFrame:
        names = schema.fieldNames()
        return conform_schema(df.toDF(*names[: len(df.columns)]), schema)

    return {
        "continent_codes": by_position(scan_csv_inferred(spark, paths["continent_codes"]), schemas.CONTINENT_CODES),
        "country_info": by_position(scan_tsv_inferred(spark, paths["country_info"]), schemas.COUNTRY_INFO),
        "admin1_codes": scan_tsv_declared(spark, paths["admin1_codes"], schemas.ADMIN1_CODES),
        "admin2_codes": scan_tsv_declared(spark, paths["admin2_codes"], schemas.ADMIN2_CODES),
        "geo_places": scan_tsv_declared(spark, paths["geo_places"], schemas.GEO_PLACES),
        "postal_codes": scan_tsv_skip_header(spark, paths["postal_codes"], schemas.POSTAL_CODES),
    }
