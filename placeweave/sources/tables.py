"""Reading named tables with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placeweave import schemas


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind the columns of ``df`` to ``schema`` by name, ignoring case.

    Every declared column must exist; extra columns are dropped.  Values are
    cast to the declared type, and a value that does not convert becomes
    null, as a lenient text reader would make it.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            raise ValueError(f"column {field.name!r} is missing; found {df.columns}")
        actual = df.schema[source].dataType
        c = F.col(f"`{source}`")
        c = c if actual == field.dataType else c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """The parquet table ``<root>/<name>.parquet``, bound to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    declared = schema if schema is not None else _DECLARED.get(name)
    return conform_schema(df, declared) if declared is not None else df


_DECLARED: dict[str, StructType] = {
    **schemas.RAW_GAZETTEER,
    "division_ids": schemas.DIVISION_IDS,
    "response_archive": schemas.RESPONSE_ARCHIVE,
    "api_replies": schemas.API_REPLIES,
    "lookup_addresses": schemas.LOOKUP_ADDRESSES,
}


def read_gazetteer(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six raw gazetteer tables under ``root``, keyed by table name."""
    return {name: read_table(spark, root, name) for name in schemas.RAW_GAZETTEER}
