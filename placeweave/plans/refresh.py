"""Keeping a saved table up to date with dumps that are published whole.

A store is a folder with one folder for each version of the table, ``v000001``
and so on.  A refresh writes the next version and reports what changed; it
never alters or deletes an earlier one, so readers of the last version are not
disturbed and a stopped refresh leaves nothing half done in their way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placeweave import schemas
from placeweave.operators.versions import one_row_per_key, table_changes
from placeweave.sinks.files import folder_names, path_exists
from placeweave.sources.tables import conform_schema


@dataclass
class Refresh:
    """The version that a refresh wrote and how it differs from the one before."""

    changes: DataFrame
    path: str


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(n[1:]) for n in folder_names(spark, store) if re.fullmatch(r"v[0-9]{6,}", n))


def _path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/v{version:06d}"


def current_version(spark: SparkSession, store: str) -> str | None:
    """The folder of the latest version that was written to its end; None in a new store."""
    whole = [v for v in _versions(spark, store) if path_exists(spark, f"{_path(store, v)}/_SUCCESS")]
    return _path(store, whole[-1]) if whole else None


def refresh_table(store: str, dump: DataFrame, key: str) -> Refresh:
    """Make ``dump``, with each ``key`` once, the next version of the table in ``store``.

    In a new store every row counts as added.  Refreshing again with the same
    dump reports no change.
    """
    spark = dump.sparkSession
    last = current_version(spark, store)
    # Also past versions that were never finished.
    path = _path(store, max(_versions(spark, store), default=0) + 1)
    one_row_per_key(dump, key).write.parquet(path)
    new = spark.read.schema(dump.schema).parquet(path)
    old = spark.read.schema(dump.schema).parquet(last) if last else spark.createDataFrame([], dump.schema)
    return Refresh(table_changes(old, new, key), path)


def refresh_places(store: str, dump: DataFrame) -> Refresh:
    """:func:`refresh_table` for the populated-places dump, by ``geonameid``."""
    return refresh_table(store, conform_schema(dump, schemas.GEO_PLACES), "geonameid")
