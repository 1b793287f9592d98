"""Row filters used by the table builders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every one of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_country(df: DataFrame, col: str, code: str = "US") -> DataFrame:
    """Rows whose country code equals ``code`` exactly (``us`` is not ``US``)."""
    return df.where(F.col(col) == code)


def filter_code_prefix(df: DataFrame, col: str, prefix: str = "US") -> DataFrame:
    """Rows whose code starts with ``prefix``; null codes drop out."""
    return df.where(F.col(col).startswith(prefix))
