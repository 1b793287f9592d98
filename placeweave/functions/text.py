"""Text cleaning and URL form-encoding expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_endings(c: Column | str) -> Column:
    """Null or empty text gives ``''``; each LF followed by CR becomes one space.

    A lone LF, a lone CR and a CR LF pair are left as they are.
    """
    c = _col(c)
    return F.replace(F.coalesce(c, F.lit("")), F.lit("\n\r"), F.lit(" "))


def strip_all_line_endings(c: Column | str) -> Column:
    """Null or empty text gives ``''``; every run of CR and LF becomes one space."""
    c = _col(c)
    return F.regexp_replace(F.coalesce(c, F.lit("")), "[\\r\\n]+", " ")


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``stripLineEndings(text)`` callable from SQL in this session.

    The function is a SQL expression, so it runs in the JVM with no Python
    worker.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION stripLineEndings(s STRING) RETURNS STRING "
        "RETURN replace(coalesce(s, ''), '\\n\\r', ' ')"
    )


def form_encode(c: Column | str) -> Column:
    """``application/x-www-form-urlencoded`` text of a value.

    Letters, digits and ``. - * _`` are kept, space becomes ``+`` and every
    other byte of the UTF-8 text becomes ``%XX`` with upper-case hex.
    """
    return F.url_encode(_col(c))


def form_decode(c: Column | str) -> Column:
    """Inverse of :func:`form_encode`; null when the text is not valid encoding."""
    return F.try_url_decode(_col(c))


def request_url(base: str, c: Column | str) -> Column:
    """``base`` followed by the value form-encoded as one path segment."""
    return F.concat(F.lit(base), form_encode(c))


def form_encode_text(text: str) -> str:
    """Form-encode a driver-side string the way :func:`form_encode` encodes a column."""
    from urllib.parse import quote_plus

    return quote_plus(text, safe="*").replace("~", "%7E")
