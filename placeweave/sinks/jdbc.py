"""Relational-database sink over JDBC.

Connection settings (url, driver class, user, password) always come from
the caller; nothing is read from files in the package.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def jdbc_properties(driver: str | None = None, user: str | None = None, password: str | None = None) -> dict[str, str]:
    """JDBC connection properties; ``stringtype=unspecified`` lets the database cast text."""
    props = {"stringtype": "unspecified"}
    if driver:
        props["driver"] = driver
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    return props


def sink_jdbc_append(df: DataFrame, url: str, table: str, props: dict[str, str], mode: str = "append") -> None:
    """Append ``df`` to ``table``; each executor task writes its own partition."""
    df.write.jdbc(url, table, mode=mode, properties=props)


def write_jdbc_counted(
    df: DataFrame,
    url: str,
    table: str,
    driver: str | None = None,
    user: str | None = None,
    password: str | None = None,
    mode: str = "append",
) -> int:
    """Append ``df`` to ``table`` and return the rows written, counted during the write."""
    obs = Observation()
    sink_jdbc_append(df.observe(obs, F.count(F.lit(1)).alias("rows")), url, table, jdbc_properties(driver, user, password), mode)
    return int(obs.get["rows"])
