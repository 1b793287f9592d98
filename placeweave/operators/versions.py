"""Comparing two versions of a table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Each key once.  Copies collapse; of different rows the greatest counts, compared column by column.

    Rows with a null key are left out, as nothing could update them later.
    """
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*df.columns)).alias("__row"))
    return best.select("__row.*")


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys added, removed or changed from ``old`` to ``new``, which hold each key once.

    Returns ``key``, ``change`` (``added``, ``removed`` or ``changed``) and
    ``changed_columns``, the names of the columns of a changed row that
    differ, in table order.  Two nulls are equal, and so are two NaN.  Keys
    without a change give no row.
    """
    before = old.select(F.col(key), F.struct(*new.columns).alias("before"))
    after = new.select(F.col(key), F.struct(*new.columns).alias("after"))
    both = before.join(after, key, "full")
    differs = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in new.columns if c != key]
    compared = both.select(
        key,
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed").alias("change"),
        F.array_compact(F.array(*differs)).alias("changed_columns"),
    )
    is_changed = F.col("change") == "changed"
    return compared.where(~is_changed | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(is_changed, F.col("changed_columns")).otherwise(F.array().cast("array<string>"))
    )
