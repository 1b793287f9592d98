"""Estimates that need one pass and little memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Base-2 logarithm of the registers of a sketch: a standard error of about 0.4 %.
REGISTER_BITS = 16


def approx_distinct(value: Column | str) -> Column:
    """Aggregate: about how many distinct values a group has, as a double.

    Sketches list their first values and are exact for small groups.  Nulls
    and empty texts do not count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, REGISTER_BITS)).cast("double")
