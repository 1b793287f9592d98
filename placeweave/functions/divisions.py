"""Column expressions over Open Civic Data division ids.

A division id is a path such as ``ocd-division/country:us/state:ak/county:x``.
Each level is read as the run of letters, digits or underscores right after
the first occurrence of ``<level>:`` anywhere in the id; an empty run or a
missing level gives null.  The match is case-sensitive and unanchored, so
``county:o~brien`` gives ``o`` and an upper-case id matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("country", "state", "county", "place")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def division_level(c: Column | str, level: str) -> Column:
    """The value of one level of a division id, or null."""
    extracted = F.regexp_extract(_col(c), f"{level}:(\\w*)", 1)
    return F.nullif(extracted, F.lit(""))


def parse_division_id(c: Column | str) -> Column:
    """``struct<country, state, county, place>`` parsed from a division id."""
    return F.struct(*[division_level(c, lv).alias(lv) for lv in LEVELS])


def division_columns(c: Column | str) -> list[Column]:
    """The four parsed levels as separate columns named after the level."""
    return [division_level(c, lv).alias(lv) for lv in LEVELS]
