"""Column expressions over the contact fields of an official."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel types reported as their own columns, compared case-sensitively.
SOCIAL_CHANNELS = {"twitter": "Twitter", "facebook": "Facebook", "youtube": "YouTube"}


def channel_id(channels: Column, channel_type: str) -> Column:
    """The id of the first channel whose type is exactly ``channel_type``, else null."""
    matches = F.filter(channels, lambda ch: ch["type"] == F.lit(channel_type))
    return F.get(matches, 0)["id"]


def list_or_empty(c: Column) -> Column:
    """A missing list becomes an empty list."""
    return F.coalesce(c, F.array().cast("array<string>"))


def list_to_text(c: Column) -> Column:
    """A list rendered as ``[a, b]``; a missing or empty list as ``[]``."""
    return list_or_empty(c).cast("string")
