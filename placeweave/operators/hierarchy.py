"""Linking child places to their parents on derived keys.

A place table links to several parent levels (country, state, county).  Each
level is an equi-join of a key computed from the child's codes against the
parent's code, adding the parent's id.  A required level drops children that
match nothing (inner join); an optional level keeps them with a null id
(left join).  A parent code listed twice multiplies its children, as any
equi-join does.

Parents are projected to their key and id before the join, so tables that
all carry ``id``/``code``/``name`` never collide, and the join side stays as
narrow as possible.  A parent is broadcast only after a row count shows it
is within ``max_broadcast_rows``; then the (possibly huge and skewed) child
side is never shuffled.  A larger parent is joined by shuffle, and adaptive
query execution re-plans on the measured sizes and splits skewed keys.
"""

from __future__ import annotations

import weakref
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ParentLevel:
    """One parent level: ``child_key`` on the child must equal ``key`` on ``parent``."""

    parent: DataFrame
    key: str
    child_key: Column
    id_alias: str
    required: bool = True
    parent_id: str = "id"


# Largest parent (key, id) table sent whole to every task.
MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


# Size decisions already made for a parent DataFrame object, so a parent
# shared by several children is counted once.
_SMALL_PARENTS: "weakref.WeakKeyDictionary[DataFrame, tuple[int, bool]]" = weakref.WeakKeyDictionary()


def _is_small(parent: DataFrame, max_rows: int) -> bool:
    known = _SMALL_PARENTS.get(parent)
    if known is not None and known[0] == max_rows:
        return known[1]
    small = parent.limit(max_rows + 1).count() <= max_rows
    _SMALL_PARENTS[parent] = (max_rows, small)
    return small


def link_parents(child: DataFrame, levels: list[ParentLevel], max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``child`` to each parent level in turn, adding one id column per level."""
    out = child
    for i, level in enumerate(levels):
        ckey, pkey = f"__child_key{i}", f"__parent_key{i}"
        parent = level.parent.select(
            F.col(level.key).alias(pkey), F.col(level.parent_id).alias(level.id_alias)
        )
        if _is_small(level.parent, max_broadcast_rows):
            parent = F.broadcast(parent)
        out = out.withColumn(ckey, level.child_key)
        out = out.join(parent, F.col(ckey) == F.col(pkey), "inner" if level.required else "left")
        out = out.drop(ckey, pkey)
    return out


def join_prefix_parent(child: DataFrame, code: str, parent: DataFrame, parent_code: str, width: int = 2) -> DataFrame:
    """Inner join of ``child`` to ``parent`` on the first ``width`` characters of ``code``."""
    return child.join(parent, F.substring(F.col(code), 1, width) == F.col(parent_code), "inner")
