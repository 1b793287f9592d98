"""Column expressions over dotted gazetteer codes such as ``US.TX.453``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(c: ColumnOrName, n: int = 2) -> Column:
    """The first ``n`` characters of a code: ``US.TX`` gives ``US``."""
    return F.substring(_col(c), 1, n)


def code_leaf(c: ColumnOrName) -> Column:
    """The text after the last dot, or the whole code when it has no dot."""
    return F.substring_index(_col(c), ".", -1)


def dotted_key(*parts: ColumnOrName) -> Column:
    """Parts joined by dots; null as soon as any part is null.

    ``concat`` is used rather than ``concat_ws``, which would skip nulls and
    build keys that match the wrong parent.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("."))
        cols.append(_col(p))
    return F.concat(*cols)


def digits_to_int(c: ColumnOrName) -> Column:
    """A code made only of ASCII digits read as an int (``00501`` gives 501).

    Anything else (letters, a suffix such as ``-A``, a decimal point, an
    empty string or a value too large for an int) gives null.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))
