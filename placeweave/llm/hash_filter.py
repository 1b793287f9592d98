"""A filter of set size over hashes, to keep most rows of a large pass from being shuffled.

One bit stands for all hashes with the same remainder.  What the filter lets
through still has to be joined with the exact hashes; a fuller filter lets
more through, and nothing is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; a power of two.
FILTER_BITS = 1 << 26


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The bits of all values of a bigint column, packed into ``FILTER_BITS / 64`` numbers."""
    bit = F.pmod(column, F.lit(FILTER_BITS))
    packed = hashes.select(F.floor(bit / 64).alias("word"), (bit % 64).cast("int").alias("bit"))
    packed = packed.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[packed["word"].to_numpy()] = packed["bits"].to_numpy()
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes the filter lets through."""
    place = (hashes % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bits[place >> 6] >> (place & 63) & 1).astype(bool)
