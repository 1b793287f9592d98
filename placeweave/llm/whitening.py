"""Whitening of embeddings: uncorrelated coordinates of equal spread along the main directions.

Vectors are put on a whole-number grid, so that their sums and products are
exact whatever the order in which Spark adds them, and repeated vectors are
seen as such.  Each vector counts once for the fit, however many rows hold it.
Only sums of the size of the scatter matrix reach the driver; its eigenvectors
come from :mod:`placeweave.llm.exact_eigen`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.llm.exact_eigen import leading_eigenpairs
from placeweave.sources.tables import read_table

#: Grid points between two whole numbers, and directions that are kept.
GRID = 256
COMPONENTS = 4

#: Products of digits of so many bits, added over so many rows, are exact in double precision.
DIGIT_BITS = 20
EXACT_ROWS = 1 << 12

SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def grid_points(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``size`` entries of a list column on the grid, and the rows that hold them.

    Leaves out rows that are null or hold a null, infinite or undefined entry.
    """
    column = column.cast(pa.list_(pa.float64()))
    whole = np.flatnonzero(~np.asarray(column.is_null()))
    if (column.value_lengths().to_numpy(zero_copy_only=False)[whole] != size).any():
        raise ValueError(f"not all vectors have {size} entries")
    values = column.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(len(whole), size)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * GRID)
    if (np.abs(scaled) >= 2.0**62).any():
        raise ValueError(f"an entry beyond the grid of {GRID} points to one")
    return scaled.astype(np.int64), whole[finite]


def products(x: np.ndarray) -> np.ndarray:
    """The exact sum of every row's outer product with itself, as an object array of integers."""
    digits, rest = [], x
    while rest.any():
        low = (rest + (1 << DIGIT_BITS - 1)) % (1 << DIGIT_BITS) - (1 << DIGIT_BITS - 1)
        digits.append(low.astype(np.float64))
        rest = (rest - low) >> DIGIT_BITS
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            for k in range(0, len(x), EXACT_ROWS):
                part = a[k : k + EXACT_ROWS].T @ b[k : k + EXACT_ROWS]
                total += part.astype(np.int64).astype(object) << DIGIT_BITS * (i + j)
    return total


@dataclass
class Whitening:
    """Sums over the distinct vectors and the directions that follow from them."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def _scatter(spark: SparkSession, vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many distinct vectors there are, their sums and the sums of their products, all exact."""

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = grid_points(batch["vector"], size)
            # Most vectors fit into short numbers; the type follows from the vector alone, so equal ones stay equal.
            kinds = np.where((np.abs(x) < 1 << 15).all(axis=1), "<i2", "<i8").tolist()
            rows = [v.astype(kind).tobytes() for v, kind in zip(x, kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["x"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            rows = batch["x"].to_pylist()
            x = np.array([np.frombuffer(r, "<i2" if len(r) == 2 * size else "<i8") for r in rows], dtype=np.int64)
            if len(x):
                total += products(np.column_stack((np.ones(len(x), dtype=np.int64), x)))
        i, j = np.triu_indices(size + 1)
        sums = pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "sum"])

    parts = vectors.mapInArrow(as_bytes, "x binary").distinct().mapInArrow(add, "i int, j int, sum decimal(38, 0)")
    total = np.zeros((size + 1, size + 1), dtype=object)
    # A row for each entry of the matrix.
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("sum")).collect():
        if value is None:
            raise OverflowError("sums of products with over 38 digits")
        total[i, j] = total[j, i] = int(value)
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def fit_whitening(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct grid vectors of ``column``; None without any vector."""
    spark, vectors = embeddings.sparkSession, embeddings.select(F.col(column).alias("vector"))
    first = vectors.where("vector is not null").first()
    if first is None:
        return None
    n, sums, squares = _scatter(spark, vectors, len(first["vector"]))
    if n == 0:
        return None
    scatter = n * squares - np.outer(sums, sums)  # n * n times the covariance
    pairs = leading_eigenpairs(spark, scatter, components)
    trace = int(np.trace(scatter))
    count = min(components, len(sums))
    weights, explained = np.full((len(sums), count), np.nan), np.zeros(count)
    for k, (value, vector) in enumerate(pairs):
        weights[:, k] = vector / float((value / (n * n)).sqrt())
        explained[k] = float(value / trace)
    used = weights[:, : len(pairs)]
    spread = used.T @ (scatter / (n * n)).astype(np.float64) @ used
    error = float(np.abs(spread - np.eye(len(pairs))).max()) if pairs else None
    return Whitening(n, sums, weights, explained, error)


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``column`` in up to ``components`` whitened coordinates, a row for each.

    An entry ``c`` counts as the whole number ``floor(256 c)``.  Mean and
    covariance are those of the distinct vectors of such numbers, ``n`` in all.

    Returns for every row of ``embeddings`` with a whole vector and every
    component, numbered from 1 by falling variance: ``vec_id``; ``n``;
    ``deviation``, the exact square of the vector's distance from the mean,
    times ``n * n``, or null beyond the range of a bigint; ``whitened``, the
    coordinate; ``explained``, the component's share of the variance; and
    ``identity_error``, the most by which an entry of the coordinates'
    covariance differs from the identity.

    A null vector, or one with a null, infinite or undefined entry, gives no
    row.  Repeated rows give rows each.  Where the vectors don't vary in as
    many directions, ``whitened`` is null for the others and ``explained`` 0.
    Vectors of different lengths are an error.  Other columns are ignored.
    """
    fit = fit_whitening(embeddings, column, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], SCHEMA)
    n, count = fit.n, len(fit.explained)
    mean = np.array([int(s) / n for s in fit.sums])
    sums = fit.sums.astype(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = grid_points(batch["vector"], len(mean))
            whitened = ((x - mean) @ fit.weights).ravel()
            fits = (((x - mean) * n) ** 2).sum(axis=1) < 2.0**62
            deviation = ((x * n - sums) ** 2).sum(axis=1)
            size = len(whitened)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].cast(pa.int64()).take(pa.array(np.repeat(rows, count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                    pa.array(whitened, from_pandas=True),
                    pa.array(np.tile(fit.explained, len(x))),
                    pa.array([fit.identity_error] * size, pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return embeddings.select("vec_id", F.col(column).alias("vector")).mapInArrow(project, SCHEMA)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four main whitened coordinates of every embedding."""
    return whiten(read_table(spark, root, "embeddings"))
