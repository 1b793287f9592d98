"""Eigenvalues and eigenvectors of an integer matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes, by reduction to Hessenberg
form, and put together by the Chinese remainder theorem.  Spark deals the
primes over its tasks.  All roots of a symmetric matrix are real.  Descartes'
rule of signs then counts the roots above any point exactly, which isolates
each one to any precision.  Inverse iteration on the matrix less the root, in
long decimals, gives the vectors, also where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary digits of a root, relative to the trace, and decimal digits of the inverse iteration.
ROOT_BITS = 160
DIGITS = 110


def primes_below(limit: int) -> Iterator[int]:
    """Primes under ``limit``, at most 2**32, from the greatest down."""
    for n in range(limit - 1 - limit % 2, 2, -2):
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These four witnesses decide every number below 2**32.
        if all(_is_witness_passed(n, a, odd, twos) for a in (2, 3, 5, 7)):
            yield n


def _is_witness_passed(n: int, a: int, odd: int, twos: int) -> bool:
    x = pow(a, odd, n)
    return n == a or x == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, from the constant one up."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        share = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - share[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * share % prime).sum(axis=1)) % prime
    found = np.zeros((size + 1, size + 1), dtype=np.int64)  # row k: the polynomial of the leading k rows
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        weights, product = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % prime).sum(axis=0)) % prime
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of ``det(x - matrix)``, from the constant one up.

    ``matrix`` is a symmetric object array of integers without negative eigenvalues.
    """
    size, trace = len(matrix), sum(int(matrix[i, i]) for i in range(len(matrix)))
    # With roots of a given sum, no coefficient exceeds those of equal roots.
    most, product, chosen = 2 * (1 + trace // size + 1) ** size, 1, []
    for prime in primes_below(1 << 31):
        if product > most:
            break
        product *= prime
        chosen.append((prime,))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [polynomial_modulo(matrix, prime) for prime in batch["prime"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["prime"], pa.array(rows, pa.list_(pa.int64()))], ["prime", "residues"])

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    primes = spark.createDataFrame(chosen, "prime long").repartition(tasks)
    value, modulus = [0] * (size + 1), 1
    # One row of matrix size for each prime.
    for prime, residues in primes.mapInArrow(reduce, "prime long, residues array<long>").collect():
        inverse = pow(modulus, -1, prime)
        value = [v + modulus * ((r - v) * inverse % prime) for v, r in zip(value, residues)]
        modulus *= prime
    return [v - modulus if 2 * v > modulus else v for v in value]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``: the sign changes once the polynomial is moved there."""
    moved = list(polynomial)
    for low in range(len(moved) - 1):
        for k in range(len(moved) - 2, low - 1, -1):
            moved[k] += point * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value_at(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value


def largest_roots(polynomial: list[int], count: int, most: int) -> list[tuple[int, int]]:
    """The greatest roots, from the top, as whole numbers not below them, with their multiplicities.

    All roots must be real and between 0 and ``most``.  Stops once ``count``
    roots are found.  Roots that round to the same whole number count as one.
    """
    found, above, top = [], 0, most
    while above < min(count, len(polynomial) - 1):
        low, high, upto = -1, top, len(polynomial) - 1
        while high - low > 1 and upto - above > 1:
            middle = (low + high) // 2
            more = _roots_above(polynomial, middle)
            if more > above:
                low, upto = middle, more
            else:
                high = middle
        while high - low > 1:
            # One root is left, so the sign tells on which side of it a point lies.
            middle = (low + high) // 2
            value = _value_at(polynomial, middle)
            if value and (value < 0) == (above % 2 == 0):
                low = middle
            else:
                high = middle
        found.append((high, upto - above))
        above, top = upto, low
    return found


def _null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> list[np.ndarray]:
    """``count`` orthonormal vectors that ``matrix - root`` takes to almost nothing."""
    size = len(matrix)
    lower = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
    lower[np.diag_indices(size)] -= root
    tiny = max(abs(v) for v in lower.ravel()).scaleb(10 - DIGITS) or Decimal(1)
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(lower[k:, k])))
        lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
        if abs(lower[k, k]) < tiny:
            lower[k, k] = tiny
        lower[k + 1 :, k] = lower[k + 1 :, k] / lower[k, k]
        lower[k + 1 :, k + 1 :] = lower[k + 1 :, k + 1 :] - np.outer(lower[k + 1 :, k], lower[k, k + 1 :])
    start = np.random.Generator(np.random.PCG64(11))
    found: list[np.ndarray] = []
    for _ in range(count):
        vector = np.array([Decimal(int(v)) for v in start.integers(1, 1000, size)], dtype=object)
        for _ in range(3):
            vector = vector[order]
            for k in range(size):
                vector[k] -= np.dot(lower[k, :k], vector[:k]) if k else 0
            for k in range(size - 1, -1, -1):
                rest = np.dot(lower[k, k + 1 :], vector[k + 1 :]) if k < size - 1 else 0
                vector[k] = (vector[k] - rest) / lower[k, k]
            for other in found:
                vector = vector - np.dot(vector, other) * other
            vector = vector / np.dot(vector, vector).sqrt()
        found.append(vector)
    return found


def leading_eigenpairs(spark: SparkSession, matrix: np.ndarray, count: int) -> list[tuple[Decimal, np.ndarray]]:
    """The greatest eigenvalues, falling, each with a unit eigenvector in double precision.

    ``matrix`` is a symmetric object array of integers without negative
    eigenvalues.  Each vector's greatest entry is positive.  Eigenvalues of 0
    are left out, so there may be fewer than ``count``.
    """
    trace = sum(int(matrix[i, i]) for i in range(len(matrix)))
    if trace == 0:
        return []
    shift = max(0, ROOT_BITS - trace.bit_length())
    polynomial = characteristic_polynomial(spark, matrix)
    scaled = [c << shift * (len(matrix) - k) for k, c in enumerate(polynomial)]
    pairs = []
    with localcontext() as context:
        context.prec = DIGITS
        for root, times in largest_roots(scaled, count, trace << shift):
            if root == 0:
                break
            value = Decimal(root) / (1 << shift)
            for vector in _null_vectors(matrix, value, min(times, count - len(pairs))):
                vector = vector.astype(np.float64)
                pairs.append((value, vector * np.sign(vector[np.argmax(np.abs(vector))])))
    return pairs
