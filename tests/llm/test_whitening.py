"""Whitening, compared with plain linear algebra on small made-up vectors."""

import numpy as np

from placeweave.llm import exact_eigen
from placeweave.llm.whitening import whiten


def made_up_vectors(count, size, seed=7):
    pick = np.random.Generator(np.random.PCG64(seed))
    return (pick.normal(size=(count, size)) @ pick.normal(size=(size, size)) + 3).tolist()


def as_table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_coordinates_are_those_of_the_distinct_vectors(spark):
    vectors = made_up_vectors(300, 6)
    rows = [(k, v) for k, v in enumerate([*vectors, *vectors[:50] * 3])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert (got["n"] == len(fit)).all() and len(got) == 4 * len(rows) and got["identity_error"].max() < 1e-9
    for k in range(1, 5):
        part = got[got["component"] == k].sort_values("vec_id")
        expected = (x - fit.mean(axis=0)) @ directions[:, -k] / np.sqrt(values[-k])
        sign = np.sign(expected[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * expected, atol=1e-9)
        assert np.allclose(part["explained"], values[-k] / values.sum())
        assert part["deviation"].tolist() == ((x * len(fit) - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, vector string"
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, "a"), (2, [1.0, None], None), (3, [nan, 0.0], "a"), (4, [inf, 0.0], "a"), (5, [0.5, 1.0], "b"), (5, [0.5, 1.0], "b"), (None, [0.5, 2.0], "b")]
    got = as_table(whiten(spark.createDataFrame(rows, schema)))
    assert [(r[0], r[1]) for r in got] == [(5, 1), (5, 1), (5, 2), (5, 2), (None, 1), (None, 2)]
    by_key = {r[:2]: r for r in got}
    assert by_key[5, 1][2:4] == (2, 256**2) and abs(by_key[5, 1][4]) == 1.0 and by_key[5, 1][5:] == (1.0, 0.0)
    assert by_key[5, 2][4:6] == (None, 0.0)
    for few in (rows[:4], [], rows[4:6]):
        assert {r[4] for r in as_table(whiten(spark.createDataFrame(few, schema)))} <= {None}


def test_large_numbers_stay_exact(spark):
    rows = [(1, [1e9, 1e9 + 1.0]), (2, [1e9 + 1.0, 1e9]), (3, [1e9, 1e9])]
    got = as_table(whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")))
    assert {r[3] for r in got} == {256**2 * 5, 256**2 * 2}


def test_polynomial_and_roots(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], dtype=object)  # eigenvalues 1, 3 and 3
    polynomial = exact_eigen.characteristic_polynomial(spark, matrix)
    assert polynomial == [-9, 15, -7, 1]
    assert exact_eigen.largest_roots(polynomial, 3, 7) == [(3, 2), (1, 1)]
    pairs = exact_eigen.leading_eigenpairs(spark, matrix, 3)
    assert [float(value) for value, _ in pairs] == [3.0, 3.0, 1.0]
    found = np.array([vector for _, vector in pairs])
    assert np.allclose(found @ found.T, np.eye(3), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ found.T, found.T * [3, 3, 1], atol=1e-14)


def test_eigenvalues_that_almost_agree_keep_their_own_vectors(spark):
    big = 10**18
    matrix = np.array([[big + 1, 1, 0], [1, big + 1, 0], [0, 0, big]], dtype=object)  # big + 2, big and big
    (first, vector), *_ = exact_eigen.leading_eigenpairs(spark, matrix, 1)
    assert first == big + 2 and np.allclose(vector, [0.5**0.5, 0.5**0.5, 0], atol=1e-15)
