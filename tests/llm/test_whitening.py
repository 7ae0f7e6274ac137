"""Whitening against textbook formulas, on vectors made up for the tests."""

import itertools

import numpy as np
import pytest

from tradelake.llm import whitening


def leibniz(matrix, at):
    """The determinant of ``at`` times the identity less the matrix, from its definition."""
    n, total = len(matrix), 0
    for order in itertools.permutations(range(n)):
        sign = (-1) ** sum(a > b for k, a in enumerate(order) for b in order[k + 1:])
        for i, j in enumerate(order):
            sign *= at * (i == j) - int(matrix[i][j])
        total += sign
    return total


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(5)
    for size in (1, 2, 3, 5):
        factor = rng.integers(-10**6, 10**6, (size, size)).astype(object)
        factor[:, 0] *= size != 3
        matrix = factor @ factor.T
        found = whitening.characteristic_polynomial(spark, matrix)
        assert len(found) == size + 1 and found[-1] == 1
        for at in (0, 1, -7, 10**9):
            assert sum(c * at**k for k, c in enumerate(found)) == leibniz(matrix, at)


def test_roots_with_multiplicity():
    # (x - 9)(x - 4)^2 x
    polynomial = [0, -144, 88, -17, 1]
    assert [r / 2**whitening.PLACES for r in whitening.largest_roots(polynomial, 9)] == pytest.approx([9, 4, 4])
    assert [whitening.roots_above(polynomial, at) for at in (-1, 0, 3, 4, 8, 9)] == [4, 3, 3, 1, 1, 0]


@pytest.fixture()
def vectors(spark):
    def make(rows):
        return spark.createDataFrame([(i, v, "mine", 0) for i, v in rows], "vec_id long, embedding array<double>, component string, n int")
    return make


def test_whitened_vectors_match_eigenvectors(vectors):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1e3
    rows = [*enumerate(x.tolist()), (7, x[7].tolist()), (None, x[8].tolist()), (900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
            (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    got = whitening.whiten(vectors(rows), components=4).collect()
    whole = np.floor(256 * x)
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - whole.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 4 * 302
    for r in got:
        i, k = 8 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        assert abs(r["whitened"]) == pytest.approx(abs(want[i, k]), abs=1e-8)
        assert r["explained"] == pytest.approx(values[::-1][k] / values.sum())
        assert r["n"] == 300 and r["identity_error"] < 1e-9
        assert int(r["deviation"]) == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(whole[i], whole.sum(0), strict=True))


def test_equal_variances_ties_and_huge_components(vectors):
    corners = [(i, [float(a), float(b), 0.0]) for i, (a, b) in enumerate(itertools.product([-1e12, 1e12], repeat=2))]
    got = whitening.whiten(vectors(corners), components=3).collect()
    # Both directions have the same variance, the third has none.
    assert len(got) == 8 and {r["component"] for r in got} == {1, 2}
    assert all(r["explained"] == pytest.approx(0.5) and r["identity_error"] < 1e-12 for r in got)
    for i in range(4):
        assert sum(r["whitened"] ** 2 for r in got if r["vec_id"] == i) == pytest.approx(2)


def test_lengths_apart_equal_vectors_and_no_rows(vectors):
    short, long = [(i, [float(i)]) for i in range(5)], [(10 + i, [float(i), 2.0 * i]) for i in range(3)]
    got = whitening.whiten(vectors(short + long)).collect()
    assert {(r["vec_id"], r["n"]) for r in got} == {*((i, 5) for i in range(5)), *((10 + i, 3) for i in range(3))}
    assert whitening.whiten(vectors([(1, [2.0, 3.0]), (2, [2.0, 3.0])])).count() == 0
    assert whitening.whiten(vectors([(1, None)])).count() == 0
