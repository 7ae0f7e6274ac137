"""Whitened embeddings from an exact characteristic polynomial.

The vectors are whole numbers, so their scatter matrix is one too, and so is
its characteristic polynomial. Spark sums the scatter and reduces it to
Hessenberg form once for each of many primes, one task for some of them; the
remainders together give the exact coefficients. The variances are this
polynomial's roots, each isolated by counting the roots above a point, and the
components span the null space that belongs to each root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.text import save

#: Roots are isolated to so many binary places.
PLACES = 128
WIDE = pa.decimal128(38, 0)


def is_finite(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` exactly, as Python integers: pieces of 16 bits are multiplied as floats, which hold their sums."""
    pieces = min(4, 1 + (int(np.abs(x.astype(float)).max(initial=0)) + 1).bit_length() // 16)
    parts = [(x >> 16 * k if k == pieces - 1 else x >> 16 * k & 0xFFFF).astype(float) for k in range(pieces)]
    return sum(((a.T @ b).astype(np.int64).astype(object) << 16 * (i + k) for i, a in enumerate(parts) for k, b in enumerate(parts)),
               np.zeros((x.shape[1],) * 2, object))


def scatter(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many vectors of whole numbers there are, their sums, and the sums of all products of two components, all exact.

    Each task sends one row for each product; Spark adds them up.
    """
    upper = np.triu_indices(size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            # A column of ones makes the counts and the sums products too.
            x = _matrix(batch.column(0))
            total += _products(np.column_stack([np.ones(len(x), np.int64), x]))
        own = total[upper].tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0]), pa.array(upper[1]), pa.array([Decimal(v >> 64) for v in own], WIDE),
             pa.array([Decimal(v & 2**64 - 1) for v in own], WIDE)], names=["i", "j", "high", "low"])

    sums = np.zeros((size + 1, size + 1), object)
    tasks = vectors.mapInArrow(run, "i long, j long, high decimal(38,0), low decimal(38,0)")
    for i, j, high, low in tasks.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        sums[i, j] = sums[j, i] = (int(high) << 64) + int(low)
    return int(sums[0, 0]), sums[0, 1:], sums[1:, 1:]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, the constant first, of the characteristic polynomial modulo a prime below 2^31."""
    h, n = matrix.copy(), len(matrix)
    for k in range(n - 2):
        rows = np.flatnonzero(h[k + 1:, k])
        if not len(rows):
            continue
        pivot = k + 1 + int(rows[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(n):
        # Determinant of the first k + 1 rows and columns, expanded along its last column.
        own, below = -h[k, k] * leading[k] % p, 1
        own[1:] += leading[k, :-1]
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            own = (own - int(h[i, k]) * below % p * leading[i]) % p
            if not below:
                break
        leading[k + 1] = own % p
    return leading[n]


def _primes(count: int) -> list[int]:
    """The largest primes below 2^31."""
    small = [n for n in range(2, 46_341) if all(n % d for d in range(2, math.isqrt(n) + 1))]
    found, top = [], 2**31
    while len(found) < count:
        sieve = np.ones(2**16, bool)
        top -= 2**16
        for q in small:
            sieve[-top % q::q] = False
        found += (top + np.flatnonzero(sieve)[::-1]).tolist()
    return found[:count]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, the constant first, for a matrix of whole numbers without negative roots."""
    n = len(matrix)
    # No coefficient is larger than if all roots were equal.
    bits = n * (int(np.trace(matrix)) // n + 2).bit_length() + 2
    primes, whole = _primes(bits // 30 + 1), matrix.tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("id").to_pylist()
            found = [polynomial_modulo(np.array([[v % primes[i] for v in row] for row in whole], np.int64), primes[i]) for i in own]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([f.tolist() for f in found], pa.list_(pa.int64()))],
                                             names=["id", "rest"])

    rests = dict(spark.range(len(primes)).mapInArrow(run, "id long, rest array<long>").collect())
    product, out = math.prod(primes), np.zeros(n + 1, object)
    for i, p in enumerate(primes):
        others = product // p
        out += np.array(rests[i], object) * (others * pow(others, -1, p))
    return [c - product if c > product // 2 else c for c in (int(v) % product for v in out)]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with real roots only are larger than ``at``: its sign changes when shifted there."""
    c = polynomial.copy()
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += at * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots, the largest first, in units of 2^-PLACES and rounded down."""
    degree = len(polynomial) - 1
    scaled = [c << PLACES * (degree - k) for k, c in enumerate(polynomial)]
    top, found = -scaled[-2] + 1, []
    for k in range(1, min(count, degree) + 1):
        # At least k roots are above low, fewer above high.
        low, high = 0, found[-1] + 1 if found else top
        if roots_above(scaled, low) < k:
            break
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        found.append(low)
    return found


def null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> np.ndarray:
    """``count`` orthonormal vectors that the matrix only stretches by ``root``, by inverse iteration in the decimal context."""
    n, tiny = len(matrix), abs(root).scaleb(-60)
    a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    a[np.diag_indices(n)] -= root
    rng = np.random.default_rng(0)
    start = np.array([[Decimal(int(v)) for v in row] for row in rng.integers(1, 1000, (n, count))], object)
    order, lower = np.arange(n), np.zeros((n, n), object)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        for part in (a, lower, order):
            part[[k, pivot]] = part[[pivot, k]]
        a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
        lower[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k:] -= lower[k + 1:, k, None] * a[k, k:]
    for _ in range(2):
        x = start[order]
        for k in range(n):
            x[k + 1:] -= lower[k + 1:, k, None] * x[k]
        for k in range(n - 1, -1, -1):
            x[k] = (x[k] - (a[k, k + 1:, None] * x[k + 1:]).sum(axis=0)) / a[k, k]
        for j in range(count):
            for _ in range(2):
                for i in range(j):
                    x[:, j] -= x[:, i] * (x[:, i] * x[:, j]).sum()
                x[:, j] /= (x[:, j] * x[:, j]).sum().sqrt()
        start = x
    return start.astype(float)


@dataclass
class Whitening:
    """What turns a vector into uncorrelated numbers of variance one."""

    n: int
    sums: np.ndarray
    #: Orthonormal columns, and the variance along each.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The squared distance of each vector from the mean, times ``n`` squared, exactly."""
        largest = self.n * (int(np.abs(x.astype(float)).max(initial=0)) + 1) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest**2 * max(len(self.sums), 1) < 2**63 else object
        apart = self.n * x.astype(kind) - self.sums.astype(kind)
        return (apart * apart).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """The ``components`` directions of largest variance of distinct vectors of ``size`` whole numbers.

    Directions without variance are left out, so there may be fewer.
    """
    n, sums, products = scatter(vectors, size)
    matrix = n * products - np.multiply.outer(sums, sums)
    # The matrix is n^2 times the covariance; a common factor only makes the numbers longer.
    common = max(math.gcd(*matrix.ravel().tolist()), 1)
    matrix //= common
    total = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if total else []
    with localcontext() as context:
        context.prec = len(str(total)) + 90
        values = {r: Decimal(r) / 2**PLACES for r in roots}
        found = [null_vectors(matrix, value, roots.count(r)) for r, value in values.items()]
        variances = [float(values[r] * common / n**2) for r in roots]
        return Whitening(n, sums, np.column_stack([np.zeros((size, 0)), *found]), np.array(variances),
                         float(Decimal(total) * common / max(n, 1)**2))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Every vector along the ``components`` directions of largest variance, scaled to variance one.

    Components become whole numbers, ``floor(scale * c)``; the directions are
    fitted to the distinct vectors among them. One row for each row and
    direction: the id, ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (squared distance from the mean times
    ``n`` squared, exact; null beyond 38 digits), ``whitened``, ``explained``
    (the direction's share of all variance) and ``identity_error`` (how far the
    whitened fit is from uncorrelated numbers of variance one, at most).

    Rows whose vector is null or has null or non-finite components are left
    out. Vectors of another length are fitted and whitened among their own.
    Directions without variance have no rows, so equal vectors alone and an
    empty table give none. Repeated rows are whitened alike; other columns are
    not read.
    """
    whole = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale))
    rows = save(vectors.filter(is_finite(F.col(vector))).select(F.col(id_column).alias("id"), whole.alias("x")), "vectors")
    parts = [_whitened(rows.filter(F.size("x") == size), size, components, id_column)
             for (size,) in rows.select(F.size("x")).distinct().collect() if size]
    out = parts[0] if parts else _whitened(rows.filter("false"), 1, components, id_column)
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def _whitened(rows: DataFrame, size: int, components: int, id_column: str) -> DataFrame:
    fit = save(rows.select("x").distinct(), "fit")
    model = fit_whitening(fit, size, components)
    found = len(model.variances)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = model.project(_matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in own.T], names=[f"c{k}" for k in range(found)])

    error = 0.0
    if found:
        pairs = [(i, j) for i in range(found) for j in range(i, found)]
        sides = fit.mapInArrow(check, ", ".join(f"c{k} double" for k in range(found)))
        values = sides.agg(*(F.covar_pop(f"c{i}", f"c{j}").alias(f"v{i}_{j}") for i, j in pairs)).first()
        error = max(abs(v - (i == j)) for v, (i, j) in zip(values, pairs, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not found:
                continue
            x = _matrix(batch.column("x"))
            each = pa.array(np.repeat(np.arange(len(x)), found))
            apart = [Decimal(d) if d < 10**38 else None for d in model.deviations(x)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 pa.array(apart, WIDE).take(each), pa.array(model.project(x).ravel()),
                 pa.array(np.tile(model.variances / model.total_variance, len(x)))],
                names=[id_column, "component", "deviation", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, component int, deviation decimal(38,0), whitened double, explained double").select(
        id_column, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))
