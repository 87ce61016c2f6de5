"""Whitening of embeddings by exact principal components.

Entries become integers, so the scatter matrix and its characteristic polynomial
are exact. The polynomial is found modulo many primes and put together by
Chinese remainders; its roots are the eigenvalues. Only sums over all
vectors, whose number depends on the dimensions alone, leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are kept in steps of 1 / SCALE.
SCALE = 64
#: Exact sums travel as digits of this many bits.
DIGIT = 32
#: Eigenvalues of the scatter matrix are exact to this many bits after the point.
BITS = 64
#: Residues below 2**26 leave room to add up 2**11 products in 64 bits.
PRIME_BITS, MAX_DIMENSIONS = 26, 1 << 11


def integers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * entry); Python integers where 64 bits could not hold their squares."""
    steps = np.floor(vectors * float(SCALE))
    if not steps.size or np.abs(steps).max() < 1 << 26:
        return steps.astype(np.int64)
    return np.array([[int(v) for v in row] for row in steps], object)


def usable(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have `length` finite entries, and those as rows of doubles."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    sizes = np.diff(vectors.offsets.to_numpy())
    ok = vectors.is_valid().to_numpy(zero_copy_only=False) & (sizes == length)
    rows = vectors.filter(pa.array(ok)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)  # a null entry reads as NaN
    finite = np.isfinite(rows).all(1)
    ok[ok] = finite
    return ok, rows[finite]


def scatter_sums(vectors: DataFrame, length: int) -> np.ndarray:
    """Exact sums of all products of entries, over all usable vectors with a 1 put before each.

    Row and column 0 hold the number of vectors and their sums.
    """
    upper = np.triu_indices(length + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1), object)
        for batch in batches:
            y = integers(usable(batch.column(0), length)[1])
            y = np.hstack([np.ones((len(y), 1), y.dtype), y])
            if y.dtype != object and len(y) * int(np.abs(y).max(initial=0)) ** 2 < 1 << 53:
                y = y.astype(np.float64)  # sums below 2**53 are exact, and fast
                total += (y.T @ y).astype(np.int64).astype(object)
            else:
                y = y.astype(object)
                total += y.T @ y
        cells, places, digits = [], [], []
        for cell, value in enumerate(total[upper]):
            sign, left, place = (-1 if value < 0 else 1), abs(value), 0
            while left:
                cells.append(cell)
                places.append(place)
                digits.append(sign * (left & ((1 << DIGIT) - 1)))
                left, place = left >> DIGIT, place + 1
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(places, pa.int32()), pa.array(digits, pa.int64())], ["cell", "place", "digit"])

    sums = vectors.mapInArrow(add, "cell int, place int, digit long").groupBy("cell", "place").agg(F.sum("digit").alias("digit"))
    total = np.zeros((length + 1, length + 1), object)
    for r in sums.collect():  # a few digits for each pair of dimensions
        i, j = upper[0][r.cell], upper[1][r.cell]
        total[i, j] += r.digit << (DIGIT * r.place)
        total[j, i] = total[i, j]
    return total


def primes(count: int) -> list[int]:
    """The `count` largest primes below 2**PRIME_BITS."""
    small = np.array([p for p in range(2, 1 << (PRIME_BITS // 2)) if all(p % q for q in range(2, isqrt(p) + 1))])
    found, n = [], (1 << PRIME_BITS) - 1
    while len(found) < count:
        if (n % small).all():
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo `p`, constant first.

    The matrix is brought to Hessenberg form by row and column operations that keep
    its eigenvalues; there, each leading block's polynomial follows from the smaller ones.
    """
    h, d = matrix % p, len(matrix)
    for k in range(d - 2):
        rows = np.flatnonzero(h[k + 1 :, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - np.outer(factors, h[k + 1])) % p
        h[:, k + 1] = (h[:, k + 1] + h[:, k + 2 :] @ factors) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p if i else below
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - weights @ blocks[: k + 1]) % p
    return blocks[d]


def characteristic_polynomial(vectors: DataFrame, scatter: np.ndarray) -> list[int]:
    """Exact coefficients, constant first. Each prime is one row of a Spark job.

    No coefficient exceeds (1 + mean eigenvalue) ** dimensions, as no eigenvalue is negative.
    """
    d = len(scatter)
    bound = 2 * (2 + int(np.trace(scatter)) // d) ** d
    chosen = primes(bound.bit_length() // (PRIME_BITS - 1) + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in (int(p) for b in batches for p in b.column(0).to_pylist()):
            own = polynomial_modulo((scatter % p).astype(np.int64), p)
            yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([own.tolist()], pa.list_(pa.int64()))], ["p", "residues"])

    spark = vectors.sparkSession
    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in chosen], "p long").repartition(tasks).mapInArrow(residues, "p long, residues array<long>").collect()
    whole = prod(chosen)
    shares = [(whole // r.p) * pow(whole // r.p, -1, r.p) for r in found]
    values = [sum(s * r.residues[k] for s, r in zip(shares, found)) % whole for k in range(d + 1)]
    return [v - whole if 2 * v > whole else v for v in values]


def roots_above(poly: list[int], at: int) -> int:
    """How many roots are larger than `at`: the sign changes among the coefficients around that point.

    This count is exact where all roots are real, as those of a symmetric matrix are.
    """
    shifted = list(poly)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int) -> list[int]:
    """The `count` largest positive roots, times 2**BITS and rounded up, falling; repeated ones as often as they occur."""
    d = len(poly) - 1
    poly = [c << (BITS * (d - k)) for k, c in enumerate(poly)]  # the polynomial of the roots times 2**BITS
    top = 1 << max(0, -poly[d - 1]).bit_length()  # no root exceeds their sum
    found, open_ranges = [], [(0, top, roots_above(poly, 0), 0)]
    while open_ranges and len(found) < count:
        low, high, above_low, above_high = open_ranges.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:  # the sign changes at the root only
            positive = above_high % 2 == 0
            while high - low > 1:
                middle, value = (low + high) // 2, 0
                for c in reversed(poly):
                    value = value * middle + c
                low, high = (low, middle) if value == 0 or (value > 0) == positive else (middle, high)
            found.append(high)
        elif high - low == 1:
            found += [high] * inside
        else:
            middle = (low + high) // 2
            between = roots_above(poly, middle)
            open_ranges += [(low, middle, above_low, between), (middle, high, between, above_high)]
    return found[:count]


def components(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root, by inverse iteration in fixed-point integers.

    A solution is kept at right angles to the components before it, which tells those of a repeated root apart.
    """
    d, found = len(scatter), []
    start = np.random.default_rng(1)
    for root in roots:
        m = (scatter << (2 * BITS)) - np.diag([root << BITS] * d).astype(object)
        order, steps = np.arange(d), []
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(m[k:, k])))
            m[[k, pivot]], order[[k, pivot]] = m[[pivot, k]], order[[pivot, k]]
            m[k, k] = m[k, k] or 1
            factors = (m[k + 1 :, k] << (2 * BITS)) // m[k, k]
            m[k + 1 :, k + 1 :] -= np.outer(factors, m[k, k + 1 :]) >> (2 * BITS)
            m[k + 1 :, k] = factors
        v = np.array([int(x) for x in start.integers(1 << 40, 1 << 41, d)], object) << BITS
        for _ in range(3):
            for other in found:
                v = v - (other * (int(v @ other) >> (2 * BITS)) >> (2 * BITS))
            v = v[order]
            for k in range(d):
                v[k + 1 :] -= m[k + 1 :, k] * v[k] >> (2 * BITS)
            for k in reversed(range(d)):
                v[k] = ((v[k] - (int(m[k, k + 1 :] @ v[k + 1 :]) >> (2 * BITS))) << (2 * BITS)) // m[k, k]
            v = (v << (2 * BITS)) // (isqrt(int(v @ v)) or 1)
        for other in found:
            v = v - (other * (int(v @ other) >> (2 * BITS)) >> (2 * BITS))
        found.append((v << (2 * BITS)) // isqrt(int(v @ v)))
    return np.array([[int(x) / (1 << (2 * BITS)) for x in v] for v in found], np.float64).reshape(-1, d)


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", limit: int = 32) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Vectors that are null, hold a null or a non-finite entry, or have another length than
    most are left out; repeated rows count each time. Without vectors there is no row.
    Entries count in steps of 1/64.

    Returns for every vector left and each of the first `limit` components, numbered from 1 by
    falling variance: `id_column`, component, n (vectors), deviation (n squared times the squared distance
    from the mean in steps; null beyond 64 bits), whitened, explained (the component's
    share of the variance) and identity_error (how far the covariance of all whitened values is from
    the identity). A component without variance has no whitened values.
    """
    column_of = vectors.select(F.col(column).alias("vector"))
    common = column_of.where("size(vector) > 0").groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sums = scatter_sums(column_of, common.length) if common else np.zeros((1, 1), object)
    n, d = int(sums[0, 0]), len(sums) - 1
    if d > MAX_DIMENSIONS:
        raise ValueError(f"vectors of more than {MAX_DIMENSIONS} dimensions are not supported")
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    total = sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)  # n squared times the covariance
    roots = largest_roots(characteristic_polynomial(vectors, scatter), limit)
    values = np.array([r / (1 << BITS) for r in roots])
    project = components(scatter, roots) / np.sqrt(values)[:, None]
    error = float(np.abs(project @ scatter.astype(np.float64) @ project.T - np.eye(len(roots))).max(initial=0))
    shown = min(limit, d)
    trace, farthest = int(np.trace(scatter)), int(np.abs(total).max())
    explained = np.array([r / (trace << BITS) for r in roots] + [0.0] * (shown - len(roots)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                ok, rows = usable(part.column(1), d)
                y = integers(rows)
                if y.dtype != object and d * (n * int(np.abs(y).max(initial=0)) + farthest) ** 2 >= 1 << 63:
                    y = y.astype(object)
                away = y * n - (total if y.dtype == object else total.astype(np.int64))
                squares = (away * away).sum(1)
                white = np.full((len(y), shown), np.nan)
                white[:, : len(roots)] = away.astype(np.float64) @ project.T
                count = len(y) * shown
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).filter(pa.array(ok)).take(pa.array(np.repeat(np.arange(len(y)), shown))),
                        pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(y))),
                        pa.array(np.full(count, n)),
                        pa.array([s if s < 1 << 63 else None for s in squares.tolist() for _ in range(shown)], pa.int64()),
                        pa.array(white.ravel(), mask=np.isnan(white.ravel())),
                        pa.array(np.tile(explained, len(y))),
                        pa.array(np.full(count, error)),
                    ],
                    [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.select(id_column, column).mapInArrow(apply, schema)
