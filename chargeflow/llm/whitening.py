"""Whitened principal components of embeddings, from an exact covariance matrix.

Vectors are put on an integer grid first. Their sums and products are then whole numbers, so the
covariance is the same in every run, however Spark deals out the rows. With ``n`` vectors of sum
``S``, the matrix ``M = n * sum(x x') - S S'`` is ``n * n`` times the covariance and has whole
entries. Its eigenvalues are the roots of its characteristic polynomial:

1. the polynomial is computed modulo many primes, each in its own task, by reduction to
   Hessenberg form, and put together by the Chinese remainder theorem;
2. all roots are real, so sign changes count the roots above a number without error, and
   bisection encloses the largest ones;
3. inverse iteration at a root, with more digits than the root has, gives its eigenvectors.

Only numbers that depend on the dimension reach the driver.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whole steps of the grid between 0 and 1.
SCALE = 256
#: Binary digits after the point to which eigenvalues of ``M`` are enclosed.
ROOT_BITS = 64
_WORD = 1 << 60
_OUTPUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """The largest components of a set of vectors; ``weights`` has a column for each."""

    n: int
    sums: list[int]
    weights: np.ndarray  #: eigenvectors over the square roots of their eigenvalues
    explained: np.ndarray  #: each component's share of the total variance
    identity_error: float  #: largest deviation of the whitened vectors' covariance from the identity


def grid_vectors(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has ``dimension`` finite entries, and these vectors on the grid."""
    rows = np.flatnonzero(pc.equal(pc.list_value_length(vectors), dimension).fill_null(False).to_numpy(zero_copy_only=False))
    entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimension)
    finite = np.isfinite(entries).all(1)
    return rows[finite], np.clip(np.floor(entries[finite] * SCALE), -(2.0**62), 2.0**62).astype(np.int64)


def _packed(x: np.ndarray) -> pa.Array:
    """One byte string for each vector, equal for equal vectors only."""
    small = (np.abs(x) < 1 << 31).all(1)
    return pa.array([(v.astype("<i4") if s else v).tobytes() for v, s in zip(x, small.tolist())], pa.binary())


def _unpacked(packed: pa.Array, dimension: int) -> np.ndarray:
    parts = packed.to_pylist()
    small = [p for p in parts if len(p) == 4 * dimension]
    large = [p for p in parts if len(p) != 4 * dimension]
    read = lambda values, kind: np.frombuffer(b"".join(values), kind).reshape(-1, dimension).astype(np.int64)
    return np.concatenate([read(small, "<i4"), read(large, "<i8")])


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x' x`` as Python integers. Floating-point products are used where they can't round."""
    largest = int(np.abs(x).max(initial=0))
    rows = (1 << 53) // max(1, largest * largest)
    total = np.zeros((x.shape[1], x.shape[1]), object)
    if rows < 16:  # very large entries: slow, but still without rounding
        wide = x.astype(object)
        return total + wide.T @ wide if len(x) else total
    for a in range(0, len(x), rows):
        part = x[a : a + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _moments(vectors: DataFrame, dimension: int) -> tuple[int, np.ndarray]:
    """Number of distinct vectors, and the sum of products of ``(1, x)`` with itself."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_packed(grid_vectors(batch["vector"], dimension)[1])], ["x"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension + 1, dimension + 1), object)
        for batch in batches:
            x = _unpacked(batch["x"], dimension)
            total += exact_products(np.concatenate([np.ones((len(x), 1), np.int64), x], 1))
        i, j = np.triu_indices(dimension + 1)
        cells = total[i, j]
        # Two parts of a number: neither sum can exceed what a decimal holds.
        parts = [pa.array(p.tolist(), pa.decimal128(38, 0)) for p in (cells // _WORD, cells % _WORD)]
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *parts], ["i", "j", "high", "low"])

    distinct = vectors.select("vector").mapInArrow(pack, "x binary").distinct()
    cells = distinct.mapInArrow(add_up, "i int, j int, high decimal(38,0), low decimal(38,0)")
    sums = cells.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).toArrow()
    total = np.zeros((dimension + 1, dimension + 1), object)
    for i, j, high, low in zip(*(sums[c].to_pylist() for c in ("i", "j", "high", "low"))):
        total[i, j] = total[j, i] = int(high) * _WORD + int(low)
    return total[0, 0], total


def primes_below(top: int, count: int) -> np.ndarray:
    """The ``count`` largest primes below ``top``."""
    small = np.ones(math.isqrt(top) + 2, bool)
    small[:2] = False
    for p in range(2, math.isqrt(len(small)) + 1):
        if small[p]:
            small[p * p :: p] = False
    found, high = np.zeros(0, np.int64), top
    while len(found) < count and high > len(small):
        low = max(len(small), high - 40 * count - 1000)
        block = np.ones(high - low, bool)
        for p in np.flatnonzero(small):
            block[-low % p :: p] = False
        found, high = np.concatenate([found, low + np.flatnonzero(block)[::-1]]), low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial of a matrix modulo a prime below 2**31, highest power first.

    Similarity transformations clear everything below the first subdiagonal; the polynomials of
    the leading blocks then follow from each other.
    """
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        pivot = k + filled[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)  # lowest power first
    blocks[0, 0] = 1
    for k in range(1, d + 1):
        blocks[k, 1:] = blocks[k - 1, :-1]
        blocks[k] = (blocks[k] - h[k - 1, k - 1] * blocks[k - 1]) % p
        path = 1
        for i in range(k - 1, 0, -1):
            path = path * int(h[i, i - 1]) % p
            if not path:
                break
            blocks[k] = (blocks[k] - int(h[i - 1, k - 1]) * path % p * blocks[i - 1]) % p
    return blocks[d, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, highest power first, for a symmetric matrix without negative eigenvalues."""
    d = len(matrix)
    # Signs alternate, and the sizes add up to the product of (1 + eigenvalue).
    bits = d * math.log2(1 + int(np.trace(matrix)) / d) + 8
    primes = primes_below(1 << 31, int(bits / 30.9) + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [int(primes[k]) for k in batch["id"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array([polynomial_modulo(matrix, p).tobytes() for p in own], pa.binary())], ["prime", "residues"]
            )

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "prime long, residues binary").toArrow()
    moduli = table["prime"].to_pylist()
    product = math.prod(moduli)
    shares = [product // p * pow(product // p, -1, p) for p in moduli]
    residues = [np.frombuffer(r, np.int64).tolist() for r in table["residues"].to_pylist()]
    values = [sum(s * r for s, r in zip(shares, column)) % product for column in zip(*residues)]
    return [v - product if v > product // 2 else v for v in values]


def roots_above(polynomial: list[int], place: int) -> int:
    """How many roots exceed ``place``, for a polynomial that has real roots only.

    Moved there, its number of sign changes is that of its positive roots.
    """
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += place * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[int]:
    """The ``count`` largest roots, none below zero and none above ``bound``, each rounded up to whole numbers."""
    found = []
    for k in range(1, min(count, len(polynomial) - 1) + 1):
        low, above_low = -1, len(polynomial) - 1
        high, above_high = (found[-1], k - 1) if found else (bound, 0)
        if found:
            above_high = roots_above(polynomial, high)
            if roots_above(polynomial, high - 1) >= k:  # as large as the last one
                found.append(high)
                continue
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(polynomial, middle)
            else:  # a single root: the value's sign tells on which side it is
                value = 0
                for c in polynomial:
                    value = value * middle + c
                above = above_low if value and (value < 0) == above_low % 2 else above_high
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found


def eigenvectors(matrix: np.ndarray, root: decimal.Decimal, count: int) -> np.ndarray:
    """``count`` orthonormal eigenvectors (columns) at an eigenvalue known to many digits."""
    d = len(matrix)
    number = np.frompyfunc(decimal.Decimal, 1, 1)
    a = number(matrix)
    a[np.arange(d), np.arange(d)] -= root
    order, tiny = np.arange(d), decimal.Decimal(10) ** (-decimal.getcontext().prec)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if not a[k, k]:
            a[k, k] = tiny
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    x = number(np.random.default_rng(0).integers(1, 1000, (d, count)).astype(object))
    for _ in range(12):
        before, x = x, x[order]
        for k in range(1, d):
            x[k] -= a[k, :k] @ x[:k]
        for k in range(d - 1, -1, -1):
            x[k] = (x[k] - a[k, k + 1 :] @ x[k + 1 :]) / a[k, k]
        for c in range(count):
            for _ in range(2):
                for b in range(c):
                    x[:, c] -= x[:, b] * (x[:, b] @ x[:, c])
                x[:, c] /= (x[:, c] @ x[:, c]).sqrt()
        # What is left of the new vectors outside the space of the old ones.
        rest = x - before @ (before.T @ x)
        if max(abs(v) for v in rest.flat) < decimal.Decimal("1e-25"):
            break
    return x


def _components(spark: SparkSession, n: int, total: np.ndarray, count: int) -> Whitening | None:
    sums = total[0, 1:]
    matrix = n * total[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(matrix))
    if not trace:
        return None
    scaled = [c << (ROOT_BITS * k) for k, c in enumerate(characteristic_polynomial(spark, matrix))]
    roots = [r for r in largest_roots(scaled, count, (trace << ROOT_BITS) + 1) if r > 0]
    with decimal.localcontext() as context:
        context.prec = 60 + 2 * len(str(trace))
        columns, values = [], []
        for root in dict.fromkeys(roots):
            value = decimal.Decimal(root) / (1 << ROOT_BITS)
            columns.append(eigenvectors(matrix, value, roots.count(root)))
            values += [value] * roots.count(root)
        vectors = np.concatenate(columns, 1)
        # The covariance's eigenvalue is the matrix's over n * n.
        weights = (vectors * np.array([n / v.sqrt() for v in values], object)).astype(np.float64)
        used = np.frompyfunc(decimal.Decimal, 1, 1)(weights.astype(object))
        whitened = used.T @ (np.frompyfunc(decimal.Decimal, 1, 1)(matrix) @ used) / (n * n)
        error = float(max(abs(v) for v in (whitened - np.identity(len(values), dtype=int)).flat))
        explained = np.array([float(v / trace) for v in values])
    return Whitening(n, sums.tolist(), weights, explained, error)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over dimensions of ``(n * x - S) ** 2``, exact."""
    most = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if most * most * len(sums) < 1 << 63 else object
    away = x.astype(kind) * n - np.array(sums, kind)
    found = (away * away).sum(1)
    return pa.array(found, pa.int64()).cast(pa.decimal128(38, 0)) if kind is np.int64 else pa.array([v if v < 10**38 else None for v in found], pa.decimal128(38, 0))


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4) -> DataFrame:
    """Whitened coordinates of every vector along the ``components`` largest principal components.

    Returns a row for each vector and component: ``vec_id``, ``component`` (from 1), ``n``
    (distinct vectors that the covariance covers), ``deviation`` (squared distance from the mean,
    times ``n * n``, on the grid; null beyond 38 digits), ``whitened``, ``explained`` (share of the
    total variance) and ``identity_error``.

    Repeated vectors count once in the covariance, and every row gets its coordinates, also if
    its id is null or repeated. Rows are left out if their vector is null, has null or non-finite
    entries, or has another length than most vectors (of equally frequent lengths, the smallest
    counts). Components without variance are left out, so equal vectors or an empty table give no
    rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("d")).count()
    common = lengths.orderBy(F.desc("count"), "d").first()
    model = None
    if common:
        n, total = _moments(vectors, common.d)
        model = _components(spark, n, total, components) if n else None
    if model is None:
        return spark.createDataFrame([], _OUTPUT)
    dimension, shared = common.d, spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        mean, k = np.array([s / m.n for s in m.sums]), len(m.explained)
        for batch in batches:
            kept, x = grid_vectors(batch["vector"], dimension)
            row, part = np.repeat(np.arange(len(x)), k), np.tile(np.arange(k), len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(kept[row])),
                    pa.array(part + 1, pa.int32()),
                    pa.array(np.full(len(row), m.n)),
                    _deviations(x, m.n, m.sums).take(pa.array(row)),
                    pa.array(((x - mean) @ m.weights).reshape(-1)),
                    pa.array(m.explained[part]),
                    pa.array(np.full(len(row), m.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, _OUTPUT)
