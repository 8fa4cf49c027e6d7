"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries become integers, so the scatter matrix has no rounding.  Tasks add it
up in parts, and Spark adds the parts.  Its characteristic polynomial is taken
modulo many primes, one prime a row, each by reduction to Hessenberg form; the
remainders give the integer coefficients.  All roots are real, so the signs of
the shifted polynomial count the roots above any bound, and halving finds the
largest ones with their multiplicity.  Inverse iteration in long fixed-point
numbers gives each root's components.

Rows whose vector is null, empty or shorter than the longest one, or holds a
null or non-finite entry, are left out.  Repeated rows count as often as they
stand there.  Components without variance can't be scaled to one and are left
out, so equal vectors, a single row or an empty table give no rows.  The driver
holds matrices of dimension x dimension, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, COMPONENTS = 1024, 8
LIMB, BLOCK = 20, 4096  # products of 20-bit numbers over 4,096 rows are exact as doubles
PARTS = 7  # a sum of products as numbers of 30 bits
LARGEST = 2.0**62
FRACTION = 320  # bits after the point in inverse iteration
USABLE = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('inf'))"


def integers(vectors: pd.Series) -> np.ndarray:
    """One row per vector: floor(SCALE * entry), at most 2**62 in size.

    A constant added to all entries changes neither the scatter nor a deviation.
    """
    entries = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64)


def products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows in integers of any size."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    for block in (rows[i:i + BLOCK] for i in range(0, len(rows), BLOCK)):
        size, sign, limbs = np.abs(block), np.sign(block), []
        while not limbs or size.any():
            limbs.append((sign * (size & (1 << LIMB) - 1)).astype(np.float64))
            size = size >> LIMB
        for i, one in enumerate(limbs):
            for j, two in enumerate(limbs):
                total += (one.T @ two).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def _partial_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, vectors in batch["embedding"].groupby(batch["embedding"].str.len()):
            rows = integers(vectors)
            part = products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
            sums[size] = sums.get(size, 0) + part
    for size, total in sums.items():
        row, column = np.triu_indices(size + 1)
        value = total[row, column]
        sign = np.where(value < 0, -1, 1)
        parts = {f"p{k}": (sign * (abs(value) >> 30 * k & (1 << 30) - 1)).astype(np.int64) for k in range(PARTS)}
        yield pd.DataFrame({"size": size, "row": row, "column": column} | parts)


@dataclass(frozen=True)
class Scatter:
    """Count, sums and n * products - sums * sums of all integer vectors."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray


def scatter(vectors: DataFrame) -> Scatter | None:
    """The scatter of all usable vectors of the greatest length; None without any."""
    names = [f"p{k}" for k in range(PARTS)]
    parts = vectors.mapInPandas(_partial_products, "size int, row int, column int, " + ", ".join(f"{p} long" for p in names))
    rows = parts.groupBy("size", "row", "column").agg(*[F.sum(p).alias(p) for p in names]).collect()
    if not rows:
        return None
    size = max(r["size"] for r in rows)
    total = np.zeros((size + 1, size + 1), object)
    for r in rows:
        if r["size"] == size:
            total[r["row"], r["column"]] = total[r["column"], r["row"]] = sum(r[p] << 30 * k for k, p in enumerate(names))
    n, sums = total[0, 0], total[0, 1:]
    return Scatter(n, sums, n * total[1:, 1:] - np.outer(sums, sums))


def _is_prime(n: int) -> bool:
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):  # decides every number below 3.2 billion
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest 31-bit primes, enough for their product to exceed ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        at = k + 1 + below[0]
        h[[k + 1, at]] = h[[at, k + 1]]
        h[:, [k + 1, at]] = h[:, [at, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    known = np.zeros((d + 1, d + 1), np.int64)
    known[0, 0] = 1
    for k in range(d):
        known[k + 1, 1:] = known[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        known[k + 1] = (known[k + 1] - (known[:k + 1] * weights[:, None] % p).sum(axis=0)) % p
    return known[d]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(x - matrix), constant first, for a matrix without negative roots."""
    d = len(matrix)
    primes = primes_beyond(2 * (2 + int(np.trace(matrix)) // d) ** d)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(coefficients=[polynomial_modulo(matrix, p).tolist() for p in batch["prime"].tolist()])

    table = spark.createDataFrame(pd.DataFrame({"prime": primes}))
    remainders = table.mapInPandas(reduce, "prime long, coefficients array<long>").collect()
    value, product = np.zeros(d + 1, object), 1
    for p, coefficients in remainders:
        step = (np.array(coefficients, object) - value) * pow(product, -1, p) % p
        value, product = value + product * step, product * p
    return [int(v - product if 2 * v > product else v) for v in value]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``; exact, as all roots are real."""
    shifted = np.array(polynomial[::-1], object)
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * bound
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, trace: int) -> list[tuple[int, int]]:
    """(root, multiplicity) of the largest positive roots, falling, until ``count`` are covered."""
    found, covered, counts = [], 0, {}

    def above(bound: int) -> int:
        if bound not in counts:
            counts[bound] = roots_above(polynomial, bound)
        return counts[bound]

    while covered < min(count, above(0)):
        low, high = 0, trace + 1
        for bound, n in counts.items():
            low, high = (max(low, bound), high) if n > covered else (low, min(high, bound))
        while high - low > 1 and high - low > low >> 72:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) > covered else (low, middle)
        found.append((high, above(low) - covered))
        covered = above(low)
    return found


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """Orthonormal columns that ``matrix - root`` sends to zero, by inverse iteration.

    Matrix and root have FRACTION bits after the point.
    """
    d, one = len(matrix), 1 << FRACTION
    start = np.random.default_rng(0).integers(-1 << 20, 1 << 20, (d, count))
    for _ in range(2):
        left = matrix.copy()
        left[np.diag_indices(d)] -= root
        right = np.array(start, object) << FRACTION
        for k in range(d):
            at = k + int(np.argmax(abs(left[k:, k])))
            left[[k, at]], right[[k, at]] = left[[at, k]], right[[at, k]]
            left[k, k] = left[k, k] or 1
            factor = (left[k + 1:, k] << FRACTION) // left[k, k]
            left[k + 1:] -= factor[:, None] * left[k] >> FRACTION
            right[k + 1:] -= factor[:, None] * right[k] >> FRACTION
        for k in range(d - 1, -1, -1):
            right[k] = ((right[k] - ((left[k, k + 1:, None] * right[k + 1:]).sum(axis=0) >> FRACTION)) << FRACTION) // left[k, k]
        for j in range(count):  # make columns orthogonal and of length one
            column = right[:, j]
            for i in range(j):
                column = column - ((column * right[:, i]).sum() >> FRACTION) * right[:, i] // one
            column = (column << FRACTION) // max(int(abs(column).max()), 1)
            right[:, j] = (column << FRACTION) // isqrt(int((column * column).sum()))
        start = np.array([[int(v) >> FRACTION - 52 for v in row] for row in right], object)
    vectors = np.array([[int(v) / one for v in row] for row in right])
    return vectors * np.sign(vectors[abs(vectors).argmax(axis=0), np.arange(count)])


@dataclass(frozen=True)
class Whitening:
    """``weights`` send a centred integer vector to its whitened components."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all vectors; None if nothing varies."""
    found = scatter(vectors)
    if found is None or not (trace := int(np.trace(found.matrix))):
        return None
    # Roots far below one need places after the point.
    places = max(0, 96 - trace.bit_length())
    polynomial = characteristic_polynomial(vectors.sparkSession, found.matrix)
    scaled = [c << places * (len(polynomial) - 1 - i) for i, c in enumerate(polynomial)]
    roots = largest_roots(scaled, components, trace << places)
    unit = trace.bit_length()  # the matrix over 2**unit has roots up to one
    fixed = found.matrix << FRACTION >> unit
    columns = np.hstack([null_vectors(fixed, (r << FRACTION) >> places + unit, m) for r, m in roots])[:, :components]
    values = np.repeat([r / (1 << places + unit) for r, _ in roots], [m for _, m in roots])[:components]
    # Variances are roots / n**2.
    weights = columns / np.sqrt(values) * (found.n / float(1 << unit // 2) / (2**0.5 if unit % 2 else 1))
    share = np.array([[int(v) / (1 << FRACTION) for v in row] for row in fixed])
    covariance = (columns / np.sqrt(values)).T @ share @ (columns / np.sqrt(values))
    return Whitening(found.n, found.sums, weights, values * (1 << unit) / trace,
                     float(abs(covariance - np.eye(len(values))).max()))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.where(USABLE).select("vec_id", "embedding")


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``deviation`` is the sum of (n * entry - sum of entries)**2, null if it
    exceeds a long; ``explained`` the component's share of the variance;
    ``identity_error`` how far the whitened covariance is from the identity.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    vectors = usable_vectors(embeddings)
    model = fit(vectors.select("embedding"), components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size, count = model.weights.shape

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = integers(batch["embedding"])
            reach = model.n * int(abs(rows).max()) + int(abs(model.sums).max())
            exact = size * reach**2 < 1 << 63
            centred = model.n * (rows if exact else rows.astype(object)) - (
                model.sums.astype(np.int64) if exact else model.sums)
            deviation = pd.Series((centred * centred).sum(axis=1))
            if not exact:
                deviation = deviation.where(deviation < 1 << 63, None)
            white = (centred / model.n).astype(np.float64) @ model.weights
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].astype("Int64").array, count),
                "component": np.tile(np.arange(1, count + 1), len(rows)), "n": model.n,
                "deviation": np.repeat(deviation.astype("Int64").array, count), "whitened": white.ravel(),
                "explained": np.tile(model.explained, len(rows)), "identity_error": model.identity_error})

    return vectors.where(F.size("embedding") == size).mapInPandas(project, schema)
