"""Eigenvalues and eigenvectors of integer matrices by exact arithmetic.

The characteristic polynomial is computed modulo many primes, in Spark tasks, and put
together by Chinese remaindering. A symmetric matrix has only real eigenvalues, so
the sign changes of the shifted polynomial's coefficients count exactly how many
lie above any number. That separates and refines the roots, however close they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

#: Binary digits of an eigenvalue behind the point of the largest one's size.
PRECISION = 128


def _is_prime(n: int) -> bool:
    """Miller and Rabin's test, which these three bases decide for every n below 2**32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_above(bound: int) -> list[int]:
    """Primes below 2**31, as many as their product needs to exceed the bound."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, constant first.

    The matrix is brought to Hessenberg form by similarity steps; the leading
    blocks' polynomials then follow from each other.
    """
    h, d = matrix.copy(), len(matrix)
    for k in range(d - 2):
        rows = np.flatnonzero(h[k + 1 :, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(1)) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        weights, below = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = below * int(h[i, k]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(0)) % p
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients of det(x - matrix), constant first.

    matrix: Python integers, symmetric and without negative eigenvalues. Only the
    matrix and its polynomial pass through the driver; both depend on the number of dimensions alone.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    # No coefficient is larger than if all eigenvalues were equal.
    bound = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_above(2 * bound + 1)
    rows = matrix.tolist()

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [polynomial_modulo(np.array([[x % p for x in row] for row in rows], np.int64), p).tolist() for p in batch["prime"].tolist()]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": found})

    table = spark.createDataFrame([(p,) for p in primes], "prime bigint")
    residues = {r.prime: r.coefficients for r in table.mapInPandas(solve, "prime bigint, coefficients array<bigint>").collect()}
    product = math.prod(primes)
    parts = [(product // p * pow(product // p, -1, p), residues[p]) for p in primes]
    totals = [sum(unit * own[k] for unit, own in parts) % product for k in range(d + 1)]
    return [t - product if 2 * t > product else t for t in totals]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than x, for a polynomial with real roots only."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, first - 1, -1):
            shifted[k] += x * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> tuple[list[tuple[int, int]], int]:
    """The largest positive roots, falling, as (root, how often it occurs), and their unit.

    Roots are multiples of 2**-bits, rounded up, where ``bits`` is the second result. All roots
    must be real and none negative. Roots that differ by less than a unit count as one.
    """
    degree = len(polynomial) - 1
    total = -polynomial[degree - 1] if degree else 0
    if total <= 0:
        return [], 0
    bits = max(0, PRECISION - total.bit_length())
    scaled = [c << (bits * (degree - k)) for k, c in enumerate(polynomial)]

    def sign(x: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return (value > 0) - (value < 0)

    found: list[tuple[int, int]] = []
    # Each bracket (low, high] holds the roots between two counts; the topmost comes first.
    brackets = [(0, (total << bits) + 1, 0, roots_above(scaled, 0))]
    while brackets and sum(n for _, n in found) < most:
        low, high, above, least = brackets.pop()
        if least == above:
            continue
        if least - above == 1:
            right = sign(high) or -sign(low)
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign(middle) in (0, right) else (middle, high)
        if high - low == 1:
            found.append((high, least - above))
            continue
        middle = (low + high) // 2
        split = roots_above(scaled, middle)
        brackets += [(low, middle, split, least), (middle, high, above, split)]
    return found, bits


def null_vectors(matrix: np.ndarray, root: int, bits: int, count: int) -> np.ndarray:
    """``count`` orthonormal eigenvectors, as rows, for a root in units of 2**-bits.

    Inverse iteration in fixed-point arithmetic: the matrix less the root is nearly singular,
    so solving with it leaves almost only the root's own directions.
    """
    d = len(matrix)
    digits = bits + int(np.trace(matrix)).bit_length() + PRECISION
    one = 1 << digits
    # Half a unit above the root, so that the matrix is never quite singular.
    left = matrix * one - np.diag([((2 * root + 1) << digits) >> (bits + 1)] * d).astype(object)
    start = np.random.default_rng(7).integers(-(1 << 30), 1 << 30, (d, count)).astype(object)
    right = start * one
    for _ in range(2):
        a, b = left.copy(), right.copy()
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
            a[k, k] = a[k, k] or 1
            factors = (a[k + 1 :, k] * one) // a[k, k]
            a[k + 1 :, k:] -= (factors[:, None] * a[k, k:]) >> digits
            b[k + 1 :] -= (factors[:, None] * b[k]) >> digits
        for k in range(d - 1, -1, -1):
            b[k] = ((b[k] - ((a[k, k + 1 :, None] * b[k + 1 :]).sum(0) >> digits if k < d - 1 else 0)) * one) // a[k, k]
        for j in range(count):  # orthogonal to each other, each of length one
            for i in range(j):
                b[:, j] -= (b[:, i] * ((b[:, i] * b[:, j]).sum() >> digits)) >> digits
            length = math.isqrt(int((b[:, j] * b[:, j]).sum())) or 1
            b[:, j] = b[:, j] * one // length
        right = b
    return np.array([[float(x / one) for x in column] for column in right.T])
