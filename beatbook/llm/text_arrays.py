"""Whole Arrow batches of text as numpy arrays: words, word hashes and n-gram hashes.

Tasks work on slices of about 128 KB, which fit a processor cache, so the memory an operator needs
does not depend on how many rows Spark puts in one batch; a single text longer
than that is one slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


class TextSlice(NamedTuple):
    """Consecutive rows of a batch: UTF-8 bytes, and where each row starts in them."""

    first: int
    rows: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice: row, byte range and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        low, high = int(bounds[first]), int(bounds[last])
        yield TextSlice(first, last - first, everything[low:high], bounds[first : last + 1] - low)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def byte_class(members: bytes, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A word's alphabet: which bytes belong to it, and a random value for each byte.

    With ``fold_case`` the letters A to Z have the values of a to z.
    """
    inside = np.zeros(256, bool)
    inside[list(members)] = True
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        values[65:91] = values[97:123]
    return inside, values


#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
#: Everything but the space and the control characters tab to carriage return.
NON_SPACE = byte_class(bytes(sorted(set(range(256)) - {32, *range(9, 14)})))

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1]


def find_words(part: TextSlice, alphabet: tuple[np.ndarray, np.ndarray]) -> Words:
    """Maximal runs of the alphabet's bytes within each row, with their hashes."""
    inside, values = alphabet
    data, bounds = part.data, part.bounds
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    member = inside[data]
    opens = member.copy()
    opens[1:] &= ~member[:-1]
    row_starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[row_starts] = member[row_starts]
    closes = member.copy()
    closes[:-1] &= ~member[1:]
    row_ends = row_starts[1:] - 1
    closes[row_ends] = member[row_ends]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * powers[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    return Words(np.searchsorted(bounds, start, "right") - 1, start, end, hashes)


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words at each first word, and whether they lie in one row."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_MULTIPLIER) + words.hash[i : i + count]
    return mix(total), words.row[:count] == words.row[n - 1 :]


def byte_grams(data: np.ndarray, bounds: np.ndarray, n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n bytes at each position, and whether they lie in one row and one word's reach.

    A gram may begin or end with white space, which marks a word's edge, but not
    hold any inside. ``buckets`` is a power of two.
    """
    count = len(data) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    code = np.full(count, n, np.uint32)
    for i in range(n):
        code = (code ^ data[i : i + count]) * np.uint32(0x01000193)
    code ^= code >> np.uint32(15)
    ok = np.ones(count, bool)
    space = ~NON_SPACE[0][data]
    for i in range(1, n - 1):
        ok &= ~space[i : i + count]
    inner = bounds[1:-1]
    for i in range(1, n):
        cut = inner - i
        ok[cut[(cut >= 0) & (cut < count)]] = False
    return (code & np.uint32(buckets - 1)).astype(np.int64), ok
