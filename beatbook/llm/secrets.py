"""Find secrets in texts: known patterns, and a conditional random field for the rest.

The field tags every token as the begin of a secret, its inside, or outside, by
the token's shape, its neighbours and the file it stands in. It learns from the
secrets that the patterns find, but sees neither patterns nor values, so it also
finds secrets that are written in another way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.llm.text_arrays import TextSlice, byte_class, find_words, text_slices
from beatbook.session import read_table

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
#: Words without which the first pattern can't match, in lower case.
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")
KINDS = [*(kind for kind, *_ in PATTERNS), "tagged"]

#: Most documents that the field is trained on, chosen by a hash of their id.
TRAINING_ROWS = 2000
OUTSIDE, BEGIN, INSIDE = range(3)

_TOKEN = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.-" + bytes(range(128, 256)))
_NEIGHBOURS = 1 << 10
#: How many values each feature has: shape, turns between kinds of characters, mark before, previous word, the one before it, next word, file.
_SIZES = (128, 64, 8, _NEIGHBOURS, _NEIGHBOURS, _NEIGHBOURS, 16)
_FIRST = np.cumsum([0, *_SIZES])


class Field(NamedTuple):
    """Weights of each feature value for the three tags, and of each tag after another."""

    features: np.ndarray
    moves: np.ndarray


class Tokens(NamedTuple):
    """Tokens of a slice: row, byte range, feature values, and where each line starts among them."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    lines: np.ndarray


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the patterns' matches, by start, then in the patterns' order."""
    found = []
    lowered = text.lower()
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind != "assign" or any(word in lowered for word in ASSIGNED):
            found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def tokens(part: TextSlice) -> Tokens:
    """Cut a slice into tokens and describe each by its features."""
    words = find_words(part, _TOKEN)
    data, n = part.data, len(words.start)
    if not n:
        return Tokens(words.row, words.start, words.end, np.zeros((0, len(_SIZES)), np.int64), np.zeros(0, np.int64))
    kinds = np.zeros(256, np.uint8)
    kinds[97:123], kinds[65:91], kinds[48:58] = 1, 2, 4
    kinds[[43, 47, 95, 46, 45]] = 8
    kind = kinds[data]
    total = lambda flags: np.append(0, np.cumsum(flags))
    within = lambda flags: (lambda t: t[words.end] - t[words.start])(total(flags))
    shape = sum((within(kind == k) > 0) * k for k in (1, 2, 4, 8))
    turns = np.zeros(len(data), bool)
    turns[1:] = kind[1:] != kind[:-1]
    turns[words.start] = False
    size = np.minimum(np.log2(words.end - words.start).astype(np.int64), 7)
    breaks = total(data == 10)
    line = breaks[words.start]
    fresh = np.ones(n, bool)
    fresh[1:] = (words.row[1:] != words.row[:-1]) | (line[1:] != line[:-1])
    before = np.where(fresh, words.start, np.append(0, words.end[:-1]))
    marks = sum(k * (np.diff(np.stack([total(np.isin(data, list(m)))[x] for x in (before, words.start)]), axis=0)[0] > 0) for k, m in ((1, b"=:"), (2, b"\"'")))
    near = (words.hash & np.uint64(_NEIGHBOURS - 2)).astype(np.int64) + 1
    near[np.minimum(size, 7) >= 5] = 0
    previous = np.where(fresh, 0, np.append(0, near[:-1]))
    earlier = np.where(fresh | np.append(True, fresh[:-1]), 0, np.append([0, 0], near[:-2])[:n])
    following = np.where(np.append(fresh[1:], True), 0, np.append(near[1:], 0))
    counts = np.maximum(np.bincount(words.row, minlength=part.rows), 1)
    digits = np.bincount(words.row, (shape & 4) > 0, part.rows) / counts
    assignments = np.bincount(words.row, marks & 1, part.rows) / counts
    file = np.minimum(digits * 16, 3).astype(np.int64) * 4 + np.minimum(assignments * 16, 3).astype(np.int64)
    features = np.stack([size * 16 + shape, np.minimum(within(turns), 7) * 8 + size, marks + 4 * fresh, previous, earlier, following, file[words.row]], 1)
    return Tokens(words.row, words.start, words.end, features + _FIRST[:-1], np.flatnonzero(fresh))


def _steps(lines: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """First tokens of all lines, then their second tokens, and so on."""
    lengths = np.diff(np.append(lines, n))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = lines[order], lengths[order]
    for step in range(int(lengths.max(initial=0))):
        yield starts[: np.searchsorted(-lengths, -step)] + step


def decode(field: Field, found: Tokens) -> np.ndarray:
    """The most likely tags of all lines, by the Viterbi algorithm over all lines at once."""
    n = len(found.row)
    scores = field.features[found.features].sum(1)
    back = np.zeros((n, 3), np.int8)
    steps = list(_steps(found.lines, n))
    for i, at in enumerate(steps):
        if i:
            ways = scores[at - 1][:, :, None] + field.moves
            back[at] = ways.argmax(1)
            scores[at] += ways.max(1)
        else:
            scores[at, INSIDE] = -1e9
    tags = scores.argmax(1)
    for at in reversed(steps[1:]):
        # The later token has its tag by now; it decides the one before it.
        tags[at - 1] = back[at, tags[at]]
    return tags


def fit(examples: list[tuple[Tokens, np.ndarray]], rounds: int = 5, rate: float = 0.2) -> Field:
    """Train on tokens and tags by the gradient of the tags' likelihood, with a rate per weight."""
    field = Field(np.zeros((_FIRST[-1], 3)), np.array([[0, 0, -9.0], [0, 0, 0], [0, 0, 0]]))
    seen = [np.full(w.shape, 1e-2) for w in field]
    for _ in range(rounds):
        for found, tags in examples:
            n = len(found.row)
            if not n:
                continue
            scores = field.features[found.features].sum(1)
            steps = list(_steps(found.lines, n))
            forward, after = scores.copy(), np.zeros((n, 3))
            forward[steps[0], INSIDE] = -1e9
            join = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
            for at in steps[1:]:
                forward[at] += join(forward[at - 1][:, :, None] + field.moves, 1)
            for at in reversed(steps[1:]):
                after[at - 1] = join(field.moves + (scores[at] + after[at])[:, None, :], 2)
            chance = forward + after
            whole = join(chance, 1)
            chance = np.exp(chance - whole[:, None])
            chance[np.arange(n), tags] -= 1
            change = np.zeros_like(field.features)
            for column in found.features.T:
                for tag in range(3):
                    change[:, tag] += np.bincount(column, chance[:, tag], len(change))
            follows = np.ones(n, bool)
            follows[found.lines] = False
            at = np.flatnonzero(follows)
            pairs = np.exp(forward[at - 1][:, :, None] + field.moves + (scores[at] + after[at])[:, None, :] - whole[at][:, None, None]).sum(0)
            np.subtract.at(pairs, (tags[at - 1], tags[at]), 1)
            for weights, gradient, squares in zip(field, (change, pairs), seen):
                squares += gradient**2
                weights -= rate * gradient / np.sqrt(squares)
    return field


def _pattern_tags(part: TextSlice, found: Tokens) -> np.ndarray:
    """Tags of the tokens by the patterns: what the field is to learn."""
    tags = np.zeros(len(found.row), np.int64)
    for row in range(part.rows):
        text = part.data[part.bounds[row] : part.bounds[row + 1]].tobytes().decode()
        for kind, start, end in base_spans(text):
            if kind == "assign":
                start = end - len(re.search(r"[A-Za-z0-9+/_.=-]+$", text[start:end])[0])
            low, high = (part.bounds[row] + len(text[:x].encode()) for x in (start, end))
            own = np.arange(*np.searchsorted(found.start, (low, high)))
            tags[own] = INSIDE
            tags[own[:1]] = BEGIN
    return tags


def train(documents: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """Train on at most ``rows`` documents (doc_id, text), those with the smallest hash of their id."""
    ids = documents.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    parts = [(part, tokens(part)) for part in text_slices(texts.column("text"))]
    return fit([(found, _pattern_tags(part, found)) for part, found in parts])


def with_secrets(documents: DataFrame, field: Field) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points, end exclusive.

    Spans are ordered by start, then kind. Tagged spans that touch a pattern's
    match are left out. Null texts have none.
    """
    known = documents.sparkSession.sparkContext.broadcast(field)

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            result = []
            for part in text_slices(texts):
                found = tokens(part)
                tags = decode(known.value, found)
                begins = np.flatnonzero(tags == BEGIN)
                rest = np.append(np.flatnonzero(tags != INSIDE), len(tags))
                ends = rest[np.searchsorted(rest, begins, "right")] - 1
                tagged: dict[int, list[tuple[int, int]]] = {}
                for begin, end in zip(begins, ends):
                    tagged.setdefault(int(found.row[begin]), []).append((int(found.start[begin]), int(found.end[end])))
                for row in range(part.rows):
                    low = int(part.bounds[row])
                    data = part.data[low : part.bounds[row + 1]].tobytes()
                    spans = base_spans(data.decode())
                    more = [tuple(len(data[: x - low].decode()) for x in span) for span in tagged.get(row, [])]
                    spans += [("tagged", a, b) for a, b in more if all(b <= start or end <= a for _, start, end in spans)]
                    result.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))])
            yield pa.array(result, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return documents.withColumn("secrets", F.arrow_udf(scan, "array<struct<kind:string,start:int,end:int>>")("text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and where all of them are."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return with_secrets(documents, train(documents)).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )
