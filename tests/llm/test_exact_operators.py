"""Covering hashes, spelling variants and whitening against brute force, with odd rows and empty tables.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from beatbook.llm import characteristic, covering_hashes, spellings, whitening

DOCUMENTS = "doc_id bigint, text string, node string, root string, n string, fingerprint string, word string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id at all here, five words"), (None, None), (4, "word"), (4, "word"), (5, "é ü 漢字 \U0001F600 ×÷")]


def documents(spark, rows):
    """Rows of (doc_id, text), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in rows], DOCUMENTS)


def sentence(pick, n):
    return ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 9))) for _ in range(n)]


def plain_simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Smallest id of each row's group under all links of up to four bits."""
    prints = [plain_simhash(text) for _, text in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j, other in enumerate(prints) if (p ^ other).bit_count() <= 4) for p in prints]
    ids = {r: min((i for (i, _), own in zip(rows, root) if own == r and i is not None), default=None) for r in root}
    return sorted((str(i), f"{p:016x}", str(ids[r])) for (i, _), p, r in zip(rows, prints, root))


def found_groups(docs):
    return sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in covering_hashes.fingerprint_groups(docs).collect())


def copies(seed):
    """Long texts and copies with a changed word, most of them a few bits apart."""
    pick, rows = random.Random(seed), list(ODD)
    for _ in range(6):
        base = sentence(pick, 400)
        for _ in range(10):
            base = list(base)
            base[pick.randrange(len(base))] = "changed"
            rows.append((len(rows) + 10, " ".join(base)))
    return rows


def test_every_pair_within_the_radius_agrees_in_a_table():
    masks = covering_hashes.covering_masks(2)
    assert len(masks) == 7
    assert all(any(not mask & (1 << a | 1 << b) for mask in masks) for a, b in itertools.combinations(range(64), 2))
    pick = random.Random(1)
    masks = covering_hashes.covering_masks()
    for _ in range(20_000):
        flips = sum(1 << bit for bit in pick.sample(range(64), 4))
        assert any(not mask & flips for mask in masks)


@pytest.mark.parametrize("crowd", [covering_hashes.CROWD, 2])
def test_fingerprint_groups_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(covering_hashes, "CROWD", crowd)
    rows = copies(5)
    expected = plain_groups(rows)
    assert len({r[2] for r in expected}) < len(rows) - 20
    assert found_groups(documents(spark, rows)) == expected


def test_long_texts_are_hashed_piece_by_piece(monkeypatch):
    text = " ".join(sentence(random.Random(2), 500)) + " \n "
    monkeypatch.setattr(covering_hashes, "_PIECE", 7)
    for part in (text, text[:30], "one two three", "ONE two  three four", "x"):
        assert covering_hashes.simhash(part) % (1 << 64) == plain_simhash(part)


def test_no_documents_have_no_fingerprints_or_words(spark):
    assert covering_hashes.fingerprint_groups(documents(spark, [])).count() == 0
    assert spellings.spelling_variants(documents(spark, [])).count() == 0


def plain_variants(rows):
    """The spelling operator's result by comparing every word with every other."""
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def is_near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [o for o in known if is_near(w, o)] for w in known}
    form = {w: min(near[w], key=lambda o: (-known[o], o), default=None) for w in known}
    form = {w: f if f and known[f] >= 5 * known[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}


def test_spelling_variants_equal_brute_force(spark):
    pick, rows = random.Random(4), list(ODD)
    bases = ["letters", "balloon", "étranger", "Straße", "aaaaaaa", "committee"]
    for number in range(400):
        words = []
        for base in bases:
            times = 30
            while times:
                words += [base] * times
                at = pick.randrange(len(base))
                base = pick.choice([base[:at] + base[at + 1 :], base[:at] + pick.choice("abtéß") + base[at:], base[:at] + pick.choice("elx") + base[at + 1 :]])
                times = times // 6 if number % 3 else 0
        rows.append((number + 10, " ".join(words)))
    expected = plain_variants(rows)
    found = spellings.spelling_variants(documents(spark, rows))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected
    assert any(root != form for _, form, root, *_ in expected if form) and any(near > 3 for *_, near, _ in expected)


def test_long_texts_are_counted_piece_by_piece(monkeypatch):
    monkeypatch.setattr(spellings, "_PIECE", 3)
    text = "one, TWO three;;; four\n" * 3
    assert [run for runs in spellings._runs(text) for run in runs] == spellings.RUN.findall(text)


VECTORS = "vec_id bigint, embedding array<float>, x string, n string, component string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "a", "b", "c") for i, v in rows], VECTORS)


def test_whitening_equals_plain_linear_algebra(spark):
    pick = np.random.default_rng(3)
    data = (pick.normal(size=(300, 20)) * np.linspace(0.2, 2, 20)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(7, data[7].tolist()), (None, data[8].tolist())]
    odd = [(1, None), (2, []), (3, [None] * 20), (4, [float("nan")] * 20), (5, [float("inf")] + [0.0] * 19), (6, [1.0])]
    found = whitening.whitened(vectors(spark, rows + odd)).orderBy("vec_id", "component").collect()
    assert len(found) == len(rows) * 16
    x = np.floor(64 * data.astype(float)) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    for r in found:
        row = 8 if r.vec_id is None else r.vec_id
        k = r.component - 1
        assert r.n == 300 and r.identity_error < 1e-9 and abs(r.explained - values[k] / values.sum()) < 1e-12
        assert abs(abs(r.whitened) - abs(centred[row] @ axes[:, k]) / np.sqrt(values[k])) < 1e-9
        assert r.deviation == int(((300 * x[row].astype(int) - x.sum(0).astype(int)) ** 2).sum())


def test_whitening_of_few_or_equal_vectors(spark):
    assert whitening.whitened(vectors(spark, [])).count() == 0
    assert whitening.whitened(vectors(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    square = [(i, v) for i, v in enumerate([(0, 0, 5), (0, 1, 5), (1, 0, 5), (1, 1, 5)])]  # two components of equal variance, one of none
    found = whitening.whitened(vectors(spark, square)).collect()
    assert {r.component for r in found} == {1, 2} and all(r.identity_error < 1e-12 and abs(r.explained - 0.5) < 1e-12 for r in found)


def test_eigenvalues_that_floating_point_cannot_separate(spark):
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    big = 10**20
    matrix = turn @ np.diag(np.array([big + 1, big, 3, 3], object)) @ turn
    polynomial = characteristic.characteristic_polynomial(spark, matrix)
    roots, bits = characteristic.largest_roots(polynomial, 4)
    assert [(root >> bits, times) for root, times in roots] == [(4 * big + 4, 1), (4 * big, 1), (12, 2)]
    top = characteristic.null_vectors(matrix, roots[0][0], bits, 1)[0]
    assert np.allclose(np.abs(top @ turn.astype(float) / 2), [1, 0, 0, 0])
    pair = characteristic.null_vectors(matrix, roots[2][0], bits, 2)
    assert np.allclose(pair @ pair.T, np.eye(2)) and np.allclose(pair @ turn.astype(float)[:, :2], 0)
