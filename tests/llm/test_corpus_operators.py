"""Corpus operators on small hand-made rows: expected results, odd rows and empty tables.

All texts, secrets and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

import corpus_pipeline
from beatbook.llm import conversations, decontamination, fingerprints, languages, mixing, near_duplicates, quality, secrets, web_archives
from beatbook.llm.text_arrays import NON_SPACE, byte_grams, find_words, text_slices

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, gone string, hash string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 9))) for _ in range(n)]


def documents(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, source), with extra columns whose names operators might use."""
    return spark.createDataFrame([(r[0], r[1], "xx", r[2] if len(r) > 2 else "s", None, 7, "g", "h") for r in rows], DOCUMENTS)


ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id at all here, five words"), (4, "word"), (4, "word"), (None, None), (5, "é ü 漢字 \U0001F600"), (6, " ".join(words(1, 30000)))]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return documents(spark, ODD)


@pytest.fixture(scope="module")
def no_rows(spark):
    return documents(spark, [])


def test_words_and_hashes_match_a_plain_search():
    texts = ["One two  TWO", None, "", "é a", "x" * 300_000 + " two"]
    found = []
    for part in text_slices(pa.array(texts)):
        w = find_words(part, NON_SPACE)
        found += [(part.first + int(r), part.data[a:b].tobytes().decode(), int(h)) for r, a, b, h in zip(w.row, w.start, w.end, w.hash)]
    assert [(r, t) for r, t, _ in found] == [(i, t) for i, text in enumerate(texts) for t in re.findall(r"[^ \t-\r]+", text or "")]
    hashes = {t.lower(): h for _, t, h in found}
    assert len(set(hashes.values())) == len(hashes) and [h for _, t, h in found if t.lower() == "two"] == [hashes["two"]] * 3


def test_contamination_finds_passages_and_short_items(spark, no_rows, odd_rows):
    item, clean = words(10, 25), words(11, 60)
    docs = documents(spark, [
        (1, " ".join(clean)), (2, " ".join(clean[:20] + item[3:13] + clean[20:])), (3, " ".join(clean[:20] + item[3:12] + clean[20:])),
        (4, f"{clean[0]} Tiny, ITEM! {clean[1]}"), (5, " ".join(item).upper()), (6, None),
    ])
    items = spark.createDataFrame([(1, " ".join(item)), (2, "tiny item"), (3, None), (4, ""), (None, "tiny item"), (1, " ".join(item))], "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (60, 0, []), 2: (70, 10, ["1"]), 3: (69, 0, []), 4: (4, 2, ["2"]), 5: (25, 25, ["1"]), 6: (0, 0, [])}
    assert decontamination.contamination(odd_rows, items).count() == len(ODD)
    assert decontamination.contamination(no_rows, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_contaminated_texts_go_whatever_their_ids(spark, tmp_path):
    item, clean = " ".join(words(12, 12)), " ".join(words(13, 30))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(None, item), (None, clean), (1, item), (1, clean), (2, None)])
    kept = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean), (1, clean), (2, None)}


def test_near_duplicate_groups_equal_brute_force(spark, no_rows, odd_rows):
    pick, texts = random.Random(3), []
    for group in range(12):
        base = words(100 + group, pick.randint(2, 200))
        for _ in range(pick.randint(1, 9)):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 12))):
                copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            root[i] = min(root[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, list(enumerate(texts)))).collect()}
    assert found == dict(enumerate(root)) and len(set(root)) < len(root)
    odd = near_duplicates.near_duplicate_groups(odd_rows).collect()
    assert len(odd) == len(ODD) and all(r.component_id == r.doc_id and r.kept for r in odd)
    assert {r.doc_id: r.n_shingles for r in odd if r.doc_id in (1, 2, 3, 4)} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert near_duplicates.near_duplicate_groups(no_rows).count() == 0


def test_corpus_keeps_texts_that_share_only_word_pairs(spark):
    base = words(30, 100)
    copy = [w if i % 25 != 12 else "changed" for i, w in enumerate(base)]
    docs = documents(spark, [(1, " ".join(base)), (2, " ".join(copy)), (3, " ".join([*base, "end"]))])
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 2]


def test_bit_signatures_estimate_similarity(spark):
    base = words(5, 1000)
    pair = documents(spark, [(1, " ".join(base)), (2, " ".join(base[:800] + words(6, 200)))])
    planes = [r.planes for r in near_duplicates.signed(pair.select("doc_id", "text")).orderBy("doc_id").collect()]
    estimate = spark.createDataFrame([planes], "a array<bigint>, b array<bigint>").select(near_duplicates.estimated_similarity("a", "b")).first()[0]
    assert abs(estimate - 799 / 1199) < 0.15


def test_languages_of_mixed_and_empty_texts(spark, no_rows, odd_rows):
    north, south = (lambda n, s: " ".join(random.Random(s).choices(["ikke", "hvordan", "jeg", "skjold"], k=n))), (lambda n, s: " ".join(random.Random(s).choices(["perche", "allora", "quella", "zucchero"], k=n)))
    model = languages.learn(spark.createDataFrame([("no", north(300, 1)), ("it", south(300, 2)), (None, "x"), ("it", None)], "lang string, text string"))
    docs = documents(spark, [(1, north(50, 3)), (2, south(30, 4) + "\n" + north(70, 5)), (3, "12 34 !"), (4, None)])
    found = {r.doc_id: {x.lang: round(x.share, 1) for x in r.languages} for r in languages.with_languages(docs, model).collect()}
    assert found == {1: {"no": 1.0}, 2: {"no": 0.7, "it": 0.3}, 3: {}, 4: {}}
    assert languages.with_languages(odd_rows, model).count() == len(ODD)
    assert all(r.languages == [] for r in languages.with_languages(odd_rows, languages.learn(no_rows)).collect())


def test_three_languages_are_found_where_two_explain_no_more_than_one():
    part = next(text_slices(pa.array(["bbb ccc " * 50])))
    likelihood = np.zeros((languages.BUCKETS, 3))
    for word, own in ((b"bbb", (-1, 0, -20)), (b"ccc", (-1, -20, 0))):
        bucket, _ = byte_grams(np.frombuffer(word, np.uint8), np.array([0, 3]), 3, languages.BUCKETS)
        likelihood[bucket[0]] = own
    assert (languages.mixtures(part, likelihood)[0, 1:] > 0.3).all()


def test_fingerprints_show_equal_texts_and_edits(spark, no_rows, odd_rows):
    text = "\n".join(" ".join(words(i, 12)) for i in range(40))
    lines = text.split("\n")
    edited = "\n".join([*lines[:7], "a new line", *lines[7:]])
    frame = spark.createDataFrame([(text, edited, text), (None, "", "")], "a string, b string, c string")
    tree = lambda c: fingerprints.tree(frame[c])
    mark = lambda c: fingerprints.fingerprint(tree(c))
    rows = frame.select((mark("a") == mark("c")).alias("same"), fingerprints.likeness(mark("a"), mark("b")).alias("near"), fingerprints.changed_lines(tree("a"), tree("b")).alias("changed")).collect()
    assert rows[0].same and 0.9 < rows[0].near < 1 and rows[0].changed == [7]
    assert rows[1].same and rows[1].near == 1 and rows[1].changed == []
    for rows in (odd_rows, no_rows, documents(spark, [(i, f"t{i}") for i in range(50)]), documents(spark, [(None, "x")])):
        given = sorted(((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows.collect()))
        found = sorted(((r.doc_id is None, r.doc_id or 0, r.text, r.next_text) for r in fingerprints.with_next_text(rows).collect()))
        assert found == sorted((*row, given[(i + 1) % len(given)][2]) for i, row in enumerate(given))


def test_only_the_longest_log_of_a_conversation_stays(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello <|im_end|>"), (3, 1, "assistant", "hello <|im_end|>"),
             (4, 0, "user", "bye"), (5, 0, None, None), (None, 0, "user", "lost"), (6, 0, "assistant", "hi")]
    found = conversations.rendered(spark.createDataFrame([(*t, 1) for t in turns], "conv_id int, turn int, role string, text string, place int")).collect()
    assert {r.conv_id: (r.turns, r.snapshots) for r in found} == {2: (2, 2), 4: (1, 0), 5: (1, 0), 6: (1, 0)}
    assert next(r.text for r in found if r.conv_id == 2) == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <| im_end|><|im_end|>"
    assert conversations.rendered(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


def test_quality_is_learned_from_labels(spark, no_rows, odd_rows):
    good = [(i, " ".join(words(i % 40, 40))) for i in range(0, 120, 2)]
    bad = [(i, " ".join(w.upper() + "!!" for w in words(i % 37, 40))) for i in range(1, 120, 2)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(None, 1), (999, 0), (3, None)], "doc_id bigint, label int")
    docs = documents(spark, good + bad)
    model = quality.train(docs, labels)
    held = [r for r in quality.scored(docs, model).collect() if r.doc_id >= 80]
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in held)
    assert all(0 <= r.score <= 1 for r in quality.scored(odd_rows, model).collect())
    assert quality.scored(no_rows, quality.train(no_rows, labels)).count() == 0


def test_secrets_by_pattern_and_by_context(spark, no_rows, odd_rows):
    pick = random.Random(9)
    value = lambda: "".join(pick.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJK23456789", k=28))
    plain = [(i, "\n".join([" ".join(words(i, 12)), f"{words(i, 1)[0]} token = \"{value()}\" {' '.join(words(i + 1, 4))}" if i % 2 else "nothing here"])) for i in range(200)]
    field = secrets.train(documents(spark, plain))
    other = f"é {words(3, 1)[0]} credential = \"{value()}\" end"
    docs = documents(spark, [(1, other), (2, "password: short1 AKIA" + "Q7" * 8 + " " + "0a" * 16), (3, None), (4, " ".join(words(4, 200)))])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.with_secrets(docs, field).collect()}
    start = other.index('"') + 1
    assert found == {1: [("tagged", start, start + 28)], 2: [("access", 17, 37), ("hex", 38, 70)], 3: [], 4: []}
    assert secrets.with_secrets(odd_rows, secrets.train(no_rows)).count() == len(ODD)


def test_best_tags_equal_all_paths():
    part = next(text_slices(pa.array(["ab c1 = d\nx y", "z"])))
    found, random_numbers = secrets.tokens(part), np.random.default_rng(1)
    field = secrets.Field(random_numbers.normal(size=(secrets._FIRST[-1], 3)), random_numbers.normal(size=(3, 3)))
    tags, scores = secrets.decode(field, found), field.features[found.features].sum(1)
    for a, b in zip(found.lines, [*found.lines[1:], len(tags)]):
        paths = [p for p in np.ndindex(*[3] * (b - a)) if p[0] != secrets.INSIDE]
        value = lambda p: sum(scores[a + i, t] for i, t in enumerate(p)) + sum(field.moves[x, y] for x, y in zip(p, p[1:]))
        assert tuple(tags[a:b]) == max(paths, key=value)


def test_mix_meets_targets(spark, no_rows, odd_rows):
    assert mixing.targets([100, 100, 100]) == [50, 100, 150] and mixing.targets([1000, 10, 0]) == [980, 30, 0] and mixing.targets([]) == []
    docs = documents(spark, [(i, " ".join(words(i, 1 + i % 300)), "abc"[i % 3]) for i in range(600)] + [(None, "no source", None), (700, None, "a")])
    rows = mixing.mixture(docs).collect()
    assert len(rows) == 602 and all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1
    _, mix = mixing.mixed(docs)
    early = {r.doc_id % 3: r.n for r in mix.where("slot < 60 AND doc_id IS NOT NULL").groupBy("doc_id").agg({"words": "sum"}).withColumnRenamed("sum(words)", "n").groupBy((mix.doc_id % 3).alias("doc_id")).sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert all(abs(early[i] / (60 * 64) - (i + 1) / 6) < 0.05 for i in range(3))
    assert mixing.mixture(odd_rows).count() == len(ODD) and mixing.mixture(no_rows).count() == 0


def test_archives_round_trip_and_damage(spark, tmp_path):
    same = "equal page " * 20
    rows = [(3, "http://a.example/ x", same), (1, None, same), (2, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", same), *((i, "u", f"<p>{' '.join(words(i, 50))}</p>") for i in range(10, 300))]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id int, url string, html string, digest string")
    paths = web_archives.write_archives(web_archives.with_revisits(pages).coalesce(1), str(tmp_path)).collect()
    found = web_archives.read_archives(spark.createDataFrame(paths)).collect()
    assert len(found) == len(rows) and not any(r.error for r in found)
    assert sorted(r.payload.decode() for r in found if r.record_type == "response") == sorted([same] + [r[2] or "" for r in rows if r[2] != same])
    assert {(r.record_id, r.refers_to, r.payload_bytes) for r in found if r.record_type == "revisit"} == {("<urn:page:3>", "<urn:page:1>", 220), ("<urn:page:None>", "<urn:page:1>", 220)}
    data = open(paths[0].path, "rb").read()
    assert int.from_bytes(data[:4], "little") == web_archives.DICTIONARY_MAGIC
    (tmp_path / "cut.warc.zst").write_bytes(data[:-5])
    (tmp_path / "bad.warc.zst").write_bytes(zstandard.ZstdCompressor().compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\nbody"))
    damaged = web_archives.read_archives(spark.createDataFrame([(f"{tmp_path}/{n}.warc.zst",) for n in ("cut", "bad")], "path string")).where("error IS NOT NULL").collect()
    assert sorted(r.error.split(":")[0] for r in damaged) == ["damaged frame", "no valid header"]


def test_the_mix_does_not_depend_on_partitions(spark):
    docs = documents(spark, [(i % 90, " ".join(words(i, 5 + i % 50)), f"s{i % 5}") for i in range(100)] + [(1, None), (7, "x y"), (7, "x y")])
    taken = [sorted(str(tuple(r)) for r in mixing.mixture(docs.repartition(n, "text")).collect()) for n in (1, 4, 7)]
    assert taken[0] == taken[1] == taken[2]


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    text, passage = " ".join(words(70, 60)), " ".join(words(71, 30))
    rows = [(1, text), (2, text), (3, passage), (4, " ".join(words(72, 60))), (None, None), (5, "")]
    docs = documents(spark, rows).selectExpr("*", "-1.5 AS score", "'a' AS gone_id", "'b' AS gone_key", "'c' AS text_key", "'d' AS kept")
    spark.createDataFrame([(3, 1), (4, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, left in ((corpus_pipeline.good_quality, {1, 2, 3, 4, 5, None}), (corpus_pipeline.one_of_each_group, {1, 3, 4, 5, None}), (corpus_pipeline.uncontaminated, {1, 2, 4, 5, None})):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == left
        assert kept.exceptAll(docs).isEmpty()
