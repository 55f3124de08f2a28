"""Column functions: keys, safe casts, cleaning and the calendar."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from beatbook.functions import (
    clean_text,
    parse_decimal_text,
    parse_timestamp_text,
    surrogate_key,
    surrogate_key_custom,
    zero_to_null,
)
from beatbook.operators.dimensional import calendar, date_spine
from beatbook.operators.scd import scd_id


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_surrogate_keys_match_known_hashes(spark):
    rows = [("5", "north", "2"), ("5", None, "2"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r["k"] for r in df.select(surrogate_key(["a", "b", "c"]).alias("k")).collect()]
    assert got == [
        "14cb8f06614913a6a5ae2c9304b46b5d",
        "bcd08ebf2c590cd1d14d73a6ef70c408",
        "2fa5491950d66d153d23cfbcfea4e164",
    ]
    custom = df.where("a = '5' and b is null").select(surrogate_key_custom(["a", "b", "c"])).first()[0]
    assert custom == "c1cb1fbf82126d573a258a8cde58def8"
    pair = spark.createDataFrame([("theft", "shoplifting"), (None, None)], "c string, d string")
    assert [r[0] for r in pair.select(surrogate_key(["c", "d"])).collect()] == [
        "1f3636ff10a9c4d8a3de694c95b11736",
        "92fd475bc0821b474d4c2da142257152",
    ]


def test_separator_is_not_escaped(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    keys = {r[0] for r in df.select(surrogate_key(["x", "y"])).collect()}
    assert keys == {"7b193b3d33184464106f41ddf733783b"}


def test_timestamp_grammar(spark):
    d = dt.datetime
    cases = {
        "2023-04-15T13:42:00.000": d(2023, 4, 15, 13, 42),
        "2023-04-15 13:42:00": d(2023, 4, 15, 13, 42),
        "2023/04/15 13:42": d(2023, 4, 15, 13, 42),
        "2023-04-15": d(2023, 4, 15),
        "  2023-04-15T01:02:03.5 ": d(2023, 4, 15, 1, 2, 3, 500000),
        "2202-04-15T00:00:00.000": d(2202, 4, 15),
        "04/15/2023 13:42": None,
        "2023-02-30": None,
        "2023-04-15T24:00": None,
        "2023-04-15T13:42:60": None,
        "2023-04/15": None,
        "2021": None,
        "not a date": None,
        "": None,
        "2023-04-15\t": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_timestamp_text("v"), text) == want, text


def test_decimal_grammar_and_zero(spark):
    cases = {"35.1495": 35.1495, "-90.049": -90.049, "1e2": 100.0, ".5": 0.5, "0": None, "0.0": None,
             "-0.0": None, "n/a": None, "-90.9d": None, "1.5f": None, "1_000": None, "": None, None: None}
    for text, want in cases.items():
        assert _one(spark, zero_to_null(parse_decimal_text("v")), text) == want, text


def test_clean_text_is_idempotent_and_case_blind(spark):
    values = ["  Theft ", " THEFT ", "theft", "   ", "", None, "theft\t"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(clean_text("v")).collect()]
    assert once == ["theft", "theft", "theft", None, None, None, "theft\t"]
    twice = [r[0] for r in df.select(clean_text(clean_text("v"))).collect()]
    assert once == twice


def test_calendar_rows(spark):
    cal = calendar(spark)
    assert cal.count() == 5844
    want = {
        20150101: (2015, 4, "Thursday", False, 1),
        20160103: (2016, 7, "Sunday", True, 53),
        20200229: (2020, 6, "Saturday", True, 9),
        20241230: (2024, 1, "Monday", False, 1),
        20301231: (2030, 2, "Tuesday", False, 1),
    }
    rows = cal.where(F.col("date_key").isin(list(want))).collect()
    got = {r["date_key"]: (r["year"], r["day_of_week"], r["day_name"], r["is_weekend"], r["week_of_year"])
           for r in rows}
    assert got == want
    assert cal.where("month_num = 1").select("month_name").distinct().first()[0] == "January"


def test_date_spine_is_gapless(spark):
    days = [r[0] for r in date_spine(spark, "2024-02-27", "2024-03-02").orderBy("date_day").collect()]
    assert days == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]


def test_sequential_key_is_dense_and_ordered_across_partitions(spark):
    from beatbook.operators.dimensional import sequential_key

    rows = [(None if i % 17 == 0 else f"c{i % 7}", None if i % 11 == 0 else f"d{i:04d}") for i in range(500)]
    dim = spark.createDataFrame(rows, "c string, d string").distinct()
    out = sequential_key(dim, ["c", "d"], "seq", partitions=6).orderBy("seq").collect()
    assert [r["seq"] for r in out] == list(range(1, len(out) + 1))
    key = [((r["c"] is not None, r["c"] or ""), (r["d"] is not None, r["d"] or "")) for r in out]
    assert key == sorted(key)


def test_a_trailing_newline_is_no_timestamp(spark):
    df = spark.createDataFrame([("2023-04-15T13:42\n",), ("2023-04-15T13:42",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp_text("t")).collect()] == [True, False]


def test_version_ids_do_not_depend_on_the_session_zone(spark):
    df = spark.sql("SELECT 'k' AS key, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS valid_from")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert df.select(scd_id("key")).first()[0] == hashlib.md5(b"k-2024-03-10 02:30:00").hexdigest()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
