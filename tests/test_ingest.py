"""Ingest: paged endpoint extracts and landed JSON lines.

The pages and lines below are made up for the tests; their values only
imitate the landed feed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from beatbook.plans import ingest
from beatbook.sources import json_records as jr
from beatbook.sources.paged_api import latest_by_id, read_paged_api
from beatbook.sources.versioned_table import VersionedTable

PAGE_SCHEMA = ("extract_id bigint, page_no int, page_offset bigint, page_limit int, status int, "
               "fetched_at timestamp_ntz, body string")


def _rec(i: int, **extra) -> dict:
    return {":id": f"row-{i}", ":updated_at": "2024-01-01T00:00:00.000Z", "incident_number": str(i), **extra}


def _pages(spark, rows):
    t0 = dt.datetime(2025, 1, 1)
    out = [(e, p, p * 2, 2, s, t0 + dt.timedelta(seconds=k), b) for k, (e, p, s, b) in enumerate(rows)]
    return spark.createDataFrame(out, PAGE_SCHEMA)


def test_extracts_end_on_short_page_and_fail_on_errors(spark):
    body = lambda *ids: json.dumps([_rec(i) for i in ids])
    pages = _pages(spark, [
        (1, 0, 200, body(1, 2)), (1, 1, 200, body(3, 4)), (1, 2, 200, "[]"),     # 4 records, empty last page
        (2, 0, 200, body(1, 2)), (2, 1, 200, body(3)),                             # 3 records
        (3, 0, 200, body(1, 2)), (3, 1, 503, '{"error":"busy"}'), (3, 1, 200, body(2, 3)),
        (3, 2, 200, body(4)),                                                      # retried page, one repeat
        (4, 0, 200, body(1, 2)), (4, 1, 500, '{"error":"x"}'),                    # stopped by an error
        (5, 0, 200, body(1, 2)), (5, 2, 200, body(5)),                             # page 1 missing
        (6, 0, 200, "[]"),                                                         # zero records
        (7, 0, None, None), (7, 0, 200, body(1, 2, 3)[:-1] + "]"),                 # retried, then complete
    ])
    records, outcomes = ingest.extract_records(pages)
    done = {r["extract_id"]: r["complete"] for r in outcomes.collect()}
    assert done == {1: True, 2: True, 3: True, 4: False, 5: False, 6: True, 7: False}
    counts = {r["extract_id"]: r["count"] for r in records.groupBy("extract_id").count().collect()}
    assert counts == {1: 4, 2: 3, 3: 4}


def test_record_values_keep_number_text_and_prefer_lower_case_keys():
    line = '{"latitude": 36.10, "longitude": -90.0e0, "Offense_Date": "x", "offense_date": "y", "ward": null, "location": {"a": 1}}'
    kind, values = jr.classify_line(line)
    got = dict(zip(jr.RECORD_FIELDS, values))
    assert kind == "record"
    assert got["latitude"] == "36.10" and got["longitude"] == "-90.0e0"
    assert got["offense_date"] == "y" and got["ward"] is None
    only_upper = dict(zip(jr.RECORD_FIELDS, jr.classify_line('{"Offense_Date": "x"}')[1]))
    assert only_upper["offense_date"] == "x"
    for bad in ['[{"a": 1}]', "null", '{"a": "trunc', '"text"', '{"a": NaN}']:
        assert jr.classify_line(bad)[0] == "reject", bad
    for blank in ["", "   ", "\t"]:
        assert jr.classify_line(blank)[0] == "blank"


def test_nested_values_and_unreadable_lines():
    kind, values = jr.classify_line('{"ward": {"no": 7}, "precinct": ["east"], "latitude": 36.10}')
    got = dict(zip(jr.RECORD_FIELDS, values))
    assert kind == "record" and got["ward"] is None and got["precinct"] is None and got["latitude"] == "36.10"
    assert jr.classify_line('{"ward": ' + "[" * 200_000)[0] == "reject"
    assert jr.parse_body("[" * 200_000) == ("other", None, None)


def test_raw_table_changes_only_with_a_complete_extract(spark, tmp_path):
    root = str(tmp_path)
    body = json.dumps([_rec(1), "no record"])
    complete = _pages(spark, [(1, 0, 200, body), (1, 1, 200, "[]")])  # the first page is full
    assert ingest.replace_raw_records(spark, complete, root) == 1
    assert ingest.replace_raw_records(spark, _pages(spark, [(2, 0, 500, None)]), root) == 0
    assert [r.extract_id for r in VersionedTable(spark, f"{root}/raw_incidents").current().collect()] == [1]


def test_landed_lines_split_into_records_and_quarantine(spark):
    lines = [
        "\ufeff" + json.dumps(_rec(1, latitude="36.1")),
        "",
        '{"incident_number": 12, ":id": "row-2"}',
        json.dumps([_rec(3)]),
        "null",
        json.dumps(_rec(1, latitude="36.1")),
        '{"incident_number": "4", ":id": "row-4"',
    ]
    df = spark.createDataFrame([("f.jsonl", i + 1, x) for i, x in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    records, rejects = ingest.parse_landed_lines(df)
    got = {r["line_no"]: (r["incident_number"], r["sys_id"]) for r in records.collect()}
    assert got == {1: ("1", "row-1"), 3: ("12", "row-2"), 6: ("1", "row-1")}
    assert sorted(r["line_no"] for r in rejects.collect()) == [4, 5, 7]


def test_page_audit_on_landed_pages(spark, sf001):
    audit = ingest.api_page_audit(spark, sf001)
    bad = audit.where((F.col("outcome") == "failed") & (F.col("records") != 0))
    assert bad.count() == 0
    total = ingest.ingest_paged_api(spark, sf001).count()
    assert total == audit.where("outcome = 'complete'").agg(F.sum("records")).first()[0]


def test_parallel_paged_scan_equals_recorded_extracts(spark, sf001):
    want = ingest.ingest_paged_api(spark, sf001)
    extract = want.agg(F.min("extract_id")).first()[0]
    want = want.where(F.col("extract_id") == extract)
    served = {"pages_path": f"{sf001}/api_pages.parquet", "extract_id": extract, "fail_every": 3}
    scanned = latest_by_id(read_paged_api(spark, "tests.recorded_endpoint:RecordedEndpoint", served, page_limit=50))
    key = ["sys_id", "sys_updated_at", "incident_number", "latitude", "offense_date"]
    assert sorted(scanned.select(*key).collect()) == sorted(want.select(*key).collect())
