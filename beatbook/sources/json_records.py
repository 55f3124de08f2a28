"""Sparse JSON incident records: parsing lines and page bodies into raw rows.

Records are JSON objects whose keys name the raw columns; a missing key or a
JSON null is NULL, and a JSON number keeps the text it was written with.
Spark's own JSON reader re-renders numbers (``1.10`` becomes ``1.1``), so the
per-record parse runs in an Arrow-batched pandas UDF with Python's parser
told to keep numbers as text. Everything around it (reading, ordering,
de-duplication, writing) stays in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatbook.sources.feed import SOURCE_COLUMNS

# Output column -> key in the record (matched without regard to case).
RECORD_KEYS = {c: c for c in SOURCE_COLUMNS} | {"sys_id": ":id", "sys_updated_at": ":updated_at"}
RECORD_FIELDS = list(RECORD_KEYS)

RECORD_STRUCT = T.StructType([T.StructField(c, T.StringType()) for c in RECORD_FIELDS])
LINE_RESULT = T.StructType([T.StructField("kind", T.StringType()), *RECORD_STRUCT.fields])
BODY_RESULT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("elements", T.IntegerType()),
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("record_text", T.StringType()), *RECORD_STRUCT.fields
    ]))),
])


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def loads_keep_numbers(text: str):
    """``json.loads`` with numbers kept as their written text; NaN is rejected."""
    return json.loads(text, parse_float=str, parse_int=str, parse_constant=_reject_constant)


def _text(v) -> str | None:
    """A scalar as text; nested objects and arrays have no place in a raw column."""
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else None


def record_values(obj: dict) -> list[str | None]:
    """The record's raw column values; the exact lower-case key wins over other spellings."""
    lowered: dict[str, object] = {}
    for k, v in obj.items():
        lk = k.lower()
        if lk not in lowered or k == lk:
            lowered[lk] = v
    return [_text(lowered.get(key)) for key in RECORD_KEYS.values()]


def classify_line(line: str | None) -> tuple[str, list[str | None]]:
    """``('blank'|'record'|'reject', values)`` for one landed line (BOM removed)."""
    if line is None or line.strip() == "":
        return "blank", [None] * len(RECORD_FIELDS)
    try:
        obj = loads_keep_numbers(line)
    except (ValueError, RecursionError):  # broken, or nested too deeply to read
        return "reject", [None] * len(RECORD_FIELDS)
    if not isinstance(obj, dict):
        return "reject", [None] * len(RECORD_FIELDS)
    return "record", record_values(obj)


@F.pandas_udf(LINE_RESULT)
def parse_record_line(lines: pd.Series) -> pd.DataFrame:
    """Vectorised: each line to its kind and raw column values."""
    out = [classify_line(x) for x in lines]
    frame = pd.DataFrame([v for _, v in out], columns=RECORD_FIELDS, dtype=object)
    frame.insert(0, "kind", [k for k, _ in out])
    return frame


def parse_body(body: str | None) -> tuple[str, int | None, list[dict] | None]:
    """``('array', elements, records)`` for a JSON array, else ``('other', None, None)``.

    Elements that are not objects count as elements, so that the page still
    counts as full, but give no record.
    """
    try:
        arr = None if body is None else loads_keep_numbers(body)
    except (ValueError, RecursionError):
        arr = None
    if not isinstance(arr, list):
        return "other", None, None
    recs = []
    for obj in arr:
        if not isinstance(obj, dict):
            continue
        text = json.dumps(obj, sort_keys=True, ensure_ascii=False)
        recs.append({"record_text": text, **dict(zip(RECORD_FIELDS, record_values(obj)))})
    return "array", len(arr), recs


@F.pandas_udf(BODY_RESULT)
def parse_page_body(bodies: pd.Series) -> pd.DataFrame:
    """Vectorised: each page body to its kind and the records it holds."""
    out = [parse_body(b) for b in bodies]
    return pd.DataFrame({"kind": [k for k, _, _ in out], "elements": pd.array([n for _, n, _ in out], "Int32"), "records": [r for _, _, r in out]})


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(line, "^\uFEFF", "")
