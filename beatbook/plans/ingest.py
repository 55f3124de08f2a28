"""Ingest jobs: the paged JSON endpoint, landed JSON lines, and warehouse moves.

``api_pages`` holds the endpoint's responses, one row per HTTP request;
``feed_lines`` the loader's JSON-lines files, one row per physical line.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.casts import parse_decimal_text, parse_timestamp_text
from beatbook.operators.dimensional import CALENDAR_TYPES
from beatbook.plans import models
from beatbook.plans.marts import IncidentWarehouse
from beatbook.session import read_table, scratch_path
from beatbook.sources import json_records as jr
from beatbook.sources import warehouse_io as io
from beatbook.sources.feed import RECORD_COLUMNS, STATE_COLUMNS
from beatbook.sources.versioned_table import VersionedTable


RAW_RECORDS = "extract_id bigint, " + ", ".join(f"`{c}` string" for c in jr.RECORD_FIELDS)


# ------------------------------------------------------------ paged endpoint
def counted_pages(pages: DataFrame) -> DataFrame:
    """Per (extract, page): the last response by fetch time, its body parsed.

    Adds ``good`` (status 200 and a JSON array), ``n_records`` (the array's
    length) and the parsed ``records``. Written once, so that no later step
    parses a body again.
    """
    last = pages.groupBy("extract_id", "page_no").agg(
        F.max_by(F.struct("status", "body", "page_limit"), "fetched_at").alias("r")
    ).select("extract_id", "page_no", "r.status", "r.body", "r.page_limit")
    parsed = last.withColumn("p", jr.parse_page_body(F.col("body")))
    good = F.coalesce((F.col("status") == 200) & (F.col("p.kind") == "array"), F.lit(False))
    counted = parsed.select(
        "extract_id", "page_no", "status", "page_limit", good.alias("good"),
        F.when(good, F.col("p.elements")).alias("n_records"), F.col("p.records").alias("records"),
    )
    return io.materialize_table(pages.sparkSession, counted, scratch_path(pages.sparkSession, "parsed_pages"))


def extract_outcomes(counted: DataFrame) -> DataFrame:
    """Per extract: where reading ends and whether the extract is complete.

    Reading ends at the first page holding fewer than ``page_limit`` records.
    The extract is complete when that page exists, every page before it is
    present, and none of them is an error or a non-array body. Found with
    aggregates only, so an extract of any length is never gathered in one
    place.
    """
    short = F.col("good") & (F.col("n_records") < F.col("page_limit"))
    ends = counted.groupBy("extract_id").agg(
        F.min(F.when(short, F.col("page_no"))).alias("end_page"),
        F.min(F.when(~F.col("good"), F.col("page_no"))).alias("first_bad"),
    )
    upto = counted.join(ends, "extract_id").groupBy("extract_id", "end_page", "first_bad").agg(
        F.count_if(F.col("page_no") <= F.col("end_page")).alias("pages_to_end")
    )
    complete = (
        F.col("end_page").isNotNull()
        & (F.col("first_bad").isNull() | (F.col("first_bad") > F.col("end_page")))
        & (F.col("pages_to_end") == F.col("end_page") + 1)
    )
    return upto.select("extract_id", "end_page", F.coalesce(complete, F.lit(False)).alias("complete"))


def extract_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, outcomes)``: the distinct record objects of complete extracts."""
    counted = counted_pages(pages)
    outcomes = extract_outcomes(counted)
    read = counted.join(outcomes.where("complete"), "extract_id").where(F.col("page_no") <= F.col("end_page"))
    recs = read.select("extract_id", "page_no", F.explode("records").alias("r")).select(
        "extract_id", "page_no", "r.*"
    )
    first = recs.groupBy("extract_id", "record_text").agg(
        F.min_by(F.struct(*jr.RECORD_FIELDS), "page_no").alias("v")
    )
    return first.select("extract_id", "v.*"), outcomes


def replace_raw_records(spark: SparkSession, pages: DataFrame, root: str) -> int:
    """Replace ``raw_incidents`` below ``root`` with the records of complete extracts.

    Returns their number. Records are spooled as UTF-8 JSON lines first. Without
    a complete extract nothing is written and the table stays as it was.
    """
    records, outcomes = extract_records(pages)
    if outcomes.where("complete").isEmpty():
        return 0
    spool = scratch_path(spark, "api_spool")
    io.jsonl_write(records, spool)
    table = VersionedTable(spark, f"{root}/raw_incidents")
    table.commit(0, table.write(0, spark.read.schema(RAW_RECORDS).json(spool)))
    return table.current().count()


def ingest_paged_api(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw records of every complete extract of the paged endpoint.

    With a ``root``, the raw table lives there between runs; failed extracts
    never replace it.
    """
    root = root or scratch_path(spark, "api_ingest")
    replace_raw_records(spark, read_table(spark, data_dir, "api_pages"), root)
    raw = VersionedTable(spark, f"{root}/raw_incidents").current()
    return spark.createDataFrame([], RAW_RECORDS) if raw is None else raw


def api_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per download run: responses, retries, errors, outcome, records and repeats."""
    pages = read_table(spark, data_dir, "api_pages")
    per = pages.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.coalesce(F.col("status") != 200, F.lit(True))).alias("error_responses"),
    )
    retried = pages.groupBy("extract_id", "page_no").count().where(F.col("count") > 1).groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("retried_pages")
    )
    counted = counted_pages(pages)
    outcomes = extract_outcomes(counted)
    read = counted.join(outcomes, "extract_id").where(
        F.col("good") & (F.col("end_page").isNull() | (F.col("page_no") <= F.col("end_page")))
    )
    objs = read.select("extract_id", "page_no", F.explode("records.record_text").alias("t"))
    per_obj = objs.groupBy("extract_id", "t").agg(F.countDistinct("page_no").alias("pages"))
    obj_stats = per_obj.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("pages") > 1).alias("repeated_records"),
    )
    j = per.join(retried, "extract_id", "left").join(outcomes, "extract_id", "left").join(
        obj_stats, "extract_id", "left"
    )
    return j.select(
        "extract_id", "responses",
        F.coalesce("retried_pages", F.lit(0)).cast("bigint").alias("retried_pages"),
        "error_responses",
        F.when(F.col("complete"), "complete").otherwise("failed").alias("outcome"),
        F.when(F.col("complete"), F.coalesce("distinct_records", F.lit(0))).otherwise(0).cast("bigint").alias("records"),
        F.coalesce("repeated_records", F.lit(0)).cast("bigint").alias("repeated_records"),
    )


# ------------------------------------------------------------ landed lines
def parse_landed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` from landed lines; blank lines are skipped."""
    parsed = lines.select("file_name", "line_no", "line",
                          jr.parse_record_line(jr.strip_bom(F.col("line"))).alias("p"))
    records = parsed.where(F.col("p.kind") == "record").select(
        "file_name", "line_no", *[F.col("p." + c).alias(c) for c in jr.RECORD_FIELDS]
    )
    rejects = parsed.where(F.col("p.kind") == "reject").select("file_name", "line_no", "line")
    return records, rejects


def parsed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of JSON lines (file_name, line_no, line); blank lines are neither."""
    parsed = lines.select("file_name", "line_no", "line",
                          jr.parse_record_line(jr.strip_bom(F.col("line"))).alias("p")).checkpoint()
    records = parsed.where(F.col("p.kind") == "record").select(
        "file_name", "line_no", *[F.col("p." + c).alias(c) for c in jr.RECORD_FIELDS]
    )
    return records, parsed.where(F.col("p.kind") == "reject").select("file_name", "line_no", "line")


def land_json_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records of the landed JSON-lines files; other lines go to quarantine.

    With a ``root``, both are appended to the tables there; ``load_new_files`` takes each file once.
    """
    records, rejects = parsed_lines(read_table(spark, data_dir, "feed_lines"))
    root = root or scratch_path(spark, "landing")
    rejects.write.mode("append").parquet(f"{root}/quarantine")
    records.write.mode("append").parquet(f"{root}/raw_incidents")
    return spark.read.parquet(f"{root}/raw_incidents")


def apply_files(raw: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The raw table after each file's records in order of file name, and what became of each.

    Of a file's records with one ``sys_id`` the latest counts. It is ``new`` if the table lacks the id,
    ``replaced`` an older row, or is ``ignored``. All files are applied in one pass: a row's fate
    depends only on the latest update time before it. Returns ``(table, fates)``.
    """
    values = [c for c in raw.columns if c != "sys_id"]
    latest = records.groupBy("file_name", "sys_id").agg(F.max_by(F.struct(*values), F.struct("sys_updated_at", "line_no")).alias("v"))
    changed = latest.select("sys_id", F.lit(1).alias("turn"), "file_name", "v.*")
    touched = changed.select("sys_id").distinct()
    stored = raw.join(touched, "sys_id", "left_semi").select("sys_id", F.lit(0).alias("turn"), F.lit(None).cast("string").alias("file_name"), *values)
    own = Window.partitionBy("sys_id").orderBy("turn", "file_name")
    # A struct orders a missing time before all others.
    time = F.struct("sys_updated_at")
    before = F.max(time).over(own.rowsBetween(Window.unboundedPreceding, -1))
    fate = F.when(F.col("turn") == 0, "stored").when(before.isNull(), "new").when(time > before, "replaced").otherwise("ignored")
    judged = stored.unionByName(changed).withColumn("fate", fate).checkpoint()
    newest = judged.where("fate != 'ignored'").groupBy("sys_id").agg(F.max_by(F.struct(*values), F.struct("turn", "file_name")).alias("v"))
    table = raw.join(touched, "sys_id", "left_anti").select("sys_id", *values).unionByName(newest.select("sys_id", "v.*"))
    return table.select(*raw.columns), judged.where("turn = 1").select("file_name", "fate")


def load_new_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring landed files into the raw table, each file once; a row per file tells what it changed.

    The raw table starts as the source state. With a ``root``, the table, the file log and the quarantined
    lines live there between calls, and a call reads only files that the log lacks. A file's
    rows and its log entry take effect together.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    versions = wh.versions("files")
    last = versions.last_commit()
    lines = read_table(spark, data_dir, "feed_lines")
    if last:
        raw, log, quarantine = (spark.read.parquet(f"{last[1]}/{name}") for name in ("raw_incidents", "file_log", "quarantine"))
        lines = lines.join(log.select("file_name"), "file_name", "left_anti")
        if lines.isEmpty():
            return log
    else:
        raw = wh.state().select(*RECORD_COLUMNS)
    records, rejects = parsed_lines(lines)
    nameless = records.where("sys_id IS NULL").select("file_name", "line_no").join(lines, ["file_name", "line_no"]).select(*rejects.columns)
    rejects = rejects.unionByName(nameless)
    table, fates = apply_files(raw, records.where("sys_id IS NOT NULL"))
    counts = [
        lines.select("file_name", F.lit("file").alias("fate")).distinct(), records.select("file_name", F.lit("record").alias("fate")),
        rejects.select("file_name", F.lit("rejected").alias("fate")), fates,
    ]
    names = {"records": "record", "rejected_lines": "rejected", "new_rows": "new", "replaced_rows": "replaced", "ignored_rows": "ignored"}
    entries = reduce(DataFrame.unionByName, counts).groupBy("file_name").agg(*[F.count_if(F.col("fate") == fate).alias(name) for name, fate in names.items()])
    folder = versions.new_folder(0)
    table.write.parquet(f"{folder}/raw_incidents")
    (log.unionByName(entries) if last else entries).write.parquet(f"{folder}/file_log")
    (quarantine.unionByName(rejects) if last else rejects).write.parquet(f"{folder}/quarantine")
    versions.commit(0, folder)
    return spark.read.parquet(f"{folder}/file_log")


def calendar_days(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(days, rejects)`` from the calendar's CSV lines (line_no, line).

    A day has one value for each calendar column, each of the column's type;
    of several days with one key, the last line counts. Blank lines and the
    header are neither days nor rejects.
    """
    clean = F.regexp_replace("line", "^\uFEFF|\r\\z", "")
    outside_quotes = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
    fields = F.transform(F.split(clean, outside_quotes, -1), lambda f: F.regexp_replace(f, r'^"(.*)"\z', "$1"))
    read = lines.select("line_no", "line", clean.alias("clean"), fields.alias("f"))
    read = read.where((F.trim("clean") != "") & (F.col("f") != F.array(*map(F.lit, CALENDAR_TYPES))))
    grammar = {"int": r"^[+-]?[0-9]+\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "boolean": r"^(?i:true|false)\z", "string": r"(?s)^.+\z"}
    typed = [F.when(F.get("f", F.lit(i)).rlike(grammar[t]), F.get("f", F.lit(i)).try_cast(t)).alias(c) for i, (c, t) in enumerate(CALENDAR_TYPES.items())]
    read = read.select("line_no", "line", F.size("f").alias("n"), F.struct(*typed).alias("day"))
    is_day = F.expr(" AND ".join([f"n = {len(CALENDAR_TYPES)}", *(f"day.{c} IS NOT NULL" for c in CALENDAR_TYPES)]))
    days = read.where(is_day).groupBy("day.date_key").agg(F.max_by("day", "line_no").alias("day")).select("day.*")
    return days, read.where(~is_day).select("line_no", "line")


def load_calendar(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the date dimension with the calendar's CSV file; other lines go to a reject table."""
    wh = IncidentWarehouse(spark, data_dir, root)
    days, rejects = calendar_days(read_table(spark, data_dir, "calendar_lines"))
    wh.publish("calendar_rejects", rejects)
    return wh.publish("dim_date", days)


# ------------------------------------------------------------ warehouse moves
def port_raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as Parquet and load it by name into a second warehouse.

    The target table is created empty from the exported files' schema, then
    loaded by case-insensitive column name; row counts are reconciled.
    """
    wh = IncidentWarehouse(spark, data_dir)
    export_dir = wh.path("export/raw_incidents")
    exported = io.parquet_export(wh.state(), export_dir)
    target_path = wh.path("second_warehouse/raw_incidents")
    schema = io.create_table_from_files(spark, export_dir, target_path)
    loaded = io.copy_by_name(spark, [export_dir], schema, target_path)
    if loaded.count() != exported.count():
        raise RuntimeError("row counts of the export and the loaded table differ")
    return loaded


def copy_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet files whose column names differ in case and order into one table.

    Stand-in files are written from the source state: one part with every
    name upper-case, one with the columns reversed, one in mixed case.
    """
    wh = IncidentWarehouse(spark, data_dir)
    state = wh.state().checkpoint()
    part = F.abs(F.xxhash64("sys_id")) % 3
    variants = [
        state.where(part == 0).select(*[F.col(c).alias(c.upper()) for c in state.columns]),
        state.where(part == 1).select(*[F.col(c) for c in reversed(state.columns)]),
        state.where(part == 2).select(*[F.col(c).alias(c[:1].upper() + c[1:]) for c in state.columns]),
    ]
    files = []
    for i, v in enumerate(variants):
        path = wh.path(f"stage_files/part{i}")
        v.write.mode("overwrite").parquet(path)
        files.append(path)
    return io.copy_by_name(spark, files, state.schema, wh.path("raw_incidents_copy")).select(*STATE_COLUMNS)


def tolerant_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the source state into a typed table, skipping rows that cannot convert.

    The number of skipped rows is logged, and kept in ``typed_incidents_skipped``
    beside the table, below ``root`` if one is given.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    keep = ["sys_id", "incident_number", "offense_description", "offense_category",
            "street_address", "ward", "precinct", "council_district"]
    kept, rejected = io.tolerant_cast(
        wh.state(),
        {
            "offense_ts": ("offense_date", parse_timestamp_text),
            "latitude": ("latitude", parse_decimal_text),
            "longitude": ("longitude", parse_decimal_text),
        },
        keep,
    )
    out = kept.select("sys_id", "incident_number", "offense_ts", "latitude", "longitude",
                      "offense_description", "offense_category", "street_address", "ward", "precinct",
                      "council_district")
    table = wh.publish("typed_incidents", out)
    skipped = wh.publish("typed_incidents_skipped", rejected.agg(F.count(F.lit(1)).alias("skipped_rows")))
    logging.getLogger(__name__).info("skipped %d rows that do not convert", skipped.first()[0])
    return table


def build_from_downloads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The incident fact from paged downloads that hold every record the server counted.

    A download is accepted if it is complete and has as many records as the
    server's latest count for it; ``download_audit`` lists all with both numbers.
    Of a source row in several downloads the newest version stays. Records without
    a row id go to ``downloads_without_id``. Without an accepted download, the raw
    table below ``root`` stays as it was.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    records, outcomes = extract_records(read_table(spark, data_dir, "api_pages"))
    expected = read_table(spark, data_dir, "api_counts").where("status = 200").groupBy("extract_id").agg(
        F.max_by("record_count", "counted_at").alias("expected_records"))
    found = records.groupBy("extract_id").agg(F.count("*").alias("records"))
    audit = outcomes.select("extract_id", "complete").join(found, "extract_id", "left").na.fill(0, ["records"]).join(expected, "extract_id", "left")
    audit = wh.publish("download_audit", audit.withColumn("accepted", F.expr("complete AND records <=> expected_records")))
    accepted = audit.where("accepted").select("extract_id")
    if not accepted.isEmpty():
        taken = records.join(accepted, "extract_id")
        wh.publish("downloads_without_id", taken.where("sys_id IS NULL"))
        values = F.struct(*[c for c in taken.columns if c != "sys_id"])
        newest = taken.where("sys_id IS NOT NULL").groupBy("sys_id").agg(F.max_by(values, F.struct("sys_updated_at", "extract_id")).alias("v"))
        wh.publish("downloaded_incidents", newest.select("sys_id", "v.*"))
    raw = wh.stored("downloaded_incidents")
    raw = spark.createDataFrame([], RAW_RECORDS) if raw is None else raw
    facts = models.fact_rows(models.stage_incidents(raw, extra=["sys_id"]), extra=["sys_id"])
    return wh.publish("fct_downloaded_incidents", facts.select("sys_id", *models.FACT_COLUMNS))
