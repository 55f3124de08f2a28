"""Warehouse build jobs: raw reload, staging, dimensions, fact, checks and gate.

Each public function takes ``(spark, data_dir)`` and returns the relation it
builds (read back from where it was written) or the report it produces.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.keys import surrogate_key
from beatbook.functions.keys import surrogate_key_custom as custom_key
from beatbook.operators import quality as q
from beatbook.operators import scd
from beatbook.operators.dimensional import calendar, null_safe_lookup as lookup_join
from beatbook.operators.dimensional import sequential_key as _sequential_key
from beatbook.operators.incremental import FLOOR_MARK
from beatbook.plans import models
from beatbook.plans.marts import IncidentWarehouse
from beatbook.sources.feed import ok_feed, raw_full_reload as _raw_full_reload
from beatbook.sources.warehouse_io import describe_relation, publish_view

# The agreed offense categories, after staging's cleaning.
ACCEPTED_CATEGORIES = [
    "theft", "assault", "burglary", "robbery", "fraud", "vandalism", "drugs", "weapons",
    "traffic", "disorder", "motor vehicle theft", "trespass",
]
CHECK_AS_OF = dt.date(2025, 12, 29)


def raw_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw table with the source state after the last ok load.

    The reload writes once and reports the loaded row count; an empty source
    keeps the previous table. The table as loaded is returned.
    """
    wh = IncidentWarehouse(spark, data_dir)
    return _reloaded_raw(wh)


def _reloaded_raw(wh: IncidentWarehouse) -> DataFrame:
    """The raw table after a reload: the previous one, or one without rows, if the source is empty."""
    _raw_full_reload(wh.feed, wh.pull_log, wh.versions("raw_incidents"))
    raw = wh.stored("raw_incidents")
    return wh.state().limit(0) if raw is None else raw


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging relation, published as an always-fresh view with column comments."""
    wh = IncidentWarehouse(spark, data_dir)
    return publish_view(spark, "stg_incidents", wh.staged_view(), models.STAGED_DESCRIPTIONS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged relation's columns in order with types and descriptions."""
    staged = stage_incidents(spark, data_dir)
    return describe_relation(spark, staged)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension, rebuilt: distinct (ward, precinct, district) with a key."""
    return IncidentWarehouse(spark, data_dir).build("dim_location")


def build_dim_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense dimension, rebuilt: distinct (category, description) with a key."""
    return IncidentWarehouse(spark, data_dir).build("dim_offense")


def build_fct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the incident fact, replacing the stored table."""
    return IncidentWarehouse(spark, data_dir).build("fct_incidents")


def surrogate_key_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location member with its standard and hand-written keys."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    cols = models.LOCATION_COLUMNS
    members = staged.select(*cols).distinct()
    std = surrogate_key(cols)
    custom = custom_key(cols)
    return members.select(*cols, std.alias("standard_key"), custom.alias("custom_key"),
                          (std == custom).alias("same"))


def null_safe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged row's location key found by a NULL-safe lookup and computed in place."""
    wh = IncidentWarehouse(spark, data_dir)
    cols = models.LOCATION_COLUMNS
    staged = wh.staged.select("incident_id", *cols)
    looked = lookup_join(staged, wh.dim_location, cols, "location_key", "lookup_key")
    return looked.select("incident_id", *cols, "lookup_key", surrogate_key(cols).alias("inline_key"))


def sequential_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offense dimension numbered 1..n by category, then description."""
    dim = IncidentWarehouse(spark, data_dir).dim_offense
    out = _sequential_key(dim, models.OFFENSE_COLUMNS, "offense_seq")
    return out.select(F.col("offense_seq").cast("int"), "offense_key", "offense_category", "offense_description")


def reclassify_offenses(spark: SparkSession, data_dir: str, description: str = "shoplifting",
                        category: str = "property crime") -> DataFrame:
    """Set one description's category in the staged rows and rebuild the offense dimension."""
    wh = IncidentWarehouse(spark, data_dir)
    staged = wh.staged
    updated = staged.withColumn(
        "offense_category",
        F.when(F.col("offense_description") == description, F.lit(category)).otherwise(F.col("offense_category")),
    )
    return wh.publish("dim_offense", models.dim_offense(updated))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged categories outside the agreed list, with their row counts."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    bad = q.accepted_values_violations(staged, "offense_category", ACCEPTED_CATEGORIES)
    return bad.groupBy("offense_category").agg(F.count(F.lit(1)).alias("n_records"))


def duplicate_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident numbers sent more than once, with versions, loads and source rows."""
    wh = IncidentWarehouse(spark, data_dir)
    rows = ok_feed(wh.feed, wh.pull_log).where(F.col("incident_number").isNotNull())
    g = rows.groupBy("incident_number").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.countDistinct("sys_updated_at").alias("versions"),
        F.countDistinct("pull_id").alias("loads"),
        F.countDistinct("sys_id").alias("sys_ids"),
        F.min("pulled_at").alias("first_load"),
        F.max("pulled_at").alias("last_load"),
    )
    return g.where(F.col("landed_rows") > 1)


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 1, 5),
                     warn_days: int = 8, error_days: int = 15) -> DataFrame:
    """Age of the newest completed load against warning and error thresholds."""
    wh = IncidentWarehouse(spark, data_dir)
    return q.freshness(ok_feed(wh.feed, wh.pull_log), "pulled_at", as_of,
                       dt.timedelta(days=warn_days), dt.timedelta(days=error_days))


def load_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows landed, and new, changed, resent and copied rows."""
    from pyspark.sql import Window

    wh = IncidentWarehouse(spark, data_dir)
    per_load = wh.feed.groupBy("pull_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.countDistinct("sys_id").alias("distinct_rows")
    )
    versions = ok_feed(wh.feed, wh.pull_log).select("sys_id", "pull_id", "sys_updated_at").dropDuplicates(
        ["sys_id", "pull_id"]
    )
    w = Window.partitionBy("sys_id").orderBy("pull_id")
    prev = F.lag("sys_updated_at").over(w)
    seen = F.lag("pull_id").over(w)
    kinds = versions.select(
        "pull_id",
        F.when(seen.isNull(), "new").when(prev == F.col("sys_updated_at"), "resent").otherwise("changed").alias("k"),
    )
    counts = kinds.groupBy("pull_id").agg(
        F.count_if(F.col("k") == "new").alias("new_rows"),
        F.count_if(F.col("k") == "changed").alias("changed_rows"),
        F.count_if(F.col("k") == "resent").alias("resent_rows"),
    )
    log = wh.pull_log.select("pull_id", "status")
    j = log.join(per_load, "pull_id", "left").join(counts, "pull_id", "left")
    ok = F.col("status") == "ok"
    return j.select(
        "pull_id", "status",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
        *[F.when(ok, F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ["new_rows", "changed_rows", "resent_rows"]],
        (F.coalesce("landed_rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0))).cast("bigint").alias("exact_copies"),
    )


# --------------------------------------------------------------- the checks
def warehouse_checks(as_of: dt.date = CHECK_AS_OF) -> list[q.Check]:
    """The twenty checks that guard staging and the marts."""
    C = q.Check
    return [
        C("not_null", "stg_incidents", "incident_id"),
        C("not_null", "stg_incidents", "offense_date"),
        C("unique", "stg_incidents", "incident_id"),
        C("not_future", "stg_incidents", "offense_date", args={"as_of": as_of}),
        C("not_null", "dim_date", "date_key"),
        C("not_null", "dim_date", "full_date"),
        C("unique", "dim_date", "date_key"),
        C("not_null", "dim_location", "location_key"),
        C("unique", "dim_location", "location_key"),
        C("not_null", "dim_offense", "offense_key"),
        C("unique", "dim_offense", "offense_key"),
        C("not_null", "fct_incidents", "incident_id"),
        C("unique", "fct_incidents", "incident_id"),
        C("not_null", "fct_incidents", "date_key"),
        C("not_null", "fct_incidents", "location_key"),
        C("not_null", "fct_incidents", "offense_key"),
        C("not_null", "fct_incidents", "incident_count"),
        C("relationships", "fct_incidents", "date_key", args={"to": "dim_date", "field": "date_key"}),
        C("relationships", "fct_incidents", "location_key", args={"to": "dim_location", "field": "location_key"}),
        C("relationships", "fct_incidents", "offense_key", args={"to": "dim_offense", "field": "offense_key"}),
    ]


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty checks over the built warehouse and write the report."""
    wh = IncidentWarehouse(spark, data_dir)
    rels = {n: wh.table(n) for n in ["stg_incidents", "dim_date", "dim_location", "dim_offense", "fct_incidents"]}
    return wh.publish("check_report", q.check_report(spark, rels, warehouse_checks()))


def describe_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the dimensions and the fact, as stored, with type and description."""
    wh = IncidentWarehouse(spark, data_dir)
    parts = [describe_relation(spark, wh.build(name)).select(F.lit(name).alias("relation"), "*") for name in models.MART_DESCRIPTIONS]
    return reduce(DataFrame.unionByName, parts)


def set_aside_reasons(staged: DataFrame, as_of: dt.date = CHECK_AS_OF, first_day: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Add ``reasons``: why a staged row would break the warehouse's checks, empty if it would not."""
    repeated = staged.where("incident_id IS NOT NULL").groupBy("incident_id").count().where("count > 1")
    rows = staged.join(repeated.select("incident_id", F.lit(True).alias("_repeated")), "incident_id", "left")
    tests = {
        "null_id": F.col("incident_id").isNull(),
        "repeated_id": F.col("_repeated"),
        "null_date": F.col("offense_date").isNull(),
        "future_date": F.col("offense_date") > F.lit(as_of),
        "before_calendar": F.col("offense_date") < F.lit(first_day),
    }
    return rows.select(*staged.columns, F.array_compact(F.array(*[F.when(t, name) for name, t in tests.items()])).alias("reasons"))


def build_clean_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Set aside the rows that break the checks, then build and publish the marts from the others.

    Rows set aside go to ``quarantined_incidents`` with their reasons. The twenty
    checks run on what is left; if one fails, nothing is published.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    judged = wh.publish("judged_incidents", set_aside_reasons(wh.staged_view()))
    wh.publish("quarantined_incidents", judged.where("size(reasons) > 0"))
    staged = judged.where("size(reasons) = 0").drop("reasons")
    marts = {"dim_location": models.dim_location(staged), "dim_offense": models.dim_offense(staged), "fct_incidents": models.fact_rows(staged)}
    counts = q.failure_counts({"stg_incidents": staged, "dim_date": calendar(spark), **marts}, warehouse_checks())
    broken = [r["check_name"] for r in counts.where("failures > 0").collect()]
    if broken:
        raise RuntimeError(f"checks failed, nothing is published: {', '.join(sorted(broken))}")
    return [wh.publish(name, df) for name, df in marts.items()][-1]


def warehouse_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole build with an audit before every write.

    Relations are built in dependency order. Each is written once, to a new version that no
    reader sees, while its row-level checks are counted. The version takes effect only if all
    its checks pass and every relation it reads took effect, so a failing relation keeps its previous contents and
    everything downstream of it is skipped. The checks' results are written to
    ``check_report``. With a ``root``, the tables live there between builds.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    raw = _reloaded_raw(wh)
    checks = warehouse_checks()
    plan = [
        ("stg_incidents", [], lambda c: models.stage_incidents(raw)),
        ("dim_date", [], lambda c: calendar(spark)),
        ("dim_location", ["stg_incidents"], lambda c: models.dim_location(c["stg_incidents"])),
        ("dim_offense", ["stg_incidents"], lambda c: models.dim_offense(c["stg_incidents"])),
        ("fct_incidents", ["stg_incidents"], lambda c: models.fact_rows(c["stg_incidents"])),
        ("snap_offense_categories", ["stg_incidents"], lambda c: _history_run(wh, raw)),
    ]
    candidates: dict[str, DataFrame] = {}
    written: set[str] = set()
    rows, results = [], []
    for name, inputs, build in plan:
        if any(i not in written for i in inputs):
            rows.append((name, 0, 0, "skipped"))
            continue
        try:
            candidate = build(candidates)
        except scd.AmbiguousSnapshotKeyError:
            rows.append((name, 0, 0, "failed"))
            continue
        own = [c for c in checks if c.relation == name]
        table, seen, counts = wh.versions(name), Observation(), q.row_counts(own)
        version = table.write(0, candidate.observe(seen, *[n.alias(check) for check, n in counts.items()]) if counts else candidate)
        candidates[name] = spark.read.parquet(version)
        report = q.check_report(spark, candidates, own, seen.get if counts else None).collect() if own else []
        results += report
        failed = sum(1 for r in report if r["failures"] > 0)
        if not failed:
            table.commit(0, version)
            written.add(name)
        rows.append((name, len(own), failed, "failed" if failed else "published"))
    wh.publish("check_report", spark.createDataFrame(
        results, "check_name string, relation string, column_name string, severity string, failures bigint, status string"))
    return spark.createDataFrame(rows, "relation string, checks_run int, checks_failed int, status string")


def _history_run(wh: IncidentWarehouse, raw: DataFrame) -> DataFrame:
    """The stored category history after one snapshot run over the last ok load's own rows."""
    last = wh.pull_log.where(F.col("status") == "ok").orderBy(F.col("pull_id").desc()).first()
    pull, pulled_at = (last["pull_id"], last["pulled_at"]) if last else (None, FLOOR_MARK)
    landed = models.stage_incidents(raw.where(F.col("pull_id") == F.lit(pull)))
    source = scd.snapshot_source(landed, "offense_description", ["offense_category"])
    return scd.scd2_check_run(wh.stored("snap_offense_categories"), source, "offense_description", ["offense_category"], pulled_at)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of raw, staging, fact and an exported copy, each against raw."""
    from beatbook.sources.warehouse_io import parquet_export

    wh = IncidentWarehouse(spark, data_dir)
    raw = wh.build("raw_incidents")
    export = parquet_export(raw, wh.path("export/raw_incidents"))
    layers = [("raw", raw), ("stg_incidents", wh.staged), ("fct_incidents", wh.fact), ("export", export)]
    counts = None
    for name, df in layers:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    # Raw's count is a scalar subquery: computed once, no join.
    raw_count = raw.select(F.count(F.lit(1))).scalar()
    return counts.select("layer", "row_count", (F.col("row_count") == raw_count).alias("matches_raw"))


def quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed load: its rows and how many break each row-level rule.

    Each landed version is staged as it arrived, so a bad load shows up in
    the week it landed even if a later correction fixes the rows. Counts are
    of distinct source rows in the load: no incident number, an offense time
    that does not parse, an offense after the load's cut-off, a missing
    coordinate, and a blank description. ``failing_share`` counts a row once
    that lacks its number, its time or both; a load without rows has none.
    """
    wh = IncidentWarehouse(spark, data_dir)
    rows = ok_feed(wh.feed, wh.pull_log).dropDuplicates(["sys_id", "pull_id"])
    staged = models.stage_incidents(rows, extra=["pull_id", "pulled_at"])
    per = staged.groupBy("pull_id", "pulled_at").agg(
        F.count(F.lit(1)).alias("rows_in_load"),
        F.count_if(F.col("incident_id").isNull()).alias("missing_incident_id"),
        F.count_if(F.col("offense_datetime").isNull()).alias("unreadable_offense_time"),
        F.count_if(F.col("offense_datetime") > F.col("pulled_at")).alias("offense_after_load"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_coordinates"),
        F.count_if(F.col("offense_description").isNull()).alias("blank_description"),
        F.count_if(F.col("incident_id").isNull() | F.col("offense_datetime").isNull()).alias("_failing"),
    )
    completed = wh.pull_log.where(F.col("status") == "ok").select("pull_id", "pulled_at")
    per = completed.join(per.drop("pulled_at"), "pull_id", "left").na.fill(0)
    return per.withColumn("failing_share", F.try_divide(F.col("_failing").cast("double"), F.col("rows_in_load"))).drop("_failing")
