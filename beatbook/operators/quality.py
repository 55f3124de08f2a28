"""Data-quality checks: each check is a query whose rows are the failures.

Checks are described by :class:`Check` and evaluated together by
:func:`check_report`: row-level checks on one relation share one aggregate
(one scan), and the other checks run as their own aggregates, so a report
costs one pass per relation rather than one per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "check_name string, relation string, column_name string, severity string, failures bigint, status string"


# ------------------------------------------------------------ violation rows
def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def relationship_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (anti join, so a NULL parent
    key cannot hide orphans the way ``NOT IN`` would)."""
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, F.col(fk) == F.col("_pk"), "left_anti")


def accepted_values_violations(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL value is outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def not_future_violations(df: DataFrame, col: str, as_of: dt.date | Column | None = None) -> DataFrame:
    """Rows dated after ``as_of`` (today by default); ``as_of`` itself passes."""
    limit = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return df.where(F.col(col) > limit)


# ------------------------------------------------------------------ reports
@dataclass
class Check:
    """One check on one relation.

    ``kind``: ``not_null``, ``unique``, ``relationships``, ``accepted_values``,
    ``not_future`` or ``custom``; ``args`` holds the parent relation and key,
    the value list, the ``as_of`` date, or (``custom``) a ``query`` function
    from the relation to its failing rows.
    """

    kind: str
    relation: str
    column: str
    severity: str = "error"
    args: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.relation}_{self.column}"


ROW_LEVEL = {"not_null", "accepted_values", "not_future"}


def _row_predicate(c: Check) -> Column:
    col = F.col(c.column)
    if c.kind == "not_null":
        return col.isNull()
    if c.kind == "accepted_values":
        return col.isNotNull() & ~col.isin(list(c.args["values"]))
    as_of = c.args.get("as_of")
    return col > (F.current_date() if as_of is None else F.lit(as_of))


def row_counts(checks: Sequence[Check]) -> dict[str, Column]:
    """The failures of each row-level check as an aggregate, to be observed while the relation is written."""
    return {c.name: F.count_if(F.coalesce(_row_predicate(c), F.lit(False))) for c in checks if c.kind in ROW_LEVEL}


def failure_counts(relations: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """``(check_name, failures)`` for every check, as one DataFrame."""
    parts = []
    by_rel: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ROW_LEVEL:
            by_rel.setdefault(c.relation, []).append(c)
    for rel, cs in by_rel.items():
        agg = relations[rel].agg(*[F.count_if(_row_predicate(c)).alias(f"c{i}") for i, c in enumerate(cs)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(cs)
        ]))
        parts.append(agg.select(stack.alias("s")).select("s.*"))
    for c in checks:
        if c.kind == "unique":
            v = unique_violations(relations[c.relation], c.column)
        elif c.kind == "relationships":
            v = relationship_violations(relations[c.relation], c.column,
                                        relations[c.args["to"]], c.args["field"])
        elif c.kind == "custom":
            v = c.args["query"](relations[c.relation])
        else:
            continue
        parts.append(v.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.name).alias("check_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_report(spark: SparkSession, relations: dict[str, DataFrame], checks: Sequence[Check], counted: dict[str, int] | None = None) -> DataFrame:
    """One row per check: name, relation, column, severity, failures, status.

    Failures that are already ``counted``, by check name, are not looked for again.
    """
    counted = counted or {}
    meta = spark.createDataFrame(
        [(c.name, c.relation, c.column, c.severity) for c in checks],
        "check_name string, relation string, column_name string, severity string",
    )
    counts = spark.createDataFrame(list(counted.items()), "check_name string, failures bigint")
    if rest := [c for c in checks if c.name not in counted]:
        counts = counts.unionByName(failure_counts(relations, rest))
    return meta.join(counts, "check_name", "left").select(
        "check_name", "relation", "column_name", "severity",
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        F.when(F.coalesce("failures", F.lit(0)) > 0,
               F.when(F.col("severity") == "warn", "warn").otherwise("fail")).otherwise("pass").alias("status"),
    )


def freshness(rows: DataFrame, ts_col: str, as_of: dt.datetime, warn_after: dt.timedelta,
              error_after: dt.timedelta) -> DataFrame:
    """Age of the newest ``ts_col`` against warning and error thresholds (one row)."""
    at = F.lit(as_of).cast("timestamp_ntz")
    newest = rows.agg(F.max(ts_col).alias("newest_load"))
    age = at - F.col("newest_load")
    status = (
        F.when(age > F.lit(error_after), "error").when(age > F.lit(warn_after), "warn").otherwise("pass")
    )
    hours = F.expr(f"timestampdiff(HOUR, newest_load, TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}')")
    return newest.select("newest_load", hours.cast("bigint").alias("age_hours"), status.alias("status"))
