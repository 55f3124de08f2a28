"""Slowly changing dimensions, type 2: history with validity intervals.

A history row is one version of a key: the checked values, ``valid_from``,
``valid_to`` (NULL while open), ``updated_at`` (the run that opened it) and
``scd_id`` (hash of key and ``valid_from``). Intervals are half-open.

:func:`scd2_check_run` applies one snapshot run to a stored history.
:func:`scd2_check_replay` and :func:`scd2_timestamp_replay` build the history
of many runs in one pass: a new version starts exactly where a key's checked
values differ from its previous run (``check``) or its update time exceeds
every earlier one (``timestamp``), so one window per key finds all versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


META = ["scd_id", "updated_at", "valid_from", "valid_to"]


class AmbiguousSnapshotKeyError(ValueError):
    """A snapshot run's source holds more than one row for a key."""


def _null_safe_equal(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd_id(key: str, valid_from: str = "valid_from") -> Column:
    """Version id: md5 of the key, '-', and ``valid_from`` as 'YYYY-MM-DD HH:MM:SS'."""
    return F.md5(F.concat_ws("-", F.col(key).cast("string"),
                             F.left(F.col(valid_from).cast("string"), F.lit(19))))


def snapshot_source(rows: DataFrame, key: str, check_cols: Sequence[str]) -> DataFrame:
    """Distinct (key, checked values) with a non-NULL key."""
    return rows.where(F.col(key).isNotNull()).select(key, *check_cols).distinct()


def ambiguous_keys(source: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once in a run's (distinct) source."""
    return source.groupBy(key).count().where(F.col("count") > 1).select(key)


def scd2_check_run(history: DataFrame | None, source: DataFrame, key: str, check_cols: Sequence[str],
                   run_ts: dt.datetime, check: bool = True) -> DataFrame:
    """Apply one ``check``-strategy snapshot run and return the new history.

    New keys open a version; a key whose checked values differ (NULL-safe)
    from its open version closes it at ``run_ts`` and opens a new one; keys
    absent from the source stay as they are. A key with two source rows makes
    the run raise :class:`AmbiguousSnapshotKeyError` before anything changes;
    without ``check``, the caller has looked for such keys.
    """
    if check and not ambiguous_keys(source, key).isEmpty():
        raise AmbiguousSnapshotKeyError(f"snapshot source repeats {key}")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    if history is None:
        return _open(source.select(key, *check_cols), key, check_cols, ts)
    opened = _open(source.select(key, *check_cols), key, check_cols, ts).select(*history.columns)
    # A version meets the source row that may close it; both sides' other rows stay alone.
    meets = (F.col(f"h.{key}") == F.col(f"s.{key}")) & F.col("h.valid_to").isNull()
    held, sent = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    renewed = sent & ~(held & _null_safe_equal(check_cols, "s", "h"))
    closed = F.struct(*[F.when(renewed, ts).otherwise(F.col("h.valid_to")).alias(c) if c == "valid_to" else F.col(f"h.{c}").alias(c) for c in history.columns])
    new = F.struct(*[F.col(f"s.{c}").alias(c) for c in history.columns])
    rows = F.filter(F.array(F.when(held, closed), F.when(renewed, new)), lambda row: row.isNotNull())
    return history.alias("h").join(opened.alias("s"), meets, "full").select(F.inline(rows))


def _open(rows: DataFrame, key: str, check_cols: Sequence[str], ts: Column) -> DataFrame:
    out = rows.select(key, *check_cols, ts.alias("valid_from"))
    return out.select(key, *check_cols, scd_id(key).alias("scd_id"), F.col("valid_from").alias("updated_at"),
                      "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_check_replay(runs_source: DataFrame, key: str, check_cols: Sequence[str], run_col: str = "run_id",
                      run_ts_col: str = "run_ts") -> tuple[DataFrame, DataFrame]:
    """History after many ``check`` runs, built in one pass.

    ``runs_source``: distinct (run, run time, key, checked values) of every
    run. A run whose source repeats a key fails as a whole and is dropped.
    Returns ``(history, failed_runs)``. Equivalent to applying
    :func:`scd2_check_run` run after run: the open version always carries the
    values of the key's previous successful run.
    """
    per_key = runs_source.groupBy(run_col, key).count()
    failed = per_key.where(F.col("count") > 1).select(run_col).distinct()
    ok = runs_source.join(F.broadcast(failed), run_col, "left_anti")
    w = Window.partitionBy(key).orderBy(run_col)
    prev = [F.lag(F.col(c)).over(w).alias("_p_" + c) for c in check_cols]
    seq = ok.select("*", F.lag(F.col(run_col)).over(w).alias("_prev_run"), *prev)
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(c).eqNullSafe(F.col("_p_" + c))
    starts = seq.where(F.col("_prev_run").isNull() | ~same).select(
        key, *check_cols, F.col(run_ts_col).alias("valid_from")
    )
    return _close_by_next(starts, key, check_cols), failed


def scd2_timestamp_replay(runs_source: DataFrame, key: str, payload: Sequence[str], updated_col: str,
                          run_col: str = "run_id") -> DataFrame:
    """History after many ``timestamp`` runs, built in one pass.

    A key opens a new version only when its update time is later than every
    earlier one; the previous version closes at the new update time. Equal or
    older update times change nothing, whatever the other values.
    """
    rows = runs_source.dropDuplicates([run_col, key])
    w = Window.partitionBy(key).orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    seq = rows.select("*", F.max(updated_col).over(w).alias("_seen"),
                      F.count(F.lit(1)).over(w).alias("_n"))
    starts = seq.where((F.col("_n") == 0) | (F.col(updated_col) > F.col("_seen"))).select(
        key, *payload, F.col(updated_col).alias("valid_from")
    )
    return _close_by_next(starts, key, payload)


def _close_by_next(starts: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("valid_from")
    return starts.select(
        key, *cols,
        scd_id(key).alias("scd_id"),
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    )


def scd2_current(history: DataFrame) -> DataFrame:
    """The open versions."""
    return history.where(F.col("valid_to").isNull())


def valid_at(ts: Column) -> Column:
    """Half-open validity test: ``valid_from <= ts < valid_to`` (NULL end = open)."""
    return (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))


def scd2_as_of(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The version of each key valid at ``as_of``."""
    return history.where(valid_at(F.lit(as_of).cast("timestamp_ntz")))


def scd2_history(history: DataFrame, key: str, value, version_col: str = "version_no") -> DataFrame:
    """All versions of one key in time order, numbered 1, 2, ...

    The window is partitioned by the key, so numbering never gathers rows
    into one task beyond the versions of that key.
    """
    rows = history.where(F.col(key) == F.lit(value))
    w = Window.partitionBy(key).orderBy("valid_from")
    return rows.select(F.row_number().over(w).alias(version_col), *rows.columns)


def scd2_asof_join(rows: DataFrame, history: DataFrame, key: str, ts_col: str, value_cols: Sequence[str],
                   prefix: str = "then_") -> DataFrame:
    """Give each row the history version of its key valid at its own time.

    A key has one open version, which its later rows meet. The closed ones are
    spread over the months they touch, so a row meets only those of its own month, however
    often its key has changed. Rows never multiply, as versions of a key do not overlap; rows
    without a version keep NULLs. The planner chooses the joins by size in bytes; if they shuffle, adaptive
    execution splits hot keys.
    """
    month = "12 * year({0}) + month({0})"
    versions = history.select(F.col(key).alias("_key"), "valid_from", "valid_to", F.struct(*value_cols).alias("_values"))
    opened = versions.where("valid_to IS NULL").select("_key", "valid_from", F.col("_values").alias("_open"))
    closed = versions.where("valid_to > valid_from").withColumn("_month", F.expr(f"explode(sequence({month.format('valid_from')}, {month.format('valid_to')}))"))
    closed = closed.select(F.col("_key").alias("_old_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), "_month", F.col("_values").alias("_closed"))
    ts = F.col(ts_col)
    met = rows.join(opened, (rows[key] == opened["_key"]) & (opened["valid_from"] <= ts), "left")
    met = met.join(closed, (rows[key] == closed["_old_key"]) & (F.expr(month.format(f"`{ts_col}`")) == closed["_month"]) & (closed["_from"] <= ts) & (closed["_to"] > ts), "left")
    found = F.coalesce("_open", "_closed")
    return met.select(*[rows[c] for c in rows.columns], *[found[c].alias(prefix + c) for c in value_cols])
