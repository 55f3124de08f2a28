"""Runs load by load against a plain re-enactment. All incidents below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from beatbook.plans.marts import IncidentWarehouse
from beatbook.sources import feed as landed_feed
from beatbook.sources.feed import STATE_COLUMNS
from oracle import rows_of_spark

START, WEEK = dt.datetime(2024, 1, 1, 6), dt.timedelta(days=7)
DESCRIPTIONS = ["theft", "arson", "fraud", None]


def made_up_loads(seed, count):
    """(load, completed, rows): rows are (row id, incident number, time, description, category, precinct)."""
    pick, kinds, found = random.Random(seed), {d: "a" for d in DESCRIPTIONS}, []
    for load in range(1, count + 1):
        at = START + load * WEEK
        if pick.random() < 0.5:
            kinds[pick.choice(DESCRIPTIONS)] = pick.choice("abc")
        rows = {}
        for _ in range(0 if load == 4 else 40 if load == 1 else 15):
            row = pick.randrange(60)
            number = None if pick.random() < 0.1 else f"n{row}"
            time = None if pick.random() < 0.1 else at - dt.timedelta(hours=pick.choice([3, 30, 100, 200, 400, -900]))
            what = pick.choice(DESCRIPTIONS)
            rows[row] = (f"s{row}", number, time, what, kinds[what], pick.choice(["east", "west", None]))
        if load == 6:  # two rows share a number, so the load's run is refused
            rows[98], rows[99] = (("s98", "twice", at, "theft", "x", "east"), ("s99", "twice", at, "theft", "y", "east"))
        if load == 7:
            rows[98] = ("s98", "once", at, "theft", "x", "east")
        found.append((load, load != 3, list(rows.values())))
    return found


def land(spark, folder, feed):
    rows = []
    for load, _, own in feed:
        for s, number, time, what, kind, precinct in own:
            row = (number, time and time.isoformat(), what, kind, "36.1", "-90.2", "1 elm st", "1", precinct, "2", "2024-01-01", s, "2024-01-01T00:00:00.000Z", load, START + load * WEEK)
            rows += [row] * (2 if s.endswith("7") else 1)
    types = {"pull_id": "bigint", "pulled_at": "timestamp_ntz"}
    spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in STATE_COLUMNS)).write.parquet(f"{folder}/incident_feed.parquet")
    log = [(load, START + load * WEEK, "ok" if ok else "failed") for load, ok, _ in feed]
    spark.createDataFrame(log, "pull_id bigint, pulled_at timestamp_ntz, status string").write.parquet(f"{folder}/pull_log.parquet")
    return str(folder)


def re_enacted(feed):
    """The run log, the fact's (number, time) and the daily summary, one load after the other."""
    source, fact, log, history, summary = {}, None, [], {}, {}
    floor = dt.datetime(1900, 1, 1)
    for load, ok, rows in feed:
        at = START + load * WEEK
        if not ok:
            continue
        source |= {r[0]: r for r in rows}
        if fact is None:
            fact = batch = list(source.values())
            new, replaced = len(batch), 0
        else:
            cutoff = max((r[2] for r in fact if r[2] and r[2] <= at), default=floor) - WEEK
            batch = [r for r in source.values() if r[1] and r[2] and r[2] >= cutoff]
            ids = {r[1] for r in batch}
            if len(ids) < len(batch):
                batch, ids = [], set()
            new, replaced = len(ids - {r[1] for r in fact}), sum(r[1] in ids for r in fact)
            fact = [r for r in fact if r[1] not in ids] + batch
        kinds = {(r[3], r[4]) for r in rows if r[3]}
        opened = closed = 0
        if len(dict(kinds)) == len(kinds):
            for what, kind in kinds:
                opened += history.get(what, "none") != kind
                closed += what in history and history[what] != kind
                history[what] = kind
        log.append((load, len(batch), new, replaced, len(fact), opened, closed))
        from_day = max((day for day, _ in summary if day <= at.date()), default=floor.date()) - WEEK if summary else dt.date.min
        summary |= Counter((r[2].date(), r[5]) for r in source.values() if r[2] and r[2].date() >= from_day)
    return log, sorted(((r[1] or "", str(r[2])) for r in fact)), summary


def test_the_source_state_of_more_rows_takes_more_tasks(spark, tmp_path, monkeypatch):
    wh = IncidentWarehouse(spark, land(spark, tmp_path, made_up_loads(7, 5)))
    want = rows_of_spark(wh.state())
    monkeypatch.setattr(landed_feed, "TASK_ROWS", 1)
    state = wh.state()
    assert state.rdd.getNumPartitions() == wh.feed.count() and rows_of_spark(state) == want
