"""Reports equal the same questions answered in DuckDB SQL over the landed tables."""

from __future__ import annotations

import pytest

from beatbook.plans import reports, reports_sql
from oracle import assert_same, duck

NAMES = [
    "incidents_by_year_category", "category_counts", "column_averages", "slice_count", "hourly_profile",
    "yoy_change", "theft_share_by_ward", "category_year_pivot", "date_spine", "daily_counts_gapless",
    "rolling_7day_counts", "top_addresses", "precinct_rank_by_year", "weekday_profile",
    "coordinate_quality_by_precinct", "hot_spot_grid", "monthly_trend_by_district", "report_lag_by_category",
    "column_null_profile",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_sf001(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), duck(sf001), getattr(reports_sql, name.upper()))


@pytest.mark.parametrize("name", ["incidents_by_year_category", "category_counts", "column_null_profile",
                                  "monthly_trend_by_district", "yoy_change"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), duck(odd), getattr(reports_sql, name.upper()))


def test_approximate_reports_are_within_bounds(spark, sf001):
    import math

    approx = {r["offense_month"]: r["approx_incidents"] for r in reports.approx_distinct_incidents(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute(reports_sql.STAGED_CTES + """
        SELECT CAST(year(offense_date) * 100 + month(offense_date) AS INTEGER), count(DISTINCT incident_id)
        FROM staged WHERE offense_date IS NOT NULL GROUP BY 1""").fetchall())
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n, m
    lags = con.execute(reports_sql.STAGED_CTES + reports_sql._LAGS + """
        SELECT offense_category, list(lag_days ORDER BY lag_days) FROM lags WHERE lag_days IS NOT NULL GROUP BY 1""").fetchall()
    sorted_lags = {k: v for k, v in lags}
    for r in reports.approx_report_lag_quantiles(spark, sf001).collect():
        vals = sorted_lags[r["offense_category"]]
        n = len(vals)
        assert r["lag_rows"] == n
        for q, got in ((0.5, r["p50_lag"]), (0.9, r["p90_lag"])):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - rank) for x in ranks) <= 0.01 * n + 1


BUILD_NAMES = [
    "raw_full_reload", "stage_incidents", "build_dim_location", "build_dim_offense", "build_fct_incidents",
    "surrogate_key_custom", "null_safe_lookup", "sequential_key", "reclassify_offenses", "check_accepted_values",
    "duplicate_incident_report", "source_freshness", "load_volume_report", "quality_by_load",
]
HISTORY_NAMES = ["snapshot_offense_categories", "scd2_current", "scd2_as_of", "scd2_history", "scd2_timestamp",
                 "scd2_asof_join", "reclassification_impact"]


@pytest.mark.parametrize("name", BUILD_NAMES + HISTORY_NAMES)
def test_job_matches_sql_on_sf001(spark, sf001, name):
    from beatbook.plans import builds, builds_sql, history

    module = history if name in HISTORY_NAMES else builds
    assert_same(getattr(module, name)(spark, sf001), duck(sf001), getattr(builds_sql, name.upper()))
