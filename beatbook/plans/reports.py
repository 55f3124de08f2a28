"""Analytical reports over the incident warehouse.

Every function takes ``(spark, data_dir)``: it reads ``incident_feed`` and
``pull_log`` from ``data_dir``, builds the relations it needs from the final
source state and returns the report as a DataFrame. Reports over the star
schema publish the marts first, so the joins see written dimensions whose
size the planner checks before broadcasting them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.casts import parse_iso_date, safe_divide
from beatbook.operators.analytics import (
    column_averages as _column_averages,
)
from beatbook.operators.analytics import pivot_counts, rolling_sum_by_day, top_n
from beatbook.operators.dimensional import date_spine_from, star_join
from beatbook.plans.marts import IncidentWarehouse
from beatbook.plans.models import fact_rows, stage_incidents
from beatbook.plans.runs import completed_loads
from beatbook.sources.feed import RECORD_COLUMNS, ok_feed

YEARS = list(range(2019, 2026))
# Dates after the last load are typing errors (such as year 2202).
LAST_LOAD_DAY = dt.date(2025, 12, 29)


def _star(wh: IncidentWarehouse, *dims: str) -> DataFrame:
    keys = {"dim_date": ["date_key"], "dim_location": ["location_key"], "dim_offense": ["offense_key"]}
    if "offense_month" in wh.fact.columns:  # stored by month: the join tells the scan which months to read
        keys["dim_date"].append("offense_month")
    return star_join(wh.fact, [(wh.table(d), keys[d]) for d in dims])


def dashboard_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Incidents for every choice of year, precinct and category, each kept apart or totalled.

    The star is stored from the source as it stands, and the totals are computed from the
    stored tables and replaced in one write. ``all_years``, ``all_precincts`` and ``all_categories`` tell a total
    from the group of incidents without a value. With a ``root``, all tables live there, and reports
    that take the same ``root`` read them.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    wh.store_star()
    levels = {"year": "all_years", "precinct": "all_precincts", "offense_category": "all_categories"}
    # The keys' own totals first: the joins and the eight levels then see few rows.
    keys = [k for k in wh.fact.columns if k in ("date_key", "location_key", "offense_key", "offense_month")]
    summed = wh.fact.groupBy(*keys).agg(F.sum("incident_count").alias("incidents"))
    star = star_join(summed, [(wh.table("dim_date"), ["date_key", "offense_month"]), (wh.table("dim_location"), "location_key"), (wh.table("dim_offense"), "offense_key")])
    groups = star.groupBy(*levels).agg(F.sum("incidents").alias("n"))
    totals = groups.cube(*levels).agg(F.sum("n").cast("bigint").alias("incidents"), *[(F.grouping(c) == 1).alias(flag) for c, flag in levels.items()])
    return wh.publish("dashboard_totals", totals.select(*levels, *levels.values(), "incidents"))


def incidents_by_year_category(spark: SparkSession, data_dir: str, first_year: int = 2022,
                               last_year: int = 2024, limit: int = 20, root: str | None = None) -> DataFrame:
    """Incidents per year and category, largest first within each year.

    The fact joins the calendar and the offense dimension (orphans drop out);
    the limit is global, with the category as the last sort key so the
    result is deterministic. With the ``root`` of a stored star (see ``dashboard_totals``), only
    the years' months of the fact are read, and nothing of the feed.
    """
    wh = IncidentWarehouse(spark, data_dir, root)
    j = _star(wh, "dim_date", "dim_offense")
    j = j.where(F.col("year").between(first_year, last_year) & F.col("offense_category").isNotNull())
    g = j.groupBy("year", "offense_category").agg(F.sum("incident_count").cast("bigint").alias("incident_count"))
    return top_n(g, [F.col("year").asc(), F.col("incident_count").desc(), F.col("offense_category").asc()], limit)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per cleaned category; spelling variants share one bucket."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    return staged.groupBy("offense_category").agg(F.count(F.lit(1)).alias("incidents"))


def column_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean staged latitude and longitude, ignoring NULLs."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    return _column_averages(staged, ["latitude", "longitude"])


def slice_count(spark: SparkSession, data_dir: str, category: str = "theft", ward: str = "5",
                year: int = 2024, quarter: int = 3) -> DataFrame:
    """Incidents of one category in one ward and one quarter (0 when none)."""
    wh = IncidentWarehouse(spark, data_dir)
    j = _star(wh, "dim_date", "dim_location", "dim_offense")
    j = j.where(
        (F.col("offense_category") == category)
        & (F.col("ward") == ward)
        & (F.col("year") == year)
        & (F.col("quarter") == quarter)
    )
    return j.agg(F.coalesce(F.sum("incident_count"), F.lit(0)).cast("bigint").alias("incidents"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by hour of day and category (NULL category is a group)."""
    wh = IncidentWarehouse(spark, data_dir)
    j = _star(wh, "dim_offense").where(F.col("offense_datetime").isNotNull())
    return j.groupBy(F.hour("offense_datetime").alias("hour_of_day"), "offense_category").agg(
        F.sum("incident_count").cast("bigint").alias("incidents")
    )


def yoy_change(spark: SparkSession, data_dir: str, category: str = "theft") -> DataFrame:
    """The precinct-years with the largest absolute year-over-year change.

    Yearly counts are pivoted to one row per precinct (a missing year is 0),
    the changes are columns of that row, and the maximum is found with a
    global aggregate over the per-precinct rows; all ties are kept.
    """
    wh = IncidentWarehouse(spark, data_dir)
    j = _star(wh, "dim_date", "dim_location", "dim_offense").where(
        (F.col("offense_category") == category)
        & F.col("precinct").isNotNull()
        & F.col("year").between(YEARS[0], YEARS[-1])
    )
    wide = pivot_counts(j, "precinct", "year", YEARS, F.sum("incident_count"), [f"y{y}" for y in YEARS])
    changes = wide.select(
        "precinct",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(y).alias("year"),
                    F.col(f"y{y - 1}").alias("prev_count"),
                    F.col(f"y{y}").alias("year_count"),
                )
                for y in YEARS[1:]
            ])
        ).alias("c"),
    ).select("precinct", "c.year", "c.prev_count", "c.year_count",
             (F.col("c.year_count") - F.col("c.prev_count")).alias("change"))
    best = changes.agg(F.max(F.abs("change")).alias("_best"))
    return changes.join(F.broadcast(best), F.abs(changes["change"]) == best["_best"]).drop("_best")


def preview_limit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` fact rows for a quick look (no order promised)."""
    return fact_rows(IncidentWarehouse(spark, data_dir).staged_view()).limit(n)


def theft_share_by_ward(spark: SparkSession, data_dir: str, year: int = 2025,
                        category: str = "theft") -> DataFrame:
    """Share of one category among each ward's incidents of one year."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    in_year = F.year("offense_date") == year
    g = staged.groupBy("ward").agg(
        F.count_if(F.coalesce(in_year, F.lit(False))).alias("incidents_2025"),
        F.count_if(F.coalesce(in_year & (F.col("offense_category") == category), F.lit(False))).alias("theft_2025"),
    )
    return g.select("ward", "incidents_2025", "theft_2025",
                    safe_divide("theft_2025", "incidents_2025").alias("theft_share"))


def category_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories as rows and the years 2019 to 2025 as columns."""
    wh = IncidentWarehouse(spark, data_dir)
    j = _star(wh, "dim_date", "dim_offense").where(
        F.col("offense_category").isNotNull() & F.col("year").between(YEARS[0], YEARS[-1])
    )
    return pivot_counts(j, "offense_category", "year", YEARS, F.sum("incident_count"),
                        [f"y{y}" for y in YEARS])


def _spine(staged: DataFrame) -> DataFrame:
    bounds = staged.where(F.col("offense_date") <= F.lit(LAST_LOAD_DAY)).agg(
        F.min("offense_date").alias("first"), F.max("offense_date").alias("last")
    ).where(F.col("first").isNotNull())
    return date_spine_from(bounds, "first", "last")


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first to the last plausible offense date."""
    return _spine(IncidentWarehouse(spark, data_dir).staged_view())


def _daily(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("offense_date").isNotNull()).groupBy(
        F.col("offense_date").alias("date_day")
    ).agg(F.count(F.lit(1)).alias("incidents"))


def daily_counts_gapless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day of the spine, zero on days without incidents."""
    staged = IncidentWarehouse(spark, data_dir).staged
    spine = _spine(staged)
    return spine.join(_daily(staged), "date_day", "left").select(
        "date_day", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def rolling_7day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spine day's incidents and those of the seven days ending on it."""
    staged = IncidentWarehouse(spark, data_dir).staged
    spine = _spine(staged)
    daily = _daily(staged).join(spine, "date_day", "left_semi")
    rolling = rolling_sum_by_day(daily, "date_day", "incidents", 7, "incidents_7d")
    return spine.join(daily, "date_day", "left").join(rolling, "date_day", "left").select(
        "date_day",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce("incidents_7d", F.lit(0)).cast("bigint").alias("incidents_7d"),
    )


def top_addresses(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` street addresses with the most incidents, ranked 1..n."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    g = staged.where(F.col("street_address").isNotNull()).groupBy("street_address").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return top_n(g, [F.col("incidents").desc(), F.col("street_address").asc()], n, "address_rank")


def precinct_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of precincts by incidents within each year 2019 to 2025."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    g = staged.where(
        F.col("precinct").isNotNull() & F.year("offense_date").between(YEARS[0], YEARS[-1])
    ).groupBy(F.year("offense_date").alias("year"), "precinct").agg(F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc())
    return g.select("year", "precinct", "incidents", F.dense_rank().over(w).alias("incident_rank"))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents by ISO weekday with the weekend flag and share of all dated incidents."""
    wh = IncidentWarehouse(spark, data_dir)
    g = _star(wh, "dim_date").groupBy("day_of_week", "day_name", "is_weekend").agg(
        F.sum("incident_count").cast("bigint").alias("incidents")
    )
    # The grand total is a scalar subquery: computed once, no join.
    total = g.select(F.sum("incidents")).scalar()
    return g.select(
        "day_of_week", "day_name", "is_weekend", "incidents",
        safe_divide(F.col("incidents"), total).alias("share"),
    )


def coordinate_quality_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per precinct, how many incidents lack a usable latitude or longitude."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    g = staged.groupBy("precinct").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("latitude").isNull()).alias("missing_latitude"),
        F.count_if(F.col("longitude").isNull()).alias("missing_longitude"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing_any"),
    )
    return g.withColumn("missing_share", safe_divide("missing_any", "incidents"))


def hot_spot_grid(spark: SparkSession, data_dir: str, n: int = 20, cell: float = 100.0) -> DataFrame:
    """The ``n`` map cells of 1/``cell`` degree with the most incidents."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    cells = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(
        F.floor(F.col("latitude") * cell).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") * cell).cast("bigint").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("incidents"))
    return top_n(cells, [F.col("incidents").desc(), F.col("lat_cell").asc(), F.col("lon_cell").asc()], n)


def monthly_trend_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per council district (2019-01 to 2025-12) and the change."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    months = [y * 100 + m for y in YEARS for m in range(1, 13)]
    month = (F.year("offense_date") * 100 + F.month("offense_date")).alias("offense_month")
    rows = staged.where(F.year("offense_date").between(YEARS[0], YEARS[-1])).select("council_district", month)
    wide = pivot_counts(rows, "council_district", "offense_month", months, F.count(F.lit(1)),
                        [str(m) for m in months])
    long = wide.unpivot(["council_district"], [str(m) for m in months], "offense_month", "incidents")
    long = long.select("council_district", F.col("offense_month").cast("int").alias("offense_month"),
                       F.col("incidents").cast("bigint").alias("incidents"))
    w = Window.partitionBy("council_district").orderBy("offense_month")
    return long.withColumn("change", F.col("incidents") - F.lag("incidents").over(w))


def approx_distinct_incidents(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct incident numbers per offense month."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    month = (F.year("offense_date") * 100 + F.month("offense_date")).alias("offense_month")
    return staged.where(F.col("offense_date").isNotNull()).groupBy(month).agg(
        F.approx_count_distinct("incident_id", rsd).alias("approx_incidents"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def _lags(wh: IncidentWarehouse) -> DataFrame:
    staged = stage_incidents(wh.state(), extra=["reported_date"])
    lag = F.datediff(parse_iso_date("reported_date"), F.col("offense_date"))
    return staged.select("offense_category", lag.alias("lag_days")).where(F.col("lag_days").isNotNull())


def approx_report_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of report delay per category."""
    lags = _lags(IncidentWarehouse(spark, data_dir))
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return lags.groupBy("offense_category").agg(F.count(F.lit(1)).alias("lag_rows"), q.alias("_q")).select(
        "offense_category", "lag_rows",
        F.col("_q")[0].cast("double").alias("p50_lag"), F.col("_q")[1].cast("double").alias("p90_lag"),
    )


def report_lag_by_category(spark: SparkSession, data_dir: str, lookback_days: int = 7) -> DataFrame:
    """Exact report-delay statistics per category, and rows later than the lookback."""
    lags = _lags(IncidentWarehouse(spark, data_dir))
    return lags.groupBy("offense_category").agg(
        F.count(F.lit(1)).alias("lag_rows"),
        F.avg("lag_days").alias("avg_lag"),
        F.max("lag_days").cast("int").alias("max_lag"),
        F.count_if(F.col("lag_days") > lookback_days).alias("late_rows"),
    )


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every raw source column."""
    state = IncidentWarehouse(spark, data_dir).state()
    cols = RECORD_COLUMNS
    long = state.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.column_name", "p.value")
    blank = F.col("value").isNotNull() & F.col("value").rlike(r"^\p{IsWhite_Space}*$")
    profile = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_rows"),
        F.count_if(blank).alias("blank_rows"),
        F.countDistinct("value").alias("distinct_values"),
    )
    # An empty source still has its columns.
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(profile, "column_name", "left").na.fill(0)


EARTH_METRES = 6_371_000


def near_repeats(incidents: DataFrame, metres: int = 200, days: int = 14) -> DataFrame:
    """Add to each incident how many others happened close by shortly before it.

    incidents: offense_datetime, latitude and longitude, none null. Adds
    earlier_nearby and last_earlier. Points are placed in cubes of twice the
    distance around the Earth's centre and in periods of twice the time, so an
    incident looks into the few cubes within reach, at any latitude. Incidents
    of equal time and place are one counted point.
    """
    at = ["offense_datetime", "latitude", "longitude"]
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = incidents.groupBy(*at).agg(F.count("*").alias("n")).select("*", *[(EARTH_METRES * v).alias(c) for c, v in axes.items()])
    cube = lambda value: f"cast(floor(({value}) / {2 * metres}) AS bigint)"
    period = lambda value: f"floor(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {value}) / {2 * days * 86400})"
    earlier = points.selectExpr("offense_datetime AS then", "latitude AS lat", "longitude AS lon", "n", *[f"{cube(c)} AS c{c}" for c in axes], f"{period('offense_datetime')} AS ct")
    reach = points.select(*at, "x", "y", "z", F.expr(f"explode(sequence({period(f'offense_datetime - INTERVAL {days} DAYS')}, {period('offense_datetime')}))").alias("ct"))
    for c in axes:  # a metre more than the distance, against rounding
        reach = reach.withColumn(f"c{c}", F.expr(f"explode(sequence({cube(f'{c} - {metres + 1}')}, {cube(f'{c} + {metres + 1}')}))"))
    near = reach.drop("x", "y", "z").join(earlier, ["cx", "cy", "cz", "ct"]).where(f"then < offense_datetime AND then >= offense_datetime - INTERVAL {days} DAYS")
    half = "pow(sin(radians(lat - latitude) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2)"
    near = near.where(f"2 * {EARTH_METRES} * asin(least(1, sqrt({half}))) <= {metres}")
    found = near.groupBy(*at).agg(F.sum("n").alias("earlier_nearby"), F.max("then").alias("last_earlier"))
    return incidents.join(found, at, "left").select(*incidents.columns, F.coalesce("earlier_nearby", F.lit(0)).cast("bigint").alias("earlier_nearby"), "last_earlier")


def near_repeat_burglaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each burglary with those that came up to two weeks before it within 200 metres."""
    staged = IncidentWarehouse(spark, data_dir).staged_view()
    burglaries = staged.where("offense_category = 'burglary' AND offense_datetime IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    return near_repeats(burglaries.select("incident_id", "offense_datetime", "latitude", "longitude"))


def revised_monthly_figures(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 11, 1)) -> DataFrame:
    """Monthly incidents per category as first published and as they stand now.

    A month is published with the first completed load after its end. Each version
    of a source row counts for the month it names if it was the newest when that
    month was published; ``reported_later`` counts rows that no load had landed then.
    """
    wh = IncidentWarehouse(spark, data_dir)
    loads, published, month = completed_loads(wh.pull_log), [], first
    while month <= last:
        following = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        with_load = next((pull for pull, at in loads if at.date() >= following), None)
        if with_load is not None:
            published.append((month.year * 100 + month.month, with_load))
        month = following
    months = spark.createDataFrame(published, "offense_month int, published_with bigint")
    history = Window.partitionBy("sys_id").orderBy("pull_id")
    versions = ok_feed(wh.feed, wh.pull_log).dropDuplicates(["sys_id", "pull_id"])
    versions = versions.withColumn("next_load", F.lead("pull_id").over(history)).withColumn("first_load", F.first("pull_id").over(history))
    staged = stage_incidents(versions, extra=["pull_id", "next_load", "first_load"])
    dated = staged.withColumn("offense_month", F.expr("year(offense_date) * 100 + month(offense_date)")).join(F.broadcast(months), "offense_month")
    figures = dated.groupBy("offense_month", "offense_category").agg(
        F.expr("count_if(pull_id <= published_with AND (next_load IS NULL OR next_load > published_with))").alias("published"),
        F.expr("count_if(next_load IS NULL)").alias("current"),
        F.expr("count_if(next_load IS NULL AND first_load > published_with)").alias("reported_later"),
    )
    return figures.where("published > 0 OR current > 0")
