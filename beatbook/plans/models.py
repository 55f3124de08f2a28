"""The incident warehouse's models: staging, dimensions and the fact.

Each model is a pure ``DataFrame -> DataFrame`` function; writing is left to
the caller (see :mod:`beatbook.plans.marts`). Staging and the fact are plain
projections (no shuffle); the two derived dimensions are one distinct each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.casts import parse_decimal_text, parse_timestamp_text, zero_to_null
from beatbook.functions.keys import date_key, surrogate_key
from beatbook.functions.text import clean_text
from beatbook.operators.dimensional import build_dimension

STAGED_COLUMNS = [
    "incident_id",
    "offense_date",
    "offense_datetime",
    "offense_description",
    "offense_category",
    "latitude",
    "longitude",
    "street_address",
    "ward",
    "precinct",
    "council_district",
]

# Descriptions of the staged columns, published as column comments.
STAGED_DESCRIPTIONS = {
    "incident_id": "The source's incident number, as sent (not cleaned).",
    "offense_date": "Calendar date of the offense, from offense_datetime.",
    "offense_datetime": "Offense wall-clock time without zone; NULL when the text is not a real date and time.",
    "offense_description": "Offense description, trimmed and lower-cased; blank becomes NULL.",
    "offense_category": "The source's category for the description, cleaned like the description.",
    "latitude": "WGS 84 latitude in degrees; NULL when unknown (0) or not a number.",
    "longitude": "WGS 84 longitude in degrees; NULL when unknown (0) or not a number.",
    "street_address": "Block-level street address, cleaned.",
    "ward": "City ward as sent, cleaned; '07' and '7' stay distinct.",
    "precinct": "Police precinct, cleaned.",
    "council_district": "Council district, cleaned.",
}

LOCATION_COLUMNS = ["ward", "precinct", "council_district"]
# Offense keys hash the category first, then the description.
OFFENSE_COLUMNS = ["offense_category", "offense_description"]

FACT_COLUMNS = [
    "incident_id",
    "date_key",
    "location_key",
    "offense_key",
    "offense_datetime",
    "latitude",
    "longitude",
    "street_address",
    "incident_count",
]

# Descriptions of the marts' columns, stored with the tables.
MART_DESCRIPTIONS = {
    "dim_date": {
        "date_key": "The day as a number, YYYYMMDD.",
        "full_date": "The day.",
        "year": "Calendar year.",
        "quarter": "Quarter of the year, 1 to 4.",
        "month_num": "Month of the year, 1 to 12.",
        "month_name": "English name of the month.",
        "day_of_month": "Day of the month, from 1.",
        "day_of_week": "Day of the week, 1 (Monday) to 7.",
        "day_name": "English name of the weekday.",
        "is_weekend": "Whether the day is a Saturday or a Sunday.",
        "week_of_year": "ISO week of the year.",
    },
    "dim_location": {
        "location_key": "Hash of ward, precinct and council district; the fact refers to it.",
        **{c: STAGED_DESCRIPTIONS[c] for c in LOCATION_COLUMNS},
    },
    "dim_offense": {
        "offense_key": "Hash of category and description; the fact refers to it.",
        **{c: STAGED_DESCRIPTIONS[c] for c in OFFENSE_COLUMNS},
    },
    "fct_incidents": {
        "incident_id": STAGED_DESCRIPTIONS["incident_id"],
        "date_key": "Day of the offense in dim_date; NULL if its date is not known.",
        "location_key": "Place of the offense in dim_location.",
        "offense_key": "Kind of the offense in dim_offense.",
        "offense_datetime": STAGED_DESCRIPTIONS["offense_datetime"],
        "latitude": STAGED_DESCRIPTIONS["latitude"],
        "longitude": STAGED_DESCRIPTIONS["longitude"],
        "street_address": STAGED_DESCRIPTIONS["street_address"],
        "incident_count": "Always 1; sum it to count incidents.",
    },
}

TEXT_COLUMNS = [
    "offense_description",
    "offense_category",
    "street_address",
    "ward",
    "precinct",
    "council_district",
]


def stage_incidents(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Type and clean raw incident records: one output row per input row.

    Nothing is dropped, merged or deduplicated; values that do not parse
    become NULL and are left for the checks to report. ``extra`` raw columns
    (for example ``sys_id``) are carried through after the eleven staged ones.
    """
    ts = parse_timestamp_text("offense_date")
    cols = [
        F.col("incident_number").alias("incident_id"),
        ts.cast("date").alias("offense_date"),
        ts.alias("offense_datetime"),
        clean_text("offense_description").alias("offense_description"),
        clean_text("offense_category").alias("offense_category"),
        zero_to_null(parse_decimal_text("latitude")).alias("latitude"),
        zero_to_null(parse_decimal_text("longitude")).alias("longitude"),
        clean_text("street_address").alias("street_address"),
        clean_text("ward").alias("ward"),
        clean_text("precinct").alias("precinct"),
        clean_text("council_district").alias("council_district"),
    ]
    return raw.select(*cols, *[F.col(c) for c in (extra or [])])


def dim_location(staged: DataFrame) -> DataFrame:
    """Each distinct (ward, precinct, council district), NULLs included, keyed."""
    return build_dimension(staged, LOCATION_COLUMNS, "location_key")


def dim_offense(staged: DataFrame) -> DataFrame:
    """Each distinct (category, description) pair, NULLs included, keyed."""
    return build_dimension(staged, OFFENSE_COLUMNS, "offense_key")


def fact_rows(staged: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Incident fact rows; foreign keys are hashed in place, with no join.

    The keys use the same column order as the dimensions, so they equal the
    keys a NULL-safe lookup into the dimensions would return.
    """
    return staged.select(
        F.col("incident_id"),
        date_key("offense_date").alias("date_key"),
        surrogate_key(LOCATION_COLUMNS).alias("location_key"),
        surrogate_key(OFFENSE_COLUMNS).alias("offense_key"),
        F.col("offense_datetime"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("street_address"),
        F.lit(1).alias("incident_count"),
        *[F.col(c) for c in (extra or [])],
    )
