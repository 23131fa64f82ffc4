"""Schemas for the report feeds and default filter values for the jobs."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COUNTRY = "country_territory_code"
CONTINENT = "continent_exp"

# The continent selected by the filter job, and the countries compared by the aggregate job,
# keyed by output column prefix.
DEFAULT_CONTINENT = "Europe"
DEFAULT_COUNTRIES = {"gb": "GBR", "nl": "NLD"}

# Continent names as they appear in the feeds.
CONTINENTS = ("Europe", "Asia", "Africa", "America", "Oceania", "Other")

PERIOD_COLUMNS = ("year", "month")
COUNTRY_MONTH_KEYS = ("year", COUNTRY, "month")
COUNT_COLUMNS = ("cases", "deaths")

# Column sets for the aggregate job, for both the aggregate and filter jobs, and for a full report.
RECORD_COLUMNS = (*PERIOD_COLUMNS, COUNTRY, *COUNT_COLUMNS)
JOB_COLUMNS = (*PERIOD_COLUMNS, COUNTRY, CONTINENT, *COUNT_COLUMNS)
REPORT_COLUMNS = ("area_id", "date_rep", *JOB_COLUMNS)

COLUMN_TYPES = {
    "report_id": LongType(),
    "area_id": LongType(),
    "date_rep": DateType(),
    "year": LongType(),
    "month": StringType(),
    COUNTRY: StringType(),
    CONTINENT: StringType(),
    "cases": LongType(),
    "deaths": LongType(),
    "country_name": StringType(),
    "load_ts": TimestampNTZType(),
    "note": StringType(),
    "revision_id": LongType(),
    "change_type": StringType(),
    "revised_ts": TimestampNTZType(),
}


def build_schema(*names: str) -> StructType:
    """Build a schema for the named columns using their types from `COLUMN_TYPES`."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in names])


RECORD_SCHEMA = build_schema(*RECORD_COLUMNS)
JOB_SCHEMA = build_schema(*JOB_COLUMNS)
CASE_REPORT_SCHEMA = build_schema(
    "report_id", *REPORT_COLUMNS, "country_name", "load_ts", "note"
)
REPORT_FILE_SCHEMA = build_schema("report_id", "date_rep", *JOB_COLUMNS)
