"""Data quality checks, repairs and profiling for raw reports."""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from epitally.functions.defaults import null_if_blank, zero_if_null
from epitally.functions.measures import report_totals, total
from epitally.functions.text import ascii_upper
from epitally.operators.aggregates import latest_per_key
from epitally.operators.cleaning import clean_records
from epitally.operators.filters import filter_in
from epitally.operators.joins import broadcast_if_small
from epitally.operators.partitions import bounded_tasks
from epitally.operators.skew import flag_unmatched_keys, join_salted
from epitally.plans.revisions import merge_revisions
from epitally.schemas import (
    CONTINENT,
    COUNTRY,
    DEFAULT_CONTINENT,
    DEFAULT_COUNTRIES,
    JOB_COLUMNS,
    PERIOD_COLUMNS,
)
from epitally.sinks.parquet import append_files
from epitally.storage.scratch import materialize, materialize_counted

# Broadcast up to this many duplicate area-day keys to avoid shuffling the remaining reports.
_BROADCAST_CONTESTS = 1_000_000


@dataclass(frozen=True)
class ValidationResult:
    """Persisted valid reports (`sound`) and rejected reports with their `reason` (`quarantine`)."""

    sound: DataFrame
    quarantine: DataFrame


def with_failure_reason(
    reports: DataFrame, territories: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add a `reason` column with each report's first failed check, or null if it is valid.

    The reasons are no_date, bad_period, unknown_country, wrong_continent, unknown_area and
    no_count. Negative counts are corrections and are considered valid.
    """
    reported_period = F.struct("year", "month")
    derived_period = F.struct(
        *(value.alias(name) for name, value in _derive_period_columns().items())
    )
    continent = F.col("_listed.continent")
    reason = (
        F.when(F.col("date_rep").isNull(), "no_date")
        .when(reported_period != derived_period, "bad_period")
        .when(F.col("_listed").isNull(), "unknown_country")
        .when(
            continent.isNotNull() & ~continent.eqNullSafe(F.col(CONTINENT)),
            "wrong_continent",
        )
        .when(F.col("_unknown_area"), "unknown_area")
        .when(F.col("cases").isNull() | F.col("deaths").isNull(), "no_count")
    )
    lookup = broadcast_if_small(
        territories.select(COUNTRY, F.struct("continent").alias("_listed"))
    )
    flagged = flag_unmatched_keys(reports, areas, "area_id", "_unknown_area")
    return flagged.join(lookup, COUNTRY, "left").select(
        *reports.columns, reason.alias("reason")
    )


def validate_reports(
    reports: DataFrame, territories: DataFrame, areas: DataFrame, target: str
) -> ValidationResult:
    """Append each report, unchanged, to the valid or quarantine partition under `target`.

    Valid reports go to `verdict=sound/reason=none` and invalid ones to `verdict=quarantine`,
    partitioned by reason. A single write keeps the two outputs consistent.
    """
    validated = with_failure_reason(reports, territories, areas)
    verdict = F.when(F.col("reason").isNull(), "sound").otherwise("quarantine")
    labeled = validated.withColumn("verdict", verdict).fillna("none", ["reason"])
    stored = append_files(labeled, target, partition_by=["verdict", "reason"]).rows
    return ValidationResult(
        sound=stored.filter(F.col("verdict") == "sound").select(*reports.columns),
        quarantine=stored.filter(F.col("verdict") == "quarantine").select(
            *validated.columns
        ),
    )


def repair_keys(reports: DataFrame, territories: DataFrame) -> DataFrame:
    """Repair the country, continent, year and month columns and add a `repaired` flag.

    A country code is trimmed and uppercased if the result matches `territories`, which then also
    supplies the continent. Year and month are derived from the date when it is present.
    """
    normalized_code = ascii_upper(F.trim(COUNTRY))
    lookup = territories.select(COUNTRY, "continent").toDF("_code", "_continent")
    replacements = {
        **_derive_period_columns(),
        COUNTRY: F.col("_code"),
        CONTINENT: F.col("_continent"),
    }
    repaired_columns = {
        name: F.coalesce(value, name) for name, value in replacements.items()
    }
    unchanged = [
        value.eqNullSafe(F.col(name)) for name, value in repaired_columns.items()
    ]
    is_repaired = ~reduce(operator.and_, unchanged)
    return (
        reports.join(
            broadcast_if_small(lookup), normalized_code == F.col("_code"), "left"
        )
        .withColumns({**repaired_columns, "repaired": is_repaired})
        .drop(*lookup.columns)
    )


def get_latest_per_area_day(reports: DataFrame) -> DataFrame:
    """Return the latest loaded report per area and day, counting removed rows in `n_dropped`.

    Ties are broken by highest report ID. Reports missing an area or date are only deduplicated
    against rows with the same ID. Duplicate keys are rare, so they are found with a key-only count
    and only their rows are ranked.
    """
    has_null_key = F.col("area_id").isNull() | F.col("date_rep").isNull()
    dedup_key = F.struct(
        "area_id", "date_rep", F.when(has_null_key, F.col("report_id")).alias("alone")
    )
    keyed = reports.withColumn("_contest", dedup_key)
    key_counts = keyed.groupBy("_contest").count()
    duplicate_keys, n_duplicate_keys = materialize_counted(
        key_counts.filter("count > 1"), "contested-days"
    )
    drop_counts = duplicate_keys.select(
        "_contest", (F.col("count") - 1).alias("n_dropped")
    )
    if n_duplicate_keys <= _BROADCAST_CONTESTS:
        joined = keyed.join(F.broadcast(drop_counts), "_contest", "left")
    else:
        joined = join_salted(
            keyed,
            drop_counts.hint("shuffle_hash"),
            ["_contest"],
            "left",
            counts=duplicate_keys,
        )

    is_unique = F.col("n_dropped").isNull()
    latest = latest_per_key(
        joined.filter(~is_unique), ["_contest"], ["load_ts", "report_id"]
    )
    deduplicated = joined.filter(is_unique).unionByName(latest)
    return deduplicated.select(
        *reports.columns, zero_if_null("n_dropped").alias("n_dropped")
    )


def corrected_reports(
    reports: DataFrame,
    revisions: DataFrame,
    territories: DataFrame,
    codes: Collection[str],
) -> DataFrame:
    """Return revised, deduplicated reports with repaired keys for the countries in `codes`.

    Only areas with at least one report version matching one of the countries are processed.
    """
    with bounded_tasks(reports.sparkSession, reports.count() + revisions.count()):
        current = _materialize_revised_area_reports(reports, revisions, codes)
        repaired = repair_keys(get_latest_per_area_day(current), territories)
        return materialize(filter_in(repaired, COUNTRY, codes), "corrected-reports")


def _materialize_revised_area_reports(
    reports: DataFrame, revisions: DataFrame, codes: Collection[str]
) -> DataFrame:
    """Materialize revised reports for areas where any report version has a country in `codes`."""
    matches_country = F.col(COUNTRY).isin(list(codes)) | ascii_upper(
        F.trim(COUNTRY)
    ).isin(list(codes))
    versions = reports.select("area_id", COUNTRY).union(
        revisions.select("area_id", COUNTRY)
    )
    area_stats = versions.groupBy("area_id").agg(
        F.count("*").alias("count"), F.bool_or(matches_country).alias("_concerned")
    )
    area_stats = materialize(area_stats, "areas")
    relevant_areas = area_stats.filter("_concerned").drop("count")

    def filter_relevant_rows(df: DataFrame) -> DataFrame:
        joined = join_salted(df, relevant_areas, ["area_id"], "left", counts=area_stats)
        return joined.filter(F.col("_concerned") | matches_country)

    return materialize(
        merge_revisions(reports, revisions, filter_relevant_rows), "revised-reports"
    )


def compute_stage_losses(
    reports: DataFrame,
    continent: str = DEFAULT_CONTINENT,
    countries: Mapping[str, str] = DEFAULT_COUNTRIES,
) -> DataFrame:
    """Aggregate rows, cases and deaths by outcome (`fate`) in the monthly comparison pipeline.

    The outcomes are no_continent, other_continent, no_country, other_country, unpaired_period and
    compared. Together they account for every report.
    """
    codes = set(countries.values())
    drop_reason = (
        F.when(null_if_blank(CONTINENT).isNull(), "no_continent")
        .when(F.col(CONTINENT) != continent, "other_continent")
        .when(F.col(COUNTRY).isNull(), "no_country")
        .when(~F.col(COUNTRY).isin(codes), "other_country")
    )
    records = clean_records(reports, [CONTINENT]).withColumn("fate", drop_reason)
    # Only the reports that pass both filters need to keep their period and country.
    keys = [
        F.when(F.col("fate").isNull(), F.col(c)).alias(c)
        for c in (*PERIOD_COLUMNS, COUNTRY)
    ]
    groups = records.groupBy("fate", *keys).agg(*report_totals())

    is_paired = F.count(COUNTRY).over(Window.partitionBy(*PERIOD_COLUMNS)) == len(codes)
    outcome = F.coalesce(
        "fate", F.when(is_paired, "compared").otherwise("unpaired_period")
    )
    sums = (F.sum(name).alias(name) for name in ("n_rows", "sum_cases", "sum_deaths"))
    return groups.withColumn("fate", outcome).groupBy("fate").agg(*sums)


def profile_columns(df: DataFrame, columns: Sequence[str] = JOB_COLUMNS) -> DataFrame:
    """Return one row per column with exact counts of null, blank, negative and distinct values.

    Blank means an empty string or the number 0. Each column is scanned separately and immediately
    aggregated by value, so the combined I/O equals one table scan.
    """

    def profile_column(name: str) -> DataFrame:
        data_type = df.schema[name].dataType
        value = F.col("value")
        conditions = {
            "n_rows": F.lit(True),
            "n_null": value.isNull(),
            "n_blank": value.isNotNull() & null_if_blank(value, data_type).isNull(),
            "n_negative": (
                value < 0 if isinstance(data_type, NumericType) else F.lit(False)
            ),
        }
        value_counts = df.groupBy(F.col(name).alias("value")).count()
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            *(
                total(F.when(condition, F.col("count"))).alias(metric)
                for metric, condition in conditions.items()
            ),
            F.count(value).alias("n_distinct"),
        )

    return reduce(DataFrame.unionByName, map(profile_column, columns))


def _derive_period_columns() -> dict[str, Column]:
    return {
        "year": F.year("date_rep").cast("bigint"),
        "month": F.month("date_rep").cast("string"),
    }
