"""Aggregate totals for all countries, including duplicate rows and negative counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.defaults import month_as_text, null_if_blank
from epitally.functions.measures import report_totals, share
from epitally.operators.aggregates import group_sum
from epitally.operators.cleaning import clean_records
from epitally.schemas import CONTINENT, COUNTRY, COUNTRY_MONTH_KEYS, COUNT_COLUMNS
from epitally.storage.published import PublishedTable


def monthly_totals(reports: DataFrame) -> DataFrame:
    """Return `sum_cases` and `sum_deaths` per reported year, country and month."""
    return group_sum(clean_records(reports), COUNTRY_MONTH_KEYS, COUNT_COLUMNS)


def aggregate_across_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Compute monthly totals across up to 63 feeds with different schemas.

    `n_feeds` is the number of feeds contributing to each total.
    """

    def normalize_feed(index: int, feed: DataFrame) -> DataFrame:
        month = month_as_text("month", feed.schema["month"].dataType)
        feed_bit = F.lit(1 << index).cast("bigint")
        return clean_records(feed.withColumn("month", month)).withColumn(
            "feed", feed_bit
        )

    n_rows, *sums = report_totals()
    # A bitmask with one bit per feed avoids the second shuffle of a distinct count.
    n_feeds = F.bit_count(F.bit_or("feed")).alias("n_feeds")
    combined = reduce(
        DataFrame.unionByName, (normalize_feed(*feed) for feed in enumerate(feeds))
    )
    return combined.groupBy(*COUNTRY_MONTH_KEYS).agg(n_rows, n_feeds, *sums)


def roll_up_totals(reports: DataFrame) -> DataFrame:
    """Roll up totals by continent, country, year and month, including a grand total.

    `depth` is the number of grouped dimensions, which distinguishes subtotals from null keys.
    """
    levels = (CONTINENT, COUNTRY, "year", "month")
    records = clean_records(reports, [CONTINENT]).withColumn(
        CONTINENT, null_if_blank(CONTINENT)
    )
    # Pre-aggregate at the finest grain because a rollup replicates its input once per level.
    base_totals = records.groupBy(*levels).agg(*report_totals())
    measures = base_totals.columns[len(levels) :]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    rolled_up = base_totals.rollup(*levels).agg(
        depth, *(F.sum(name).alias(name) for name in measures)
    )
    return rolled_up.select("depth", *levels, *measures)


def aggregate_by_age_band(detailed_reports: DataFrame) -> DataFrame:
    """Sum cases and deaths by country and age band, with each band's share of country cases."""
    bands = (
        detailed_reports.select(COUNTRY, F.explode("age_bands").alias("entry"))
        .filter(F.col("entry").isNotNull())
        .select(COUNTRY, "entry.*")
    )
    keys = [null_if_blank(name).alias(name) for name in (COUNTRY, "band")]
    country_cases = F.sum("sum_cases").over(Window.partitionBy(COUNTRY))
    case_share = share("sum_cases", country_cases)
    return group_sum(bands, keys, COUNT_COLUMNS).withColumn("case_share", case_share)


def add_load_to_totals(
    totals: PublishedTable, reports: DataFrame, load_number: int
) -> bool:
    """Incrementally merge a load into stored monthly totals without rereading earlier loads.

    `last_load` records the highest load number contributing to each total. If the load was already
    applied, nothing changes and False is returned.
    """
    load_label = f"load-{load_number}"
    if totals.has_load(load_label):
        return False
    load_totals = monthly_totals(reports).withColumn("last_load", F.lit(load_number))
    merged = (
        totals.read(if_absent=load_totals.schema)
        .unionByName(load_totals)
        .groupBy(*COUNTRY_MONTH_KEYS)
        .agg(
            F.sum("sum_cases").alias("sum_cases"),
            F.sum("sum_deaths").alias("sum_deaths"),
            F.max("last_load").alias("last_load"),
        )
    )
    totals.replace(merged, load_label)
    return True
