"""Approximate aggregates using mergeable sketches whose size is independent of group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.dates import month_start
from epitally.functions.defaults import null_if_blank, zero_if_null
from epitally.operators.filters import filter_non_empty
from epitally.schemas import COUNTRY

# 2^14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
_SKETCH_BITS = 14
# The rank error of a KLL sketch of size k is less than this factor divided by k.
_KLL_ERROR_FACTOR = 4


def area_sketches(reports: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of area IDs per country and calendar month."""
    return (
        filter_non_empty(reports, "area_id", "date_rep", COUNTRY)
        .groupBy(COUNTRY, month_start("date_rep").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("area_id", _SKETCH_BITS).alias("areas"),
        )
    )


def estimate_area_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct areas per country and month, plus country totals with a null month.

    Only the sketches are required. Multiple sketches per month, e.g. from successive loads, are
    merged.
    """
    grouping_sets = [[COUNTRY, "month_start"], [COUNTRY]]
    return sketches.groupingSets(grouping_sets, COUNTRY, "month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("approx_areas"),
    )


def estimate_report_size_percentiles(
    reports: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of cases per report by country and year.

    The KLL sketches store 64-bit integers, so each estimate is an observed value with no loss of
    precision. Its rank is within `rank_error` of the requested rank with high probability.
    """
    sketch = F.kll_sketch_agg_bigint("cases", math.ceil(_KLL_ERROR_FACTOR / rank_error))
    estimates = (
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    )
    return (
        filter_non_empty(reports, "cases")
        .groupBy(
            null_if_blank(COUNTRY).alias(COUNTRY), zero_if_null("year").alias("year")
        )
        .agg(F.count("*").alias("n_rows"), *estimates)
    )
