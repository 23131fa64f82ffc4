"""Tests for the monthly comparison, with hand-computed expected results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.errors import MissingColumnsError
from epitally.operators.cleaning import clean_records
from epitally.operators.filters import filter_equal, split_by_value
from epitally.plans.comparison import compare_monthly, compare_tagged_totals
from epitally.plans.totals import monthly_totals
from epitally.schemas import CONTINENT, COUNTRY, DEFAULT_COUNTRIES, RECORD_COLUMNS
from epitally.session import scoped_settings
from tests.support import assert_same_rows, create_df_from_ddl

REPORTS_DDL = f"year long, month string, {COUNTRY} string, {CONTINENT} string, cases long, deaths long"

REPORTS = [
    (2020, "3", "GBR", "Europe", 10, 1),
    (2020, "3", "GBR", "Europe", 10, 1),  # Duplicates are included in the totals.
    (2020, "3", "NLD", "Europe", 7, None),
    (2020, "3", "NLD", "Europe", -2, 1),  # Negative corrections are included too.
    (2020, "4", "GBR", "Europe", 50, 5),  # Only GBR reports in this month.
    (2020, "5", "NLD", "Europe", 9, 9),  # Only NLD reports in this month.
    (2020, None, "GBR", "Europe", 3, 0),
    (2020, "", "NLD", "Europe", 4, 2),  # An empty month matches a null month.
    (None, "6", "GBR", "Europe", None, None),
    (0, "6", "NLD", "Europe", 8, 1),  # Year 0 matches a null year.
    (2020, "3", "FRA", "Europe", 99, 9),
    (2020, "3", "GBR", "europe", 1000, 100),
    (2020, "3", "NLD", None, 2000, 200),
    (2020, "3", "", "Europe", 5, 5),
    (2020, "3", "gbr", "Europe", 6, 6),
    (2020, "03", "NLD", "Europe", 70, 7),
    (2021, "3", "GBR", "Europe", 1, 1),
    (2020, "3", None, "Europe", 4, 4),
]
EDGE_CASE_PERIODS = [(2020, None, 3, 0, 4, 2), (0, "6", 0, 0, 8, 1)]


@pytest.fixture
def reports(spark):
    return create_df_from_ddl(spark, REPORTS_DDL, REPORTS)


def test_european_comparison(reports):
    comparison_df = compare_monthly(filter_equal(reports, CONTINENT, "Europe"))
    assert comparison_df.columns == [
        "year",
        "month",
        "gb_cases",
        "gb_death",
        "nl_cases",
        "nl_death",
    ]
    assert_same_rows(comparison_df, [(2020, "3", 20, 2, 5, 1), *EDGE_CASE_PERIODS])


def test_comparison_does_not_filter_by_continent(reports):
    assert_same_rows(
        compare_monthly(reports),
        [(2020, "3", 1020, 102, 2005, 201), *EDGE_CASE_PERIODS],
    )


def test_any_countries_can_be_compared(reports):
    comparison_df = compare_monthly(reports, {"fr": "FRA", **DEFAULT_COUNTRIES})
    assert comparison_df.columns[2:4] == ["fr_cases", "fr_death"]
    assert_same_rows(comparison_df, [(2020, "3", 99, 9, 1020, 102, 2005, 201)])


def test_integer_months_keep_their_type_and_sums_widen(spark):
    ddl = f"year short, month short, {COUNTRY} string, cases short, deaths short"
    rows = [
        (2020, 0, "GBR", 32767, 0),
        (2020, None, "GBR", 32767, 0),
        (2020, 0, "NLD", 1, 0),
    ]
    comparison_df = compare_monthly(create_df_from_ddl(spark, ddl, rows))
    assert [dtype for _, dtype in comparison_df.dtypes] == ["bigint", "smallint"] + [
        "bigint"
    ] * 4
    assert_same_rows(comparison_df, [(2020, None, 65534, 0, 1, 0)])


def test_cleaning_is_idempotent(reports):
    assert_same_rows(clean_records(clean_records(reports)), clean_records(reports))


@pytest.mark.parametrize("column", RECORD_COLUMNS)
def test_missing_or_wrong_case_column_is_named_in_error(reports, column):
    for invalid_df in (
        reports.drop(column),
        reports.withColumnRenamed(column, column.upper()),
    ):
        with pytest.raises(MissingColumnsError, match=f": {column}$"):
            compare_monthly(invalid_df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_raises_on_64_bit_overflow(spark, ansi):
    rows = [(2020, "3", code, None, 2**62, 0) for code in ("GBR", "GBR", "GBR", "NLD")]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="sum of cases needs more than 64 bits"):
            compare_monthly(create_df_from_ddl(spark, REPORTS_DDL, rows)).collect()


COUNT_STRATEGY = st.none() | st.integers(-9, 9)
REPORT_STRATEGY = st.tuples(
    st.sampled_from([None, 0, 2020]),
    st.sampled_from([None, "", "3"]),
    st.sampled_from(["GBR", "NLD", "gbr", None]),
    st.none(),
    COUNT_STRATEGY,
    COUNT_STRATEGY,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(REPORT_STRATEGY, min_size=6, max_size=40),
    n_partitions=st.integers(1, 5),
)
def test_single_aggregation_matches_join_of_per_country_totals(
    spark, rows, n_partitions
):
    reports = create_df_from_ddl(spark, REPORTS_DDL, rows)
    country_dfs = split_by_value(reports, COUNTRY, DEFAULT_COUNTRIES)
    joined_df = compare_tagged_totals(
        {tag: monthly_totals(df) for tag, df in country_dfs.items()}
    )
    assert_same_rows(compare_monthly(reports.repartition(n_partitions)), joined_df)
