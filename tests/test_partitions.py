"""Tests that the partition count scales with the row count."""

from epitally.operators.partitions import TASK_ROWS_SETTING
from epitally.plans import quality
from epitally.session import scoped_settings
from tests.support import (
    REVISION_ARROW_SCHEMA,
    to_dataframe,
    assert_same_rows,
    create_df_from_ddl,
    get_query_plan,
    make_report,
)


def test_corrected_reports_sizes_shuffle_by_row_count_and_preserves_session_conf(
    spark, monkeypatch
):
    original_materialize = quality.materialize
    plans = {}

    def materialize_spy(df, purpose):
        plans[purpose] = get_query_plan(df)
        return original_materialize(df, purpose)

    monkeypatch.setattr(quality, "materialize", materialize_spy)
    reports_df = to_dataframe(
        spark, [make_report(n, area_id=n // 2) for n in range(3000)]
    )
    territories_df = create_df_from_ddl(
        spark, "country_territory_code string, continent string", []
    )
    revisions_df = to_dataframe(spark, [], REVISION_ARROW_SCHEMA)
    original_conf = spark.conf.getAll
    with scoped_settings(spark, {TASK_ROWS_SETTING: "20"}):
        corrected_df = quality.corrected_reports(
            reports_df, revisions_df, territories_df, ["GBR"]
        )
    assert ", 150), ENSURE_REQUIREMENTS" in plans["revised-reports"]
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        corrected_df.select("report_id"), [(n,) for n in range(1, 3000, 2)]
    )
