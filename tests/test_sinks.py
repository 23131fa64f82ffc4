"""Tests for file sinks: output file sizing, manifests and failed writes."""

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epitally.operators.partitions import TASK_ROWS_SETTING
from epitally.plans.quality import validate_reports
from epitally.plans.subfolders import write_by_continent, write_by_year
from epitally.session import scoped_settings, get_task_slots
from epitally.sinks.parquet import append_files
from epitally.sinks.sizing import partition_for_write, partition_for_write_by_column
from epitally.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_file_row_counts,
    create_df_from_ddl,
    write_file,
)


def test_rows_per_file_are_capped_at_100_batches(spark, tmp_path):
    append_files(spark.range(2500, numPartitions=1), str(tmp_path), batch_size=10)
    assert get_file_row_counts(tmp_path) == [500, 1000, 1000]


def test_small_partitions_are_compacted_to_at_least_one_batch_per_file(spark, tmp_path):
    append_files(
        partition_for_write(spark.range(350, numPartitions=20), 100, 350),
        str(tmp_path),
        100,
    )
    assert (
        sum(get_file_row_counts(tmp_path)) == 350
        and min(get_file_row_counts(tmp_path)) >= 100
    )


def test_partitions_above_batch_size_are_not_repartitioned(spark):
    df = spark.range(3500, numPartitions=20)
    assert partition_for_write(df, 100, 3500) is df


def test_large_table_with_small_partitions_is_coalesced_without_shuffle(
    spark, tmp_path, capsys
):
    task_slots = get_task_slots(spark)
    partitioned_df = partition_for_write(
        spark.range(100 * task_slots, numPartitions=4 * task_slots),
        100,
        100 * task_slots,
    )
    partitioned_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    append_files(partitioned_df, str(tmp_path), 100)
    assert get_file_row_counts(tmp_path) == [100] * task_slots


def test_batch_size_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError):
        append_files(spark.range(1), str(tmp_path), batch_size=0)


def test_write_result_and_manifest_exclude_files_from_other_writes(spark, tmp_path):
    append_files(spark.range(5), str(tmp_path))
    result = append_files(
        spark.range(10, 260, numPartitions=1), str(tmp_path), batch_size=1
    )
    append_files(spark.range(5), str(tmp_path))
    assert_same_rows(result.rows, [(n,) for n in range(10, 260)])
    manifest = result.manifest().collect()
    assert sorted(row.n_rows for row in manifest) == [50, 100, 100]
    assert all((tmp_path / row.path).stat().st_size == row.n_bytes for row in manifest)


def test_failed_write_commits_no_files(spark, tmp_path):
    failing_df = spark.range(1000, numPartitions=4).filter(
        F.assert_true(F.col("id") < 999).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        append_files(failing_df, str(tmp_path))
    assert not list(tmp_path.glob("*.parquet"))


def test_temporary_files_from_killed_write_are_not_committed(spark, tmp_path):
    write_file(
        tmp_path / "_temporary/0/task_2021_0001_m_000000/part-0.parquet",
        pa.table({"id": [9]}),
    )
    assert_same_rows(append_files(spark.range(1), str(tmp_path)).whole_folder(), [(0,)])


def test_write_by_year_bounds_file_size_and_count_for_skewed_years(spark, tmp_path):
    row_counts_by_year = {2020: 30_000, 2021: 700, None: 130, 0: 20, 20: 3}
    rows = [
        (7, year) for year, n_rows in row_counts_by_year.items() for _ in range(n_rows)
    ]
    reports_df = create_df_from_ddl(
        spark, "report_id long, year long", rows
    ).repartition(24)
    manifest_df = write_by_year(
        reports_df, str(tmp_path / "years"), str(tmp_path / "manifest"), 50
    )
    for year, n_rows in {2020: 30_000, 2021: 700, 0: 150, 20: 3}.items():
        file_row_counts = get_file_row_counts(
            tmp_path / "years" / f"year_folder={year}"
        )
        assert sum(file_row_counts) == n_rows
        assert max(file_row_counts) <= 5000 and len(file_row_counts) <= math.ceil(
            n_rows / 50
        )
        assert (
            sorted(row.n_rows for row in manifest_df.collect() if row.year == year)
            == file_row_counts
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "years")).drop("year_folder"), rows
    )


def test_write_by_continent_preserves_all_source_rows(spark, odd_dir, tmp_path):
    reports_df = read_table(spark, odd_dir, "case_reports")
    write_by_continent(reports_df, str(tmp_path))
    assert (tmp_path / "branch=unmatched").is_dir()
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("branch"), reports_df)


def test_union_of_valid_and_quarantined_reports_equals_source(spark, odd_dir, tmp_path):
    table_names = ("case_reports", "territories", "reporting_areas")
    tables = [read_table(spark, odd_dir, name) for name in table_names]
    validation = validate_reports(*tables, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "verdict=sound" / "reason=none"))
    assert_same_rows(valid_df, validation.sound)
    assert_same_rows(valid_df.union(validation.quarantine.drop("reason")), tables[0])


def test_write_by_continent_avoids_small_files_and_splits_large_partitions(
    spark, tmp_path
):
    row_counts_by_continent = {"Europe": 3000, "Oceania": 120, "Other": 30}
    rows = [
        (n, continent)
        for continent, n_rows in row_counts_by_continent.items()
        for n in range(n_rows)
    ]
    reports_df = create_df_from_ddl(
        spark, "report_id long, continent_exp string", rows
    ).repartition(24)
    write_by_continent(reports_df, str(tmp_path), batch_size=50)
    for continent, n_rows in row_counts_by_continent.items():
        file_row_counts = get_file_row_counts(tmp_path / f"branch={continent}")
        assert sum(file_row_counts) == n_rows and len(file_row_counts) <= math.ceil(
            n_rows / 50
        )
        assert max(file_row_counts) < 1000


@pytest.mark.parametrize("n_rows", [20_000, 100_000])
def test_rows_per_write_task_stay_bounded_as_table_grows(spark, n_rows):
    partition_col = F.when(F.col("id") < 3, -1).otherwise(F.col("id") % 3)
    df = spark.range(n_rows, numPartitions=4).withColumn("branch", partition_col)
    with scoped_settings(spark, {TASK_ROWS_SETTING: "2000"}):
        partitioned_df = partition_for_write_by_column(df, "branch", 500, "id")
    rows_per_task = [
        n for _, n in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == n_rows and max(rows_per_task) < 4400
