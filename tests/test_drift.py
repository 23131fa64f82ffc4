"""Tests for reading Parquet files with schema drift."""

import random
from datetime import UTC, datetime, time
from decimal import Decimal

import pyarrow as pa
import pytest

from epitally.errors import UnusableFileError
from epitally.plans import daily, jobs
from epitally.schemas import REPORT_FILE_SCHEMA
from epitally.session import scoped_settings
from epitally.sources.conformed import InFilter
from epitally.sources.files import FileSet, list_parquet_files
from epitally.sources.inventory import inspect_files
from epitally.sources.prefix import FileRules, scan_prefix
from epitally.storage.published import PublishedTable
from tests.support import assert_same_rows, to_parquet_bytes, get_query_plan, write_file


def write_and_scan(spark, directory, *tables: pa.Table, rules: FileRules = FileRules()):
    for index, table in enumerate(tables):
        write_file(directory / f"{index}.parquet", table)
    return scan_prefix(spark, str(directory), rules)


@pytest.mark.parametrize(
    ("first", "second", "common"),
    [
        (pa.array([1], pa.int16()), pa.array([2**40]), "bigint"),
        (pa.array([0.5], pa.float32()), pa.array([0.1]), "double"),
        (pa.array([Decimal("100.5")]), pa.array([Decimal("0.125")]), "decimal(6,3)"),
        (pa.nulls(1), pa.array([b"\xff"]), "binary"),
        (pa.array([[]]), pa.array([["a", None]]), "array<string>"),
        (pa.array([{"a": None}]), pa.array([{"a": True}]), "struct<a:boolean>"),
        (
            pa.array(["a"]).dictionary_encode(),
            pa.array(["b"], pa.large_string()),
            "string",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_types_widen_without_loss(spark, tmp_path, first, second, common):
    df = write_and_scan(
        spark, tmp_path, pa.table({"x": first}), pa.table({"x": second})
    ).rows
    assert df.dtypes == [("x", common)]
    assert_same_rows(df, [first.to_pylist(), second.to_pylist()])


def test_conflicting_columns_get_numeric_suffixes(spark, tmp_path):
    tables = (
        [pa.table({"x": ["a"]})] * 3
        + [pa.table({"x": [1]})] * 2
        + [pa.table({"X": ["b"]})]
    )
    df = write_and_scan(spark, tmp_path, *tables).rows
    assert df.columns == ["x", "x__2", "X__3"]
    assert_same_rows(
        df.distinct(), [("a", None, None), (None, 1, None), (None, None, "b")]
    )


def test_strict_scan_fails_on_declared_type_mismatch(spark, tmp_path):
    tables = pa.table({"cases": [1]}), pa.table({"cases": ["one"]})
    with pytest.raises(
        UnusableFileError, match="1.parquet has an unfit type in: cases"
    ):
        write_and_scan(spark, tmp_path, *tables, rules=FileRules(REPORT_FILE_SCHEMA))


def test_ingest_handles_types_and_column_names_unsupported_by_spark(spark, tmp_path):
    source = pa.table(
        {
            "fine": pa.array([1_600_000_000_123_456_789], pa.timestamp("ns")),
            "clock": pa.array([time(8, 30)], pa.time32("ms")),
            "nothing": pa.nulls(1),
            "with.dot": pa.array([[("a", 1)]], pa.map_(pa.string(), pa.int64())),
        }
    )
    url = write_file(tmp_path / "source.parquet", source).as_uri()
    expected = (
        datetime(2020, 9, 13, 12, 26, 40, 123456),
        "08:30:00.000",
        None,
        [("a", 1)],
    )
    assert_same_rows(jobs.ingest(spark, url, str(tmp_path / "data")).rows, [expected])


def test_ingested_null_type_column_is_compatible_with_later_loads(spark, tmp_path):
    raw_path = str(tmp_path / "data")
    for name, continent in (("a", pa.nulls(1)), ("b", pa.array(["Europe"]))):
        source = write_file(
            tmp_path / name, pa.table({"cases": [1], "continent_exp": continent})
        )
        jobs.ingest(spark, source.as_uri(), raw_path)
    assert (
        jobs.filter_continent(spark, raw_path, str(tmp_path / "filtered")).rows.count()
        == 1
    )


def test_null_type_columns_pass_through_full_pipeline(spark, tmp_path):
    null_columns = {name: pa.nulls(2) for name in ("year", "month", "deaths")}
    typed_columns = {
        "country_territory_code": ["GBR", "NLD"],
        "continent_exp": ["Europe"] * 2,
    }
    source = pa.table(
        {"cases": [1, 2], "tags": [[], None], **typed_columns, **null_columns}
    )
    url = write_file(tmp_path / "source.parquet", source).as_uri()
    tables = daily.run_in_overwrite_mode(spark, url, str(tmp_path / "bucket"))
    assert_same_rows(tables["data"].read().collect(), source)
    assert_same_rows(tables["aggregated"].read(), [(0, None, 1, 0, 2, 0)])


@pytest.mark.parametrize(
    "other_cases", ["int16", "int64"], ids=["files agree", "files differ"]
)
def test_filter_handles_feed_with_different_schema(spark, tmp_path, other_cases):
    report_ts = datetime(2020, 3, 2)
    for index, dtype in enumerate(("int16", other_cases)):
        columns = {
            "date_rep": pa.array([report_ts], "timestamp[ns]"),
            "cases": pa.array([4], dtype),
        }
        write_file(
            tmp_path / f"raw/{index}.parquet",
            pa.table(columns | {"continent_exp": ["Europe"]}),
        )
    filtered_df = jobs.filter_continent(
        spark, str(tmp_path / "raw"), str(tmp_path / "filtered")
    ).rows
    assert_same_rows(filtered_df.select("date_rep", "cases"), [(report_ts, 4)] * 2)
    assert ("deaths" in filtered_df.columns) == (other_cases == "int64")


def test_int96_timestamps_are_read_as_utc_instants(spark, tmp_path):
    table = pa.table({"at": [datetime(2020, 3, 8, 2, 30, tzinfo=UTC)]})
    write_file(
        tmp_path / "old.parquet",
        table,
        use_deprecated_int96_timestamps=True,
        store_schema=False,
    )
    df = write_and_scan(spark, tmp_path, table.append_column("more", [[1]])).rows
    assert_same_rows(df.select("at"), pa.concat_tables([table, table]))


@pytest.mark.parametrize("n_files", [2, 33])
def test_files_with_same_schema_use_native_reader(spark, tmp_path, n_files):
    scan = write_and_scan(spark, tmp_path, *[pa.table({"month": [0, 3]})] * n_files)
    assert len(scan.rows.inputFiles()) == n_files and scan.n_rows == 2 * n_files
    assert_same_rows(scan.rows, [(0,), (3,)] * n_files)


def test_corruption_in_one_split_skips_entire_file(spark, tmp_path):
    table = pa.table({"x": [random.Random(n).getrandbits(60) for n in range(150_000)]})
    content = to_parquet_bytes(table, row_group_size=7000, write_page_checksum=True)
    # Deliberately corrupt the middle of the file.
    write_file(
        tmp_path / "damaged.parquet", content[:700_000] + bytes(100) + content[700_100:]
    )
    write_file(tmp_path / "whole.parquet", content)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        scan = write_and_scan(spark, tmp_path, rules=FileRules(strict=False))
        assert scan.rows.toArrow().sort_by("x") == table.sort_by("x")
    assert [row.name for row in scan.inventory.set_aside.collect()] == [
        "damaged.parquet"
    ]


def test_skips_files_with_integer_overflow_or_duplicate_columns(spark, tmp_path):
    valid = pa.table({"cases": pa.array([1], pa.uint64())})
    overflow = pa.table({"cases": pa.array([2**64 - 1], pa.uint64())})
    duplicate_columns = pa.table([[1], [2]], ["cases", "cases"])
    scan = write_and_scan(
        spark,
        tmp_path,
        valid,
        overflow,
        duplicate_columns,
        rules=FileRules(strict=False),
    )
    assert scan.inventory.n_set_aside == 2
    assert_same_rows(scan.rows, [(1,)])


def test_storage_outage_is_not_treated_as_corrupt_file(spark, tmp_path):
    def raise_timeout(name, offset, length):
        raise OSError("timed out")

    file_set = list_parquet_files(
        spark, str(write_file(tmp_path / "a.parquet", b"bytes"))
    ).file_set(spark)
    with pytest.raises(Exception, match="cannot reach a.parquet"):
        inspect_files(FileSet(file_set.files, raise_timeout, 1, 5)).collect()


def test_drifted_files_use_native_scan_with_predicate_pushdown(spark, tmp_path):
    base_columns = {
        "country_territory_code": ["GBR", "QAA"],
        "month": ["3", "3"],
        "cases": [1, 1],
    }
    variants = [
        {},
        {"cases": pa.array([2, 2], pa.int32())},
        {"month": [0, 4]},
        {"month": pa.nulls(2)},
    ]
    for index, variant in enumerate(variants):
        write_file(tmp_path / f"{index}.parquet", pa.table(base_columns | variant))
    rules = FileRules(REPORT_FILE_SCHEMA)
    predicate = InFilter("country_territory_code", ["GBR"])
    df = scan_prefix(spark, str(tmp_path), rules, predicate).rows.select(
        "month", "cases"
    )
    plan = get_query_plan(df)
    assert (
        plan.count("FileScan") == plan.count("EqualTo(country_territory_code,GBR)") == 3
    )
    assert "Arrow" not in plan
    assert_same_rows(df, [("3", 1), ("3", 2), (None, 1), (None, 1)])
