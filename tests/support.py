"""Helpers for building small test inputs and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from epitally.schemas import CASE_REPORT_SCHEMA, REPORT_COLUMNS, build_schema
from epitally.session import create_literal_df, scoped_settings

REPORT_ARROW_SCHEMA = to_arrow_schema(CASE_REPORT_SCHEMA)
REVISION_ARROW_SCHEMA = to_arrow_schema(
    build_schema(
        "revision_id", "report_id", "change_type", "revised_ts", *REPORT_COLUMNS
    )
)

BASE_MONDAY = date(2020, 3, 2)


def day(offset: int) -> date:
    """Return the date `offset` days after `BASE_MONDAY`."""
    return BASE_MONDAY + timedelta(offset)


def make_report(report_id: int, code: str | None = "GBR", **columns) -> dict:
    """Build a report row with valid defaults, overridden by `columns`."""
    return {
        "report_id": report_id,
        "area_id": 1,
        "date_rep": BASE_MONDAY,
        "year": 2020,
        "month": "3",
        "country_territory_code": code,
        "continent_exp": "Europe",
        "cases": 1,
        "deaths": 0,
        "load_ts": datetime(2020, 3, 3),
    } | columns


def make_revision(
    revision_id: int, report_id: int, change_type: str, revised_ts: datetime, **columns
) -> dict:
    """Build a revision row whose report values come from `make_report`."""
    metadata = {
        "revision_id": revision_id,
        "change_type": change_type,
        "revised_ts": revised_ts,
    }
    return make_report(report_id, **columns) | metadata


def to_arrow_table(
    rows: Iterable[dict], schema: pa.Schema = REPORT_ARROW_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema)


def to_dataframe(
    spark, rows: Iterable[dict], schema: pa.Schema = REPORT_ARROW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), to_spark_schema(schema))


def create_df_from_ddl(spark, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, list(rows), StructType.fromDDL(ddl))


def to_spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def to_parquet_bytes(table: pa.Table, **options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def write_file(path: Path, content: pa.Table | bytes, **options) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else to_parquet_bytes(content, **options)
    )
    return path


def get_file_row_counts(directory: Path) -> list[int]:
    """Return the sorted row counts of all Parquet files under a directory."""
    return sorted(
        pq.read_metadata(path).num_rows for path in directory.rglob("[!._]*.parquet")
    )


def fingerprint(directory: Path) -> dict[Path, tuple]:
    """Return the mtime and contents of each data file under a directory, for change detection."""
    files = (path for path in directory.rglob("[!._]*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def load_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).iterdir():
            if path.stem in sql:
                connection.register(path.stem, load_table(data_dir, path.stem))
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        with redirect_stdout(buffer):
            df.explain()
    return buffer.getvalue()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.simpleString() == to_spark_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.6f}" if isinstance(value, float) else value for value in row]
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
