"""Test queries on stored and remote files against a file-by-file Python reference implementation."""

import math
import re

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.queries import jobs, streams
from epitally.queries.common import EUROPEAN_REPORTS_SQL
from epitally.schemas import CONTINENT
from tests.odd_tables import REPORT_FILE_SCHEMA
from tests.support import assert_same_rows, load_table, run_sql, to_spark_schema

SCHEMA_WITH_CHANNEL = REPORT_FILE_SCHEMA.append(pa.field("channel", pa.string()))


def try_read_parquet(body: bytes | None) -> pa.Table | None:
    try:
        return pq.ParquetFile(pa.BufferReader(body or b"")).read()
    except (OSError, ValueError):
        return None


def load_raw_files(data_dir: str) -> dict[str, pa.Table | None]:
    """Load the files matched by a raw prefix scan, newest first. Unreadable files map to None."""
    objects = load_table(data_dir, "stored_objects").sort_by(
        [("modified_ts", "descending"), ("object_key", "ascending")]
    )
    return {
        row["object_key"]: try_read_parquet(row["body"])
        for row in objects.to_pylist()
        if re.fullmatch(r"data/[^/_.][^/]*\.parquet", row["object_key"])
    }


def get_normalized_type(table: pa.Table, column_name: str) -> pa.DataType:
    data_type = table.schema.field(column_name).type
    data_type = data_type.value_type if pa.types.is_dictionary(data_type) else data_type
    return pa.int64() if pa.types.is_integer(data_type) else data_type


def conform_rows(
    table: pa.Table | None, columns=tuple(REPORT_FILE_SCHEMA.names)
) -> list[dict]:
    """A file's rows in the named columns; none if it is unreadable or their types clash."""
    if table is None:
        return []
    for name in set(columns) & set(table.column_names):
        allowed_types = [
            SCHEMA_WITH_CHANNEL.field(name).type,
            pa.null(),
            *[pa.int64()] * (name == "month"),
        ]
        if get_normalized_type(table, name) not in allowed_types:
            return []
    rows = [{name: row.get(name) for name in columns} for row in table.to_pylist()]
    for row in rows:
        if isinstance(row["month"], int):
            row["month"] = str(row["month"]) if row["month"] else None
    return rows


def sum_column(tables: list[pa.Table], column_name: str) -> int:
    return sum(
        int(row.get(column_name) or 0) for table in tables for row in table.to_pylist()
    )


def test_streaming_filter_preserves_newly_added_column(spark, data_dir):
    tables = load_raw_files(data_dir).values()
    rows = [
        row
        for table in tables
        for row in conform_rows(table, SCHEMA_WITH_CHANNEL.names)
    ]
    filtered_df = streams.stream_carry_new_columns(spark, data_dir)
    assert (
        filtered_df.dtypes
        == spark.createDataFrame([], to_spark_schema(SCHEMA_WITH_CHANNEL)).dtypes
    )
    assert_same_rows(
        filtered_df, [row.values() for row in rows if row[CONTINENT] == "Europe"]
    )


def test_cli_and_object_store_jobs_populate_all_three_prefixes(spark, data_dir):
    sql_by_prefix = {
        "data": jobs.ALL_REPORTS_SQL,
        "filtered": EUROPEAN_REPORTS_SQL,
        "aggregated": jobs.EUROPEAN_COMPARISON_SQL,
    }
    expected = {
        prefix: run_sql(sql, data_dir).num_rows for prefix, sql in sql_by_prefix.items()
    }
    for query in (jobs.command_line_jobs, jobs.object_store_access):
        prefix_stats = query(spark, data_dir).collect()
        assert {row.prefix: row.n_rows for row in prefix_stats} == expected
        assert all(
            row.n_files * row.max_file_rows >= row.n_rows for row in prefix_stats
        )
