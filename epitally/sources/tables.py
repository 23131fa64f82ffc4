"""Read Parquet tables with a uniform schema."""

from pyspark.sql import DataFrame, SparkSession

from epitally.storage.filesystem import escape_glob, join_path


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return spark.read.parquet(escape_glob(get_table_path(data_dir, name)))
