"""Read and write UTF-8 JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.storage.filesystem import escape_glob

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}
# Cap the lines per compressed file, since each file is read by a single task.
_COMPRESSED_FILE_LINES = 500_000


def append_json_lines(
    df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Append `df` to `folder` as JSON Lines, including null fields.

    Field names make up most of the output, so a `compression` such as "gzip" saves most of the space.
    """
    writer = df.write.mode("append").options(**_WRITE_OPTIONS)
    if compression:
        writer = writer.options(
            compression=compression, maxRecordsPerFile=_COMPRESSED_FILE_LINES
        )
    writer.json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `append_json_lines`, failing on malformed records."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).json(escape_glob(folder))
