"""Write reports partitioned by year or continent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.defaults import column_or_default, zero_if_null
from epitally.schemas import CONTINENT, CONTINENTS
from epitally.sinks.parquet import WrittenFiles, append_files
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE, partition_for_write_by_column

YEAR_FOLDER = "year_folder"
UNMATCHED = "unmatched"


def write_by_year(
    reports: DataFrame,
    target: str,
    manifest_folder: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Append reports, unchanged, as size-bounded files partitioned by year.

    Null years go to the year 0 partition. Each file's year, path, row count and size in bytes are
    appended to the manifest table and returned.
    """
    keyed = reports.withColumn(YEAR_FOLDER, zero_if_null("year"))
    partitioned = partition_for_write_by_column(
        keyed, YEAR_FOLDER, batch_size, spread_by="report_id"
    )
    manifest = append_files(partitioned, target, batch_size, [YEAR_FOLDER]).manifest()
    year = F.regexp_extract("path", rf"/{YEAR_FOLDER}=(-?\d+)/[^/]+$", 1).cast("bigint")
    return append_files(manifest.select(year.alias("year"), "*"), manifest_folder).rows


def write_by_continent(
    reports: DataFrame,
    target: str,
    continents: Sequence[str] = CONTINENTS,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> WrittenFiles:
    """Append reports to their `branch=<continent>` partitions as size-bounded files.

    Reports without an exact match in `continents` go to `branch=unmatched`.
    """
    continent = column_or_default(reports, CONTINENT, "")
    branch = F.when(continent.isin(list(continents)), continent).otherwise(UNMATCHED)
    partitioned = partition_for_write_by_column(
        reports.withColumn("branch", branch), "branch", batch_size, "report_id"
    )
    return append_files(partitioned, target, batch_size, ["branch"])
