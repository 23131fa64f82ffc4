"""Validation and cleaning of raw reports before aggregation."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from epitally.errors import MissingColumnsError
from epitally.functions.defaults import null_if_blank, zero_if_null
from epitally.schemas import COUNTRY, RECORD_COLUMNS


def require_columns(
    columns: Collection[str], required: Sequence[str], source_name: str = "the input"
) -> None:
    """Raise `MissingColumnsError` listing any missing `required` columns (case-sensitive)."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the required columns: {', '.join(missing)}"
        )


def clean_records(reports: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the `carry` columns unchanged, then the five record columns with defaults applied.

    A null year or count becomes 0. A blank month or country becomes null, and an integer month
    keeps its type. Cleaning is idempotent.
    """
    require_columns(reports.columns, RECORD_COLUMNS)
    schema = reports.schema
    return reports.select(
        *carry,
        zero_if_null("year").alias("year"),
        null_if_blank("month", schema["month"].dataType).alias("month"),
        null_if_blank(COUNTRY, schema[COUNTRY].dataType).alias(COUNTRY),
        zero_if_null("cases").alias("cases"),
        zero_if_null("deaths").alias("deaths"),
    )
