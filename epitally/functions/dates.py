"""Date arithmetic and window helpers, all independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnLike, as_column


def week_start(date_col: ColumnLike) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def load_date() -> Column:
    """Return the date on which a report was loaded."""
    return F.col("load_ts").cast("date")


def load_delay_days(date_col: ColumnLike = "date_rep") -> Column:
    """Return the calendar days from `date_col` to the load date; negative if loaded earlier."""
    return F.datediff(load_date(), date_col)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a timestamp literal without a time zone. Dates are interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def time_bucket_number(timestamp_col: ColumnLike, cutoffs: Sequence[date]) -> Column:
    """Return a timestamp's bucket number: 1 plus the number of cutoffs at or before it."""
    indicators = (
        F.when(as_column(timestamp_col) >= timestamp_ntz_literal(cutoff), 1).otherwise(
            0
        )
        for cutoff in cutoffs
    )
    return sum(indicators, F.lit(1))


def day_ordered_window(partition_col: str, date_col: str) -> WindowSpec:
    """Build a per-series window ordered by date, with range frames measured in days."""
    return Window.partitionBy(partition_col).orderBy(F.unix_date(date_col))


def day_lag_window(partition_col: str, date_col: str, n_days: int) -> WindowSpec:
    """Build a window over the row exactly `n_days` before the current row's date, if any."""
    return day_ordered_window(partition_col, date_col).rangeBetween(-n_days, -n_days)


def trailing_days_window(partition_col: str, date_col: str, n_days: int) -> WindowSpec:
    """Build a window of `n_days` calendar days ending on the row's date, regardless of gaps."""
    return day_ordered_window(partition_col, date_col).rangeBetween(
        1 - n_days, Window.currentRow
    )


def trailing_sum(
    column: ColumnLike, partition_col: str, date_col: str, n_days: int
) -> Column:
    """Return the rolling sum of a count column over `trailing_days_window`.

    Uses the difference of two cumulative sums because Spark recomputes a sliding frame for each row.
    """

    def cumulative_sum(lag_days: int) -> Column:
        window = day_ordered_window(partition_col, date_col).rangeBetween(
            Window.unboundedPreceding, -lag_days
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return cumulative_sum(0) - cumulative_sum(n_days)
