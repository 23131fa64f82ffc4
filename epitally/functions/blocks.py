"""Pack consecutive days or weeks of a time series into a single row."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnLike, as_column
from epitally.functions.defaults import zero_if_null

# Days are numbered from 1970-01-01, and day 4 was a Monday.
_MONDAY_EPOCH_DAY = 4


@dataclass(frozen=True)
class CalendarBlocks:
    """Groups dates into blocks of `n_periods` periods of `period_days` days. Weeks start on Monday.

    Shuffle and state store costs depend mostly on row count, so a series with about as many periods
    as reports is much cheaper to shuffle and store as one row per block.
    """

    period_days: int
    n_periods: int

    def start(self, date_col: ColumnLike) -> Column:
        """Return the start date of the block containing `date_col`."""
        return F.date_sub(date_col, self._days_in(date_col))

    def sums(self, count_col: ColumnLike, date_col: ColumnLike) -> Column:
        """Aggregate a block into an array of per-period sums, with null for periods without rows."""
        period = F.floor(self._days_in(date_col) / self.period_days)
        value = zero_if_null(count_col)
        return F.array(
            *(F.sum(F.when(period == index, value)) for index in range(self.n_periods))
        )

    def period_start(self, block_start: ColumnLike, index: ColumnLike) -> Column:
        """Return the start date of the period at `index` within a block."""
        return F.date_add(block_start, as_column(index) * self.period_days)

    def _days_in(self, date_col: ColumnLike) -> Column:
        return F.pmod(
            F.unix_date(date_col) - _MONDAY_EPOCH_DAY, self.period_days * self.n_periods
        )
