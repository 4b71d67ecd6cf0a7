"""Trend calculations over time series of monthly or yearly totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lag

from tallyhouse.functions.columns import ColumnOrName


@dataclass(frozen=True)
class TimeSeries:
    """Column names and window helpers for a DataFrame with one `value` per `key` and `period`.

    Use `totals` to aggregate the input to that grain. Each window then processes one row per period,
    regardless of the number of source rows, and all windows share a single shuffle on the key.
    """

    key: Sequence[str]
    period: str
    value: str

    def totals(self, df: DataFrame, amount: ColumnOrName) -> DataFrame:
        """Sum `amount` by key and period. The sum is null if all amounts are null."""
        return df.groupBy(*self.key, self.period).agg(F.sum(amount).alias(self.value))

    def window(self, *partition_cols: ColumnOrName) -> WindowSpec:
        """Return a window ordered by period and partitioned by key and any `partition_cols`, such as the year."""
        return Window.partitionBy(*self.key, *partition_cols).orderBy(self.period)

    def previous(self, offset: int = 1, default: object = None) -> Column:
        """Return the value `offset` rows earlier, regardless of gaps in periods, or `default` if no such row exists."""
        return lag(self.value, offset, default).over(self.window())

    def previous_period(self) -> Column:
        """Return the period of the previous row."""
        return lag(self.period).over(self.window())

    def base(self) -> Column:
        """Return the first value in the series, even if it is null."""
        return first(self.value).over(self.window())

    def cumulative(self, *partition_cols: ColumnOrName) -> Column:
        """Return the running total up to and including the current row."""
        return F.sum(self.value).over(self.window(*partition_cols))

    def last_rows(self, num_rows: int) -> WindowSpec:
        """Return a rolling window of `num_rows` rows ending at the current row. Missing periods are skipped."""
        return self.window().rowsBetween(1 - num_rows, 0)

    def last_periods(self, num_periods: int) -> WindowSpec:
        """Return a rolling window of `num_periods` numeric periods ending at the current one. Gaps mean fewer rows."""
        return self.window().rangeBetween(1 - num_periods, 0)

    def rows_before(self, num_rows: int) -> WindowSpec:
        """Return a window of up to `num_rows` preceding rows, excluding the current row."""
        return self.window().rowsBetween(-num_rows, -1)
