"""Time series comparisons for metrics already aggregated by day or month.

Window frames are calendar ranges rather than row offsets, so missing days do not shift results.
Each window holds one row per period, so it stays small regardless of the number of facts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lead,
    month,
    sequence,
    try_divide,
    unix_date,
    when,
    year,
)


@dataclass(frozen=True)
class Timeline:
    """Time series ordered by the date column ``period`` and partitioned by ``keys``.

    Averages exclude periods with no activity rather than counting them as 0.
    """

    period: str
    keys: Sequence[str] = ()
    monthly: bool = False

    def earlier(self, metric: str, periods: int) -> Column:
        """Return the metric lagged by exactly ``periods``, or null if that period has no row."""
        return F.max(metric).over(self._ordered().rangeBetween(-periods, -periods))

    def change(self, metric: str, periods: int) -> Column:
        """Return the relative change from ``periods`` periods ago; null if the baseline is 0."""
        baseline = self.earlier(metric, periods)
        return try_divide(col(metric) - baseline, baseline)

    def trailing_total(self, metric: str, periods: int) -> Column:
        """Return the rolling sum over ``periods`` periods, ending with the current one."""
        return F.sum(metric).over(self.trailing(periods))

    def average(self, metric: str, periods: int | None = None) -> Column:
        """Return the mean over the trailing ``periods``, or over the whole series by default."""
        total, active_periods = self._total_and_active(metric, periods)
        return try_divide(total, active_periods)

    def ratio_to_average(self, metric: str, periods: int | None = None) -> Column:
        """Divide the metric by its ``average``. A single division keeps threshold ties exact."""
        total, active_periods = self._total_and_active(metric, periods)
        return try_divide(col(metric) * active_periods, total)

    def excess_over_average(self, metric: str) -> Column:
        """Return the relative deviation from the series mean; 2 means 200% above it."""
        total, active_periods = self._total_and_active(metric, None)
        return try_divide(col(metric) * active_periods - total, total)

    def trailing(self, periods: int) -> WindowSpec:
        """Return a window spanning ``periods`` periods, ending with the current one."""
        return self._ordered().rangeBetween(1 - periods, Window.currentRow)

    def _total_and_active(
        self, metric: str, periods: int | None
    ) -> tuple[Column, Column]:
        window = self.trailing(periods) if periods else Window.partitionBy(*self.keys)
        return F.sum(metric).over(window), count_if(col(metric) != 0).over(window)

    def _ordered(self) -> WindowSpec:
        if self.monthly:
            index = year(self.period) * 12 + month(self.period)
        else:
            index = unix_date(self.period)
        return Window.partitionBy(*self.keys).orderBy(index)


def fill_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the first and last. Dates must be unique."""
    gap_end = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    is_original = col("_day") == col(date_col)
    metrics = [when(is_original, col(c)).alias(c) for c in df.columns if c != date_col]
    return (
        df.withColumn("_gap_end", gap_end)
        .withColumn("_day", explode(sequence(date_col, "_gap_end")))
        .select(col("_day").alias(date_col), *metrics)
    )
