"""Trailing report periods ("the last 7 days") and dimension grids for zero-filling reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, unix_date

from tidemart.functions.times import add_days, to_epoch_day, within_days


def explode_literals(values: Sequence) -> Column:
    """Return a generator expression that repeats each row once per value in a short list of literals."""
    return explode(lit(list(values)))


def build_report_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Return one row per combination of values of a few fixed report ``dimensions``."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode_literals(values))
    return grid.select(*dimensions)


class Periods:
    """Trailing periods of whole UTC days that all end on ``last_day``; ``days`` gives their lengths."""

    def __init__(self, last_day: str, days: int | Sequence[int]):
        self.last_day = last_day
        self.lengths = sorted({days} if isinstance(days, int) else set(days))
        if not self.lengths or self.lengths[0] < 1:
            raise ValueError(f"a period has at least one day, not {days!r}")
        self.first_day = add_days(last_day, 1 - self.lengths[-1])

    def hold(self, time_col: str = "ts") -> Column:
        """Return a predicate for device timestamps that fall within any of the periods."""
        return within_days(self.first_day, self.last_day, time_col)

    def days_back(self, day: Column) -> Column:
        """Return the days before ``last_day``: 0 for that day, 1 for the day before, negative for later days."""
        return to_epoch_day(self.last_day) - unix_date(day.cast("date"))

    def assign(self, df: DataFrame, day: Column) -> DataFrame:
        """Add ``days``, repeating each row per period that contains its day. Rows outside all periods are dropped."""
        return (
            df.withColumn("_back", self.days_back(day))
            .withColumn("days", explode_literals(self.lengths))
            .filter("_back >= 0 AND _back < days")
            .drop("_back")
        )

    def zero_filled(self, metrics: DataFrame, **dimensions: Sequence) -> DataFrame:
        """Return ``metrics`` with a row of zeros for each missing combination of period and ``dimensions``."""
        grid = build_report_grid(metrics.sparkSession, days=self.lengths, **dimensions)
        return grid.join(metrics, ["days", *dimensions], "left").fillna(0)
