"""UTC hour and day periods in epoch seconds, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A fixed-length time period and the name of its start-time column."""

    column: str
    seconds: int

    def start_of(self, epoch_seconds: Column) -> Column:
        """Floor epoch seconds to the start of the period. Also correct for times before 1970."""
        return F.try_subtract(epoch_seconds, F.pmod(epoch_seconds, F.lit(self.seconds)))

    def number(self, start: Column) -> Column:
        """Return the index, counted from the epoch, of the period that begins at ``start``."""
        return F.call_function("div", start, F.lit(self.seconds))

    def shifted(self, periods: Column | int) -> Column:
        """Return the start column shifted by ``periods``, or null on 64-bit overflow."""
        return F.try_add(
            F.col(self.column), F.lit(periods).cast("bigint") * self.seconds
        )


HOUR = Period("hour_start", 3600)
DAY = Period("day_start", 86400)


def epoch_seconds(timestamp_column: str) -> Column:
    """Convert a timestamp column to epoch seconds, flooring fractional seconds."""
    return F.col(timestamp_column).cast("bigint")


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(
        DAY.number(DAY.start_of(epoch_seconds(timestamp_column))).cast("int")
    )
