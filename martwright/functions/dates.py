"""Date and time arithmetic. Timestamps are timezone-naive and interpreted as UTC."""

import calendar
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_TIME = datetime(9999, 12, 31)


def instant(moment: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, independent of the system time zone. A date is treated as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def is_in_period(column: str, start: date | datetime, end: date | datetime) -> Column:
    """Check whether a timestamp is between `start` (inclusive) and `end` (exclusive)."""
    return (F.col(column) >= instant(start)) & (F.col(column) < instant(end))


def to_epoch_minutes(column: str) -> Column:
    """Return whole minutes since the Unix epoch. Differences count minute boundaries crossed, not elapsed time."""
    return F.floor(F.unix_seconds(F.col(column).cast("timestamp")) / 60)


def subtract_months(moment: datetime, months: int) -> datetime:
    """Subtract calendar months, clamping the day to the end of a shorter month."""
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def ceil_to_date(moment: datetime) -> date:
    """Round `moment` up to a date. A timestamp at exactly midnight keeps its date."""
    return date.fromordinal(moment.toordinal() + (moment.time() != time.min))
