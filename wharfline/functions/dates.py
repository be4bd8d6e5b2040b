"""Calendar arithmetic on dates and ``timestamp_ntz`` values."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_diff,
    date_sub,
    extract,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    to_date,
    weekday,
    when,
)

from wharfline.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
DAYS_PER_YEAR = 365.25


def date_literal(iso_date: str) -> Column:
    """Convert a ``yyyy-MM-dd`` job parameter to a date literal, failing fast if it is invalid."""
    return lit(datetime.date.fromisoformat(iso_date).isoformat()).cast("date")


def timestamp_literal(iso_timestamp: str) -> Column:
    """Convert an ISO 8601 job parameter to ``timestamp_ntz``. The time defaults to midnight."""
    return lit(datetime.datetime.fromisoformat(iso_timestamp).isoformat()).cast(
        "timestamp_ntz"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from `start` to `end`, unaffected by DST in the session time zone."""
    return (as_column(end) - as_column(start)).cast("bigint")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour without ``date_trunc``'s session time zone conversion."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing `date`."""
    return date_sub(date, weekday(date))


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO 8601 week-numbering year of `date`."""
    return extract(lit("YEAROFWEEK"), date)


def age_on(date: Column, birth_year: ColumnOrName) -> Column:
    """Return whole years from 1 January of `birth_year` to `date`; null unless it has 4 digits."""
    year = as_column(birth_year)
    birth_date = make_date(when(year.between(1000, 9999), year), lit(1), lit(1))
    return floor(date_diff(date, birth_date) / DAYS_PER_YEAR).cast("int")
