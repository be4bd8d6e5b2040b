"""Period-over-period comparisons for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import date_diff, lag, weekday, when


def lag_one_week(
    value_col: str, date_col: str, series_cols: Sequence[str] = ()
) -> Column:
    """Return `value_col` from exactly seven days earlier, or null if that date has no row.

    Expects one row per series and date. Each window partition holds one weekday of one series, at
    most 53 rows a year. Unlike a self-join, this does not compute the input twice.
    """
    weekday_window = Window.partitionBy(*series_cols, weekday(date_col)).orderBy(
        date_col
    )
    has_previous_week = date_diff(date_col, lag(date_col).over(weekday_window)) == 7
    return when(has_previous_week, lag(value_col).over(weekday_window))
