"""Reader for bike trips in the legacy schema, with the derived columns shared by all reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from wharfline.functions.parsing import parse_grouped_decimal, parse_timestamp
from wharfline.sources.tables import read_table


def prepare_trips(raw: DataFrame) -> DataFrame:
    """Add the start ``date`` and ``trip_duration`` in seconds; malformed values become null."""
    return raw.withColumns(
        {
            "date": to_date(parse_timestamp("start_time")),
            "trip_duration": parse_grouped_decimal("tripduration"),
        }
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``trips`` table with the parsed start date and duration."""
    return prepare_trips(read_table(spark, data_dir, "trips"))
