"""Streaming jobs for daily ride totals, ride validation and hourly ride counts.

Rides can arrive weeks late and must not be dropped, so none of these jobs uses a watermark.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from wharfline.concurrency import run_concurrently
from wharfline.functions.dates import hour_start
from wharfline.functions.verdicts import first_failed_rule
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides import quality
from wharfline.plans.rides.durations import daily_totals
from wharfline.plans.rides.records import (
    TYPED_RIDE_SCHEMA,
    with_date_and_duration,
    with_typed_times,
)
from wharfline.sinks.batch_store import (
    AppendTable,
    BatchStore,
    OverwriteTable,
    UpsertTable,
)
from wharfline.sources.tables import SCHEMAS, stream_table
from wharfline.storage import materialize_with_metrics, get_state_folder
from wharfline.streaming.runner import BATCH_BYTES, write_stream_to_store

STATION_HOUR_KEY = ["start_station_id", "hour_start"]
# The state stays small: one row per calendar day, regardless of ride volume.
DAILY_STATE_PARTITIONS = 4


def open_daily_totals_store(spark: SparkSession, store_dir: str) -> BatchStore:
    """Open the `stream_daily_ride_totals` store; every batch overwrites its ``daily`` table."""
    schema = "date date, ride_count bigint, total_duration_seconds bigint, same_day int"
    return BatchStore(spark, store_dir, {"daily": OverwriteTable(schema)})


def stream_daily_ride_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each day's ride count, total ride duration and ``same_day`` flag.

    Late rides count toward their start date. The flag is 0 when the total exceeds 24 hours.
    """
    store = open_daily_totals_store(
        spark, get_state_folder(spark, "stream_daily_ride_totals", output_dir)
    )
    rides_df = with_typed_times(stream_table(spark, data_dir, "rides", batch_bytes))
    totals_df = daily_totals(with_date_and_duration(rides_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write(batch_id, "daily", batch_df)

    write_stream_to_store(
        totals_df, store, write_batch, "complete", DAILY_STATE_PARTITIONS
    )
    return store.read("daily")


def ride_validation_status() -> Column:
    """Return a ride's first failed rule, or ``accepted``. Requires typed times and ``same_day``."""
    rules = {
        "null_id": ~quality.HAS_ID.met(),
        "bad_time": isnull("duration_seconds"),
        "bad_latitude": ~quality.STARTS_IN_AREA.met(),
        "not_in_order": ~quality.STARTS_BEFORE_END.met(),
        "over_24_hours": ~quality.WITHIN_A_DAY.met(),
    }
    return first_failed_rule(rules, otherwise="accepted")


def open_validated_ride_store(spark: SparkSession, store_dir: str) -> BatchStore:
    """Open the `stream_ride_validation` store: append-only ``accepted`` and ``quarantine``."""
    tables = {
        "accepted": AppendTable(TYPED_RIDE_SCHEMA),
        "quarantine": AppendTable(f"{SCHEMAS['rides']}, verdict string"),
    }
    return BatchStore(spark, store_dir, tables)


def stream_ride_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append valid rides to a typed table and invalid rides, unchanged, to a quarantine table.

    Returns row counts across both tables, grouped by delivery date and validation status.
    """
    store = open_validated_ride_store(
        spark, get_state_folder(spark, "stream_ride_validation", output_dir)
    )

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        rides_df = with_date_and_duration(
            with_typed_times(raw_df.withColumn("raw", struct("*")))
        )
        validated_df = quality.with_same_day(rides_df).withColumn(
            "verdict", ride_validation_status()
        )
        is_accepted = col("verdict") == "accepted"
        rejected_df = filter_without_pushdown(validated_df, ~is_accepted).select(
            "raw.*", "verdict"
        )
        run_concurrently(
            spark,
            lambda: store.write(
                batch_id, "accepted", filter_without_pushdown(validated_df, is_accepted)
            ),
            lambda: store.write(batch_id, "quarantine", rejected_df),
        )

    write_stream_to_store(
        stream_table(spark, data_dir, "rides", batch_bytes), store, write_batch
    )
    accepted_df = store.read("accepted").select(
        "received_at", lit("accepted").alias("verdict")
    )
    return (
        accepted_df.union(store.read("quarantine").select(*accepted_df.columns))
        .groupBy(to_date("received_at").alias("delivery_date"), "verdict")
        .agg(count("*").alias("row_count"))
    )


def open_hourly_ride_store(spark: SparkSession, store_dir: str) -> BatchStore:
    """Open the `stream_station_hourly_rides` store.

    ``hourly`` holds the upserted totals and ``counted`` holds the deduplication state.
    """
    key_schema = "start_station_id string, hour_start timestamp_ntz"
    counted_schema = f"{key_schema}, ride_id string, late_rows bigint, started_date date, started_month date"
    tables = {
        "hourly": UpsertTable(
            f"{key_schema}, rides bigint, late_rows bigint", STATION_HOUR_KEY
        ),
        "counted": AppendTable(counted_schema, partition_by=["started_month"]),
    }
    return BatchStore(spark, store_dir, tables)


def stream_station_hourly_rides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    lateness_hours: int = 24,
) -> DataFrame:
    """Count distinct on-time rides per station and hour, with a separate count of late rows.

    A row is late if it was received more than `lateness_hours` after the ride started. Previously
    counted ride IDs are stored in a table (partitioned by month, sorted by date) rather than in
    memory. Each micro-batch reads that table only for the dates on which it has on-time rides.
    """
    store_dir = get_state_folder(spark, "stream_station_hourly_rides", output_dir)
    store = open_hourly_ride_store(spark, store_dir)
    started_date = col("started_date")

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        arrivals_df = _deduplicate_arrivals(raw_df, lateness_hours).withColumn(
            "started_month", trunc(started_date, "month")
        )
        if store.batches:
            # Safe to collect: the set has at most one entry per calendar day.
            arrivals_df, metrics = materialize_with_metrics(
                arrivals_df, days=collect_set(unix_date(started_date))
            )
            batch_dates = [
                date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in metrics["days"]
            ]
            partition_filter = col("started_month").isin(
                list({d.replace(day=1) for d in batch_dates})
            )
            counted_df = store.read("counted").filter(
                partition_filter & started_date.isin(batch_dates)
            )
            arrivals_df = arrivals_df.join(
                counted_df, [*STATION_HOUR_KEY, "ride_id"], "left_anti"
            )
        new_df = store.write(
            batch_id,
            "counted",
            arrivals_df.sortWithinPartitions("started_month", started_date),
        )
        store.write(
            batch_id,
            "hourly",
            _increment_hourly_counts(store.read("hourly", needed=new_df), new_df),
        )

    write_stream_to_store(
        stream_table(spark, data_dir, "rides", batch_bytes), store, write_batch
    )
    return store.read("hourly")


def _deduplicate_arrivals(raw_df: DataFrame, lateness_hours: int) -> DataFrame:
    """Deduplicate on-time rides and count late rows per station and hour.

    Each late count is returned as a single row with a null ``ride_id`` and ``started_date``.
    """
    rides_df = with_typed_times(raw_df.dropna(subset=["ride_id", "start_station_id"]))
    deadline = col("started_at") + make_dt_interval(hours=lit(lateness_hours))
    is_late = col("received_at") > deadline
    return (
        filter_without_pushdown(rides_df, isnotnull("started_at"))
        .groupBy(
            "start_station_id",
            hour_start("started_at").alias("hour_start"),
            when(~is_late, col("ride_id")).alias("ride_id"),
        )
        .agg(count_if(is_late).alias("late_rows"))
        .withColumn("started_date", when(isnotnull("ride_id"), to_date("hour_start")))
    )


def _increment_hourly_counts(
    hourly_df: DataFrame, new_arrivals_df: DataFrame
) -> DataFrame:
    """Add `new_arrivals_df` to the hourly totals, returning only the affected station-hours."""
    increments_df = new_arrivals_df.groupBy(*STATION_HOUR_KEY).agg(
        count("ride_id").alias("more_rides"), F.sum("late_rows").alias("more_late_rows")
    )
    return increments_df.join(hourly_df, STATION_HOUR_KEY, "left").select(
        *STATION_HOUR_KEY,
        (zeroifnull("rides") + col("more_rides")).alias("rides"),
        (zeroifnull("late_rows") + col("more_late_rows")).alias("late_rows"),
    )
