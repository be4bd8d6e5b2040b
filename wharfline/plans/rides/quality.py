"""Data quality expectations and alerts for rides."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, to_date, when

from wharfline.concurrency import run_concurrently
from wharfline.operators.expectations import Expectation, summarize, validate
from wharfline.operators.sketches import estimate_distinct_values
from wharfline.plans.rides.durations import daily_totals
from wharfline.plans.rides.records import (
    read_rides,
    ride_csv_typed_scan,
    same_day_flag,
    with_date_and_duration,
)
from wharfline.sinks.reports import write_json, write_parquet, write_single_csv
from wharfline.sources.tables import read_table
from wharfline.storage import checkpointed, get_job_folder

logger = logging.getLogger(__name__)

HAS_ID = Expectation("ride_id_not_null", "not_null", ["ride_id"])
STARTS_IN_AREA = Expectation(
    "start_lat_between", "between", ["start_lat"], {"low": 40, "high": 45}
)
STARTS_BEFORE_END = Expectation(
    "start_before_end", "pair_in_order", ["started_at", "ended_at"], {"strict": True}
)
WITHIN_A_DAY = Expectation(
    "same_day_not_in_set",
    "not_in_set",
    ["same_day"],
    {"values": [0]},
    recommendation="look for abnormal durations, which the overlong_rides job lists.",
)
RIDE_SUITE = (HAS_ID, STARTS_IN_AREA, STARTS_BEFORE_END, WITHIN_A_DAY)


def with_same_day(rides: DataFrame) -> DataFrame:
    """Add ``same_day``: 0 if the duration exceeds 24 hours, null if it is null, otherwise 1."""
    flag = when(isnotnull("duration_seconds"), same_day_flag("duration_seconds"))
    return rides.withColumn("same_day", flag)


def ride_expectation_report(
    spark: SparkSession, data_dir: str, suite: tuple[Expectation, ...] = RIDE_SUITE
) -> DataFrame:
    """Validate the rides against an expectation suite in one scan and report each result.

    A row is ``evaluated`` unless it is missing a value the check requires. A failed check does not
    stop the others.
    """
    return validate(with_same_day(read_rides(spark, data_dir)), suite)


def ride_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each daily batch of rides and write its statistics and alert as a JSON line.

    A batch is all rides received on one date. One invalid ride fails a check for the whole batch.
    """
    folder = get_job_folder(spark, "ride_quality_alerts", data_dir, output_dir)
    rides = with_same_day(read_rides(spark, data_dir))
    batched_rides = rides.withColumn("delivery_date", to_date("received_at"))
    summary = checkpointed(summarize(batched_rides, RIDE_SUITE, by=["delivery_date"]))
    write_json(summary.drop("statistics_json"), folder)
    return summary.drop("alert")


def ride_quality_gate_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily duration totals from the ride CSV files and check that none exceeds 24 hours.

    The totals go to ``daily_parquet`` and ``daily_csv``, one file each. The statistics and the
    alert are logged and written to ``validation``. A failed check alerts but does not fail the job.
    """
    folder = get_job_folder(spark, "ride_quality_gate_job", data_dir, output_dir)
    totals = daily_totals(with_date_and_duration(ride_csv_typed_scan(spark, data_dir)))
    daily = checkpointed(
        totals.drop("ride_count").withColumn("date", col("date").cast("string"))
    )
    summary = summarize(daily, [WITHIN_A_DAY])
    result, *_ = run_concurrently(
        spark,
        summary.first,
        lambda: write_json(summary.drop("statistics_json"), f"{folder}/validation"),
        lambda: write_parquet(daily.coalesce(1), f"{folder}/daily_parquet"),
        lambda: write_single_csv(daily, f"{folder}/daily_csv"),
    )
    passed = result.unsuccessful == 0
    level = logging.INFO if passed else logging.WARNING
    logger.log(level, "%s\n%s", result.statistics_json, result.alert)
    return daily.withColumn("check_passed", lit(passed))


def approx_ride_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the raw ``rides`` table.

    The standard error is under one percent, and the values themselves are never shuffled.
    """
    return estimate_distinct_values(read_table(spark, data_dir, "rides"))
