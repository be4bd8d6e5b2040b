"""Drive failure analysis: annualized rates per model and a risk score from SMART counters."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    col,
    count,
    date_sub,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    pmod,
    unix_date,
    when,
)

from wharfline.operators.scoring import fit_naive_bayes
from wharfline.plans.drives.enrichment import extract_brand
from wharfline.sources.tables import read_table

# Reallocated sectors, power-on hours, read errors and pending sectors.
RISK_COUNTERS = ("smart_5_raw", "smart_9_raw", "smart_187_raw", "smart_197_raw")
# Counters are binned by bit length, which ranges from 0 to 63 for a bigint.
MAGNITUDES = 64


def drive_failure_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's capacity and annualized failure rate (failures per 100 drive-years).

    Reports are deduplicated per drive and day. Reports without a model, serial number or date
    are excluded.
    """
    reports = read_table(spark, data_dir, "drive_stats")
    valid_reports = reports.dropna(subset=["model", "serial_number", "report_date"])
    max_capacity = F.max("capacity_bytes").alias("capacity_bytes")
    # Encode days in 64-day bitmaps to deduplicate reports and shuffle fewer rows per drive.
    epoch_day = unix_date("report_date")
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(epoch_day, 64))
    bitmaps = valid_reports.groupBy(
        "model", "serial_number", floor(epoch_day / 64)
    ).agg(
        max_capacity,
        bit_or(day_bit).alias("reported"),
        bit_or(when(col("failure") == 1, day_bit).otherwise(0)).alias("failed"),
    )
    drives = bitmaps.groupBy("model", "serial_number").agg(
        max_capacity,
        F.sum(bit_count("reported")).alias("drive_days"),
        F.sum(bit_count("failed")).alias("failures"),
    )
    return drives.groupBy("model").agg(
        extract_brand("model").alias("brand"),
        max_capacity,
        count("*").alias("drives"),
        F.sum("drive_days").alias("drive_days"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") * 36500.0 / F.sum("drive_days")).alias(
            "annual_failure_percent"
        ),
    )


def drive_days(reports: DataFrame) -> DataFrame:
    """Aggregate to one row per drive and date, with a ``failed`` label and log2-binned counters.

    Null and negative counters are treated as zero.
    """
    key_cols = ["serial_number", "report_date"]

    def bin_counter(counter: str) -> Column:
        return (
            ceil(log2(greatest(F.max(counter), lit(0)) + 1.0))
            .cast("int")
            .alias(counter)
        )

    failed = bool_or(col("failure").eqNullSafe(1)).alias("failed")
    return (
        reports.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(failed, *map(bin_counter, RISK_COUNTERS))
    )


def drive_failure_risk_model(
    spark: SparkSession, data_dir: str, held_out_days: int = 5
) -> DataFrame:
    """Train a naive Bayes failure model on earlier drive-days and score the latest dates.

    ``risk`` ranks drives well but is not a calibrated probability: the error counters are
    correlated, while the model assumes they are independent.
    """
    reports = read_table(spark, data_dir, "drive_stats").filter(
        isnotnull("serial_number")
    )
    latest_date = reports.agg(F.max("report_date")).first()[0] or datetime.date.max
    is_held_out = col("report_date") > date_sub(lit(latest_date), held_out_days)
    training_set = drive_days(reports.filter(~is_held_out))
    risk = fit_naive_bayes(training_set, "failed", RISK_COUNTERS, MAGNITUDES)
    return (
        drive_days(reports.filter(is_held_out))
        .withColumn("risk", risk)
        .drop(*RISK_COUNTERS)
    )
