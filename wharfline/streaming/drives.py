"""Maintain the current state of each disk drive from a stream of daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    floor,
    max_by,
    struct,
    unix_date,
    when,
)

from wharfline.operators.joins import lookup_join
from wharfline.sinks.batch_store import BatchStore, UpsertTable
from wharfline.sources.tables import stream_table
from wharfline.storage import get_state_folder
from wharfline.streaming.runner import BATCH_BYTES, write_stream_to_store

STATE_SCHEMA = """
    serial_number string, first_date date, last_date date, days_reported int, failed_on date,
    model string, capacity_bytes bigint"""
DRIVE_KEY = ["serial_number"]
SPAN_KEY = [*DRIVE_KEY, "span"]


def aggregate_drive_spans(reports_df: DataFrame) -> DataFrame:
    """Aggregate reports into one fixed-size state row per drive and 64-day ``span``.

    Every aggregate is order-independent and idempotent, so late and duplicate reports need no
    special handling. Distinct report dates are counted with a bitmap of one bit per day.
    """
    report_date = col("report_date")
    latest_report = F.max(struct(report_date, "capacity_bytes", "model"))
    day_bitmap = expr("bit_or(shiftleft(1L, pmod(unix_date(report_date), 64)))")
    return (
        reports_df.filter(report_date.isNotNull() & (col("serial_number") != ""))
        .groupBy("serial_number", floor(unix_date(report_date) / 64).alias("span"))
        .agg(
            F.min(report_date).alias("first_date"),
            F.max(report_date).alias("last_date"),
            bit_count(day_bitmap).alias("days_reported"),
            F.min(when(col("failure") == 1, report_date)).alias("failed_on"),
            latest_report["model"].alias("model"),
            latest_report["capacity_bytes"].alias("capacity_bytes"),
        )
    )


def aggregate_drive_state(spans_df: DataFrame) -> DataFrame:
    """Roll up spans into each drive's date coverage, first failure, latest model and capacity."""
    return spans_df.groupBy(DRIVE_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days_reported").cast("int").alias("days_reported"),
        F.min("failed_on").alias("failed_on"),
        max_by("model", "span").alias("model"),
        max_by("capacity_bytes", "span").alias("capacity_bytes"),
    )


def open_drive_state_store(spark: SparkSession, store_dir: str) -> BatchStore:
    """Open the `stream_drive_state` store: upsert tables ``drives`` and intermediate ``spans``."""
    spans_table = UpsertTable(f"{STATE_SCHEMA}, span bigint", SPAN_KEY)
    return BatchStore(
        spark,
        store_dir,
        {"drives": UpsertTable(STATE_SCHEMA, DRIVE_KEY), "spans": spans_table},
    )


def stream_drive_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain one row per drive, upserting only the drives present in each micro-batch.

    A late-arriving older report extends the drive's history but never overwrites its current model
    and capacity.
    """
    store = open_drive_state_store(
        spark, get_state_folder(spark, "stream_drive_state", output_dir)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = store.write(batch_id, "spans", batch_df)
        existing_df = lookup_join(
            store.read("spans"), updates_df.select(DRIVE_KEY), DRIVE_KEY, "left_semi"
        )
        merged_df = updates_df.unionByName(
            existing_df.join(updates_df, SPAN_KEY, "left_anti")
        )
        store.write(batch_id, "drives", aggregate_drive_state(merged_df))

    spans_df = aggregate_drive_spans(
        stream_table(spark, data_dir, "drive_stats", batch_bytes)
    )
    write_stream_to_store(spans_df, store, write_batch, "update")
    return store.read("drives")
