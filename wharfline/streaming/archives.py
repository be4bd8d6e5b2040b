"""Exactly-once streaming ingestion of downloaded zip archives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, size, when

from wharfline.concurrency import run_concurrently
from wharfline.plans.drives.enrichment import ZIPPED_TYPES
from wharfline.plans.rides.records import RIDE_TYPES
from wharfline.sinks.batch_store import AppendTable, BatchStore
from wharfline.sources.archives import csv_blocks, csv_records, only_records
from wharfline.sources.tables import column_types, stream_table
from wharfline.storage import staged, get_state_folder
from wharfline.streaming.runner import BATCH_BYTES, write_stream_to_store

# Columns of each feed's table, stored as strings so ingestion is lossless. Each undeclared feed
# gets its own partition of the "other" table, with all of its values in ``other_columns``.
FEED_COLUMNS = {
    "trips": [*column_types("trips"), *RIDE_TYPES],
    "drives": [*ZIPPED_TYPES],
    "other": [],
}
LOG_SCHEMA = "url string, feed string, outcome string, members int, records bigint"


def open_ingest_store(spark: SparkSession, store_dir: str) -> BatchStore:
    """Open the `stream_archive_ingest` store: append-only feed tables and the ingest ``log``."""
    tables = {"log": AppendTable(LOG_SCHEMA)}
    for feed, columns in FEED_COLUMNS.items():
        columns_ddl = ", ".join(
            f"{name} string" for name in (*columns, "other_columns")
        )
        schema = (
            f"url string, member string, record_no bigint, {columns_ddl}, feed string"
        )
        tables[feed] = AppendTable(
            schema, partition_by=["feed"] if feed == "other" else []
        )
    return BatchStore(spark, store_dir, tables)


def read_feed_table(store: BatchStore, feed: str) -> DataFrame:
    """Read the records of a declared or undeclared feed without scanning other feeds' files."""
    return store.read(feed if feed in FEED_COLUMNS else "other").filter(
        col("feed") == feed
    )


def build_ingest_log(blocks_df: DataFrame) -> DataFrame:
    """Return the ingest outcome, member count and record count for each archive."""
    outcome = coalesce("problem", lit("ingested")).alias("outcome")
    return blocks_df.groupBy("url", "feed", outcome).agg(
        count_if(col("first_record_no") == 1).cast("int").alias("members"),
        F.sum(size("records")).alias("records"),
    )


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the records of every new archive to its feed's table, and return the ingest log.

    Records and log entries are committed atomically. An invalid archive produces only a log entry.
    """
    store = open_ingest_store(
        spark, get_state_folder(spark, "stream_archive_ingest", output_dir)
    )
    feed_col = col("feed")
    target_table = when(feed_col.isin(*FEED_COLUMNS), feed_col).otherwise("other")

    def write_batch(archives_df: DataFrame, batch_id: int) -> None:
        lineage_columns = ["url", "feed"]
        extracted_df = csv_blocks(archives_df, keep=lineage_columns).withColumn(
            "table", target_table
        )
        blocks_df = staged(extracted_df, partition_by=["table"])

        def append_records(table_name: str) -> None:
            types = dict.fromkeys(FEED_COLUMNS[table_name], "string")
            records_df = csv_records(
                blocks_df.filter(col("table") == table_name),
                types,
                keep=lineage_columns,
            )
            store.write(batch_id, table_name, only_records(records_df))

        write_log = partial(store.write, batch_id, "log", build_ingest_log(blocks_df))
        run_concurrently(
            spark, write_log, *(partial(append_records, name) for name in FEED_COLUMNS)
        )

    write_stream_to_store(
        stream_table(spark, data_dir, "zip_archives", batch_bytes), store, write_batch
    )
    return store.read("log")
