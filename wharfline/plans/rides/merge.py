"""Upserts of late-arriving and corrected rides, with an incrementally refreshed daily report."""

import hashlib
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, lit, when, zeroifnull

from wharfline.functions.dates import timestamp_literal
from wharfline.operators.merging import filter_newer_rows
from wharfline.operators.partitioning import estimate_size_bytes
from wharfline.operators.ranking import first_per_group
from wharfline.operators.shaping import union_all
from wharfline.plans.rides.records import (
    RIDE_TYPES,
    TYPED_RIDE_SCHEMA,
    with_date_and_duration,
    with_typed_times,
)
from wharfline.sinks.batch_store import BatchStore, OverwriteTable, UpsertTable
from wharfline.sources.tables import read_table
from wharfline.storage import get_state_folder

DAILY_SCHEMA = (
    "started_date date, ride_count bigint, timed_rides bigint, seconds bigint"
)
PROGRESS_SCHEMA = "run string, loads_done int"
MERGE_KEY = ["ride_id"]
# Deduplication keeps the latest row per ride, ordered by these columns.
VERSION_COLUMNS = ["received_at", "started_at", "ended_at"]


def open_ride_store(spark: SparkSession, folder: str) -> BatchStore:
    """Open the store that holds the ``rides`` upsert table and the ``daily`` aggregates.

    An updated ride keeps its previous timestamps in ``replaced``. The single-row ``progress``
    table records which run wrote the last batch and how many loads it had completed.
    """
    version_fields = ", ".join(f"{name}: timestamp_ntz" for name in VERSION_COLUMNS)
    rides = UpsertTable(
        f"{TYPED_RIDE_SCHEMA}, replaced struct<{version_fields}>", MERGE_KEY
    )
    reports = {
        "daily": OverwriteTable(DAILY_SCHEMA),
        "progress": OverwriteTable(PROGRESS_SCHEMA),
    }
    return BatchStore(spark, folder, {"rides": rides, **reports})


def merge_rides(
    store: BatchStore, raw: DataFrame, run_id: str = "", loads_done: int = 0
) -> None:
    """Upsert one load of raw rides, committing the table and its report in the same batch.

    Only new rides and newer versions are written. The report is updated with their deltas against
    the rows they replace, so the refresh reads only the rides in this batch.
    """
    order_by = [
        desc_nulls_last(name) for name in dict.fromkeys([*VERSION_COLUMNS, *RIDE_TYPES])
    ]
    source = with_typed_times(raw.dropna(subset=MERGE_KEY))
    target = store.read("rides", needed=source)
    upserts = filter_newer_rows(
        first_per_group(source, MERGE_KEY, order_by), target, MERGE_KEY, VERSION_COLUMNS
    )

    batch_id = store.next_batch
    written = store.write(batch_id, "rides", upserts)
    replaced = written.filter(isnotnull("replaced")).select("replaced.*")
    combined = union_all(
        [store.read("daily"), _daily_deltas(written, 1), _daily_deltas(replaced, -1)]
    )
    daily = combined.groupBy("started_date").sum().toDF(*combined.columns)
    store.write(batch_id, "daily", daily.filter(col("ride_count") > 0))
    progress = {"run": lit(run_id), "loads_done": lit(loads_done)}
    store.write(
        batch_id,
        "progress",
        store.spark.range(1, numPartitions=1).withColumns(progress),
    )
    store.commit(batch_id)


def daily_report(store: BatchStore) -> DataFrame:
    """Return the stored ride count and total duration per start date.

    The total is null if no ride on that date has a duration.
    """
    total = when(col("timed_rides") > 0, col("seconds")).alias("total_duration_seconds")
    return store.read("daily").select("started_date", "ride_count", total)


def ride_merge_and_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2023-07-01", "2023-10-01"),
) -> DataFrame:
    """Split the rides into loads by ``received_at``, merge each, and return the daily report.

    The latest received row is kept per ride ID, so a correction can move a ride to another date.
    Given the same `output_dir`, `cutoffs` and input files, an interrupted run resumes from the
    first uncommitted load. Any other run applies all loads, so it picks up arbitrarily late rows.
    """
    store = open_ride_store(
        spark, get_state_folder(spark, "ride_merge_and_daily_refresh", output_dir)
    )
    rides = read_table(spark, data_dir, "rides")
    cutoff_predicates = [
        col("received_at") >= timestamp_literal(cutoff) for cutoff in sorted(cutoffs)
    ]
    loads = list(itertools.pairwise([lit(True), *cutoff_predicates, lit(False)]))
    inputs = (sorted(cutoffs), sorted(rides.inputFiles()), estimate_size_bytes(rides))
    run_id = hashlib.sha256(repr(inputs).encode()).hexdigest()
    progress = store.read("progress").first()
    loads_done = (
        progress.loads_done
        if progress and progress.run == run_id and progress.loads_done < len(loads)
        else 0
    )
    for load_number, (reached_start, reached_end) in enumerate(
        loads[loads_done:], start=loads_done + 1
    ):
        merge_rides(
            store, rides.filter(reached_start & ~reached_end), run_id, load_number
        )
    return daily_report(store)


def _daily_deltas(rides: DataFrame, sign: int) -> DataFrame:
    """Return each ride's delta to the daily aggregates; a `sign` of -1 retracts the ride."""
    return with_date_and_duration(rides).select(
        "started_date",
        lit(sign).alias("ride_count"),
        (isnotnull("duration_seconds").cast("int") * sign).alias("timed_rides"),
        (zeroifnull("duration_seconds") * sign).alias("seconds"),
    )
