"""Incremental jobs recover from a failure at any commit without ingesting data twice."""

import random
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from tests.support import assert_same_rows, read_table_rows, write_tables, build_zip
from wharfline import streaming
from wharfline.plans import ledger, rides
from wharfline.plans.ledger import deliveries
from wharfline.plans.rides import merge
from wharfline.sinks import batch_store
from wharfline.sinks.batch_store import (
    AppendTable,
    BatchStore,
    OverwriteTable,
    UpsertTable,
)
from wharfline.sources.tables import read_table
from wharfline.streaming.archives import read_feed_table, open_ingest_store
from wharfline.streaming.rides import open_validated_ride_store

STREAMING_JOB_SOURCES = {
    streaming.stream_daily_ride_totals: "rides",
    streaming.stream_ride_validation: "rides",
    streaming.stream_station_hourly_rides: "rides",
    streaming.stream_drive_state: "drive_stats",
    streaming.stream_archive_ingest: "zip_archives",
}


@contextmanager
def stopped_at(stop, committed=False):
    """Inject and expect a failure just before batch `stop` commits, or after if `committed`."""
    original_commit = BatchStore.commit

    def failing_commit(store, batch):
        if batch != stop or committed:
            original_commit(store, batch)
        if batch == stop:
            raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(BatchStore, "commit", failing_commit)
        yield


def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    store = open_validated_ride_store(spark, str(tmp_path / "stream_ride_validation"))
    store.commit(0)
    with pytest.raises(RuntimeError, match="progress"):
        streaming.stream_ride_validation(spark, awkward_dir, str(tmp_path))


def test_failed_upsert_preserves_existing_accounts(spark, awkward_dir, tmp_path):
    with stopped_at(1):
        ledger.account_upsert(spark, awkward_dir, str(tmp_path))
    accounts_df = deliveries.open_account_store(
        spark, str(tmp_path / "account_upsert")
    ).read("accounts")
    assert max(row.received_at for row in accounts_df.collect()) < datetime(2022, 7, 1)


def test_upsert_rerun_matches_fresh_run(spark, tmp_path):
    def write_and_upsert(*rows):
        columns = ("customer_id", "first_name", "received_at")
        data_dir = write_tables(
            tmp_path, accounts=[dict(zip(columns, row)) for row in rows]
        )
        result_df = ledger.account_upsert(spark, data_dir, str(tmp_path))
        return result_df.select("customer_id", "first_name", "change")

    may, june, july, august = (datetime(2022, month, 1) for month in range(5, 9))
    write_and_upsert((1, "a", may), (2, "a", july), (3, "b", july), (4, "a", july))
    rerun_df = write_and_upsert(
        (1, "b", june), (2, "b", august), (3, "a", july), (4, "b", may)
    )
    expected = [
        (1, "b", "kept"),
        (2, "b", "inserted"),
        (3, "a", "inserted"),
        (4, "a", "updated"),
    ]
    assert_same_rows(rerun_df, expected)


def test_incremental_run_merges_newly_arrived_rides(spark, tmp_path):
    def write_and_merge(started_at, received_at):
        ride = {"ride_id": "r", "started_at": started_at, "received_at": received_at}
        data_dir = write_tables(tmp_path, rides=[ride])
        return rides.ride_merge_and_daily_refresh(
            spark, data_dir, str(tmp_path), cutoffs=[]
        )

    write_and_merge("2023-01-01 10:00:00", datetime(2023, 1, 1))
    corrected_df = write_and_merge("2023-01-02 10:00:00", datetime(2023, 1, 5))
    assert [row[:2] for row in corrected_df.collect()] == [(date(2023, 1, 2), 1)]


def test_backfills_and_changed_cutoffs_lose_no_rides(spark, tmp_path):
    def write_and_merge(month, **options):
        ride = {"ride_id": f"r{month}", "received_at": datetime(2023, month, 2)}
        data_dir = write_tables(tmp_path, rides=[ride])
        return rides.ride_merge_and_daily_refresh(
            spark, data_dir, str(tmp_path), **options
        )

    with stopped_at(1):
        write_and_merge(8)
    assert write_and_merge(3, cutoffs=["2023-12-01"]).first().ride_count == 2
    assert write_and_merge(4, cutoffs=["2023-12-01"]).first().ride_count == 3


def test_restarted_ride_merge_skips_committed_batches(spark, awkward_dir, tmp_path):
    with stopped_at(2):
        rides.ride_merge_and_daily_refresh(spark, awkward_dir, str(tmp_path))
    rides.ride_merge_and_daily_refresh(spark, awkward_dir, str(tmp_path))
    assert merge.open_ride_store(
        spark, f"{tmp_path}/ride_merge_and_daily_refresh"
    ).batches == [0, 1, 2]


def test_compaction_preserves_rows_and_reads_skip_obsolete_folders(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(batch_store, "MAX_CHANGE_BATCHES", 2)
    schema = "id bigint, version int"
    tables = {
        "all": AppendTable(schema),
        "last": OverwriteTable(schema),
        "keyed": UpsertTable(schema, ["id"]),
    }
    store = BatchStore(spark, str(tmp_path), tables)
    for batch in range(4):
        for name in tables:
            store.write(
                batch,
                name,
                spark.range(batch, 5).selectExpr("id", f"{batch} AS version"),
            )
        store.commit(batch)
    assert (tmp_path / "keyed.merged").exists()
    assert_same_rows(store.read("keyed"), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert_same_rows(store.read("last"), [(3, 3), (4, 3)])
    assert store.read("all").count() == 14

    obsolete = store.obsolete_folders()
    assert obsolete == [
        f"{tmp_path}/{t}/batch={n}" for t in ("last", "keyed") for n in range(3)
    ]
    active_files = [file for name in tables for file in store.read(name).inputFiles()]
    assert not any(folder in file for folder in obsolete for file in active_files)
    with pytest.raises(ValueError, match="already past"):
        store.write(3, "keyed", store.read("keyed"))


def test_quarantined_rides_are_stored_unchanged(spark, tmp_path):
    common_fields = {
        "received_at": datetime(2023, 1, 1),
        "ended_at": "2023-01-01 10:05:00",
    }
    valid_ride = {"ride_id": "a", "started_at": "2023-01-01 10:00:00", **common_fields}
    invalid_ride = {"ride_id": "b", "started_at": "ten", **common_fields}
    data_dir = write_tables(tmp_path, rides=[valid_ride, invalid_ride])
    streaming.stream_ride_validation(spark, data_dir, str(tmp_path))
    store = open_validated_ride_store(spark, str(tmp_path / "stream_ride_validation"))
    assert store.read("accepted").first().started_at == datetime(2023, 1, 1, 10)
    rejected_row = read_table_rows(data_dir, "rides")[1] | {"verdict": "bad_time"}
    assert [row.asDict() for row in store.read("quarantine").collect()] == [
        rejected_row
    ]


def test_feed_table_row_counts_match_ingest_log(spark, awkward_dir, tmp_path):
    log = streaming.stream_archive_ingest(spark, awkward_dir, str(tmp_path)).collect()
    store = open_ingest_store(spark, str(tmp_path / "stream_archive_ingest"))
    for feed in ("trips", "drives", "weather"):
        logged_counts = [
            (row.url, row.records) for row in log if row.feed == feed and row.records
        ]
        assert_same_rows(
            read_feed_table(store, feed).groupBy("url").count(), logged_counts
        )


def test_ingest_separates_unknown_feeds_and_preserves_extra_fields(spark, tmp_path):
    members = {
        "tides": 'a,b\n"a,b"\n"a","b"\n',
        "winds": "a,a\n1,2,3\n",
        "trips": "gender\nx,y\n",
    }
    rows = [
        (feed, feed, 200, None, build_zip(("m.csv", text)))
        for feed, text in members.items()
    ]
    streaming.stream_archive_ingest(
        spark, write_tables(tmp_path, zip_archives=rows), str(tmp_path)
    )
    store = open_ingest_store(spark, str(tmp_path / "stream_archive_ingest"))
    extra_fields = [
        [row.other_columns for row in read_feed_table(store, feed).collect()]
        for feed in members
    ]
    assert extra_fields == [
        ['{"a":"a,b","b":null}'],
        ['{"a":"1","a#2":"2","#3":"3"}'],
        ['{"#2":"y"}'],
    ]
