"""Tests that non-default job parameters change the results as documented."""

from datetime import date, datetime

from tests.support import assert_same_rows, write_tables
from wharfline import streaming
from wharfline.plans import ledger, rides, trips


def test_by_year_groups_by_year_and_month(spark, tmp_path):
    starts = [("2018", "Elm"), ("2019", "Oak"), ("2019", "Oak")]
    rows = [
        {"start_time": f"{y}-12-01 10:00:00", "from_station_name": name}
        for y, name in starts
    ]
    data_dir = write_tables(tmp_path, trips=rows)
    assert_same_rows(
        trips.top_start_station_per_month(spark, data_dir), [(12, "Oak", 2)]
    )
    by_year_df = trips.top_start_station_per_month(spark, data_dir, by_year=True)
    assert_same_rows(by_year_df, [(2018, 12, "Elm", 1), (2019, 12, "Oak", 2)])


def test_by_year_groups_by_iso_year_and_week(spark, tmp_path):
    days = ["2022-12-31", "2023-01-01", "2023-12-25"]
    data_dir = write_tables(
        tmp_path, rides=[{"started_at": f"{day} 10:00:00"} for day in days]
    )
    assert_same_rows(rides.weekly_ride_stats(spark, data_dir), [(3.0, 3, 3)])
    assert_same_rows(
        rides.weekly_ride_stats(spark, data_dir, by_year=True), [(1.5, 2, 1)]
    )


def test_date_windows_and_ages_use_reference_date(spark, tmp_path):
    starts = ["2020-02-15 23:59:59", "2020-02-16 00:00:00", "2020-03-02 00:00:00"]
    rows = [
        {"start_time": start, "birthyear": 2000, "tripduration": "60"}
        for start in starts
    ]
    data_dir = write_tables(tmp_path, trips=rows)
    windows_df = trips.station_trips_in_date_windows(
        spark, data_dir, today="2020-03-01", week=6
    )
    assert_same_rows(windows_df, [(None, 2, 1, 3)])
    assert (
        trips.longest_trip_per_age(spark, data_dir, today="2030-06-01").first().age
        == 30
    )


def test_filters_rides_by_day_span(spark, tmp_path):
    def make_ride(days):
        times = {
            "started_at": "2023-01-01 23:00:00",
            "ended_at": f"2023-01-0{days + 1} 01:00:00",
        }
        return {"ride_id": str(days), **times}

    data_dir = write_tables(tmp_path, rides=list(map(make_ride, range(4))))
    actual_df = rides.rides_with_day_span(spark, data_dir, days=2)
    assert_same_rows(actual_df.select("ride_id", "days_spanned"), [("2", 2)])


def test_lateness_hours_sets_late_data_threshold(spark, tmp_path):
    ride = {
        "ride_id": "r",
        "start_station_id": "s",
        "started_at": "2023-01-01 10:00:00",
    }
    rows = [ride | {"received_at": datetime(2023, 1, 1, hour)} for hour in (10, 11, 12)]
    hourly_df = streaming.stream_station_hourly_rides(
        spark, write_tables(tmp_path, rides=rows), lateness_hours=1
    )
    assert_same_rows(hourly_df, [("s", datetime(2023, 1, 1, 10), 1, 1)])


def test_upsert_marks_account_received_at_cutoff_as_inserted(spark, tmp_path):
    account = {
        "customer_id": 1,
        "join_date": "2020-02-29",
        "received_at": datetime(2022, 6, 1),
    }
    data_dir = write_tables(tmp_path, accounts=[account])
    merged_df = ledger.account_upsert(spark, data_dir, cutoff="2022-06-01")
    assert_same_rows(
        merged_df.select("join_date", "change"), [(date(2020, 2, 29), "inserted")]
    )
