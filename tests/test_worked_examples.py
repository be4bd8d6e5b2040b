"""Small examples for each kind of table, with hand-computed results. All data is synthetic."""

import json
from datetime import date, datetime

from tests.support import assert_same_rows, write_tables
from wharfline import streaming
from wharfline.plans import (
    catalog,
    climate,
    drives,
    ledger,
    listings,
    rides,
    trips,
    vehicles,
)

PAGE_URL = "https://a.example.org/"
NESTED_LISTING = (
    "<table><tr><th>Name</th><th>Time</th></tr>"
    '<tr><td><a href="a.csv">a</a><table><tr><th>in</th></tr></table></td>'
    "<td>2024-01-19 10:27</td></tr>"
    '<tr><td><a href="b.csv" title="<td>">b</a><td>later</table>'
)


def test_nested_html_table_does_not_close_parent_row(spark, tmp_path):
    data_dir = write_tables(tmp_path, index_pages=[(PAGE_URL, NESTED_LISTING)])
    assert_same_rows(
        listings.html_table_rows(spark, data_dir).drop("page_url"),
        [
            (2, 1, "Name", "ain"),
            (2, 2, "Time", "in"),
            (2, 3, "in", "2024-01-19 10:27"),
            (3, 1, "Name", "in"),
            (4, 1, "Name", "b"),
            (4, 2, "Time", "later"),
        ],
    )
    listing_df = listings.index_listing_rows(spark, data_dir).select(
        "row_no", "href", "selected"
    )
    assert_same_rows(listing_df, [(2, "a.csv", True), (4, "b.csv", False)])


def test_unclosed_anchor_closes_with_parent_element(spark, tmp_path):
    html = '<ul><li><a href="a.csv"><b>a</b><br>.csv</li></ul><p>footer</p>'
    data_dir = write_tables(tmp_path, index_pages=[(PAGE_URL, html)], pages=[])
    assert_same_rows(
        listings.page_link_list(spark, data_dir).select("filename"), [("a.csv",)]
    )


def test_oversized_html_entity_does_not_break_parsing(spark, tmp_path):
    html = f'<a href="&#{"9" * 5000};&#{"0" * 5000}65;.csv">&#{"9" * 5000};</a>'
    data_dir = write_tables(tmp_path, index_pages=[(PAGE_URL, html)], pages=[])
    links_df = listings.page_link_list(spark, data_dir).select("filename", "href")
    assert_same_rows(
        links_df, [("\N{REPLACEMENT CHARACTER}", "\N{REPLACEMENT CHARACTER}A.csv")]
    )


def test_loads_linked_climate_files_once_and_reports_skipped_files(spark, tmp_path):
    html = "".join(
        f'<a href="{name}.csv"></a>' for name in ("a", "./a", "gone", "failed")
    )
    body = b"DATE,STATION,HourlyWindSpeed\n2023-03-12T02:30:00,007,4.5\n\n2023-03-12 02:30:00,,*\n"
    statuses = {"a": 200, "unlinked": 200, "failed": 500}
    responses = [
        (f"{PAGE_URL}{name}.csv", status, None, body)
        for name, status in statuses.items()
    ]
    data_dir = write_tables(
        tmp_path, index_pages=[(PAGE_URL, html)], web_files=responses
    )
    climate.climate_readings_load_job(spark, data_dir, str(tmp_path))
    assert_same_rows(
        spark.sql(
            "SELECT record_no, station, observed_at, wind_speed FROM climate_readings"
        ),
        [(1, "007", datetime(2023, 3, 12, 2, 30), 4.5), (2, None, None, None)],
    )
    skipped_df = spark.read.csv(
        f"{tmp_path}/climate_readings_load_job/skipped_files", header=True
    )
    assert_same_rows(
        skipped_df,
        [(f"{PAGE_URL}gone.csv", "missing"), (f"{PAGE_URL}failed.csv", "http_error")],
    )


def test_samples_sort_by_all_columns_nulls_last_and_keep_duplicates(spark, tmp_path):
    rows = [
        (2, "B", "x"),
        (2, "a", None),
        (2, "a", None),
        (2, None, "é"),
        (10, "", 'a "b"'),
    ]
    data_dir = write_tables(
        tmp_path, products=[(None, "A", "x"), *reversed(rows), (11, "A", "")]
    )
    samples = (
        catalog.table_samples(spark, data_dir, ["products"])
        .orderBy("sample_no")
        .collect()
    )
    keys = enumerate(["2", "2", "2", "2", "10"], start=1)
    assert [row[:3] for row in samples] == [
        ("products", sample_no, key) for sample_no, key in keys
    ]
    columns = ("product_id", "product_code", "product_description")
    assert [json.loads(row.row_json) for row in samples] == [
        dict(zip(columns, r)) for r in rows
    ]


def test_top_makes_break_ties_by_name(spark, tmp_path):
    makes = [
        "KIA",
        "KIA",
        "BMW",
        "BMW",
        "VOLVO",
        "VOLVO",
        "VOLVO",
        "MINI",
        "MINI",
        "AUDI",
    ]
    data_dir = write_tables(tmp_path, vehicles=[{"make": make} for make in makes])
    expected = [(1, "VOLVO", 3), (2, "BMW", 2), (3, "KIA", 2)]
    assert_same_rows(vehicles.top_three_vehicle_makes(spark, data_dir), expected)


def test_two_week_window_excludes_lower_bound(spark, tmp_path):
    starts = [("01", "out"), ("02", "in"), *(("15", name) for name in "dcbad")]
    rows = [
        {"start_time": f"2019-03-{d} 23:59:59", "from_station_name": n}
        for d, n in starts
    ]
    result_df = trips.top_three_stations_last_two_weeks(
        spark, write_tables(tmp_path, trips=rows)
    )
    first, last = date(2019, 3, 2), date(2019, 3, 15)
    expected = [
        (first, "in", 1, 1),
        (last, "d", 2, 1),
        (last, "a", 1, 2),
        (last, "b", 1, 3),
    ]
    assert_same_rows(result_df, expected)


def test_24_hour_ride_is_not_overlong_and_invalid_timestamps_are_null(spark, tmp_path):
    times = {
        "day": ("2023-03-11 10:00:00", "2023-03-12 10:00:00"),
        "longer": ("2023-03-11 10:00:00", "2023-03-12 10:00:01"),
        "impossible": ("2023-02-30 10:00:00", "2023-03-12 10:00:00"),
    }
    data_dir = write_tables(
        tmp_path, rides=[(name, None, *span) for name, span in times.items()]
    )
    assert_same_rows(
        rides.overlong_rides(spark, data_dir).select("ride_id"), [("longer",)]
    )
    assert_same_rows(
        rides.rides_per_day(spark, data_dir), [(date(2023, 3, 11), 2), (None, 1)]
    )


def test_drive_has_one_state_row_despite_duplicates_and_long_gaps(spark, tmp_path):
    early, late = date(1969, 12, 31), date(2022, 6, 1)
    reports = [(late, "B 1", None, 0), *[(early, "B 1", 9, 1)] * 2, (None, "C", 1, 1)]
    rows = [("a.zip", day, "s", *rest) for day, *rest in reports]
    data_dir = write_tables(tmp_path, drive_stats=rows)
    state_df = streaming.stream_drive_state(spark, data_dir)
    assert_same_rows(state_df, [("s", early, late, 2, early, "B 1", None)])
    rates_df = drives.drive_failure_rate_by_model(spark, data_dir)
    assert_same_rows(
        rates_df.select("brand", "drives", "drive_days", "failures"), [("B", 1, 2, 1)]
    )


def test_null_foreign_key_is_not_reported_as_orphan(spark, tmp_path):
    foreign_keys = {
        "sound": (1, 1),
        "blank": (None, None),
        "product": (2, 1),
        "account": (None, 2),
    }
    rows = [
        {"transaction_id": name, "product_id": product_id, "account_id": account_id}
        for name, (product_id, account_id) in foreign_keys.items()
    ]
    parents = [(1,), (1,), (None,)]
    data_dir = write_tables(
        tmp_path, products=parents, accounts=parents, account_transactions=rows
    )
    orphans_df = ledger.ledger_orphan_transactions(spark, data_dir).select(
        "transaction_id"
    )
    assert_same_rows(orphans_df, [("product",), ("account",)])
