"""What the reporting jobs leave in their folders, and that a rerun replaces it."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_data
from tests.brute_force import archives as brute_force
from tests.brute_force.values import to_integer
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    build_csv_line_rows,
    run_sql,
    read_single_csv,
    write_tables,
)
from wharfline.jobs import get_equivalent_sql
from wharfline.plans import (
    csv_files,
    drives,
    listings,
    manifests,
    rides,
    trips,
    vehicles,
)
from wharfline.plans.rides.records import RIDE_TYPES
from wharfline.plans.trips.zipped import LAYOUT_COLUMN_MAPPING
from wharfline.session import settings
from wharfline.sources.tables import column_types, register_views

SINGLE_FILE_REPORTS = [
    trips.trip_avg_duration_per_day,
    trips.trips_per_day,
    trips.top_start_station_per_month,
    trips.top_three_stations_last_two_weeks,
    trips.trip_avg_duration_by_gender,
    rides.rides_per_day,
    rides.weekly_ride_stats,
    rides.rides_vs_last_week,
]
ROW_LEVEL_REPORTS = [
    drives.drive_file_lineage,
    drives.drive_capacity_rank_in_brand,
    listings.page_link_list,
]


def to_csv_values(rows):
    """Rows as a CSV reader gives them back."""
    return [["" if value is None else str(value) for value in row] for row in rows]


def read_json_lines(folder: Path):
    texts = (file.read_text() for file in folder.glob("*.json"))
    return [json.loads(line) for text in texts for line in text.splitlines()]


@pytest.mark.parametrize("job", SINGLE_FILE_REPORTS)
def test_a_report_is_one_file_that_replaces_the_last(
    spark, empty_dir, awkward_dir, tmp_path, job
):
    job(spark, empty_dir, str(tmp_path))
    report = job(spark, awkward_dir, str(tmp_path))
    header, *records = read_single_csv(tmp_path / job.__name__)
    assert header == report.columns
    assert_same_rows(records, to_csv_values(report.collect()))


@pytest.mark.parametrize("job", ROW_LEVEL_REPORTS)
def test_row_level_results_are_written_untrimmed(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    rows = job(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(
        (row.values() for row in read_csv_rows(tmp_path / job.__name__)),
        to_csv_values(rows),
    )


def test_a_job_leaves_the_rest_of_the_output_folder_alone(spark, awkward_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    rides.rides_per_day(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_busiest_stations_are_written_by_date_and_rank(spark, sample_dir, tmp_path):
    trips.top_three_stations_last_two_weeks(spark, sample_dir, str(tmp_path))
    written = read_csv_rows(tmp_path / "top_three_stations_last_two_weeks")
    assert written == sorted(written, key=lambda row: (row["date"], row["rank"]))


def test_extreme_trips_are_written_as_two_lists(spark, awkward_dir, tmp_path):
    both = trips.ages_of_longest_and_shortest_trips(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    for name in ("longest", "shortest"):
        _, *records = read_single_csv(
            tmp_path / "ages_of_longest_and_shortest_trips" / name
        )
        assert records == to_csv_values(sorted(row for row in both if row.list == name))


def test_zipped_trip_reports_equal_those_of_a_table_of_the_same_trips(
    spark, sample_dir, tmp_path
):
    def typed(field):
        columns = column_types("trips").items()
        return {
            name: field(name) if kind == "string" else to_integer(field(name), 64)
            for name, kind in columns
        }

    unzipped = write_tables(
        tmp_path, trips=list(map(typed, brute_force.read_legacy_trips(sample_dir)))
    )
    trips.trip_reports_job(spark, sample_dir, str(tmp_path))
    folder = tmp_path / "trip_reports_job"
    for job in SINGLE_FILE_REPORTS[:5]:
        columns, rows = run_sql(unzipped, get_equivalent_sql(job))
        header, *records = read_single_csv(folder / job.__name__)
        assert header == columns
        assert_same_rows(records, to_csv_values(rows))
    _, extremes = run_sql(
        unzipped, get_equivalent_sql(trips.ages_of_longest_and_shortest_trips)
    )
    lists = (folder / "ages_of_longest_and_shortest_trips").iterdir()
    assert len(extremes) == 20
    assert_same_rows(
        (row for one in lists for row in read_single_csv(one)[1:]),
        to_csv_values(extremes),
    )


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (trips.trip_reports_job, {"trips", "drives"}),
        (drives.drive_enrichment_job, {"drives"}),
    ],
)
def test_skipped_archives_are_reported(spark, awkward_dir, tmp_path, job, feeds):
    job(spark, awkward_dir, str(tmp_path))
    skipped = read_csv_rows(tmp_path / job.__name__ / "skipped_archives")
    assert {row["url"]: row["problem"] for row in skipped} == {
        row["url"]: problem
        for row, problem, _ in brute_force.unpacked(awkward_dir)
        if problem and row["feed"] in feeds
    }


def test_enriched_drive_reports_keep_all_source_columns(spark, awkward_dir, tmp_path):
    reports = drives.drive_enrichment_job(spark, awkward_dir, str(tmp_path)).count()
    enriched = read_csv_rows(tmp_path / "drive_enrichment_job" / "enriched")
    ranked = read_csv_rows(
        tmp_path / "drive_enrichment_job" / "drive_capacity_rank_in_brand"
    )
    assert len(enriched) == len(ranked) == reports
    assert {"failure", "smart_197_raw", "primary_key"} < set(enriched[0])
    assert '{"smart_1_raw":"9"}' in {row["other_columns"] for row in enriched}
    unbranded = (row for row in ranked if row["brand"] == "unknown")
    unknown = {(row["capacity_bytes"], row["brand_wise_ranking"]) for row in unbranded}
    assert unknown == {("500", "1"), ("", "2")}


def test_the_combined_trips_have_the_columns_of_both_layouts(
    spark, awkward_dir, tmp_path
):
    trips.zip_trip_layouts_union(spark, awkward_dir, str(tmp_path))
    stored = pq.read_table(tmp_path / "zip_trip_layouts_union").column_names
    both = column_types("trips") | RIDE_TYPES
    assert {LAYOUT_COLUMN_MAPPING.get(name, name) for name in both} < set(stored)


def test_ride_counts_job_writes_its_three_reports(spark, awkward_dir, tmp_path):
    rows = to_csv_values(
        rides.ride_counts_job(spark, awkward_dir, str(tmp_path)).collect()
    )
    folder = tmp_path / "ride_counts_job"
    assert_same_rows(
        read_single_csv(folder / "rides_per_day")[1:],
        ((row[0], row[2]) for row in rows),
    )
    assert_same_rows(
        read_single_csv(folder / "rides_vs_last_week")[1:], (row[:5] for row in rows)
    )
    assert read_single_csv(folder / "weekly_ride_stats")[1:] == [rows[0][5:]]


@pytest.mark.parametrize(("end", "passed"), [("12:00:00", True), ("12:00:01", False)])
def test_the_quality_gate_alerts_but_always_writes(
    spark, tmp_path, caplog, end, passed
):
    lines = [
        awkward_data.RIDE_HEADER,
        f"r,,2023-01-01 12:00:00,2023-01-02 {end},,,,,,,,,",
    ]
    data_dir = write_tables(
        tmp_path, csv_lines=build_csv_line_rows({"rides/a.csv": lines})
    )
    with caplog.at_level(logging.INFO, "wharfline"):
        (day,) = rides.ride_quality_gate_job(spark, data_dir, str(tmp_path)).collect()
    folder = tmp_path / "ride_quality_gate_job"
    (validation,) = read_json_lines(folder / "validation")
    (parquet,) = (folder / "daily_parquet").glob("*.parquet")
    assert day.check_passed == passed
    assert validation["success_percent"] == 100 * passed
    assert (
        "All checks passed" if passed else "on same_day. Recommendation"
    ) in validation["alert"]
    assert validation["alert"] in caplog.text
    assert tuple(pq.read_table(parquet).to_pylist()[0].values()) == day[:3]
    assert read_single_csv(folder / "daily_csv")[1:] == to_csv_values([day[:3]])


def test_each_delivery_gets_an_alert_naming_its_failed_checks(
    spark, awkward_dir, tmp_path
):
    deliveries = rides.ride_quality_alerts(spark, awkward_dir, str(tmp_path)).collect()
    written = read_json_lines(tmp_path / "ride_quality_alerts")
    alerts = {line["delivery_date"]: line["alert"] for line in written}
    for delivery in deliveries:
        mentions = (delivery.failed_checks or "All checks passed").split(",")
        assert all(
            mention in alerts[str(delivery.delivery_date)] for mention in mentions
        )


def test_a_year_that_no_longer_occurs_leaves_no_partition(spark, awkward_dir, tmp_path):
    fewer = write_tables(tmp_path, vehicles=[{"model_year": 2020, "dol_vehicle_id": 1}])
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        vehicles.vehicles_per_model_year(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            vehicles.vehicles_per_model_year(spark, fewer, str(tmp_path)), [(2020, 1)]
        )
    years = (tmp_path / "vehicles_per_model_year").glob("model_year=*")
    assert [year.name for year in years] == ["model_year=2020"]


def test_the_register_is_replaced_and_open_to_sql(
    spark, sample_dir, awkward_dir, tmp_path
):
    vehicles.vehicle_csv_to_table(spark, sample_dir, str(tmp_path), table="cars")
    answers = vehicles.vehicle_reports_job(
        spark, awkward_dir, str(tmp_path), table="cars"
    )
    by_sql = spark.sql("SELECT city, count(*) FROM cars GROUP BY city")
    per_city = answers.filter("report = 'per_city'").select("city", "vehicles")
    assert_same_rows(per_city, by_sql.collect())
    assert spark.table("cars").columns[2:] == list(column_types("vehicles"))


def test_a_window_in_sql_gives_the_same_favourites_as_the_job(spark, awkward_dir):
    register_views(spark, awkward_dir)
    by_sql = spark.sql("""
        WITH counted AS (SELECT postal_code, make, model, count(*) AS n FROM vehicles GROUP BY ALL)
        SELECT * EXCEPT (place) FROM (
            SELECT *, row_number() OVER (
                PARTITION BY postal_code ORDER BY n DESC, make NULLS LAST, model NULLS LAST
            ) AS place
            FROM counted
        )
        WHERE place = 1""")
    assert_same_rows(
        vehicles.top_vehicle_per_postal_code(spark, awkward_dir), by_sql.collect()
    )


def test_inferred_table_definitions_are_valid_sql(spark, tmp_path):
    lines = ["id, odd `name`,end_station_id,day,,ID", "1,1.5,7,2020-02-29,x,y"]
    data_dir = write_tables(
        tmp_path, csv_lines=build_csv_line_rows({"x/inferred.v1.csv": lines})
    )
    csv_files.csv_schema_inference(spark, data_dir, str(tmp_path))
    (definition,) = read_json_lines(tmp_path / "csv_schema_inference")
    spark.sql(definition["statement"])
    assert spark.table("inferred").dtypes == [
        ("id", "bigint"),
        ("odd `name`", "double"),
        ("end_station_id", "string"),
        ("day", "date"),
        ("_5", "string"),
        ("ID_6", "string"),
    ]


def test_manifests_without_a_readable_first_file_are_reported(
    spark, awkward_dir, tmp_path
):
    manifests.manifest_text_job(spark, awkward_dir, str(tmp_path))
    skipped = read_csv_rows(tmp_path / "manifest_text_job" / "skipped_manifests")
    outcomes = {
        Path(row["file_url"]).name.partition(".")[0]: row["outcome"] for row in skipped
    }
    unreadable = ["cut", "not-utf8", "plain", "no-bytes", "no-body", "failed"]
    assert outcomes == {"absent": "missing"} | dict.fromkeys(unreadable, "unreadable")
