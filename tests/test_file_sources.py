"""Tests for file ingestion: loading directories as raw tables, CSV scans and the CLI."""

import gzip
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import CLIMATE_HEADER, RIDE_HEADER, SITE, TRIP_HEADER
from tests.support import assert_same_rows, read_single_csv, read_table_rows, build_zip
from wharfline import cli
from wharfline.jobs import discover_jobs
from wharfline.operators.shaping import flatten_structs, normalize_column_names
from wharfline.session import settings
from wharfline.sources import files
from wharfline.sources.csv_scan import scan_csv, scan_csv_inferred


def make_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    input_lines = [f"line {i}" if i % 7 else "" for i in range(1, 3001)]
    contents = {
        "a b/c+%d.csv": "\r\n".join(input_lines),
        "e.txt.gz": gzip.compress(b"one\n\nthree\n"),
    }
    folder = make_files(tmp_path / "in é", contents)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        actual = files.text_lines(spark, folder).collect()
    expected = [("a b/c+%d.csv", *line) for line in enumerate(input_lines, 1)]
    expected += [("e.txt.gz", *line) for line in enumerate(["one", "", "three"], 1)]
    assert_same_rows(actual, expected)


def test_drops_malformed_records_regardless_of_column_pruning(spark, tmp_path):
    folder = make_files(
        tmp_path, {"a.csv": 'id,lat\n"a ""1""",1.5\nb,\nc,north\nd\ne,1,2\n'}
    )
    records_df = scan_csv(spark, folder, "id string, lat double", malformed="drop")
    assert records_df.collect() == [('a "1"', 1.5), ("b", None)]
    assert records_df.select("id").collect() == [('a "1"',), ("b",)]
    assert records_df.count() == 2


def test_count_raises_on_malformed_record(spark, tmp_path):
    folder = make_files(tmp_path, {"a.csv": "id;lat\na;1.5\nc;north\n"})
    with pytest.raises(Exception, match="malformed record: c;north"):
        scan_csv(spark, folder, "id string, lat double", sep=";").count()


def test_schema_inference_with_type_overrides_and_normalized_names(spark, tmp_path):
    text = "VIN (1-10),Postal Code,Range (mi),Sold\nA,01234,215,2020-02-29\n"
    folder = make_files(tmp_path, {"a.csv": text})
    inferred_df = scan_csv_inferred(spark, folder, {"Postal Code": "string"})
    (row,) = normalize_column_names(inferred_df, {"VIN (1-10)": "vin"}).collect()
    assert row.asDict() == {
        "vin": "A",
        "postal_code": "01234",
        "range_mi": 215,
        "sold": date(2020, 2, 29),
    }


def test_flattens_nested_json_to_dotted_columns(spark, tmp_path):
    folder = make_files(
        tmp_path, {"a.json": '{"a": {"b.c": {"d": 1}, "e": [1, 2]}, "f": "x"}'}
    )
    (row,) = flatten_structs(spark.read.json(folder)).collect()
    assert row.asDict() == {"a.b.c.d": 1, "a.e": "[1,2]", "f": "x"}


def test_import_maps_columns_by_header_for_plain_and_zipped_csv(command, tmp_path):
    member = 'date,Serial Number,model\n2022-01-05,s1,"ACME, A1"\n'
    plain = "failure, serial_number\n1,s2,surplus\n\nfailure, serial_number\n0\n"
    contents = {
        "d/s-2022-01-05.zip": build_zip(("s.csv", member)),
        "late.csv": plain,
        "a.txt": "b\nc",
    }
    command("import", "drive_stats", make_files(tmp_path / "files", contents), tmp_path)
    assert_same_rows(
        (
            list(row.values())[:6]
            for row in read_table_rows(str(tmp_path), "drive_stats")
        ),
        [
            ("d/s-2022-01-05.zip", date(2022, 1, 5), "s1", "ACME, A1", None, None),
            ("late.csv", None, "s2", None, None, 1),
            ("late.csv", None, None, None, None, 0),
        ],
    )


def test_ride_import_sets_received_at_and_rejects_corrupt_archive(spark, tmp_path):
    folder = make_files(tmp_path, {"a.csv": f"{RIDE_HEADER}\nr1"})
    assert files.record_files(spark, folder, "rides").first().received_at is not None
    make_files(tmp_path, {"b.zip": "made-up error page"})
    with pytest.raises(Exception, match="b.zip is unreadable"):
        files.record_files(spark, folder, "rides").count()


def test_trip_reports_from_zip_files_end_to_end(command, tmp_path):
    member = f'{TRIP_HEADER}\n1,2019-12-01 10:00:00,,"1,200.0",Elm,,1990\n'
    folder = make_files(
        tmp_path / "files", {"q4/trips.zip": build_zip(("trips.csv", member))}
    )
    command("import", "zip_archives", folder, tmp_path, "--feed", "trips")
    command("run", "trip_reports_job", tmp_path, "--output-dir", tmp_path, "--show", 0)
    report = read_single_csv(
        tmp_path / "trip_reports_job" / "trip_avg_duration_per_day"
    )
    assert report == [["date", "avg_trip_duration"], ["2019-12-01", "1200.0"]]


def test_max_temperature_from_mirrored_site_end_to_end(command, tmp_path):
    contents = {
        "d/index.html": "<a href=a.csv>",
        "d/a.csv": f"{CLIMATE_HEADER}\n1,,,71\n1,,,99s",
    }
    folder = make_files(tmp_path / "files", contents)
    mtime = datetime(2023, 3, 12, 2, 30, 7, tzinfo=UTC).timestamp()
    os.utime(f"{folder}/d/a.csv", (mtime, mtime))
    for table in ("index_pages", "web_files"):
        command("import", table, folder, tmp_path, "--site", SITE)
    output_args = ["--output-dir", tmp_path, "--save", tmp_path / "result"]
    job = "index_match_max_temperature_job"
    command("run", job, tmp_path, "--set", "minute=2023-03-12 02:30", *output_args)
    (row,) = pq.read_table(tmp_path / "result").to_pylist()
    assert list(row.values()) == [f"{SITE}/d/", f"{SITE}/d/a.csv", "a.csv", 71.0]


def test_sql_command_queries_imported_files(command, tmp_path, capsys):
    folder = make_files(
        tmp_path / "files", {"rides/a.csv": RIDE_HEADER, "x/y/b.json": "{}"}
    )
    command("import", "csv_lines", folder, tmp_path)
    command("import", "json_files", folder, tmp_path)
    command(
        "sql", "SELECT * FROM json_files JOIN csv_lines USING (file_path)", tmp_path
    )
    assert "|x/y/b.json|  {}|      1|" in capsys.readouterr().out


def test_every_job_is_listed_and_documented(command, capsys):
    command("list")
    output = capsys.readouterr().out
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(
        f"{name}(" in output and f"| `{name}`" in docs for name in discover_jobs()
    )


def test_describe_command_prints_job_description_and_defaults(command, capsys):
    command("describe", "longest_trip_per_age")
    output = capsys.readouterr().out
    assert "born on 1 January" in output
    assert "today = '2019-12-31'" in output


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "rides_per_day", "data"], "needs --output-dir"),
        (["run", "overlong_rides", "data", "--set", "hours=2"], "no parameter 'hours'"),
        (
            ["run", "table_samples", "data", "--set", "rows=few"],
            "must be given as JSON",
        ),
        (["import", "zip_archives", "files", "data"], "needs --feed"),
    ],
)
def test_invalid_cli_arguments_exit_with_error_message(
    command, capsys, arguments, message
):
    with pytest.raises(SystemExit):
        command(*arguments)
    assert message in capsys.readouterr().err
