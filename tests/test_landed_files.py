"""Tests for landing zone files: extracted archive members, downloads and per-document CSVs."""

import json
from pathlib import Path

import pytest

from tests.awkward_data import SITE
from tests.brute_force.archives import unpacked
from tests.brute_force.web import web_files
from tests.support import (
    read_csv_rows,
    read_files_recursively,
    read_csv,
    write_tables,
    build_zip,
)
from wharfline.plans import archives, documents, listings
from wharfline.sinks.landing import (
    Landing,
    landing_run,
    get_published_folder,
    sanitize_filename,
)


def published(spark, folder):
    return Path(get_published_folder(spark, str(folder)))


def read_names_and_contents(folder):
    return sorted(
        (Path(path).name, content)
        for path, content in read_files_recursively(folder).items()
    )


@pytest.mark.parametrize(
    ("job", "wanted", "most"),
    [
        (archives.archive_landing_job, lambda name: name.endswith(".csv"), 1),
        (
            archives.zip_top_level_extract,
            lambda n: n.endswith(".csv") and "/" not in n,
            None,
        ),
    ],
)
def test_extracts_exactly_the_selected_members(
    spark, awkward_dir, tmp_path, job, wanted, most
):
    job(spark, awkward_dir, str(tmp_path))
    downloads = published(spark, tmp_path / job.__name__ / "downloads")
    landed_files = read_files_recursively(downloads)
    selected = [
        member
        for *_, members in unpacked(awkward_dir, wanted, most)
        for member in members
    ]
    assert read_names_and_contents(downloads) == sorted(
        (sanitize_filename(n), data) for _, n, data in selected
    )
    assert len(list(tmp_path.rglob("*.csv"))) == len(landed_files)

    job(spark, awkward_dir, str(tmp_path))
    assert read_files_recursively(published(spark, downloads.parent)) == landed_files


@pytest.mark.parametrize(
    "name", ["../../up", "/abs", "..\\win", "..", "", "c:x", "n\0ul", "é" * 300]
)
def test_landing_zone_prevents_path_traversal(spark, tmp_path, name):
    folder = tmp_path / "with space%20and é"
    landed_file = Landing(spark, str(folder)).put("source", name, [b"ab", b"c"])
    assert read_files_recursively(tmp_path) == {
        f"{folder.name}/{landed_file.path}": b"abc"
    }


def test_failed_write_leaves_no_partial_file(spark, tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        Landing(spark, str(tmp_path / "downloads")).put(
            "source", "a.csv", failing_chunks()
        )
    assert read_files_recursively(tmp_path) == {}


@pytest.mark.parametrize(
    "job", [listings.index_minute_matches, listings.index_match_max_temperature_job]
)
def test_matched_files_are_saved_once(spark, awkward_dir, tmp_path, job):
    matches = job(spark, awkward_dir, download_dir=str(tmp_path / "saved")).collect()
    files = web_files(awkward_dir)
    urls = {
        row.file_url for row in matches if row.file_url and files[row.file_url]["body"]
    }
    saved = read_names_and_contents(tmp_path / "saved")
    assert saved == sorted((Path(url).name, files[url]["body"]) for url in urls)


def test_minute_option_selects_matching_files(spark, awkward_dir):
    matches_df = listings.index_minute_matches(
        spark, awkward_dir, minute="2024-01-19 15:46"
    )
    assert [row.file_url for row in matches_df.collect()] == [f"{SITE}/late.csv"]


def test_css_class_selects_table_to_save(spark, awkward_dir, tmp_path):
    cells_df = listings.html_table_rows(
        spark, awkward_dir, str(tmp_path), css_class="legend"
    )
    (csv_path,) = tmp_path.rglob("table.csv")
    assert read_csv(csv_path) == [["Key"], ["again", ""]]
    assert [row[1:] for row in cells_df.collect()] == [
        (2, 1, "Key", "again"),
        (2, 2, None, ""),
    ]


def run_json_conversion(spark, data_dir, output_dir):
    """Run the JSON-to-CSV job and map each document path to its CSV records or rejection reason."""
    documents.json_tree_to_csv_job(spark, data_dir, str(output_dir))
    folder = output_dir / "json_tree_to_csv_job"
    return {
        row["file_path"]: (
            read_csv(folder / "csv" / row["path"]) if row["path"] else row["rejected"]
        )
        for row in read_csv_rows(folder / "receipts")
    }


def test_writes_one_csv_per_document_with_its_own_schema(spark, awkward_dir, tmp_path):
    outputs = run_json_conversion(spark, awkward_dir, tmp_path)
    assert outputs["b/site.json"] == [["a.b", "a.c", "k"], ["later", "[]", "-2e-3"]]
    ids = ["1", "", "x", "1"]
    assert outputs["b/site.v2.json"] == [["id", "site note"], *([id, ""] for id in ids)]
    assert len(list(tmp_path.rglob("site.csv"))) == 3
    assert outputs["no-cells.json"] == ""
    assert outputs["cut.json"].startswith("invalid JSON")
    assert outputs["mixed.json"].startswith("neither an object")


def test_rerun_does_not_publish_malformed_or_deleted_documents(spark, tmp_path):
    before = [(f"{name}.json", '{"n": 1}') for name in ("changed", "broken", "removed")]
    after = [("changed.json", '{"n": 2}'), ("broken.json", "{")]
    for name, files in (("before", before), ("after", after)):
        run_json_conversion(
            spark, write_tables(tmp_path / name, json_files=files), tmp_path
        )
    folder = published(spark, tmp_path / "json_tree_to_csv_job" / "csv")
    assert read_names_and_contents(folder) == [("changed.csv", b"n\r\n2\r\n")]


def test_rerun_publishes_moved_member_once_and_skips_corrupt_archive(spark, tmp_path):
    before = [build_zip(("a.csv", "a")), build_zip(("b.csv", "b"))]
    after = [build_zip(("readme", ""), ("a.csv", "a")), b"cut"]
    for name, bodies in (("before", before), ("after", after)):
        rows = [
            (f"u{index}", "trips", 200, None, body) for index, body in enumerate(bodies)
        ]
        data_dir = write_tables(tmp_path / name, zip_archives=rows)
        archives.zip_top_level_extract(spark, data_dir, str(tmp_path))
    folder = published(spark, tmp_path / "zip_top_level_extract" / "downloads")
    assert read_names_and_contents(folder) == [("a.csv", b"a")]


def test_failed_run_publishes_nothing(spark, tmp_path):
    with landing_run(spark, str(tmp_path / "out")) as landing:
        landing.put("source", "a.csv", [b"old"])
    with pytest.raises(OSError), landing_run(spark, str(tmp_path / "out")) as landing:
        landing.put("source", "a.csv", [b"new"])
        raise OSError("made-up failure")
    assert read_names_and_contents(published(spark, tmp_path / "out")) == [
        ("a.csv", b"old")
    ]


@pytest.mark.parametrize(("letters", "renamed"), [(251, False), (252, True)])
def test_file_is_renamed_only_above_filename_length_limit(
    spark, tmp_path, letters, renamed
):
    name = "x" * letters + ".csv"
    landed_file = Landing(spark, str(tmp_path / "out")).put("source", name, [])
    assert (Path(landed_file.path).name != name) == landed_file.renamed == renamed


def test_flattens_deeply_nested_documents(spark, tmp_path):
    arrays = {
        "objects": "[" + '{"k":' * 600 + "1.50" + "}" * 600 + "]",
        "lists": "[" * 30_000 + '{},[],"é",null' + "]" * 30_000,
    }
    nested = '{"k": ' * 20_000 + "true" + " }" * 20_000
    bodies = {name: f'{{"a": {text}}}' for name, text in arrays.items()}
    bodies |= {
        "deep": nested,
        "cut": nested[:-1],
        "keyless": nested.replace("true", "{1: 2}"),
    }
    data_dir = write_tables(
        tmp_path, json_files=[(f"{n}.json", b) for n, b in bodies.items()]
    )
    cells = documents.json_tree_to_csv_job(spark, data_dir).collect()
    assert {
        (row.file_path, row.column_name, row.list_json or row.text_value)
        for row in cells
    } == {
        ("objects.json", "a", arrays["objects"]),
        ("lists.json", "a", arrays["lists"].replace('"é"', json.dumps("é"))),
        ("deep.json", ".".join("k" * 20_000), "true"),
    }
