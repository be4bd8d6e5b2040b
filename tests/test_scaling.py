"""Tests for large-input code paths and the physical plan properties that keep jobs efficient."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from tests.support import build_csv_line_rows, get_physical_plan, write_tables
from wharfline import storage
from wharfline.jobs import discover_jobs
from wharfline.operators import partitioning
from wharfline.session import settings
from wharfline.sources import csv_lines


def max_partition_fraction(rows):
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_single_large_file_is_parsed_in_parallel(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(partitioning, "MIN_TASK_BYTES", 100)
    data_dir = write_tables(
        tmp_path, csv_lines=build_csv_line_rows({"a.csv": ["a,b", *["1,2"] * 50_000]})
    )
    assert (
        max_partition_fraction(
            discover_jobs()["csv_ragged_row_repair"](spark, data_dir)
        )
        < 0.7
    )


@pytest.mark.parametrize(("group_rows", "shuffled"), [(10, False), (10_000, True)])
def test_repartitions_only_when_scan_is_not_splittable(
    spark, monkeypatch, tmp_path, group_rows, shuffled
):
    monkeypatch.setattr(partitioning, "MIN_TASK_BYTES", 100)
    file = tmp_path / "with space.parquet"
    pq.write_table(pa.table({"id": range(10_000)}), file, row_group_size=group_rows)
    with settings(spark, {"spark.sql.files.openCostInBytes": 100}):
        df = partitioning.repartition_if_needed(spark.read.parquet(str(file)), "id")
        assert ("Exchange" in get_physical_plan(df)) == shuffled
        assert max_partition_fraction(df) < 1


@pytest.mark.parametrize(
    ("name", "module", "table"),
    [("ledger_load_job", csv_lines, "csv_lines")],
)
def test_load_job_reads_input_once(
    spark, monkeypatch, awkward_dir, name, module, table
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = module.read_table(spark, awkward_dir, table)
    monkeypatch.setattr(
        module, "read_table", lambda *_: df.mapInArrow(count_rows, df.schema)
    )
    discover_jobs()[name](spark, awkward_dir).collect()
    assert rows_read.value == df.count()


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns the physical plan of a named job without writing output."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_physical_plan(discover_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "ride_expectation_report",
        "trip_overview",
        "trip_column_profile",
        "vehicle_distinct_counts",
    ],
)
def test_metrics_are_computed_in_single_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


@pytest.mark.parametrize("name", ["overlong_rides", "ride_csv_typed_scan"])
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "StringStartsWith(file_path,rides/)" in plan_of("ride_csv_typed_scan")
    assert "ReadSchema: struct<city:string>" in plan_of("vehicles_per_city")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of("top_vehicle_per_postal_code")
    )
    assert "TakeOrderedAndProject" in plan_of("top_three_vehicle_models")


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    file, *_ = storage.staged(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
