"""Storage helpers for job outputs and intermediate results.

Unless the caller specifies a folder, data is written under the shared folder configured in
``spark.checkpoint.dir``, so losing an executor never loses data that lineage cannot rebuild.
"""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    The setting is optional in local mode, which falls back to a temporary folder that is deleted
    when the application exits.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = Path(tempfile.mkdtemp(prefix="wharfline-")).as_uri()
        _remove_at_exit(spark, temp_dir)
        context.setCheckpointDir(temp_dir)
        return context.getCheckpointDir()
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_job_folder(
    spark: SparkSession, job: str, data_dir: str, output_dir: str | None
) -> str:
    """Return the folder where a job overwrites its outputs.

    The folder is named after the job, so jobs can share an `output_dir`. Without `output_dir`,
    reruns on the same input within one application get the same folder.
    """
    input_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
    parent_dir = output_dir or f"{_get_application_folder(spark)}/{input_hash}"
    return f"{parent_dir}/{job}"


def get_state_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """Return the folder for a job's state tables. Without `output_dir`, the state starts empty."""
    return f"{output_dir}/{job}" if output_dir else _unique_folder_path(spark, job)


def checkpointed(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Meant for aggregates; see also `staged`."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a large DataFrame as a Parquet staging table, so later reads can use pruning.

    The table is written eagerly to a unique path and deleted when the application exits.
    """
    spark = frame.sparkSession
    folder = _unique_folder_path(spark, "staged")
    frame.write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    _remove_at_exit(spark, folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_with_metrics(
    frame: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpointed,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with `store`, computing aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return store(frame.observe(observation, *metric_columns)), observation.get


def qualified_path(spark: SparkSession, location: str) -> str:
    """Resolve a location to an absolute path with its scheme, as Spark would."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def arrow_uri(spark: SparkSession, location: str) -> str:
    """Return the `qualified_path` as a URI that tasks can open with ``pyarrow.fs``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return re.sub(
        r"\As3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def count_row_groups(spark: SparkSession, uri: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    reader_class = jvm.org.apache.parquet.hadoop.ParquetFileReader
    with closing(reader_class.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        return reader.getRowGroups().size()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.create(path, False).close()


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/wharfline/{spark.sparkContext.applicationId}"


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _remove_at_exit(spark: SparkSession, temp_dir: str) -> None:
    filesystem, path = _get_filesystem_and_path(spark, temp_dir)
    filesystem.deleteOnExit(path)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
