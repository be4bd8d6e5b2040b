"""Size estimation and repartitioning helpers that spread large files across multiple tasks."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from wharfline.functions import ColumnOrName, quoted
from wharfline.session import SHUFFLE_PARTITIONS_SETTING, settings
from wharfline.storage import checkpointed, count_row_groups, materialize_with_metrics

# Minimum input per task. Below this, task overhead outweighs the extra parallelism.
MIN_TASK_BYTES = 128 << 10
# Input per partition in iterative algorithms, used to limit the partition count.
MIN_LOOP_TASK_BYTES = 1 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job.

    The estimate is based on compressed file sizes, so it reflects scan size, not memory usage.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    size_exprs = [f"bigint({16 * len(df.columns)})"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"zeroifnull(octet_length({quoted(field.name)}))")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"zeroifnull(octet_length(to_json({quoted(field.name)})))"
            )
    return expr(" + ".join(size_exprs))


def materialize_with_size(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its in-memory size in bytes (0 if empty)."""
    df, metrics = materialize_with_metrics(df, materialize, size=F.sum(row_bytes(df)))
    return df, metrics["size"] or 0


def fixed_partitioning(spark: SparkSession, size: int) -> AbstractContextManager:
    """Return a context that fixes the shuffle partition count for iterating over `size` bytes.

    Checkpoints then preserve their partitioning, so a DataFrame that is partitioned once can be
    joined in every iteration without being shuffled again.
    """
    num_partitions = min(size // MIN_LOOP_TASK_BYTES + 2, get_shuffle_partitions(spark))
    static_plan_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return settings(
        spark, {SHUFFLE_PARTITIONS_SETTING: num_partitions, **static_plan_conf}
    )


def repartition_if_needed(raw_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a DataFrame of files or lines by `keys` if its scan would leave cores idle.

    Decompression and parsing cost far more than reading. Large inputs and inputs that already have
    one split per core are returned unchanged, so the size of this shuffle is bounded.
    """
    spark = raw_df.sparkSession
    size = estimate_size_bytes(raw_df)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size // MIN_TASK_BYTES)
    if num_tasks < 2 or size >= num_cores * spark._jconf.filesMaxPartitionBytes():
        return raw_df
    files = raw_df.inputFiles()
    num_splits = len(files)
    # Spark splits a file only if it is large enough, and a Parquet file only between row groups.
    is_split = size >= num_tasks * spark._jconf.filesOpenCostInBytes()
    if is_split and files and files[0].endswith(".parquet"):
        num_splits *= count_row_groups(spark, files[0])
    return raw_df if num_splits >= num_tasks else raw_df.repartition(num_tasks, *keys)


def repartition_blocks(blocks_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition file blocks by the `keys` that uniquely identify them.

    A file must be read sequentially, but its blocks can then be processed in parallel. Partitions
    are balanced by block count, since compressed size is a poor indicator of processing cost.
    """
    return blocks_df.repartition(get_shuffle_partitions(blocks_df.sparkSession), *keys)
