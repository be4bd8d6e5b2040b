"""Top-k reports and rankings that never sort a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    desc_nulls_last,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import (
    materialize_with_size,
    get_shuffle_partitions,
)
from wharfline.operators.shaping import union_labelled
from wharfline.storage import checkpointed, materialize_with_metrics

# Maximum input size for which `number_rows` uses a plain window function.
ONE_TASK_BYTES = 16 << 20


def top_n(df: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the first `count` rows sorted by `order_by`, with a one-based ``rank``."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_lists(df: DataFrame, count: int, **orderings: Sequence[Column]) -> DataFrame:
    """Union the `top_n` results for several orderings, labelled by name in the ``list`` column."""
    rankings = {
        name: top_n(df, order_by, count) for name, order_by in orderings.items()
    }
    return union_labelled("list", rankings)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group sorted by `order_by`, with a one-based ``rank``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only
    `count` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return each group's first row by `order_by`, limited pre-shuffle like `top_n_per_group`."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def desc_with_tiebreakers(value: str, *tiebreakers: str) -> list[Column]:
    """Return sort expressions for `value` descending, then `tiebreakers` ascending, nulls last."""
    return [desc_nulls_last(value), *map(F.asc_nulls_last, tiebreakers)]


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    size_bytes: int | None = None,
) -> DataFrame:
    """Add a one-based row number within each group, or globally if `group_cols` is empty.

    Small inputs use a window function. Larger inputs are range-partitioned and sorted, then each
    partition's row numbers are offset by the group's row count in the preceding partitions.

    Args:
        size_bytes: the size of the DataFrame, if the caller has already measured it.
    """
    if size_bytes is None:
        df, size_bytes = materialize_with_size(df)
    if size_bytes <= ONE_TASK_BYTES:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint"))

    partitioned = checkpointed(
        df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *group_cols, *order_by
        )
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range", *group_cols).agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = partition_stats.select(
        "_range", *group_cols, (running_count - col("_last_id")).alias("_shift")
    )
    joined = lookup_join(partitioned, offsets, ["_range", *group_cols], null_safe=True)
    return joined.select(*df.columns, (col("_id") + col("_shift")).alias(output_col))


def with_buckets(
    df: DataFrame, order_by: Sequence[Column], num_buckets: int, output_col: str
) -> DataFrame:
    """Assign rows to numbered buckets by `order_by`, like ``ntile`` over the whole DataFrame."""
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    numbered, metrics = materialize_with_metrics(
        number_rows(df, [], order_by, output_col), rows=F.count("*")
    )
    bucket_size, remainder = divmod(metrics["rows"], num_buckets)
    # The first `remainder` buckets each hold one extra row.
    row_number = col(output_col)
    bucket = greatest(
        ceil(row_number / (bucket_size + 1)),
        ceil((row_number - remainder) / max(bucket_size, 1)),
    )
    return numbered.withColumn(output_col, bucket.cast("int"))


def with_dense_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    output_col: str,
    size_bytes: int | None = None,
) -> DataFrame:
    """Add the dense rank of `value` within each group, in descending order with nulls last.

    Ranks only the distinct values and joins them back to avoid sorting the full input. Uses a
    plain window function instead if `size_bytes` shows that the input is small.
    """
    if size_bytes is not None and size_bytes <= ONE_TASK_BYTES:
        window = Window.partitionBy(*group_cols).orderBy(*desc_with_tiebreakers(value))
        return df.withColumn(output_col, dense_rank().over(window))
    distinct_values, distinct_bytes = materialize_with_size(
        df.select(*group_cols, value).distinct()
    )
    numbered = number_rows(
        distinct_values,
        group_cols,
        desc_with_tiebreakers(value),
        output_col,
        distinct_bytes,
    )
    ranks = numbered.withColumn(output_col, col(output_col).cast("int"))
    # Adding the rank column at most doubles the row size.
    return lookup_join(
        df, ranks, [*group_cols, value], null_safe=True, lookup_bytes=2 * distinct_bytes
    )
