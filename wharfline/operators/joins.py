"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from wharfline.functions import quoted
from wharfline.operators.partitioning import (
    broadcast_limit,
    materialize_with_size,
    get_shuffle_partitions,
)
from wharfline.storage import staged

# Keys are counted in this many hash buckets, which bounds the histogram size for any input.
KEY_BUCKETS = 4096
# A bucket must also exceed this multiple of the average bucket row count to be considered hot.
HOT_BUCKET_FACTOR = 4

_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    lookup_bytes: int | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table that has few rows per key.

    Broadcasts `lookup_df` if its in-memory size is within the session's broadcast threshold, which
    avoids shuffling `rows`. Otherwise falls back to a salted join.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: whether null keys match each other.
        lookup_bytes: size of the lookup table, if already known.
        costly_rows: whether to materialize `rows` before salting, which scans the keys twice.
    """
    if lookup_bytes is None:
        lookup_df, lookup_bytes = materialize_with_size(lookup_df)
    if lookup_bytes <= broadcast_limit(rows.sparkSession):
        return _join(rows, broadcast(lookup_df), join_keys, how, null_safe)
    return salted_join(
        staged(rows) if costly_rows else rows, lookup_df, join_keys, how, null_safe
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `rows` across as many tasks as needed.

    Hot keys are detected in one pass over the key columns, and only their lookup rows are
    replicated. The salt is derived from the input partition ID, which spreads out even identical
    rows and is deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    cast_keys = {key: col(key).cast(rows.schema[key].dataType) for key in join_keys}
    bucket = pmod(xxhash64(*cast_keys.values()), lit(KEY_BUCKETS))
    num_salts = _splits_per_bucket(rows, bucket)
    salted_df = rows.withColumn(_SALT_COLUMN, pmod(spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join, or Spark would broadcast a lookup whose compressed files are small.
    return _join(
        salted_df,
        replicated_df.hint("merge"),
        [*join_keys, _SALT_COLUMN],
        how,
        null_safe,
    ).drop(_SALT_COLUMN)


def prefilter(
    rows: DataFrame,
    filter_df: DataFrame,
    join_keys: Sequence[str],
    filter_bytes: int | None = None,
) -> DataFrame:
    """Filter `rows` to the keys in `filter_df`, but only if those keys can be broadcast.

    This avoids shuffling a large target table when joining it to a small incoming batch. The size
    of the keys is measured first, unless the caller provides an upper bound in `filter_bytes`.
    """
    keys_df = filter_df.select(*join_keys)
    if filter_bytes is None:
        keys_df, filter_bytes = materialize_with_size(keys_df)
    if filter_bytes <= broadcast_limit(rows.sparkSession):
        return _join(rows, broadcast(keys_df), join_keys, "left_semi", null_safe=False)
    return rows


def _splits_per_bucket(rows: DataFrame, bucket: Column) -> Column:
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    rows_per_task = total_rows / get_shuffle_partitions(rows.sparkSession)
    hot_threshold = max(rows_per_task, HOT_BUCKET_FACTOR * total_rows / KEY_BUCKETS)
    map_entries = [
        lit(value)
        for bucket_id, count in bucket_counts.items()
        if count > hot_threshold
        for value in (bucket_id, math.ceil(2 * count / rows_per_task))
    ]
    if not map_entries:
        return lit(1)
    return coalesce(
        try_element_at(create_map(*map_entries), bucket.cast("int")), lit(1)
    )


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    operator = "<=>" if null_safe else "="
    predicates = (
        f"{quoted(key)} {operator} {quoted(alias)}" for key, alias in aliases.items()
    )
    join_condition = expr(" AND ".join(predicates))
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
