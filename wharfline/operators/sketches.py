"""Estimates from mergeable sketches: one scan, fixed memory and no shuffle of the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructField

from wharfline.functions import quoted
from wharfline.operators.profiling import aggregate_per_column

# Per-partition sketches are first merged in parallel into this many intermediate sketches.
MERGE_GROUPS = 256
# 2**14 registers give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14


def estimate_distinct_values(frame: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of every column."""

    def build_sketch(name: str) -> Column:
        # Hash first to support every data type and to count empty strings, which the sketch skips.
        hashed = f"if({name} IS NULL, NULL, xxhash64({name}))"
        sketch_sql = f"hll_sketch_agg({hashed}, {HLL_LOG_REGISTERS})"
        return expr(
            f"struct(count({name}) AS filled, {sketch_sql} AS sketch) AS {name}"
        )

    def build_aggregates(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        return {
            "filled": f"zeroifnull(sum({name}.filled))",
            "approx_distinct": f"hll_sketch_estimate(hll_union_agg({name}.sketch))",
        }

    sketches = _group_for_merge(frame).agg(
        *(build_sketch(quoted(name)) for name in frame.columns)
    )
    return aggregate_per_column(sketches, build_aggregates, frame.schema)


def find_frequent_keys(
    frame: DataFrame, keys: Sequence[str], min_support: float
) -> DataFrame:
    """Return frequent keys with their approximate count (``estimate``) and the exact row ``total``.

    Includes every key whose fraction of the rows is at least `min_support`, and none below half
    that threshold. The estimation error is at most a quarter of `min_support` times the total.
    """
    # A frequent-items sketch that tracks m items has an error below 4 / m of the row count.
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    key_schema = frame.select(*keys).schema
    json_keys = frame.select(to_json(struct(*keys)).alias("key"))
    sketches = _group_for_merge(json_keys).agg(
        expr(f"approx_top_k_accumulate(key, {max_items_tracked})").alias("sketch"),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input, which has nothing to estimate, produces no row.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    candidates = merged.select(
        "total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return (
        candidates.filter(col("count") >= 0.75 * min_support * col("total"))
        .withColumn("item", from_json("item", key_schema))
        .select("item.*", col("count").alias("estimate"), "total")
    )


def _group_for_merge(frame: DataFrame) -> GroupedData:
    return frame.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
