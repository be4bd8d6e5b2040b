"""Joins and rankings return the same rows on small- and large-input paths, and handle key skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    equal_null,
    lit,
    ntile,
    nullif,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, get_physical_plan
from wharfline.operators import ranking
from wharfline.operators.joins import lookup_join, prefilter, salted_join
from wharfline.operators.ranking import asc_nulls_last, desc_with_tiebreakers
from wharfline.session import settings

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows, a third of them with key 0 and some with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 997)
    return spark.range(6000, numPartitions=12).withColumn("key", key)


@pytest.fixture
def labels(spark):
    """Return a lookup table with a label for each even key and for the null key."""
    ids_df = spark.range(-2, 997, 2)
    return ids_df.select(nullif("id", lit(-2)), -col("id")).toDF("key", "label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(skewed, labels, how, null_safe):
    right_df = labels.withColumnRenamed("key", "other")
    condition = equal_null("key", "other") if null_safe else col("key") == col("other")
    expected_df = skewed.join(right_df, condition, how).drop("other")
    assert_same_rows(
        salted_join(skewed, labels, ["key"], how, null_safe), expected_df.collect()
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed, labels):
    with settings(
        spark, {BROADCAST_THRESHOLD_SETTING: -1, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = lookup_join(skewed, labels, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = joined_df.filter("key = 0").groupBy("task").count().collect()
    assert sum(row["count"] for row in partition_counts) >= 2000
    assert max(row["count"] for row in partition_counts) <= 1100


def test_salted_join_rejects_join_types_that_expose_replicated_rows(skewed, labels):
    with pytest.raises(ValueError, match="copies"):
        salted_join(skewed, labels, ["key"], "full")


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, labels):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, labels, ["key"])
    )
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: 1000}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, labels, ["key"])
        )


def test_small_aggregate_of_large_table_is_broadcast(spark, skewed):
    counts_df = spark.range(100_000).groupBy((col("id") % 3).alias("key")).count()
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: 1000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(skewed, counts_df, ["key"])
        )


@pytest.mark.parametrize(
    "value", ["a,header," * 1000, bytes(10_000)], ids=["text", "file"]
)
def test_large_lookup_that_compresses_well_is_not_broadcast(
    spark, skewed, tmp_path, value
):
    repeated_df = (
        spark.range(1000, numPartitions=1).toDF("key").withColumn("value", lit(value))
    )
    repeated_df.write.parquet(f"{tmp_path}/copies")
    lookup_df = spark.read.parquet(f"{tmp_path}/copies")
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: 1_000_000}):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup_df, ["key"])
        )
        assert prefilter(lookup_df, lookup_df, ["value"]) is lookup_df


def test_prefilter_applies_only_to_small_key_sets(spark):
    stored_df = spark.range(10_000)
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: 1000}):
        assert prefilter(stored_df, spark.range(5), ["id"]).count() == 5
        assert prefilter(stored_df, spark.range(5000), ["id"]) is stored_df


@pytest.mark.parametrize("group", [[], ["key"]])
def test_range_partitioned_numbering_matches_row_number(monkeypatch, skewed, group):
    monkeypatch.setattr(ranking, "ONE_TASK_BYTES", 0)
    order = desc_with_tiebreakers("id")
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    numbered_df = ranking.number_rows(skewed, group, order, "place")
    assert_same_rows(numbered_df, skewed.withColumn("place", row_number).collect())


def test_dense_rank_by_distinct_values_matches_window_function(skewed):
    df = skewed.withColumn("half", nullif(col("id") % 2, lit(0)))
    rank = dense_rank().over(
        Window.partitionBy("half").orderBy(*desc_with_tiebreakers("key"))
    )
    ranked_df = ranking.with_dense_rank(df, ["half"], "key", "place")
    assert_same_rows(ranked_df, df.withColumn("place", rank).collect())


@pytest.mark.parametrize(
    ("rows", "buckets"), [(2, 5), (12, 4), (13, 4), (23, 6), (5, 1)]
)
def test_buckets_match_ntile(spark, rows, buckets):
    df = spark.range(rows)
    expected_df = df.withColumn("bucket", ntile(buckets).over(Window.orderBy("id")))
    bucketed_df = ranking.with_buckets(df, asc_nulls_last("id"), buckets, "bucket")
    assert_same_rows(bucketed_df, expected_df.collect())
