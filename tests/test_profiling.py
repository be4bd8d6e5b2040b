"""Tests for profiling tables with unusual column names and for Parquet aggregate pushdown."""

from tests.support import assert_same_rows, get_physical_plan
from wharfline.operators.profiling import (
    count_distinct_values,
    count_nulls,
    describe_columns,
)
from wharfline.operators.sketches import estimate_distinct_values
from wharfline.plans.catalog import column_report
from wharfline.session import settings

SPECIAL_COLUMN_NAMES = ["VIN (1-10)", "a.b", "it's `odd`", "back\\slash"]
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": True,
}


def test_profiling_supports_special_characters_in_column_names(spark):
    df = spark.createDataFrame([("x", 1, 2.5, ""), ("x", None, 3.5, None)]).toDF(
        *SPECIAL_COLUMN_NAMES
    )
    for profile in (
        count_nulls,
        describe_columns,
        count_distinct_values,
        estimate_distinct_values,
    ):
        assert [
            row.column_name for row in profile(df).collect()
        ] == SPECIAL_COLUMN_NAMES


def test_null_counts_support_parquet_aggregate_pushdown(spark, sample_dir):
    full_scan_rows = column_report(spark, sample_dir, ["trips"]).collect()
    with settings(spark, AGGREGATE_PUSHDOWN_CONF):
        pushdown_df = column_report(spark, sample_dir, ["trips"])
        assert "PushedAggregation: [COUNT(*)" in get_physical_plan(pushdown_df)
        assert_same_rows(pushdown_df, full_scan_rows)
