"""Aggregate reports on the electric vehicle register.

Rows are not deduplicated, strings are compared exactly and nulls form their own group. Ties are
broken by name in ascending order, so results are deterministic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfline.operators.profiling import count_distinct_values
from wharfline.operators.ranking import (
    first_per_group,
    asc_nulls_last,
    desc_with_tiebreakers,
    number_rows,
    top_n,
)
from wharfline.sinks.reports import write_parquet
from wharfline.sources.tables import read_table
from wharfline.storage import get_job_folder


def count_per_city(vehicles: DataFrame) -> DataFrame:
    """Count vehicles by city name."""
    return vehicles.groupBy("city").agg(F.count("*").alias("vehicles"))


def most_popular(vehicles: DataFrame, *group_columns: str, count: int = 3) -> DataFrame:
    """Return the `count` largest groups, counting only rows whose last group column is non-null."""
    counts = vehicles.groupBy(*group_columns).agg(
        F.count(group_columns[-1]).alias("count_ev")
    )
    return top_n(counts, desc_with_tiebreakers("count_ev", *group_columns), count)


def most_popular_per_postal_code(vehicles: DataFrame) -> DataFrame:
    """Return the most frequent make and model for each postal code."""
    counts = vehicles.groupBy("postal_code", "make", "model").agg(
        F.count("*").alias("vehicles")
    )
    return first_per_group(
        counts, ["postal_code"], desc_with_tiebreakers("vehicles", "make", "model")
    )


def write_count_per_model_year(vehicles: DataFrame, folder: str) -> DataFrame:
    """Write vehicle counts per model year as Parquet partitioned by year, and read them back."""
    return write_parquet(vehicles.groupBy("model_year").count(), folder, ["model_year"])


def vehicles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the electric vehicles in each city.

    Cities with the same name in different states are counted together.
    """
    return count_per_city(read_table(spark, data_dir, "vehicles"))


def top_three_vehicle_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most popular vehicles by make and model."""
    return most_popular(read_table(spark, data_dir, "vehicles"), "make", "model")


def top_three_vehicle_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most popular makes."""
    return most_popular(read_table(spark, data_dir, "vehicles"), "make")


def top_vehicle_per_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most popular vehicle in each postal code."""
    return most_popular_per_postal_code(read_table(spark, data_dir, "vehicles"))


def vehicles_per_model_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count vehicles by model year and write the counts as Parquet partitioned by year.

    Returns the counts read back from the output. Partitions for years no longer in the input are
    removed.
    """
    folder = get_job_folder(spark, "vehicles_per_model_year", data_dir, output_dir)
    return write_count_per_model_year(read_table(spark, data_dir, "vehicles"), folder)


def postal_code_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postal codes by ascending vehicle count, each with its lexicographically last model.

    For the most frequent model, use `top_vehicle_per_postal_code` instead.
    """
    summary = (
        read_table(spark, data_dir, "vehicles")
        .groupBy("postal_code")
        .agg(F.count("*").alias("number_of_cars"), F.max("model").alias("last_model"))
    )
    return number_rows(
        summary, [], asc_nulls_last("number_of_cars", "postal_code"), "position"
    )


def vehicle_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of every vehicle column."""
    return count_distinct_values(read_table(spark, data_dir, "vehicles"))
