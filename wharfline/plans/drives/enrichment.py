"""Derived columns for drive reports: lineage, brand, rankings and primary key.

Rankings are computed over distinct values and joined back, which avoids data skew when one brand
or model makes up most of the fleet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    substring_index,
    when,
)

from wharfline.concurrency import run_concurrently
from wharfline.functions.parsing import extract_first_date
from wharfline.functions.paths import archive_stem
from wharfline.functions.text import hash_key
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import materialize_with_size
from wharfline.operators.ranking import (
    desc_with_tiebreakers,
    number_rows,
    with_buckets,
    with_dense_rank,
)
from wharfline.sinks.reports import write_csv
from wharfline.sources.archives import (
    csv_blocks,
    csv_records,
    only_problems,
    only_records,
    read_archives,
)
from wharfline.sources.tables import column_types, read_table
from wharfline.storage import get_job_folder, staged

UNKNOWN_BRAND = "unknown"

# Column types of a zipped report: the table's columns, with ``report_date`` named ``date``.
ZIPPED_TYPES = {
    name.removeprefix("report_"): data_type
    for name, data_type in column_types("drive_stats").items()
    if name != "source_path"
}


def extract_brand(model_col: str, fallback: str = UNKNOWN_BRAND) -> Column:
    """Return the model name up to its first space, or `fallback` if there is no space."""
    return when(
        col(model_col).contains(" "), substring_index(model_col, " ", 1)
    ).otherwise(fallback)


def with_lineage(reports: DataFrame, path_col: str) -> DataFrame:
    """Add ``source_file`` from `path_col` and the ``file_date`` parsed from that file name."""
    with_source_file = reports.withColumn("source_file", archive_stem(path_col))
    return with_source_file.withColumn("file_date", extract_first_date("source_file"))


def with_brand_ranking(reports: DataFrame) -> DataFrame:
    """Add ``brand`` and a dense rank by descending capacity within each brand."""
    with_brand = reports.withColumn("brand", extract_brand("model"))
    return with_dense_rank(
        with_brand, ["brand"], "capacity_bytes", "brand_wise_ranking"
    )


def model_capacities(reports: DataFrame) -> DataFrame:
    """Return the maximum capacity and number of ``reports`` for each non-null model."""
    by_model = reports.filter(isnotnull("model")).groupBy("model")
    max_capacity = F.max("capacity_bytes").alias("model_capacity")
    return by_model.agg(max_capacity, count("*").alias("reports"))


def with_storage_ranking(reports: DataFrame) -> DataFrame:
    """Add ``model_capacity`` and ``storage_ranking``, its descending dense rank across models.

    Both are null for a report without a model.
    """
    models, size_bytes = materialize_with_size(
        model_capacities(reports).drop("reports")
    )
    ranked = with_dense_rank(
        models, [], "model_capacity", "storage_ranking", size_bytes
    )
    return lookup_join(reports, ranked, ["model"], lookup_bytes=2 * size_bytes)


def drive_file_lineage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the source file name and file date to every drive report, and write CSV.

    A ``file_date`` that differs from the ``report_date`` indicates a late-arriving report.
    """
    reports = read_table(spark, data_dir, "drive_stats")
    report_sources = reports.select("source_path", "report_date", "serial_number")
    lineage = with_lineage(report_sources, "source_path")
    write_csv(
        lineage, get_job_folder(spark, "drive_file_lineage", data_dir, output_dir)
    )
    return lineage


def drive_capacity_rank_in_brand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank drive reports by capacity within each brand, and write CSV.

    Uses a dense rank, so equal capacities share a rank. Null capacities rank last.
    """
    ranked = _brand_ranking_report(read_table(spark, data_dir, "drive_stats"))
    write_csv(
        ranked,
        get_job_folder(spark, "drive_capacity_rank_in_brand", data_dir, output_dir),
    )
    return ranked


def drive_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the brands and reports at each capacity rank of `drive_capacity_rank_in_brand`.

    This shows how much of the fleet has its brand's largest capacity, second largest and so on.
    """
    reports = read_table(spark, data_dir, "drive_stats")
    capacity_counts = reports.groupBy(
        extract_brand("model").alias("brand"), "capacity_bytes"
    ).count()
    ranked = number_rows(
        capacity_counts, ["brand"], desc_with_tiebreakers("capacity_bytes"), "rank"
    )
    return ranked.groupBy(col("rank").cast("int").alias("brand_wise_ranking")).agg(
        count("*").alias("brands"), F.sum("count").alias("reports")
    )


def drive_storage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drive models by capacity and join the ranking to every report.

    Each model is ranked by its maximum reported capacity, since some reports lack the correct
    value. Equal capacities share a rank.
    """
    return with_storage_ranking(read_table(spark, data_dir, "drive_stats")).select(
        "report_date", "serial_number", "model", "model_capacity", "storage_ranking"
    )


def drive_capacity_buckets(
    spark: SparkSession, data_dir: str, buckets: int = 4
) -> DataFrame:
    """Split drive models into equal-sized buckets by descending capacity."""
    models = model_capacities(read_table(spark, data_dir, "drive_stats"))
    return with_buckets(
        models, desc_with_tiebreakers("model_capacity", "model"), buckets, "bucket"
    )


def drive_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a hash key of date and serial number to every report, and count the rows per key.

    The key depends only on those columns, so it is deterministic across runs. ``key_rows`` above 1
    indicates duplicate reports for the same drive and day.
    """
    key_cols = ["report_date", "serial_number"]
    reports = read_table(spark, data_dir, "drive_stats").select(*key_cols)
    # Nearly all keys are unique, so only the duplicate keys are joined back.
    duplicate_keys = reports.groupBy(*key_cols).count().filter(col("count") > 1)
    return lookup_join(reports, duplicate_keys, key_cols, null_safe=True).select(
        *key_cols,
        hash_key(*key_cols).alias("primary_key"),
        coalesce("count", lit(1)).alias("key_rows"),
    )


def drive_enrichment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the zipped drive reports once and add lineage, brand, storage ranking and key.

    Writes CSV to ``enriched`` (with all source columns), ``drive_capacity_rank_in_brand`` and
    ``skipped_archives``.
    """
    folder = get_job_folder(spark, "drive_enrichment_job", data_dir, output_dir)
    rows = staged(
        csv_records(csv_blocks(read_archives(spark, data_dir, "drives")), ZIPPED_TYPES)
    )
    reports = only_records(rows)

    def write_enriched() -> DataFrame:
        derived_cols = {
            "brand": extract_brand("model"),
            "primary_key": hash_key("date", "serial_number"),
        }
        enriched = with_lineage(with_storage_ranking(reports), "url").withColumns(
            derived_cols
        )
        write_csv(enriched, f"{folder}/enriched")
        return enriched

    def write_brand_ranking() -> None:
        ranked = _brand_ranking_report(reports.withColumnRenamed("date", "report_date"))
        write_csv(ranked, f"{folder}/drive_capacity_rank_in_brand")

    enriched, *_ = run_concurrently(
        spark,
        write_enriched,
        write_brand_ranking,
        lambda: write_csv(only_problems(rows), f"{folder}/skipped_archives"),
    )
    source_cols = ["url", "date", "serial_number", "model", "capacity_bytes"]
    added_cols = ["source_file", "file_date", "brand", "storage_ranking", "primary_key"]
    return enriched.select(*source_cols, *added_cols)


def _brand_ranking_report(reports: DataFrame) -> DataFrame:
    columns = ["report_date", "serial_number", "model", "capacity_bytes"]
    return with_brand_ranking(reports.select(*columns))
