"""Parse gzip manifests (one path per line) and read the gzip text files they reference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    length,
    lit,
    when,
    zeroifnull,
)

from wharfline.functions.urls import extract_origin
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import repartition_blocks, materialize_with_size
from wharfline.operators.ranking import first_per_group, asc_nulls_last, number_rows
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.sinks.reports import write_csv, write_parquet
from wharfline.sources.gzip_text import (
    read_gzip_blocks,
    select_gzip_downloads,
    extract_stripped_lines,
)
from wharfline.sources.tables import read_table
from wharfline.storage import get_job_folder, staged

MANIFEST_SUFFIX = ".paths.gz"


def parse_manifest_entries(files: DataFrame) -> DataFrame:
    """Resolve each non-blank line of the readable manifests to a ``file_url`` on the same host."""
    lines = extract_stripped_lines(
        read_gzip_blocks(files.filter(col("url").endswith(MANIFEST_SUFFIX)))
    )
    return filter_without_pushdown(lines, col("line") != "").select(
        col("url").alias("manifest_url"),
        col("line_no").alias("manifest_line_no"),
        concat(extract_origin("url"), lit("/"), "line").alias("file_url"),
    )


def filter_listed_files(
    files: DataFrame, entries: DataFrame, entries_bytes: int
) -> DataFrame:
    """Return each file referenced by `entries` once, using `entries_bytes` as a join size hint."""
    listed_urls = entries.select(col("file_url").alias("url")).distinct()
    downloads = select_gzip_downloads(files)
    return lookup_join(
        downloads, listed_urls, ["url"], "left_semi", lookup_bytes=entries_bytes
    )


def manifest_text_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the stripped lines of the first file listed in each manifest.

    The output is written to ``lines``. Manifests whose first file is missing or unreadable produce
    no lines and are listed in ``skipped_manifests``.
    """
    folder = get_job_folder(spark, "manifest_text_job", data_dir, output_dir)
    files = read_table(spark, data_dir, "web_files")
    order_by = asc_nulls_last("manifest_line_no")
    first_entries, entries_bytes = materialize_with_size(
        first_per_group(parse_manifest_entries(files), ["manifest_url"], order_by)
    )
    blocks = read_gzip_blocks(
        filter_listed_files(files, first_entries, entries_bytes)
    ).withColumnRenamed("url", "file_url")
    blocks, blocks_bytes = materialize_with_size(
        blocks.fillna(0, "first_line_no"), staged
    )
    # Join manifests to the block keys only, then repartition before joining in the text. This
    # avoids skew from large files and from files referenced by many manifests.
    block_key_cols = ["file_url", "first_line_no"]
    manifest_blocks = lookup_join(
        first_entries, blocks.select(*block_key_cols), ["file_url"]
    )
    repartitioned = repartition_blocks(manifest_blocks, "manifest_url", "first_line_no")
    lines = extract_stripped_lines(
        lookup_join(repartitioned, blocks, block_key_cols, lookup_bytes=blocks_bytes)
    )
    outcome = when(col("readable"), "ok").when(~col("readable"), "unreadable")
    rows = lines.select(
        "manifest_url",
        "file_url",
        "line_no",
        "line",
        outcome.otherwise("missing").alias("outcome"),
    )
    written_rows = write_parquet(rows, f"{folder}/lines")
    skipped = written_rows.filter(col("outcome") != "ok").drop("line_no", "line")
    write_csv(skipped, f"{folder}/skipped_manifests")
    return written_rows.filter(isnotnull("line_no")).drop("outcome")


def manifest_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line and character counts for every listed file, flagging missing or unreadable ones.

    Each file is decompressed only once, even if it is listed multiple times.
    """
    files = read_table(spark, data_dir, "web_files")
    entries, entries_bytes = materialize_with_size(parse_manifest_entries(files))
    is_readable = col("readable")
    metrics = {
        "lines": count("line"),
        "empty_lines": count_if(col("line") == ""),
        "characters": zeroifnull(F.sum(length("line"))),
    }
    file_stats = (
        extract_stripped_lines(
            read_gzip_blocks(filter_listed_files(files, entries, entries_bytes))
        )
        .groupBy(col("url").alias("file_url"), is_readable)
        .agg(
            *(when(is_readable, metric).alias(name) for name, metric in metrics.items())
        )
    )
    order_by = asc_nulls_last("manifest_line_no")
    numbered_entries = number_rows(
        entries, ["manifest_url"], order_by, "entry_no", entries_bytes
    )
    return lookup_join(numbered_entries, file_stats, ["file_url"]).select(
        "manifest_url",
        col("entry_no").cast("int"),
        "file_url",
        when(is_readable, "ok")
        .when(~is_readable, "unreadable")
        .otherwise("missing")
        .alias("outcome"),
        *metrics,
    )
