"""Extract CSV members from downloaded zip archives and record the outcome of every download."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, zeroifnull

from wharfline.functions.paths import download_name, file_name
from wharfline.sinks.landing import landing_run
from wharfline.sinks.named_files import extract_members
from wharfline.sinks.reports import write_parquet
from wharfline.sources.archives import read_archives
from wharfline.sources.zip_members import Policy, first_csv, top_level_csv
from wharfline.storage import get_job_folder


def land_archives(
    archives: DataFrame, member_policy: Policy, name_expr: Column, folder: str
) -> DataFrame:
    """Extract the selected members to ``downloads``, then write and return the ``receipts``.

    Each receipt records the download's name (from `name_expr`), its ``outcome`` and the output
    path of an extracted member.
    """
    named_archives = archives.withColumn("file_name", name_expr)
    with landing_run(archives.sparkSession, f"{folder}/downloads") as landing:
        extracted = extract_members(
            named_archives, member_policy, landing, keep=["url", "file_name"]
        )
        receipts = extracted.withColumn(
            "outcome", coalesce("problem", lit("extracted"))
        )
        return write_parquet(receipts.drop("problem"), f"{folder}/receipts")


def archive_landing_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the first CSV member of every zip download and report each outcome.

    The ``outcome`` is ``http_error``, ``bad_archive``, ``no_csv`` or ``extracted``, and only the
    last produces a file. Its size and SHA-256 are reported for downstream verification.
    """
    folder = get_job_folder(spark, "archive_landing_job", data_dir, output_dir)
    receipts = land_archives(
        read_archives(spark, data_dir), first_csv, file_name("url"), folder
    )
    return receipts.select(
        "url", "file_name", "outcome", "member", "member_bytes", "member_sha256"
    )


def zip_top_level_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all top-level CSV members of every download, named by its response header or URL.

    Returns one row per download, with the same outcomes as `archive_landing_job`. If any selected
    member is corrupt, nothing is extracted from that archive.
    """
    folder = get_job_folder(spark, "zip_top_level_extract", data_dir, output_dir)
    name_expr = download_name("url", "content_disposition")
    receipts = land_archives(
        read_archives(spark, data_dir), top_level_csv, name_expr, folder
    )
    return receipts.groupBy("url", "file_name", "outcome").agg(
        count("member").cast("int").alias("extracted_members"),
        zeroifnull(F.sum("member_bytes")).alias("extracted_bytes"),
    )
