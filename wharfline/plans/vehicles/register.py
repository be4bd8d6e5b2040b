"""Load the vehicle register from CSV files into a catalog table."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.functions.delimited import normalise_column_names
from wharfline.operators.shaping import union_labelled
from wharfline.plans.vehicles import reports
from wharfline.sinks.tables import replace_table
from wharfline.sources.csv_lines import read_lines, scan_by_name
from wharfline.sources.tables import HEADER_OVERRIDES, column_types
from wharfline.storage import get_job_folder

REGISTER_TABLE = "vehicle_register"


def parse_register(lines: DataFrame) -> DataFrame:
    """Parse register CSV lines into typed vehicle records, matching columns by header name."""
    return scan_by_name(
        lines,
        column_types("vehicles"),
        normalise_column_names("header", HEADER_OVERRIDES),
    )


def vehicle_csv_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = REGISTER_TABLE,
) -> DataFrame:
    """Overwrite the catalog table `table` with the register files under ``vehicles/``.

    Headers are normalised to SQL identifiers that need no quoting. Records with the wrong field
    count are skipped, unparseable numbers become null, and strings keep their leading zeros.
    """
    folder = get_job_folder(spark, "vehicle_csv_to_table", data_dir, output_dir)
    return replace_table(
        parse_register(read_lines(spark, data_dir, "vehicles/")), table, folder
    )


def vehicle_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = REGISTER_TABLE,
) -> DataFrame:
    """Load the register from CSV and return the union of four reports, labelled by ``report``.

    The counts per model year are also written to ``per_model_year``, partitioned by model year.
    """
    folder = get_job_folder(spark, "vehicle_reports_job", data_dir, output_dir)
    register = parse_register(read_lines(spark, data_dir, "vehicles/"))
    vehicles = replace_table(register, table, f"{folder}/register")
    counts_per_year = reports.write_count_per_model_year(
        vehicles, f"{folder}/per_model_year"
    )
    top_models = reports.most_popular(vehicles, "make", "model")
    reports_by_name = {
        "per_city": reports.count_per_city(vehicles),
        "top_models": top_models.withColumnRenamed("count_ev", "vehicles"),
        "top_per_postal_code": reports.most_popular_per_postal_code(vehicles),
        "per_model_year": counts_per_year.withColumnRenamed("count", "vehicles"),
    }
    combined = union_labelled("report", reports_by_name)
    return combined.select(
        "report", "city", "postal_code", "model_year", "make", "model", "vehicles"
    )
