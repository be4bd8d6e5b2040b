"""Raw input tables, each stored in a data folder as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from wharfline.functions import quoted
from wharfline.storage import list_names

SCHEMAS = {
    "rides": """
        ride_id string, rideable_type string, started_at string, ended_at string,
        start_station_name string, start_station_id string, end_station_name string,
        end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double,
        member_casual string, received_at timestamp_ntz""",
    "trips": """
        trip_id bigint, start_time string, end_time string, tripduration string,
        from_station_id bigint, from_station_name string, to_station_id bigint,
        to_station_name string, usertype string, gender string, birthyear int""",
    "drive_stats": """
        source_path string, report_date date, serial_number string, model string,
        capacity_bytes bigint, failure int, smart_5_raw bigint, smart_9_raw bigint,
        smart_187_raw bigint, smart_194_raw bigint, smart_197_raw bigint""",
    "vehicles": """
        vin string, county string, city string, state string, postal_code int, model_year int,
        make string, model string, electric_vehicle_type string,
        clean_alternative_fuel_vehicle_cafv_eligibility string, electric_range bigint,
        base_msrp bigint, legislative_district bigint, dol_vehicle_id bigint,
        vehicle_location string, electric_utility string, census_2020_tract string""",
    "products": "product_id bigint, product_code string, product_description string",
    "accounts": """
        customer_id bigint, first_name string, last_name string, address_1 string,
        address_2 string, city string, state string, zip_code string, join_date string,
        received_at timestamp_ntz""",
    "account_transactions": """
        transaction_id string, transaction_date string, product_id bigint, product_code string,
        product_description string, quantity string, account_id bigint,
        received_at timestamp_ntz""",
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "delimited_lines": "file_path string, line_no bigint, line_text string",
    "zip_archives": """
        url string, feed string, http_status int, content_disposition string, body binary""",
    "index_pages": "url string, html string",
    "pages": "page_id bigint, url string, html string",
    "web_files": "url string, http_status int, last_modified string, body binary",
    "json_files": "file_path string, body string",
}

LEDGER_TABLES = ("products", "accounts", "account_transactions")
# Tables with one row per record. The other tables have one row per file, page or line.
RECORD_TABLES = ("rides", "trips", "drive_stats", "vehicles", *LEDGER_TABLES)

# CSV headers whose column name differs from the normalized header.
HEADER_OVERRIDES = {
    "VIN (1-10)": "vin",
    "2020 Census Tract": "census_2020_tract",
    "date": "report_date",
}

HTTP_OK = 200


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def column_types(name: str) -> dict[str, str]:
    """Return a table's declared column names and types, in schema order."""
    return dict(column.split() for column in SCHEMAS[name].split(","))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table with the schema stored in its Parquet files, for profiling reports."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in `data_dir` as a temporary view of the same name."""
    for entry in list_names(spark, data_dir):
        if entry.endswith(".parquet"):
            name = entry.removesuffix(".parquet")
            read_with_file_schema(spark, data_dir, name).createOrReplaceTempView(
                quoted(name)
            )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Stream a table's files as they arrive, reading about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
