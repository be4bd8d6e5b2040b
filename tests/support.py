"""Test helpers for building input tables, reading outputs and comparing rows."""

import csv
import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wharfline.sources.tables import column_types, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: Sequence[Mapping | tuple]) -> str:
    """Append a Parquet file to each named table. Columns missing from a row are null."""
    for table_name, rows in tables.items():
        types = column_types(table_name)
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        records = [
            row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
        ]
        table_dir = Path(table_path(str(folder), table_name))
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), file)
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [
                repr(round(value, 6)) for value in row if isinstance(value, float)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return repr(left) == repr(right) or math.isclose(left, right, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {extra[:3]}, lacks {missing[:3]}"


def build_zip(
    *members: tuple[str, str | bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive from (name, content) members, in order. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build_csv_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build ``csv_lines`` table rows from a mapping of file paths to lines."""
    return [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def read_csv(file: Path) -> list[list[str]]:
    """Read all records from a CSV file, including the header."""
    with file.open(newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream))


def read_single_csv(folder: Path) -> list[list[str]]:
    """Read the records from a report folder, which must contain exactly one CSV file."""
    (file,) = folder.glob("*.csv")
    return read_csv(file)


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a folder as dicts keyed by column name."""
    files = map(read_csv, sorted(folder.glob("*.csv")))
    return [
        dict(zip(header, record)) for header, *records in files for record in records
    ]


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under a folder, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression with ``texts`` as column ``v`` and return the results in order."""
    df = spark.createDataFrame(pa.table({"v": pa.array(list(texts), pa.string())}))
    return [value for (value,) in df.select(expression).collect()]
