"""All-or-nothing load of each shop's CSV export (``ledger/<shop>/<table>.csv``)."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    inline,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from wharfline.concurrency import run_concurrently
from wharfline.functions.delimited import split_fields
from wharfline.operators.constraints import Table, count_violations_per_scope
from wharfline.operators.joins import lookup_join
from wharfline.operators.partitioning import materialize_with_size
from wharfline.operators.shaping import union_all, union_labelled
from wharfline.plans.ledger.schema import SHOP_LEDGER
from wharfline.sinks.batch_store import BatchStore, OverwriteTable
from wharfline.sources.csv_lines import read_lines
from wharfline.storage import get_job_folder, staged

TABLE_NAMES = [table.name for table in SHOP_LEDGER]
FAILURES_SCHEMA = (
    "shop string, table_name string, fault string, rows bigint, example_key string"
)


def open_shop_ledger_store(spark: SparkSession, folder: str) -> BatchStore:
    """Open the `ledger_load_job` store: three typed tables plus ``failures`` for rejected shops."""
    tables = {
        table.name: OverwriteTable(f"shop string, {table.schema}")
        for table in SHOP_LEDGER
    }
    return BatchStore(
        spark, folder, tables | {"failures": OverwriteTable(FAILURES_SCHEMA)}
    )


def ledger_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed tables with the shop exports that are complete and pass validation.

    Any missing file, malformed line, invalid value, duplicate key or orphan row rejects the whole
    shop. The tables are committed atomically and can then be queried as ``shop_<table>``. Returns
    the number of rows read and loaded per shop and table.
    """
    store = open_shop_ledger_store(
        spark, get_job_folder(spark, "ledger_load_job", data_dir, output_dir)
    )
    batch_id = store.next_batch
    lines = staged(
        _parse_shop_lines(read_lines(spark, data_dir, "ledger/")), partition_by=["file"]
    )
    exports = {table: _read_export(lines, table) for table in SHOP_LEDGER}
    failures = union_all(
        [count_violations_per_scope(exports, "shop"), _find_missing_files(lines)]
    )
    failed_shops, size_bytes = materialize_with_size(
        store.write(batch_id, "failures", failures).select("shop")
    )

    def load_table(table: Table) -> DataFrame:
        valid_rows = lookup_join(
            exports[table], failed_shops, ["shop"], "left_anti", lookup_bytes=size_bytes
        )
        return store.write(batch_id, table.name, table.typed(valid_rows))

    loaded_tables = run_concurrently(
        spark, *(partial(load_table, table) for table in SHOP_LEDGER)
    )
    store.commit(batch_id)
    store.publish("shop_")
    return _build_load_report(
        lines, dict(zip(TABLE_NAMES, loaded_tables)), failed_shops
    )


def _parse_shop_lines(lines: DataFrame) -> DataFrame:
    """Split export lines into ``fields`` and derive ``shop`` and ``file`` from each line's path."""
    folder = substring_index("file_path", "/", 2)
    shop = substring_index(folder, "/", -1)
    file = substr("file_path", length(folder) + 2)
    is_export = file.isin(*(f"{name}.csv" for name in TABLE_NAMES))
    return lines.filter(col("file_path") != folder).select(
        shop.alias("shop"),
        "line_no",
        when(is_export, split_fields("line_text")).alias("fields"),
        when(is_export, file).otherwise("other").alias("file"),
    )


def _read_export(lines: DataFrame, table: Table) -> DataFrame:
    """Return a table's records as string columns, setting ``fault`` on a field count mismatch."""
    return lines.filter(f"file = '{table.name}.csv' AND line_no > 1").selectExpr(
        "shop",
        *(
            f"get(fields, {index}) AS {field.name}"
            for index, field in enumerate(table.fields)
        ),
        f"if(size(fields) != {len(table.fields)}, 'wrong_field_count', NULL) AS fault",
    )


def _find_missing_files(lines: DataFrame) -> DataFrame:
    exists_flags = (
        bool_or(col("file") == f"{name}.csv").alias(name) for name in TABLE_NAMES
    )
    files = (
        lines.groupBy("shop")
        .agg(*exists_flags)
        .unpivot("shop", None, "table_name", "found")
    )
    return (
        files.filter("NOT found").drop("found").withColumn("fault", lit("missing_file"))
    )


def _build_load_report(
    lines: DataFrame, tables: Mapping[str, DataFrame], failed_shops: DataFrame
) -> DataFrame:
    """Build one row per shop and table in a single aggregation of lines, loaded rows and failures."""
    loaded = union_labelled(
        "stored_in", {name: tables[name].select("shop") for name in tables}
    )
    combined = union_all([lines, loaded, failed_shops.withColumn("failed", lit(True))])
    table_stats = (
        struct(
            lit(name).alias("table_name"),
            expr("count(failed) = 0 AS committed"),
            expr(f"count_if(file = '{name}.csv' AND line_no > 1) AS rows_read"),
            expr(f"count_if(stored_in = '{name}') AS rows_loaded"),
        )
        for name in tables
    )
    shop_stats = combined.groupBy("shop").agg(array(*table_stats).alias("tables"))
    return shop_stats.select("shop", inline("tables"))
