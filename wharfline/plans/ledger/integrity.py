"""Data integrity checks for the raw ledger, and a load that quarantines invalid rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from wharfline.concurrency import run_concurrently
from wharfline.operators import constraints
from wharfline.operators.constraints import Field, Table
from wharfline.operators.shaping import union_all, union_labelled
from wharfline.plans.ledger.schema import ACCOUNTS, LEDGER, PRODUCTS, TRANSACTIONS
from wharfline.sinks.batch_store import BatchStore, OverwriteTable
from wharfline.sources.tables import SCHEMAS, read_table
from wharfline.storage import get_job_folder


def ledger_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate primary keys that would make a ledger load fail.

    Identical rows also count as duplicates, and an empty string counts as a null key.
    """

    def find_violations(table: Table) -> DataFrame:
        return constraints.find_key_violations(
            read_table(spark, data_dir, table.name), table
        ).select(
            col("key").cast("string").alias("key_value"),
            when(isnull("key"), "null_key")
            .otherwise("repeated_key")
            .alias("violation"),
            "row_count",
        )

    return union_labelled(
        "table_name", {table.name: find_violations(table) for table in LEDGER}
    )


def ledger_orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions that reference a missing product or account, one row per violation.

    Null foreign keys are allowed, and a parent row matches even if it is otherwise invalid.
    """
    transactions = read_table(spark, data_dir, TRANSACTIONS.name)
    key_names = {table.name: table.key.name for table in LEDGER}

    def find_orphans(field: Field) -> DataFrame:
        parent_keys = read_table(spark, data_dir, field.parent).select(
            key_names[field.parent]
        )
        return constraints.find_orphans(transactions, field.name, parent_keys).select(
            "transaction_id",
            lit(field.name).alias("foreign_key"),
            col(field.name).alias("missing_value"),
        )

    return union_all(map(find_orphans, TRANSACTIONS.foreign_keys))


def ledger_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger values that violate their declared length or type.

    Returns one row per constrained column. Null and empty values count as ``missing``, not as
    violations.
    """
    reports = {
        table.name: constraints.check_conformance(
            read_table(spark, data_dir, table.name), table
        )
        for table in LEDGER
    }
    return union_labelled("table_name", reports)


def open_ledger_store(spark: SparkSession, folder: str) -> BatchStore:
    """Open the store for `ledger_load_with_quarantine`, with a ``<name>_quarantine`` per table."""
    schemas = {table.name: table.schema for table in LEDGER}
    schemas |= {
        f"{t.name}_quarantine": f"{SCHEMAS[t.name]}, verdict string" for t in LEDGER
    }
    return BatchStore(
        spark,
        folder,
        {name: OverwriteTable(schema) for name, schema in schemas.items()},
    )


def ledger_load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed ledger tables with the valid rows and quarantine the rest unchanged.

    Rejecting a product or account cascades to its transactions. All six tables are committed
    atomically and can then be queried as ``ledger_<table>``. Returns the validation result of every
    input row, read back from those tables.
    """
    folder = get_job_folder(spark, "ledger_load_with_quarantine", data_dir, output_dir)
    store = open_ledger_store(spark, folder)
    batch_id = store.next_batch

    def load_table(table: Table, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
        raw_rows = read_table(spark, data_dir, table.name)
        valid_rows, invalid_rows = constraints.split_valid(raw_rows, table, parent_keys)
        loaded, _ = run_concurrently(
            spark,
            lambda: store.write(batch_id, table.name, valid_rows),
            lambda: store.write(batch_id, f"{table.name}_quarantine", invalid_rows),
        )
        return loaded.select(table.key.name)

    def read_results(table: Table) -> DataFrame:
        loaded = store.read(table.name).withColumn("verdict", lit("loaded"))
        return union_all(
            df.select(table.key.typed(df).cast("string").alias("key_value"), "verdict")
            for df in (loaded, store.read(f"{table.name}_quarantine"))
        )

    product_keys, account_keys = run_concurrently(
        spark, lambda: load_table(PRODUCTS, {}), lambda: load_table(ACCOUNTS, {})
    )
    load_table(TRANSACTIONS, {PRODUCTS.name: product_keys, ACCOUNTS.name: account_keys})
    store.commit(batch_id)
    store.publish("ledger_")
    return union_labelled(
        "table_name", {table.name: read_results(table) for table in LEDGER}
    )
