"""Incremental loads of the ledger tables.

Each load is idempotent and writes only new or changed rows, as a single batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, expr, when

from wharfline.functions.dates import timestamp_literal
from wharfline.operators.joins import prefilter
from wharfline.operators.ranking import (
    first_per_group,
    asc_nulls_last,
    desc_with_tiebreakers,
)
from wharfline.operators.shaping import union_all
from wharfline.plans.ledger.schema import ACCOUNTS, TRANSACTIONS
from wharfline.sinks.batch_store import AppendTable, BatchStore, UpsertTable
from wharfline.sources.tables import read_table
from wharfline.storage import get_state_folder


def open_transaction_store(spark: SparkSession, folder: str) -> BatchStore:
    """Open the store for the append-only ``transactions`` table used by `append_transactions`."""
    schema = f"{TRANSACTIONS.schema}, received_at timestamp_ntz"
    return BatchStore(spark, folder, {"transactions": AppendTable(schema)})


def append_transactions(store: BatchStore, incoming: DataFrame) -> None:
    """Insert the earliest row for each transaction id that is not already in the table."""
    key_cols = ["transaction_id"]
    tiebreakers = ["transaction_date", "product_id", "quantity", "account_id"]
    order_by = asc_nulls_last(
        "received_at", *tiebreakers, "product_code", "product_description"
    )
    typed_rows = TRANSACTIONS.typed(incoming).dropna(subset=key_cols)
    existing_keys = prefilter(
        store.read("transactions").select(*key_cols), incoming, key_cols
    )
    new_rows = first_per_group(typed_rows, key_cols, order_by).join(
        existing_keys, key_cols, "left_anti"
    )
    batch_id = store.next_batch
    store.write(batch_id, "transactions", new_rows)
    store.commit(batch_id)


def open_account_store(spark: SparkSession, folder: str) -> BatchStore:
    """Open the store for the ``accounts`` table that `merge_accounts` upserts into."""
    schema = (
        f"{ACCOUNTS.schema}, received_at timestamp_ntz, first_received_at timestamp_ntz"
    )
    return BatchStore(spark, folder, {"accounts": UpsertTable(schema, ["customer_id"])})


def merge_accounts(store: BatchStore, incoming: DataFrame) -> None:
    """Upsert accounts, keeping the latest row for each customer.

    Existing and incoming rows are ranked together with the same tiebreakers, so the result does
    not depend on how the input was split into batches.
    """
    key_cols = ["customer_id"]
    order_by = desc_with_tiebreakers(
        "received_at", *(field.name for field in ACCOUNTS.fields[1:])
    )
    typed_rows = ACCOUNTS.typed(incoming).dropna(subset=key_cols)
    customer_ids = typed_rows.select(key_cols).distinct()
    existing = store.read("accounts", needed=customer_ids).join(
        customer_ids, key_cols, "left_semi"
    )
    updates = typed_rows.selectExpr(
        "*", "received_at AS first_received_at", "true AS is_new"
    )
    versions = union_all([existing, updates])
    first_received = versions.groupBy(key_cols).agg(
        expr("min(first_received_at) AS first_received_at"),
        expr("min(if(is_new, NULL, first_received_at)) AS stored_first"),
    )
    latest = first_per_group(
        versions.drop("first_received_at"), key_cols, [*order_by, asc("is_new")]
    )
    changed_rows = latest.join(first_received, key_cols).filter(
        "is_new OR first_received_at < stored_first"
    )
    batch_id = store.next_batch
    store.write(batch_id, "accounts", changed_rows)
    store.commit(batch_id)


def transaction_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2022-08-01",
) -> DataFrame:
    """Load the transactions received before `cutoff`, then append the later ones.

    Existing transactions are never updated or duplicated. Returns the table, with ``appended``
    set for rows from the second batch.
    """
    store = open_transaction_store(
        spark, get_state_folder(spark, "transaction_append", output_dir)
    )
    transactions = read_table(spark, data_dir, TRANSACTIONS.name)
    is_incremental = col("received_at") >= timestamp_literal(cutoff)
    append_transactions(store, transactions.filter(~is_incremental))
    append_transactions(store, transactions.filter(is_incremental))
    output_cols = [
        "transaction_id",
        "transaction_date",
        "product_id",
        "quantity",
        "account_id",
    ]
    return store.read("transactions").select(
        *output_cols, is_incremental.alias("appended")
    )


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2022-07-01",
) -> DataFrame:
    """Load the accounts received before `cutoff`, then upsert the later ones.

    Returns the table, holding each customer's latest row in full. ``change`` is ``kept`` if all
    of the customer's rows precede the cutoff, ``inserted`` if none do, and ``updated`` otherwise.
    """
    store = open_account_store(
        spark, get_state_folder(spark, "account_upsert", output_dir)
    )
    accounts = read_table(spark, data_dir, ACCOUNTS.name)
    is_incremental = col("received_at") >= timestamp_literal(cutoff)
    merge_accounts(store, accounts.filter(~is_incremental))
    merge_accounts(store, accounts.filter(is_incremental))
    is_new = col("first_received_at") >= timestamp_literal(cutoff)
    change_type = (
        when(~is_incremental, "kept").when(is_new, "inserted").otherwise("updated")
    )
    return (
        store.read("accounts")
        .withColumn("change", change_type)
        .drop("first_received_at")
    )
