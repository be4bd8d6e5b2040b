"""Sales metrics computed by joining the ledger tables on their foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wharfline.functions.parsing import parse_as
from wharfline.functions.text import empty_to_null
from wharfline.operators.joins import lookup_join
from wharfline.operators.ranking import (
    first_per_group,
    desc_with_tiebreakers,
    top_n_per_group,
)
from wharfline.sources.tables import read_table


def top_products_per_state(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Find the best-selling products per state, using the state in each account's latest row.

    Transactions with an unknown product or account, or a non-integer quantity, are excluded.
    Products and accounts are deduplicated to prevent join fan-out.
    """
    accounts = read_table(spark, data_dir, "accounts").select(
        col("customer_id").alias("account_id"),
        empty_to_null("state").alias("state"),
        "received_at",
    )
    latest_accounts = first_per_group(
        accounts, ["account_id"], desc_with_tiebreakers("received_at", "state")
    )
    transactions = read_table(spark, data_dir, "account_transactions").select(
        "account_id", "product_id", parse_as("quantity", "int").alias("quantity")
    )
    sales = (
        lookup_join(
            transactions, latest_accounts.drop("received_at"), ["account_id"], "inner"
        )
        .groupBy("state", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            count("quantity").alias("transaction_count"),
        )
        .filter(col("transaction_count") > 0)
    )
    product_ids = (
        read_table(spark, data_dir, "products").select("product_id").distinct()
    )
    matched_sales = sales.join(product_ids, "product_id")
    top_products = top_n_per_group(
        matched_sales, ["state"], desc_with_tiebreakers("units", "product_id"), top_n
    )
    return top_products.select(
        "state", "rank", "product_id", "units", "transaction_count"
    )
