"""Schemas of the three ledger tables: column types, maximum lengths and keys."""

from dataclasses import replace

from wharfline.operators.constraints import Field, Table

PRODUCTS = Table(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_code", max_length=10),
        Field("product_description"),
    ),
)
ACCOUNTS = Table(
    "accounts",
    (
        Field("customer_id", "bigint"),
        Field("first_name", max_length=50),
        Field("last_name", max_length=50),
        Field("address_1"),
        Field("address_2"),
        Field("city", max_length=50),
        Field("state", max_length=50),
        Field("zip_code", max_length=10),
        Field("join_date", "date"),
    ),
)
TRANSACTIONS = Table(
    "account_transactions",
    (
        Field("transaction_id", max_length=50),
        Field("transaction_date", "date"),
        Field("product_id", "bigint", parent="products"),
        Field("product_code", max_length=10),
        Field("product_description"),
        Field("quantity", "int"),
        Field("account_id", "bigint", parent="accounts"),
    ),
)
LEDGER = (PRODUCTS, ACCOUNTS, TRANSACTIONS)


def _as_shop_table(table: Table) -> Table:
    fields = (
        replace(f, data_type="int") if f.data_type == "bigint" else f
        for f in table.fields
    )
    return Table(table.name.removeprefix("account_"), tuple(fields))


# Shop exports have the same columns, with 32-bit ids and no ``account_`` table name prefix.
SHOP_LEDGER = tuple(map(_as_shop_table, LEDGER))
