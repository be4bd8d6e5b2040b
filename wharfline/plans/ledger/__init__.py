"""Products, accounts and their transactions."""

from wharfline.plans.ledger.deliveries import account_upsert, transaction_append
from wharfline.plans.ledger.integrity import (
    ledger_key_violations,
    ledger_load_with_quarantine,
    ledger_orphan_transactions,
    ledger_type_conformance,
)
from wharfline.plans.ledger.sales import top_products_per_state
from wharfline.plans.ledger.shops import ledger_load_job

__all__ = [
    "account_upsert",
    "ledger_key_violations",
    "ledger_load_job",
    "ledger_load_with_quarantine",
    "ledger_orphan_transactions",
    "ledger_type_conformance",
    "top_products_per_state",
    "transaction_append",
]
