"""Jobs that keep a saved table up to date. Each is idempotent and safe to stop, restart and replay."""

from branchlens.plans.loads.audit import audit_lake_load, kyc_field_history
from branchlens.plans.loads.balances import latest_balance_upsert
from branchlens.plans.loads.capture import capture_trade_changes
from branchlens.plans.loads.layouts import monthly_source_copy, order_bucket_load
from branchlens.plans.loads.ledger import quarterly_sample_ledger
from branchlens.plans.loads.orders import order_archive_merge
from branchlens.plans.loads.trades import load_trade_extracts, trade_month_refresh

__all__ = [
    "audit_lake_load",
    "capture_trade_changes",
    "kyc_field_history",
    "latest_balance_upsert",
    "load_trade_extracts",
    "monthly_source_copy",
    "order_archive_merge",
    "order_bucket_load",
    "quarterly_sample_ledger",
    "trade_month_refresh",
]
