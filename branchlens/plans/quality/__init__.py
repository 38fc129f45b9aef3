"""Data quality checks for source errors that would silently change review results."""

from branchlens.plans.quality.approvals import (
    approval_exceptions,
    approval_source,
    approver_coverage_gaps,
    kyc_change_authority,
)
from branchlens.plans.quality.drift import audit_deliveries
from branchlens.plans.quality.integrity import (
    branch_hierarchy_audit,
    duplicate_trades,
    heavy_trade_keys,
    source_integrity_audit,
)
from branchlens.plans.quality.orders import (
    order_key_audit,
    order_trade_reconciliation,
    order_type_agreement,
    order_version_conflicts,
)
from branchlens.plans.quality.rollforward import plan_value_rollforward
from branchlens.plans.quality.trail import audit_trail_gaps

__all__ = [
    "approval_exceptions",
    "approval_source",
    "approver_coverage_gaps",
    "audit_deliveries",
    "audit_trail_gaps",
    "branch_hierarchy_audit",
    "duplicate_trades",
    "heavy_trade_keys",
    "kyc_change_authority",
    "order_key_audit",
    "order_trade_reconciliation",
    "order_type_agreement",
    "order_version_conflicts",
    "plan_value_rollforward",
    "source_integrity_audit",
]
