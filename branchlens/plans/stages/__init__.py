"""Intermediate tables of the reports, for tracing why a trade or KYC change was or was not sampled."""

from branchlens.plans.stages.changes import (
    kyc_change_events,
    kyc_eligible_population,
    kyc_field_changes,
    kyc_gate_report,
)
from branchlens.plans.stages.orders import dedupe_orders_global, dedupe_orders_scoped
from branchlens.plans.stages.profiles import (
    branch_scope,
    client_kyc_profile,
    plan_kyc_profile,
)
from branchlens.plans.stages.samples import (
    sample_direct,
    sample_new_account,
    sample_senior,
    sample_supervision,
)
from branchlens.plans.stages.trades import (
    approved_trades,
    best_rule_per_trade,
    eligible_population,
    rule_matches,
    trade_population,
)

__all__ = [
    "approved_trades",
    "best_rule_per_trade",
    "branch_scope",
    "client_kyc_profile",
    "dedupe_orders_global",
    "dedupe_orders_scoped",
    "eligible_population",
    "kyc_change_events",
    "kyc_eligible_population",
    "kyc_field_changes",
    "kyc_gate_report",
    "plan_kyc_profile",
    "rule_matches",
    "sample_direct",
    "sample_new_account",
    "sample_senior",
    "sample_supervision",
    "trade_population",
]
