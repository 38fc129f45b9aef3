"""Metrics for review planning: trading activity, and workload and backlog in both tiers of order review."""

from branchlens.plans.oversight.activity import (
    approx_active_clients,
    approx_amount_quantiles,
    approx_dominant_clients,
    branch_activity_rollup,
)
from branchlens.plans.oversight.backlog import review_backlog_history
from branchlens.plans.oversight.workload import escalation_report, reviewer_workload

__all__ = [
    "approx_active_clients",
    "approx_amount_quantiles",
    "approx_dominant_clients",
    "branch_activity_rollup",
    "escalation_report",
    "review_backlog_history",
    "reviewer_workload",
]
