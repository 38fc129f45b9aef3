"""Jobs that measure sampling effectiveness and evaluate alternative sampling designs."""

from branchlens.plans.tuning.alternatives import (
    date_basis_comparison,
    kyc_sample_group_gate,
    new_account_first_trades,
    new_plan_cash_trades,
    order_level_sample,
    population_by_date_basis,
    population_with_new_plan_cash,
    seeded_trade_sample,
)
from branchlens.plans.tuning.comparisons import (
    sample_generation_diff,
    senior_cohort_mismatch,
    threshold_what_if,
)
from branchlens.plans.tuning.coverage import (
    population_funnel,
    rep_review_coverage,
    rule_yield,
    sample_gate_report,
)

__all__ = [
    "date_basis_comparison",
    "kyc_sample_group_gate",
    "new_account_first_trades",
    "new_plan_cash_trades",
    "order_level_sample",
    "population_by_date_basis",
    "population_funnel",
    "population_with_new_plan_cash",
    "rep_review_coverage",
    "rule_yield",
    "sample_gate_report",
    "sample_generation_diff",
    "seeded_trade_sample",
    "senior_cohort_mismatch",
    "threshold_what_if",
]
