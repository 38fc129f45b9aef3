"""The five branch review reports and the review pack that bundles them."""

from branchlens.plans.reports.approvers import approver_directory
from branchlens.plans.reports.blotter import trade_blotter
from branchlens.plans.reports.client_files import sampled_client_files
from branchlens.plans.reports.kyc_samples import (
    kyc_change_sample,
    kyc_change_sample_individual,
)
from branchlens.plans.reports.leverage import leveraged_plans
from branchlens.plans.reports.pack import review_pack_export
from branchlens.plans.reports.requests import (
    check_review_requests,
    serve_review_requests,
)
from branchlens.plans.reports.sized_samples import confidence_sized_sample
from branchlens.plans.reports.stored_policies import stored_policy_samples
from branchlens.plans.reports.trade_samples import (
    approval_source_sample,
    trade_sample,
    trade_sample_approved,
    trade_sample_flat,
    trade_sample_individual,
)

__all__ = [
    "approval_source_sample",
    "approver_directory",
    "check_review_requests",
    "confidence_sized_sample",
    "kyc_change_sample",
    "kyc_change_sample_individual",
    "leveraged_plans",
    "review_pack_export",
    "sampled_client_files",
    "serve_review_requests",
    "stored_policy_samples",
    "trade_blotter",
    "trade_sample",
    "trade_sample_approved",
    "trade_sample_flat",
    "trade_sample_individual",
]
