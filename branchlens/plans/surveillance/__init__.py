"""Surveillance checks for suspicious trading patterns that the sampling rules do not detect."""

from branchlens.plans.surveillance.accounts import (
    advisor_owned_trading,
    leverage_exposure,
    senior_account_drain,
)
from branchlens.plans.surveillance.cases import surveillance_case_queue
from branchlens.plans.surveillance.sequences import (
    bank_change_before_redemption,
    profile_change_before_purchase,
    redeem_and_rebuy,
    split_purchases,
)
from branchlens.plans.surveillance.suitability import (
    large_trades,
    profile_at_trade_time,
    unsuitable_purchases,
)

__all__ = [
    "advisor_owned_trading",
    "bank_change_before_redemption",
    "large_trades",
    "leverage_exposure",
    "profile_at_trade_time",
    "profile_change_before_purchase",
    "redeem_and_rebuy",
    "senior_account_drain",
    "split_purchases",
    "surveillance_case_queue",
    "unsuitable_purchases",
]
