"""Sampling policies: rules, quotas and gates, defined in TOML files that compliance staff can edit.

Three trade policies ship with the library (``current``, ``approved`` and ``flat``), plus one for KYC changes.
Any job that takes a policy accepts a built-in policy name, a path to a TOML file or a policy object.
"""

from branchlens.policies.model import (
    KycPolicy,
    PolicyError,
    Quota,
    Rule,
    SamplingPolicy,
)

__all__ = ["KycPolicy", "PolicyError", "Quota", "Rule", "SamplingPolicy"]
