"""Match trades against a policy's rules.

Rules are compiled to conditions in a single projection, so matching needs neither a join nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import case_when, create_inline_table, map_codes, is_in
from branchlens.policies import Rule, SamplingPolicy


def build_rule_catalog(spark: SparkSession, policy: SamplingPolicy) -> DataFrame:
    """Return one row per rule with its rank, its condition, and the quota and gate threshold of its sample type."""
    rows = [
        (
            rule.id,
            rule.description,
            rule.condition,
            *astuple(policy.quotas[rule.sample_type]),
        )
        for rule in policy.rules
    ]
    return with_rule_columns(
        create_inline_table(
            spark, rows, "rule_id", "description", "condition", "quota", "gate"
        ),
        policy,
    )


def first_rule_met(rules: Sequence[Rule]) -> str:
    """Return SQL for the id of the first rule that a trade matches, or null if it matches none."""
    return case_when({rule.id: rule.condition for rule in rules})


def matches_any_rule_sql(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate for whether a trade matches at least one of the rules."""
    return " OR ".join(f"({rule.condition})" for rule in rules)


def is_opening_rule_sql(policy: SamplingPolicy) -> str:
    """Return a SQL predicate for whether ``rule_id`` is a rule that selects the first trade of a new plan."""
    return is_in("rule_id", [rule.id for rule in policy.rules if rule.opens_plan])


def rule_attribute_sql(policy: SamplingPolicy, attribute: str) -> str:
    """Return SQL that maps ``rule_id`` to the given rule attribute."""
    return map_codes(
        "rule_id", {rule.id: getattr(rule, attribute) for rule in policy.rules}
    )


def with_rule_columns(matches: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Add the sample type, rank and subrank of the rule in ``rule_id``."""
    return matches.selectExpr(
        "*",
        f"{rule_attribute_sql(policy, 'sample_type')} AS sample_type",
        f"{rule_attribute_sql(policy, 'rank')} AS rule_rank",
        f"CAST({rule_attribute_sql(policy, 'subrank')} AS INT) AS rule_subrank",
    )


def find_all_matches(trades: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Return one row per trade and matching rule, excluding the opening-trade rule, which depends on other trades."""
    return _explode_rule_matches(
        trades, policy, [[rule] for rule in policy.rules if not rule.opens_plan]
    )


def best_matches(trades: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Return one row per trade and sample type, with the highest-priority matching rule of that type."""
    return _explode_rule_matches(
        trades, policy, [policy.rules_of(sample_type) for sample_type in policy.quotas]
    )


def _explode_rule_matches(
    trades: DataFrame, policy: SamplingPolicy, rule_groups: Sequence[Sequence[Rule]]
) -> DataFrame:
    rule_ids = (
        f"CAST(array({', '.join(map(first_rule_met, rule_groups))}) AS ARRAY<INT>)"
    )
    return with_rule_columns(
        trades.selectExpr("*", f"explode({rule_ids}) AS rule_id").filter(
            "rule_id IS NOT NULL"
        ),
        policy,
    )
