"""Tests for sampling with multiple policies in a single pass."""

import random
from collections import Counter
from dataclasses import replace

from branchlens import DEFAULT_AS_OF, DealerTables, Rule, SamplingPolicy
from branchlens.operators.rule_index import RuleIndex
from branchlens.plans.reports.stored_policies import sample_for_policies
from branchlens.plans.review import TradeReview
from branchlens.policies import Quota
from tests.support import to_multiset, get_physical_plan, started

CURRENT_POLICY = SamplingPolicy.load()
ATTRIBUTE_VALUES = {
    "trade_code int": [2111, 2211, 4611, 7111],
    "risk_code int": [10, 30, 35],
    "plan_code string": ["1", "18", "G'4"],
    "channel string": ["D", "W"],
    "trade_watch int": [0, 1],
    "horizon_code int": [2, 4],
    "gross_amount double": [-1.0, 0.0, 2499.99, 2500.0, 10000.0],
    "age int": [0, 69, 70],
    "new_plan boolean": [False, True],
}


def make_random_policy(seed, num_rules):
    rng = random.Random(seed)
    list_options = list(ATTRIBUTE_VALUES.values())[:3]
    scalar_options = list(ATTRIBUTE_VALUES.values())[3:-1]

    def make_rule(rule_id):
        conditions = [
            tuple(rng.sample(codes, rng.choice([0, 1, 2]))) for codes in list_options
        ]
        conditions += [
            rng.choice(values) if rng.random() < 0.3 else None
            for values in scalar_options
        ]
        return Rule(
            rule_id,
            rng.choice("AAAB"),
            rng.randint(1, 3),
            "",
            rng.choice([None, 1, 2]),
            *conditions,
        )

    quotas = {
        name: Quota(rng.randint(0, 3), rng.randint(0, 12))
        for name in ("A", "B", "NEW", "UNUSED")
    }
    return replace(
        CURRENT_POLICY,
        rules=(
            *map(make_rule, range(num_rules)),
            Rule(-1, "NEW", 1, "", opens_plan=True),
        ),
        quotas=quotas,
    )


def matches_rule(
    rule,
    trade_code,
    risk_code,
    plan_code,
    channel,
    trade_watch,
    horizon_code,
    amount,
    age,
    new_plan,
):
    membership_checks = (
        (trade_code, rule.trade_codes),
        (risk_code, rule.risk_codes),
        (plan_code, rule.plan_codes),
    )
    equality_checks = (
        (channel, rule.channel),
        (trade_watch, rule.trade_watch),
        (horizon_code, rule.horizon_code),
    )
    minimum_checks = (amount, rule.min_amount), (age, rule.min_age)
    return (
        all(not codes or value in codes for value, codes in membership_checks)
        and all(required in (None, value) for value, required in equality_checks)
        and all(
            minimum is None or (value is not None and value >= minimum)
            for value, minimum in minimum_checks
        )
        and (new_plan or not rule.opens_plan)
    )


def test_index_returns_same_best_matches_as_brute_force(spark):
    rng = random.Random(1)
    policies = {
        f"P{seed}": make_random_policy(seed, num_rules)
        for seed, num_rules in enumerate([150, 3, 40, 61])
    }
    policies["twin"] = policies["P2"]
    trades = [
        (
            trade_id,
            *(rng.choice([*values, None]) for values in ATTRIBUTE_VALUES.values()),
        )
        for trade_id in range(1500)
    ]
    expected = Counter()
    for name, policy in policies.items():
        for sample_type, rules in zip(
            policy.quotas, map(policy.rules_of, policy.quotas), strict=True
        ):
            best_matches = (
                (
                    trade_id,
                    next(
                        (rule for rule in rules if matches_rule(rule, *attributes)),
                        None,
                    ),
                )
                for trade_id, *attributes in trades
            )
            expected.update(
                (name, sample_type, trade_id, rule.id, rule.rank, rule.subrank)
                for trade_id, rule in best_matches
                if rule
            )

    index = RuleIndex(policies)
    trades_df = spark.createDataFrame(
        trades, ", ".join(["trade_id long", *ATTRIBUTE_VALUES])
    )
    matches_df = index.per_policy(index.best_matches(index.contenders(trades_df)))
    assert (
        to_multiset(
            matches_df.select(
                "policy",
                "sample_type",
                "trade_id",
                "rule_id",
                "rule_rank",
                "rule_subrank",
            )
        )
        == expected
    )


def test_sample_type_shared_by_policies_is_indexed_once():
    policies = {
        str(threshold): replace(
            CURRENT_POLICY,
            quotas=CURRENT_POLICY.quotas | {"DIRECT": Quota(1, threshold)},
        )
        for threshold in range(50)
    }
    assert len(RuleIndex(policies).merged.quotas) == len(CURRENT_POLICY.quotas) + 49


def test_policies_share_one_scan_per_coverage_and_match_standalone_samples(
    spark, messy
):
    policies = {"current": CURRENT_POLICY, "flat": SamplingPolicy.load("flat")}
    policies |= {f"P{seed}": make_random_policy(seed, 25) for seed in range(3)}
    tables = DealerTables(spark, messy)
    samples_df = sample_for_policies(tables, policies, DEFAULT_AS_OF)
    assert get_physical_plan(samples_df).count("FileScan parquet [trade_id") == 2

    def sample_single_policy(name):
        standalone_df = TradeReview.open(spark, tables, policy=policies[name]).picks()
        return to_multiset(
            standalone_df.selectExpr(f"'{name}'", *samples_df.columns[1:])
        )

    with started(sample_single_policy, policies) as futures:
        assert to_multiset(samples_df) == sum(
            (future.result() for future in futures.values()), Counter()
        )
        assert all(future.result() for future in futures.values())
