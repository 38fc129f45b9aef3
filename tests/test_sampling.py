"""Sampling prunes candidates before counting them. Results must match an unpruned reference for any quota and gate."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pyarrow as pa
import pytest

from branchlens.operators.kyc import select_latest_events
from branchlens.operators.sampling import (
    GATE_KEYS,
    draw_sample,
    find_candidates,
    get_top_candidates,
    count_queue_candidates,
)
from branchlens.policies import KycPolicy, Quota, Rule, SamplingPolicy
from tests.support import ts, to_multiset

RULES = (
    Rule(1, "SIZE", 1, "Large", min_amount=8),
    Rule(2, "SIZE", 2, "Middling", min_amount=3),
    Rule(3, "OPENING", 1, "First", opens_plan=True),
)


def draw_skewed_value(rng, upper_bound):
    """Return a random integer in ``[0, upper_bound)``, heavily skewed toward low values."""
    return int(upper_bound * rng.random() ** 3)


def reference_quota_sample(queues, gate_key_fn, gate, quota_fn):
    """Return each queue's top entries up to its quota, skipping gate keys with fewer than ``gate`` entries in total."""
    gate_counts = Counter()
    for key, queue in queues.items():
        gate_counts.update(gate_key_fn(key, entry) for entry in queue)
    assert min(gate_counts.values()) < gate <= max(gate_counts.values()) or gate == 0
    return Counter(
        (*key, entry[-1], rank)
        for key, queue in queues.items()
        for rank, entry in enumerate(
            sorted(
                entry for entry in queue if gate_counts[gate_key_fn(key, entry)] >= gate
            ),
            1,
        )
        if rank <= quota_fn(key)
    )


@pytest.mark.parametrize(("per_rep", "gate"), [(1, 0), (2, 25), (30, 12), (0, 12)])
def test_trade_sample_matches_reference(spark, per_rep, gate):
    rng, trades = Random(per_rep), []
    for trade_id in range(900):
        rep = draw_skewed_value(rng, 4)
        plan = draw_skewed_value(rng, 90)
        trades.append(
            {
                "trade_id": trade_id,
                "group_code": f"G{draw_skewed_value(rng, 25)}",
                "rep_id": rep,
                "rep_code": f"R{rep}",
                "plan_id": plan,
                "new_plan": plan % 2 == 0,
                "trade_date": ts("2026-05-01") + timedelta(rng.randrange(3)),
                "gross_amount": float(rng.randrange(10)),
            }
        )
    queues, opened_plans = defaultdict(list), set()
    for trade in sorted(
        trades, key=lambda trade: (trade["trade_date"], trade["trade_id"])
    ):
        group = trade["group_code"]
        rep = trade["rep_code"]
        amount = trade["gross_amount"]
        if amount >= 3:
            queues[group, "SIZE", rep].append((-amount, trade["trade_id"]))
        if trade["new_plan"] and (group, trade["plan_id"]) not in opened_plans:
            opened_plans.add((group, trade["plan_id"]))
            queues[group, "OPENING", rep].append((-amount, trade["trade_id"]))

    policy = SamplingPolicy(
        RULES, dict.fromkeys(["SIZE", "OPENING"], Quota(per_rep, gate)), listed_codes=()
    )
    trades_df = spark.createDataFrame(pa.Table.from_pylist(trades))
    for candidates_df in (
        get_top_candidates(trades_df, policy),
        find_candidates(trades_df, policy),
    ):
        sample_df = draw_sample(candidates_df, policy).select(
            *GATE_KEYS, "rep_code", "trade_id", "sample_sequence"
        )
        assert to_multiset(sample_df) == reference_quota_sample(
            queues, lambda key, _: key[:2], gate, lambda _: per_rep
        )
    counts_df = count_queue_candidates(trades_df, policy).select(
        *GATE_KEYS, "rep_code", "waiting"
    )
    assert to_multiset(counts_df) == Counter(
        (*key, len(queue)) for key, queue in queues.items()
    )


@pytest.mark.parametrize("policy", [KycPolicy(1, 3, 20), KycPolicy(25, 0, 12)])
def test_kyc_sample_matches_reference(spark, policy):
    rng = Random(policy.gate)
    events = []
    queues = defaultdict(list)
    for event_id in range(700):
        branch = draw_skewed_value(rng, 25)
        rep = draw_skewed_value(rng, 3)
        age = rng.choice([30, 70])
        day = rng.randrange(3)
        events.append(
            {
                "group_code": f"G{branch % 4}",
                "branch_id": branch,
                "rep_id": rep,
                "age": age,
                "event_time": ts("2026-05-01") + timedelta(day),
                **dict.fromkeys(
                    ["event_id", "client_id", "plan_id", "account_id"], event_id
                ),
            }
        )
        queues[f"G{branch % 4}", rep, age].append((-day, -event_id, branch, event_id))

    quotas = {30: policy.regular_per_rep, 70: policy.senior_per_rep}
    sample_df = select_latest_events(
        spark.createDataFrame(pa.Table.from_pylist(events)), policy
    )
    assert to_multiset(
        sample_df.select("group_code", "rep_id", "age", "event_id", "sample_sequence")
    ) == reference_quota_sample(
        queues, lambda _, entry: entry[2], policy.gate, lambda key: quotas[key[2]]
    )
