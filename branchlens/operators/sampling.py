"""Draw a sample from rule matches.

Candidates are ranked in one *queue* per branch group, sample type and rep. The sample takes the top rows of each
queue, provided that its group has a minimum number of candidates of that type (the *gate* threshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns, literal, map_codes
from branchlens.operators.ranking import OrderedGroups, first_per_group, top_n_per_group
from branchlens.operators.rules import best_matches, is_opening_rule_sql
from branchlens.policies import SamplingPolicy

GATE_KEYS = ("group_code", "sample_type")
QUEUE_KEYS = ("rep_code", *GATE_KEYS)
QUEUE_ORDER = ("rule_rank", "rule_subrank", "gross_amount DESC", "trade_id")
DRAW_ORDER = ("draw", "trade_id")

_EARLIEST_FIRST = ("trade_date", "trade_id")


def quota_sql(policy: SamplingPolicy) -> str:
    """Return SQL for the per-rep quota of a row's sample type."""
    return map_codes(
        "sample_type", {name: quota.per_rep for name, quota in policy.quotas.items()}
    )


def gate_threshold_sql(policy: SamplingPolicy) -> str:
    """Return SQL for the minimum candidate count required to sample a row's sample type."""
    return map_codes(
        "sample_type", {name: quota.gate for name, quota in policy.quotas.items()}
    )


def _get_max_queue_depth(policy: SamplingPolicy) -> int:
    """Return the rows to keep per queue: enough for a single queue to fill any quota and reach any gate threshold."""
    return max(1, *(max(quota.per_rep, quota.gate) for quota in policy.quotas.values()))


def _ranking_key_sql(policy: SamplingPolicy) -> str:
    """Return SQL for the ranking partition key: ``plan_id`` for opening-trade matches, otherwise ``rep_id``."""
    return f"IF({is_opening_rule_sql(policy)}, plan_id, rep_id)"


def find_candidates(trades: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Return each trade's best match per sample type, plus each new plan's earliest trade within the group.

    This reads ``trades`` twice, so stage it first. ``get_top_candidates`` and ``count_queue_candidates`` need one pass.
    """
    matches = best_matches(trades, policy).filter(f"NOT {is_opening_rule_sql(policy)}")
    return matches.unionByName(find_opening_candidates(trades, policy))


def find_opening_candidates(trades: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Return each new plan's earliest trade within each group, matched to the opening-trade rule."""
    opening_matches = best_matches(trades.filter("new_plan"), policy).filter(
        is_opening_rule_sql(policy)
    )
    return first_per_group(opening_matches, ["plan_id", *GATE_KEYS], _EARLIEST_FIRST)


def get_top_candidates(
    trades: DataFrame, policy: SamplingPolicy, order: Sequence[str] = QUEUE_ORDER
) -> DataFrame:
    """Return enough top candidates to draw the sample in the given order. The rest are pruned before the shuffle."""
    return get_top_matches(best_matches(trades, policy), policy, order)


def get_top_matches(
    matches: DataFrame, policy: SamplingPolicy, order: Sequence[str] = QUEUE_ORDER
) -> DataFrame:
    """Return the same result as ``get_top_candidates`` for trades already matched to their best rules.

    A single ranking selects both the earliest opening trade per plan and the top trades per rep.
    """
    is_opening = is_opening_rule_sql(policy)
    order = [
        *(f"IF({is_opening}, {column}, NULL)" for column in _EARLIEST_FIRST),
        *order,
    ]
    keys = [_ranking_key_sql(policy), *GATE_KEYS]
    ranked = top_n_per_group(
        matches, keys, order, _get_max_queue_depth(policy), "_contest_place"
    )
    return ranked.filter(f"_contest_place = 1 OR NOT {is_opening}").drop(
        "_contest_place"
    )


def count_queue_candidates(trades: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Count the candidates per queue as ``waiting``. A new plan counts once, for the rep of its earliest trade."""
    grouped = best_matches(trades, policy).groupBy(
        *to_columns(_ranking_key_sql(policy)), *GATE_KEYS
    )
    partial_counts = grouped.agg(
        *to_columns(
            f"min_by(rep_code, struct({', '.join(_EARLIEST_FIRST)})) AS rep_code",
            f"IF(bool_or({is_opening_rule_sql(policy)}), 1, count(*)) AS waiting",
        )
    )
    return partial_counts.groupBy(*QUEUE_KEYS).agg(
        *to_columns("sum(waiting) AS waiting")
    )


def draw_sample(
    candidates: DataFrame, policy: SamplingPolicy, order: Sequence[str] = QUEUE_ORDER
) -> DataFrame:
    """Return the top candidates of each queue whose group meets the gate threshold, numbered in ``sample_sequence``.

    The threshold is checked against the truncated queues. That gives the same result as a full count and avoids a
    second pass over the candidates.
    """
    top_candidates = top_n_per_group(
        candidates, QUEUE_KEYS, order, _get_max_queue_depth(policy), "sample_sequence"
    )
    return (
        top_candidates.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {', '.join(GATE_KEYS)}) AS _seen"
        )
        .filter(
            f"_seen >= {gate_threshold_sql(policy)} AND sample_sequence <= {quota_sql(policy)}"
        )
        .drop("_seen")
    )


def with_random_draw(trades: DataFrame, seed: int) -> DataFrame:
    """Add a pseudorandom sort key ``draw``. It hashes the seed and trade id, so it is deterministic across retries."""
    return trades.selectExpr(
        "*", f"md5(concat({literal(f'{seed}:')}, trade_id)) AS draw"
    )


def draw_seeded_sample(
    trades: DataFrame, policy: SamplingPolicy, seed: int
) -> DataFrame:
    """Draw a seeded random sample of the same size as the ranked sample."""
    return draw_sample(
        get_top_candidates(with_random_draw(trades, seed), policy, DRAW_ORDER),
        policy,
        DRAW_ORDER,
    )


def rank_queues(candidates: DataFrame, policy: SamplingPolicy) -> DataFrame:
    """Rank every candidate within its queue, flagging whether the gate threshold is met and whether it is selected."""
    ranked = OrderedGroups(candidates, QUEUE_KEYS, QUEUE_ORDER).numbered(
        "_place", {"_seen": GATE_KEYS}
    )
    return ranked.selectExpr(
        *candidates.columns,
        "CAST(_place AS INT) AS sample_sequence",
        f"_seen >= {gate_threshold_sql(policy)} AS gate_open",
        f"_seen >= {gate_threshold_sql(policy)} AND _place <= {quota_sql(policy)} AS selected",
    )
