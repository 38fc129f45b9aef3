"""Anomaly scoring of trades against each client's trading history.

A client's profile consists of their trade-size distribution and the frequency of each categorical feature. A trade's
score is its surprisal, in nats, under a leave-one-out profile, so that the trade cannot bias its own baseline. Trade
size has the same weight as all categorical features combined. Short histories are shrunk towards the rep-level prior.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.sql import to_columns, case_when, literal, is_in
from branchlens.functions.trading import IS_DIRECT, IS_REDEMPTION, IS_SWITCH
from branchlens.operators.joins import join_lookup, join_staged, join_skewed_summary
from branchlens.operators.ranking import OrderedGroups
from branchlens.operators.rules import first_rule_met, matches_any_rule_sql
from branchlens.operators.sampling import find_opening_candidates
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.review import PolicyLike, TradeReview, stage_trades
from branchlens.sources.scratch import stage
from branchlens.sources.tables import DealerTables, Source

_CATEGORICAL_FEATURES = {
    "channel": IS_DIRECT,
    "redemption": IS_REDEMPTION,
    "switch": IS_SWITCH,
    "fund_risk": is_in("risk_code", codes.HIGHER_RISK_CODES),
}
_MEASURES = {
    "sized": "int(gross_amount IS NOT NULL)",
    "size": "coalesce(log1p(abs(gross_amount)), 0)",
    "square": "coalesce(pow(log1p(abs(gross_amount)), 2), 0)",
    **{
        feature: f"IF({condition}, 1D, 0D)"
        for feature, condition in _CATEGORICAL_FEATURES.items()
    },
}

# Weight of the rep-level prior, as an equivalent number of the client's own trades.
_REP_PRIOR_WEIGHT = 5
# Lower bounds on variance and probability, which keep surprisal finite when a history has no variation.
_LEAST_VARIANCE, _LEAST_CHANCE = 0.05, 0.001


def trade_anomaly_ranking(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    reasons: bool = False,
) -> DataFrame:
    """Rank the period's trades by anomaly score per rep, excluding sampling-rule matches and sample candidates.

    Trades outside the scope of any review are included. Profiles use twelve months of trades. With ``reasons``, add
    ``usual_amount``, the client's typical trade size, and ``main_reason``, the largest contributor to the ``score``.
    """
    review = TradeReview.open(spark, source, as_of=as_of, policy=policy)
    recent_trades = review.tables.during("trades", Period.rolling_year(as_of))
    funds = review.tables["fund_variants"].selectExpr("variant_id", "risk_code")
    trades = join_lookup(recent_trades, funds, "variant_id", "left").selectExpr(
        "*", *(f"{measure} AS this_{name}" for name, measure in _MEASURES.items())
    )
    client_stats = stage(
        _aggregate_client_stats(trades, review.tables), "client-habits"
    )
    unflagged = trades.filter(review.period.contains("trade_date")).join(
        _get_flagged_trade_ids(review), "trade_id", "left_anti"
    )
    enriched = join_staged(
        join_skewed_summary(unflagged, client_stats, ["client_id"]),
        _aggregate_rep_stats(client_stats),
        "book",
    )
    columns = (
        "trade_id",
        "client_id",
        "rep_code",
        "trade_code",
        "trade_date",
        "gross_amount",
        "score",
    )
    reason_columns = ("usual_amount", "main_reason") if reasons else ()
    scored = stage(
        _with_surprisal_scores(enriched).selectExpr(*columns, *reason_columns),
        "anomaly-scores",
    )
    return OrderedGroups(scored, ["rep_code"], ["score DESC", "trade_id"]).numbered(
        "anomaly_rank"
    )


def _get_flagged_trade_ids(review: TradeReview) -> DataFrame:
    """Return the ids of in-scope trades that match a rule, approved or not, and of plan-opening sample candidates."""
    rules = review.policy.rules
    candidates = stage_trades(review.population().filter(matches_any_rule_sql(rules)))
    opening_trades = find_opening_candidates(
        review.approved(candidates.filter("new_plan")), review.policy
    )
    matched = candidates.filter(
        f"{first_rule_met([rule for rule in rules if not rule.opens_plan])} IS NOT NULL"
    )
    return matched.selectExpr("trade_id").union(opening_trades.selectExpr("trade_id"))


def _aggregate_client_stats(trades: DataFrame, tables: DealerTables) -> DataFrame:
    """Sum each measure per client and join the client's rep. Trades with a null client id form a single group."""
    sums = (f"sum(this_{name}) AS client_{name}" for name in _MEASURES)
    totals = trades.groupBy("client_id").agg(
        *to_columns("count(*) AS client_trades", *sums)
    )
    client_stats = totals.join(
        tables["investors"].selectExpr("client_id", "rep_code"), "client_id", "left"
    )
    # Clients without a rep share a single ``book`` key.
    return client_stats.selectExpr("*", "coalesce(rep_code, '') AS book")


def _aggregate_rep_stats(client_stats: DataFrame) -> DataFrame:
    """Compute each rep's measure means and pooled within-client variance of log trade size."""
    feature_rates = (
        f"sum(client_{name}) / sum(client_trades) AS rep_{name}"
        for name in _CATEGORICAL_FEATURES
    )
    size_moments = (
        f"sum(client_{name}) / greatest(sum(client_sized), 1) AS rep_{name}"
        for name in ("size", "square")
    )
    sum_of_squares = (
        "sum(client_square - pow(client_size, 2) / greatest(client_sized, 1))"
    )
    within_variance = (
        f"{sum_of_squares} / greatest(sum(greatest(client_sized - 1, 0)), 1)"
    )
    return client_stats.groupBy("book").agg(
        *to_columns(*feature_rates, *size_moments, f"{within_variance} AS rep_within")
    )


def _with_surprisal_scores(trades: DataFrame) -> DataFrame:
    surprisals = {
        "amount": "this_sized * pow(this_size - usual_size, 2) / (2 * size_variance)"
    }
    for feature in _CATEGORICAL_FEATURES:
        smoothed_rate = f"(client_{feature} - this_{feature} + {_REP_PRIOR_WEIGHT} * rep_{feature}) / (client_trades - 1 + {_REP_PRIOR_WEIGHT})"
        probability = f"greatest(1 - abs(this_{feature} - {smoothed_rate}), {literal(_LEAST_CHANCE)})"
        surprisals[feature] = f"-ln({probability}) / {len(_CATEGORICAL_FEATURES)}"
    score_columns = [f"surprise_{reason}" for reason in surprisals]
    reason_conditions = {
        reason.upper(): f"surprise_{reason} = greatest({', '.join(score_columns)})"
        for reason in surprisals
    }
    return (
        _with_expected_log_size(
            trades.selectExpr("*", "client_sized - this_sized AS others")
        )
        .selectExpr(
            "*",
            *(
                f"{surprisal} AS surprise_{reason}"
                for reason, surprisal in surprisals.items()
            ),
        )
        .selectExpr(
            "*",
            f"round({' + '.join(score_columns)}, 4) AS score",
            "round(expm1(usual_size), 2) AS usual_amount",
            f"{case_when(reason_conditions)} AS main_reason",
        )
    )


def _with_expected_log_size(trades: DataFrame) -> DataFrame:
    """Predict a trade's log size as the precision-weighted mean of the client's other trades and the rep-level prior."""
    min_variance = literal(_LEAST_VARIANCE)
    sum_of_squares = "client_square - this_square - pow(client_size - this_size, 2) / greatest(others, 1)"
    pooled_variance = f"({sum_of_squares} + {_REP_PRIOR_WEIGHT} * rep_within) / (greatest(others - 1, 0) + {_REP_PRIOR_WEIGHT})"
    precision = "(1 / among_clients + others / within_client)"
    return trades.selectExpr(
        "*",
        f"greatest({pooled_variance}, {min_variance}) AS within_client",
        f"greatest(rep_square - pow(rep_size, 2) - rep_within, {min_variance}) AS among_clients",
    ).selectExpr(
        "*",
        f"(rep_size / among_clients + (client_size - this_size) / within_client) / {precision} AS usual_size",
        f"within_client + 1 / {precision} AS size_variance",
    )
