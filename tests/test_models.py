"""Tests for the ML jobs, using holdout accuracy and synthetic data with known patterns."""

import numpy as np
import pandas as pd
import pytest

from branchlens import SavedTable
from branchlens.plans import models
from branchlens.plans.models.peers import SHARE_FEATURES, assign_peer_groups
from branchlens.statements import statement
from tests.support import assert_same_rows, ts, to_multiset, index_by, connect_duckdb


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_escalation_model_beats_amount_baseline_on_holdout_orders(
    spark, sample_tables, output
):
    scores = (
        models.escalation_model(spark, sample_tables, output=output)
        .toArrow()
        .to_pandas()
    )
    holdout = connect_duckdb(sample_tables).sql(statement("orders_to_score")).df()
    orders = holdout.merge(scores, how="outer", validate="one_to_one")

    assert (orders.escalated == orders.truth).all() and orders.score.between(0, 1).all()
    auc = area_under_roc(orders.score, orders.truth)
    assert auc > area_under_roc(orders.order_amount.abs().fillna(0), orders.truth)
    assert orders.score.mean() == pytest.approx(orders.truth.mean(), abs=0.03)
    feature_cols = [
        "order_amount",
        "order_type",
        "order_direct",
        "plan_leveraged",
        "rep_trade_watch",
    ]
    assert orders.groupby(feature_cols, dropna=False).score.nunique().max() == 1
    metrics = SavedTable(spark, f"{output}/escalation/quality").read().first()
    assert (metrics.orders, metrics.area_under_roc) == (
        len(orders),
        pytest.approx(auc, abs=0.002),
    )


def test_escalation_model_handles_single_class_training_data_without_label_leakage(
    spark, dealer
):
    for order_id in range(40):
        dealer.order(order_id, order_type="PUR", order_amount=100.0 * order_id)
    holdout_fields = {"order_entry_date": ts("2026-08-01"), "tier2_user_id": 9}
    for order_id in range(40, 100):
        dealer.order(order_id, order_type="PUR", order_amount=500.0, **holdout_fields)
    dealer.order(100, **holdout_fields)
    dealer.order(
        101, order_type="NEW", order_amount=-1e300, order_direct=7, **holdout_fields
    )

    scores = {
        order_id: row["score"]
        for order_id, row in index_by(
            "order_id", models.escalation_model(spark, dealer.write())
        ).items()
    }
    assert scores.keys() == set(range(40, 102)) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[40] < 0.1


def test_reps_are_assigned_to_nearest_peer_group_centroid(spark, sample_tables, output):
    peers_df = models.rep_peer_groups(spark, sample_tables, output=output)
    assert_same_rows(
        peers_df.drop("peer_group"),
        connect_duckdb(sample_tables).sql(statement("trading_styles")),
    )

    reps = peers_df.toArrow().to_pandas()
    group_means = reps.groupby("peer_group")[list(SHARE_FEATURES)].mean()
    assert list(group_means.index) == [0, 1, 2, 3]
    nearest_group = np.linalg.norm(
        reps[list(SHARE_FEATURES)].to_numpy()[:, None] - group_means.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest_group == reps.peer_group).mean() >= 0.99
    centroids = (
        SavedTable(spark, f"{output}/peer_group_centres")
        .read()
        .orderBy("peer_group")
        .toArrow()
        .to_pandas()
    )
    assert np.allclose(centroids[list(SHARE_FEATURES)], group_means)
    assert_same_rows(
        assign_peer_groups(peers_df.drop("peer_group").repartition(7), 4), peers_df
    )


@pytest.mark.parametrize(
    ("styles", "groups"), [([0.5] * 3, 1), ([0.0] * 40 + [0.001, 0.002, 1.0], 4)]
)
def test_no_peer_group_is_empty(spark, styles, groups):
    reps_df = spark.createDataFrame(
        [(f"R{i}", share, 0.0, 0.0, 0.0) for i, share in enumerate(styles)],
        ["rep_code", *SHARE_FEATURES],
    )
    assert set(to_multiset(assign_peer_groups(reps_df, 4).select("peer_group"))) == {
        (group,) for group in range(groups)
    }


def test_injected_anomalies_rank_first_unless_matched_by_a_rule(spark, dealer):
    branch = dealer.branch()
    rep = dealer.rep()
    plan = dealer.plan()
    low_value_client = dealer.client(branch, rep)
    high_value_client = dealer.client(branch, rep)
    for i in range(40):
        dealer.trade(low_value_client, plan, gross_amount=90.0 + i)
        dealer.trade(high_value_client, plan, gross_amount=9000.0 + i)
    amount_outlier = dealer.trade(low_value_client, plan, gross_amount=9000.0)
    redemption = dealer.trade(
        high_value_client, plan, gross_amount=9000.0, trade_code=7111
    )
    rule_match = dealer.trade(low_value_client, plan, gross_amount=10000.0)
    new_plan = dealer.plan(plan_setup=ts("2026-03-03"))
    dealer.trade(high_value_client, new_plan, versions=(), gross_amount=9000.0)
    first_approved = dealer.trade(high_value_client, new_plan, gross_amount=9000.0)
    dealer.trade(low_value_client, plan, gross_amount=None)
    dealer.trade(low_value_client, plan, client_id=None, gross_amount=None)
    dealer.trade(
        dealer.client(branch, rep_code=None),
        plan_id=None,
        variant_id=None,
        gross_amount=50_000.0,
    )

    ranked = index_by(
        "trade_id", models.trade_anomaly_ranking(spark, dealer.write(), reasons=True)
    )
    assert ranked.keys() == {
        row["trade_id"]
        for row in dealer.tables["trades"]
        if row not in (rule_match, first_approved)
    }
    by_rep_and_rank = {
        (row["rep_code"], row["anomaly_rank"]): (trade_id, row["main_reason"])
        for trade_id, row in ranked.items()
    }
    assert by_rep_and_rank[rep["rep_code"], 1] == (amount_outlier["trade_id"], "AMOUNT")
    assert by_rep_and_rank[rep["rep_code"], 2] == (redemption["trade_id"], "REDEMPTION")
    assert by_rep_and_rank.keys() == {
        (None, 1),
        (None, 2),
        *((rep["rep_code"], rank) for rank in range(1, 85)),
    }
    assert np.isfinite([row["score"] for row in ranked.values()]).all()


def test_all_unmatched_trades_are_ranked_and_amount_outliers_score_higher(
    spark, sample_tables
):
    ranked = models.trade_anomaly_ranking(spark, sample_tables).toArrow().to_pandas()
    conn = connect_duckdb(sample_tables)
    match_queries = map(statement, ("rule_matches", "eligible_population"))
    matched_sql = " UNION ".join(
        f"SELECT trade_id FROM ({sql})" for sql in match_queries
    )
    unmatched = conn.sql(
        f"SELECT trade_id FROM ({statement('trades_of_year')}) EXCEPT ({matched_sql})"
    ).df()
    assert sorted(ranked.trade_id) == sorted(unmatched.trade_id)

    client_medians = conn.sql(
        """
        SELECT client_id, median(abs(gross_amount)) AS usual FROM trades WHERE trade_date < '2026-10-01'
        GROUP BY client_id HAVING count(gross_amount) >= 10 AND usual > 0 AND client_id IS NOT NULL"""
    ).df()
    with_ratio = ranked.merge(client_medians).assign(
        times=lambda df: df.gross_amount.abs() / df.usual
    )
    evaluation_set = with_ratio[
        (with_ratio.times >= 10) | with_ratio.times.between(0.5, 2)
    ]
    assert area_under_roc(evaluation_set.score, evaluation_set.times >= 10) >= 0.85
