"""Tests for classifying order approvers and record editors, using hand-computed expected values."""

from dataclasses import replace

import pytest

from branchlens import SamplingPolicy
from branchlens.plans import quality, reports, stages, tuning
from branchlens.policies import Quota
from tests.support import DealerDataBuilder, ts, to_multiset, index_by

HEAD_OFFICE_USER, OTHER_REPS_APPROVER = 900, 901

# Maps trade_id to (approval label, approval label if every grant covered all reps).
LABELS = {
    101: ("BRANCH_MANAGER", "BRANCH_MANAGER"),
    102: ("HEAD_OFFICE", "HEAD_OFFICE"),
    103: ("NO_MATCH", "BRANCH_MANAGER"),
    104: ("NO_MATCH", "NO_MATCH"),
    105: ("NO_MATCH", "NO_MATCH"),
}


@pytest.fixture(scope="module")
def ungated():
    policy = SamplingPolicy.load()
    return replace(
        policy, quotas=dict.fromkeys(policy.quotas, Quota(per_rep=9, gate=0))
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    dealer = DealerDataBuilder(tmp_path_factory.mktemp("approvers"))
    parent = dealer.branch()
    branch = dealer.sub_branch(parent)
    client = dealer.client(branch)
    manager_id = branch["branch_id"]
    dealer.add("staff_users", user_id=HEAD_OFFICE_USER, branch_id=0)
    dealer.add(
        "staff_users", user_id=OTHER_REPS_APPROVER, branch_id=branch["branch_id"]
    )
    for user_id, rep_id in [(HEAD_OFFICE_USER, 0), (OTHER_REPS_APPROVER, 999)]:
        dealer.add(
            "approver_grants",
            branch_id=branch["branch_id"],
            user_id=user_id,
            rep_id=rep_id,
            is_primary=1,
        )
    user_ids = [
        manager_id,
        HEAD_OFFICE_USER,
        OTHER_REPS_APPROVER,
        parent["branch_id"],
        manager_id,
        None,
    ]
    for trade_id, user_id in enumerate(user_ids, 101):
        review = {"tier1_user_id": user_id, "tier1_primary": int(trade_id != 105)}
        dealer.trade(client, versions=[review], trade_id=trade_id, wire_number=None)
        dealer.change(
            client, f"2026-05-{trade_id - 100:02d}", event_id=1, user_id=user_id
        )
    return dealer.write()


def test_approval_source_labels_every_reviewed_trade(spark, source):
    labels = to_multiset(
        quality.approval_source(spark, source).select("trade_id", "approval_label")
    )
    assert labels == {(trade_id, label): 1 for trade_id, (label, _) in LABELS.items()}


def test_approval_source_sample_includes_all_three_labels(spark, source, ungated):
    sample = index_by(
        "trade_id", reports.approval_source_sample(spark, source, policy=ungated)
    )
    assert {
        trade_id: (row["approval_label"], row["any_rep_label"])
        for trade_id, row in sample.items()
    } == LABELS
    assert [sample[trade_id]["approver_rep_id"] for trade_id in LABELS] == [
        0,
        None,
        None,
        None,
        None,
    ]


def test_rep_specific_grant_check_can_be_disabled(spark, source, ungated):
    any_rep_policy = replace(ungated, rep_specific_grants=False)
    assert set(
        index_by("trade_id", stages.approved_trades(spark, source, policy=ungated))
    ) == {101}
    assert set(
        index_by(
            "trade_id", stages.approved_trades(spark, source, policy=any_rep_policy)
        )
    ) == {101, 103}


def test_kyc_change_authority_classifies_each_user_once(spark, source):
    rows = index_by("user_id", quality.kyc_change_authority(spark, source))
    assert {row["event_time"] for row in rows.values()} == {ts("2026-05-01")}
    assert {
        user_id: (row["authority"], row["own_branch"]) for user_id, row in rows.items()
    } == {
        1: ("NO_MATCH", False),
        2: ("BRANCH_MANAGER", True),
        HEAD_OFFICE_USER: ("HEAD_OFFICE", False),
        OTHER_REPS_APPROVER: ("NO_MATCH", True),
        None: ("NO_USER", False),
    }


def test_approval_exceptions_flag_control_failures(spark, dealer):
    client = dealer.client(dealer.branch())
    settlement_fields = {"settlement_date": ts("2026-05-06")}
    dealer.trade(
        client,
        trade_id=101,
        versions=[{"tier1_action": "REJECT", "tier2_action": "ACCEPT"}],
    )
    dealer.trade(
        client,
        trade_id=102,
        versions=[{"tier1_action": "reject", "tier2_user_id": 1}],
        entry_user_id=1,
    )
    dealer.trade(
        client,
        trade_id=103,
        versions=[{"tier1_date": ts("2026-05-06 23:59")}],
        **settlement_fields,
    )
    dealer.trade(
        client,
        trade_id=104,
        versions=[{"tier1_date": ts("2026-05-07")}],
        **settlement_fields,
    )
    assert sorted(
        to_multiset(
            quality.approval_exceptions(spark, dealer.write()).select(
                "trade_id", "finding"
            )
        )
    ) == [
        (102, "ONE_USER_BOTH_TIERS"),
        (102, "REJECTED"),
        (102, "SELF_REVIEWED"),
        (104, "REVIEWED_AFTER_SETTLEMENT"),
    ]


def test_out_of_period_archived_version_drops_order_only_in_global_dedupe(
    spark, dealer
):
    client = dealer.client(dealer.branch())
    archived_trade = dealer.trade(
        client, versions=[{}, {"archived": True, "order_entry_date": ts("2020-01-01")}]
    )
    regular_trade = dealer.trade(client)
    source = dealer.write()
    assert set(index_by("order_id", stages.dedupe_orders_global(spark, source))) == {
        regular_trade["order_id"]
    }
    assert set(index_by("order_id", stages.dedupe_orders_scoped(spark, source))) == {
        regular_trade["order_id"],
        archived_trade["order_id"],
    }


def test_order_level_sample_selects_largest_leg(spark, dealer, ungated):
    client = dealer.client(dealer.branch())
    first_leg = dealer.trade(client, gross_amount=10_000.0)
    larger_leg = dealer.trade(
        client, versions=(), order_id=first_leg["order_id"], gross_amount=20_000.0
    )
    assert set(
        index_by(
            "trade_id", tuning.order_level_sample(spark, dealer.write(), policy=ungated)
        )
    ) == {larger_leg["trade_id"]}
