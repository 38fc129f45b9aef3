"""Tests for intermediate sampling tables and alternative populations, using hand-computed results for a small branch."""

import pytest

from branchlens.plans import stages, tuning
from tests.support import DealerDataBuilder, ts, to_multiset, index_by

ORDINARY_IDS = set(range(101, 111))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    dealer = DealerDataBuilder(tmp_path_factory.mktemp("stages"))
    busy_branch = dealer.branch("BUSY")
    quiet_branch = dealer.branch("QUIET")
    rep = dealer.rep()
    regular = dealer.client(busy_branch, rep)
    senior = dealer.client(busy_branch, rep, birth_date=ts("1950-01-01"))
    for trade_id in range(101, 106):
        dealer.trade(
            regular, trade_id=trade_id, gross_amount=100.0 * trade_id, wire_number=None
        )
    for trade_id in range(106, 111):
        new_plan = dealer.plan(plan_setup=ts("2026-02-02"))
        dealer.trade(
            senior,
            new_plan,
            trade_id=trade_id,
            gross_amount=100.0 * trade_id,
            trade_code=2111 if trade_id == 106 else 7111,
        )
    dealer.trade(senior, new_plan, dealer.fund(fund_type="CMA"), trade_id=201)
    dealer.trade(
        regular, trade_id=202, trade_date=ts("2025-12-31"), entry_date=ts("2026-01-02")
    )

    for day, client in enumerate([regular, regular, senior, regular, senior], 1):
        dealer.change(client, f"2026-06-0{day}", event_id=day)
    dealer.change(senior, "2026-06-05", event_id=5, field_name="NET_WORTH_CD")
    dealer.change(regular, "2026-06-06", event_id=6, field_name="UPDATE_DT")
    dealer.change(dealer.client(quiet_branch), event_id=7)
    return dealer.write()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (stages.sample_supervision, [(1, 106, 105), (2, 105, 105), (3, 104, 105)]),
        (stages.sample_direct, [(1, 105, 201)]),
        (stages.sample_senior, [(1, 106, 304)]),
        (stages.sample_new_account, [(1, 110, 401)]),
    ],
)
def test_each_sample_type_runs_independently(spark, source, job, expected):
    assert (
        sorted(
            to_multiset(
                job(spark, source).select("sample_sequence", "trade_id", "rule_id")
            ).elements()
        )
        == expected
    )


def test_trade_gets_highest_priority_rule_per_sample_type(spark, source):
    best_rules_df = (
        stages.best_rule_per_trade(spark, source)
        .filter("trade_id IN (101, 107)")
        .select("trade_id", "rule_id")
    )
    assert sorted(to_multiset(best_rules_df).elements()) == [
        (101, 105),
        (101, 201),
        (107, 107),
        (107, 305),
    ]


def test_alternative_populations_return_expected_trades(spark, source):
    assert set(
        index_by("trade_id", tuning.population_with_new_plan_cash(spark, source))
    ) == ORDINARY_IDS | {201}
    assert set(
        index_by("trade_id", tuning.population_by_date_basis(spark, source))
    ) == {202}


def test_kyc_changes_are_listed_per_field_but_gated_and_ranked_per_event(spark, source):
    field_changes = to_multiset(
        stages.kyc_field_changes(spark, source).select("event_id")
    )
    assert sorted(event_id for (event_id,) in field_changes.elements()) == [
        1,
        2,
        3,
        4,
        5,
        5,
        7,
    ]
    gate_rows = sorted(to_multiset(stages.kyc_gate_report(spark, source)))
    assert gate_rows == [("BUSY", "BUSY", 3, 2, True), ("QUIET", "QUIET", 1, 0, False)]
    eligible_df = stages.kyc_eligible_population(spark, source).select(
        "event_id", "sample_sequence", "selected"
    )
    assert sorted(to_multiset(eligible_df)) == [
        (1, 3, False),
        (2, 2, False),
        (3, 2, False),
        (4, 1, True),
        (5, 1, True),
    ]
