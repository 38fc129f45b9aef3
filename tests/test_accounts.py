"""Tests for branch, client and plan transformations against hand-computed results. All names and tax ids are synthetic."""

from datetime import date

from branchlens.plans import stages, surveillance
from tests.support import ts, to_row_set


def test_branch_scope_resolves_groups_for_active_branches_within_one_level(
    spark, dealer
):
    branches = [
        ("main ", "M", "a", "CLOSED", "MAIN", "MAIN"),
        ("CLOSED", "M", "I", None, None, None),
        ("UNTYPED", None, "A", "MAIN", "UNTYPED", "MAIN"),
        ("S1", "s ", "A", "main", "MAIN", "SUB_BRANCH"),
        ("S2", "S", "A", "CLOSED", "CLOSED", "SUB_BRANCH"),
        ("S3", "S", "I", "MAIN", None, None),
        *(
            (f"LOST{n}", "S", "A", parent_code, None, None)
            for n, parent_code in enumerate([None, " ", " MAIN", "S1"])
        ),
    ]
    for code, branch_type, status, parent_code, _, _ in branches:
        dealer.branch(
            code, branch_type=branch_type, branch_status=status, parent_code=parent_code
        )
    expected = {
        (branch_id, code.upper().rstrip(), *rest[-2:])
        for branch_id, (code, *rest) in enumerate(branches, start=1)
    }
    assert to_row_set(stages.branch_scope(spark, dealer.write())) == expected


def test_client_profile_formats_firm_and_person_names_and_decodes_kyc_codes(
    spark, dealer
):
    branch = dealer.branch()
    rep = dealer.rep(tax_id="ab1 ")
    dealer.rep(tax_id=" ")
    dealer.add("code_labels", code_set="income ", code="2", label="Middling")
    clients = [
        {
            "tax_id": "AB1",
            "birth_date": ts("1956-12-31"),
            "income_code": 2,
            "knowledge_code": " h ",
        },
        {
            "tax_id": "0 00",
            "birth_date": ts("1900-01-01"),
            "net_worth_code": 2,
            "knowledge_code": "x",
        },
        {"tax_id": "", "birth_date": None, "knowledge_code": " "},
        {"first_name": None},
    ]
    for client_id, overrides in enumerate(clients):
        dealer.client(branch, rep, client_id=client_id, **overrides)
    columns = "client_id client_name birth_date age income net_worth knowledge advisor_owned".split()
    assert to_row_set(stages.client_kyc_profile(spark, dealer.write()), *columns) == {
        (0, "Moor, Alex", ts("1956-12-31"), 70, "Middling", None, "Good", True),
        (1, "Moor Holdings", None, 0, None, None, "X", False),
        (2, "Moor Holdings", None, 0, None, None, "", False),
        (3, None, ts("1980-05-05"), 46, None, None, None, False),
    }


def test_kyc_events_are_dated_and_classified_by_earliest_eligible_row(spark, dealer):
    branch = dealer.branch()
    rep = dealer.rep(rep_code="r ")
    client = dealer.client(
        branch,
        rep,
        client_id=7,
        client_setup=ts("2026-02-02 17:00"),
        birth_date=ts("1956-10-02"),
    )
    for plan_id, setup_date in ((8, "2026-02-02"), (9, "2026-03-03")):
        dealer.plan(plan_id=plan_id, plan_setup=ts(setup_date))
    dealer.change(client, "2026-02-02 09:00", event_id=1, plan_id=8)
    dealer.change(
        client, "2026-03-03 23:59", event_id=2, plan_id=9, table_name="pln_bene "
    )
    dealer.change(client, "2026-03-04 00:01", event_id=2, plan_id=9)
    dealer.change(client, "2026-03-03 23:59", event_id=2)
    ignored_changes = [
        {"field_name": name} for name in ("user_sysid", "BIRTH_DT", "MANDATE_CD", None)
    ]
    for overrides in [
        *ignored_changes,
        {"new_value": " "},
        {"table_name": "TRX"},
        {"client_id": -1},
    ]:
        dealer.change(client, "2026-02-02", event_id=2, plan_id=9, **overrides)
    dealer.change(client, "2025-12-31", event_id=2, plan_id=9)
    common_values = 1, 2, "R", "Robin Vale", "Moor, Alex"
    assert to_row_set(stages.kyc_change_events(spark, dealer.write())) == {
        (1, 7, 8, None, *common_values, ts("2026-02-02 09:00"), 69, "New Client"),
        (2, 7, 9, None, *common_values, ts("2026-03-03 23:59"), 69, "New Plan"),
        (2, 7, None, None, *common_values, ts("2026-03-03 23:59"), 69, "KYC Update"),
    }


def test_account_matching_multiple_advisors_counts_each_trade_once(spark, dealer):
    branch = dealer.branch()
    first_rep = dealer.rep(tax_id="x1 ")
    second_rep = dealer.rep(tax_id="X1")
    shared_client = dealer.client(branch, second_rep, client_id=101, tax_id="x1")
    other_rep = dealer.rep(tax_id="  ")
    dealer.client(branch, other_rep, client_id=102, tax_id="X1 ")
    dealer.client(branch, other_rep, client_id=103, tax_id="")
    for gross_amount, trade_date in (
        (0.1, "2026-01-01"),
        (0.2, "2026-05-05"),
        (None, "2026-05-05"),
        (9.0, "2026-10-01"),
    ):
        dealer.trade(
            shared_client, gross_amount=gross_amount, trade_date=ts(trade_date)
        )
    expected = {
        (101, first_rep["rep_id"], 2, True, 3, 0.3),
        (102, first_rep["rep_id"], 2, False, 0, 0),
    }
    assert (
        to_row_set(surveillance.advisor_owned_trading(spark, dealer.write()))
        == expected
    )


def test_leverage_exposure_compares_outstanding_loans_with_latest_balance(
    spark, dealer
):
    balance_date = date(2026, 9, 30)
    stop_dates = [None, None, ts("2026-10-01"), ts("2026-09-30 23:00")]
    loans = [
        *(
            {"loan_amount": 40.0, "loan_stop": stop_date, "loan_status": "CLOSED"}
            for stop_date in stop_dates
        ),
        None,
    ]
    for plan_id, (market_values, overrides) in enumerate(
        [([100.0, 60.0], {}), ([0.0], {}), ([None], {"loans": None})], start=1
    ):
        dealer.plan(
            **{"plan_id": plan_id, "plan_code": "18 ", "loans": loans} | overrides
        )
        dealer.plan(plan_id=10 + plan_id, plan_code="41", plan_status="I")
        for value in market_values:
            dealer.add(
                "plan_balances",
                plan_id=plan_id,
                balance_date=balance_date,
                market_value=value,
            )
            dealer.add(
                "plan_balances",
                plan_id=10 + plan_id,
                balance_date=balance_date,
                market_value=value,
            )
    dealer.plan(plan_id=4, plan_code="41")
    dealer.add("plan_balances", plan_id=4, balance_date=date(2026, 8, 31))
    assert to_row_set(surveillance.leverage_exposure(spark, dealer.write())) == {
        (1, balance_date, 100, 4, 120, 1.2, True),
        (2, balance_date, 0, 4, 120, None, True),
        (3, balance_date, None, 0, 0, None, None),
    }


def test_trade_joins_profile_version_as_of_trade_time(spark, dealer):
    first_update = ts("2026-02-01 23:00")
    second_update = ts("2026-06-01")
    versions = [(second_update, 4), (first_update, 1), (first_update, 2), (None, 9)]
    plan = dealer.plan(
        profile_versions=[
            {"profile_updated": updated_at, "horizon_code": code}
            for updated_at, code in versions
        ]
    )
    client = dealer.client(dealer.branch())
    for trade_id, trade_date in enumerate(
        [ts("2026-02-01"), ts("2026-02-02"), second_update], start=101
    ):
        dealer.trade(client, plan, trade_id=trade_id, trade_date=trade_date)
    dealer.trade(client, trade_id=104)
    dealer.trade(client, trade_id=105, plan_id=-1)
    assert {
        (row[0], *row[3:])
        for row in to_row_set(surveillance.profile_at_trade_time(spark, dealer.write()))
    } == {
        (101, None, None, None, 4, True),
        (102, first_update, 2, 1, 4, True),
        (103, second_update, 4, 0, 4, False),
        (104, None, None, None, None, False),
    }


def test_high_risk_purchase_in_low_risk_plan_is_unsuitable(spark, dealer):
    def add_plan(*allocations):
        return dealer.plan(
            risk_mix=[
                {"code": code, "percent": percent} for code, percent in allocations
            ]
        )

    client = dealer.client(dealer.branch())
    high_risk_fund = dealer.fund(risk_code=100)
    low_risk_plan = add_plan(("40 ", 1), ("80", 0))
    for trade_id, gross_amount in enumerate([2500.0, 2499.99, None], start=101):
        dealer.trade(
            client,
            low_risk_plan,
            high_risk_fund,
            trade_id=trade_id,
            gross_amount=gross_amount,
        )
    dealer.trade(client, low_risk_plan, high_risk_fund, trade_code=7111)
    dealer.trade(client, low_risk_plan, dealer.fund(risk_code=30))
    for other_plan in (
        add_plan(),
        add_plan(("10", 0)),
        add_plan(("10", 99), ("60", 1)),
    ):
        dealer.trade(client, other_plan, high_risk_fund)
    unsuitable_df = surveillance.unsuitable_purchases(spark, dealer.write())
    assert to_row_set(unsuitable_df, "trade_id", "reaches_threshold") == {
        (101, True),
        (102, False),
        (103, False),
    }
