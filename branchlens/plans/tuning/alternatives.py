"""Other answers to the design questions of the review: gate level, first trades, date basis and randomness."""

from __future__ import annotations

from datetime import datetime
from os import PathLike
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import to_columns, all_not_null, literal
from branchlens.operators import kyc
from branchlens.operators.joins import join_lookup, join_skewed_summary
from branchlens.operators.population import (
    IS_CASH,
    get_priced_trades,
    new_plans,
    get_opening_trades,
)
from branchlens.operators.ranking import first_per_group
from branchlens.operators.sampling import (
    GATE_KEYS,
    QUEUE_ORDER,
    draw_sample,
    draw_seeded_sample,
)
from branchlens.operators.scope import BranchCodes, resolve_scope
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.reports.trade_samples import publish_sample
from branchlens.plans.review import (
    SAMPLE_COLUMNS,
    POPULATION_COLUMNS,
    Request,
    TradeReview,
)
from branchlens.policies import KycPolicy
from branchlens.sources.tables import Source, open_tables

_DATE_BASES = {
    "TRADE": "trade_date",
    "SETTLEMENT": "settlement_date",
    "ENTRY": "entry_date",
}


def seeded_trade_sample(
    spark: SparkSession,
    source: Source,
    *,
    seed: int = 42,
    output: str | None = None,
    **request: Unpack[Request],
) -> DataFrame:
    """Draw a reproducible random sample per rep, so that trades below the top ranks get looked at too.

    Candidates, gates and quotas are those of the trade sample. The seed is saved with every row.
    """
    review = TradeReview.open(spark, source, **request)
    sample = draw_seeded_sample(review.contenders(), review.policy, seed).selectExpr(
        "sample_type",
        "trade_id",
        "group_code",
        "rep_code",
        "rule_id",
        "draw",
        "sample_sequence",
        f"CAST({literal(seed)} AS BIGINT) AS seed",
    )
    return publish_sample(sample, "seeded_trade_sample", output, review).drop("seed")


def order_level_sample(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """Draw the sample over orders, so that the legs of one order cannot open a gate or fill a quota between them.

    Each order is represented in each sample type by the trade that would queue first.
    """
    review = TradeReview.open(spark, source, **request)
    # A trade without an order stands for itself.
    order = ["order_id", "IF(order_id IS NULL, trade_id, NULL)"]
    representatives = first_per_group(
        review.candidates(), [*order, *GATE_KEYS], QUEUE_ORDER
    )
    return draw_sample(representatives, review.policy).selectExpr(*SAMPLE_COLUMNS)


def population_by_date_basis(
    spark: SparkSession,
    source: Source,
    *,
    date_basis: str = "entry_date",
    **request: Unpack[Request],
) -> DataFrame:
    """The trades that a review would cover if its period applied to another of their dates."""
    review = TradeReview.open(spark, source, **request).amended(date_basis=date_basis)
    return review.population().selectExpr(
        *POPULATION_COLUMNS, f"{date_basis} AS basis_date"
    )


def population_with_new_plan_cash(
    spark: SparkSession, source: Source, **request: Unpack[Request]
) -> DataFrame:
    """The trades that a review would cover if new plans brought their cash-account trades too."""
    review = TradeReview.open(spark, source, **request).amended(
        admit_cash_in_new_plans=True
    )
    return review.population().selectExpr(*POPULATION_COLUMNS, "cash")


def kyc_sample_group_gate(
    spark: SparkSession,
    source: Source,
    *,
    branches: BranchCodes = None,
    as_of: datetime = DEFAULT_AS_OF,
    policy: KycPolicy | str | PathLike = "kyc",
) -> DataFrame:
    """Pick each rep's latest KYC change, with no age cohorts and the gate counted over the whole branch group."""
    tables = open_tables(spark, source)
    scope = resolve_scope(tables["branches"], branches)
    event = f"struct(event_time, {', '.join(kyc.EVENT_KEYS)}, branch_id, client_setup)"
    latest = (
        kyc.get_client_events(tables, scope, Period.year_to_date(as_of))
        .groupBy("group_code", "rep_id")
        .agg(*to_columns("count(*) AS events", f"max({event}) AS latest"))
        .selectExpr(
            "group_code",
            "rep_id",
            "sum(events) OVER (PARTITION BY group_code) AS group_events",
            "latest.*",
        )
        .filter(f"group_events >= {KycPolicy.load(policy).gate}")
    )
    return kyc.with_change_type(latest, tables["plans"]).selectExpr(
        "group_code",
        "rep_id",
        "group_events",
        *kyc.EVENT_KEYS,
        "branch_id",
        "event_time",
        "change_type",
    )


def new_account_first_trades(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    gate: int = 5,
) -> DataFrame:
    """Pick each rep's largest opening trade per branch, seeking a new plan's first trade before any filter.

    The trade sample takes the first trade that survives its filters; this takes the true first one, whatever
    its code, fund or approval. A branch needs ``gate`` such plans.
    """
    tables = open_tables(spark, source)
    plans = new_plans(tables["plans"], Period.year_to_date(as_of))
    openers = get_opening_trades(
        tables["trades"].filter(f"trade_date < {literal(as_of)}")
    ).join(plans, "plan_id")
    clients = (
        tables["investors"]
        .filter("rep_code IS NOT NULL")
        .selectExpr("client_id", "rep_code")
    )
    # The complement of an id sorts in reverse, so the lowest id wins a tie on the amount.
    trade = "struct(gross_amount, ~trade_id AS tie, plan_id, plan_setup, trade_id, trade_code, variant_id, trade_date)"
    return (
        openers.filter("branch_id IS NOT NULL")
        .join(clients, "client_id")
        .groupBy("branch_id", "rep_code")
        .agg(*to_columns("count(*) AS plans", f"max({trade}) AS largest"))
        .selectExpr(
            "branch_id",
            "rep_code",
            "sum(plans) OVER (PARTITION BY branch_id) AS new_plans",
            "largest.*",
        )
        .filter(f"new_plans >= {literal(gate)}")
        .selectExpr("* EXCEPT (gross_amount, tie)", "gross_amount")
    )


def new_plan_cash_trades(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the cash-account trades of new plans, which ``admit_cash_in_new_plans`` would bring into the review.

    ``opens_plan`` marks those that would become their plan's first trade.
    """
    tables = open_tables(spark, source)
    period = Period.year_to_date(as_of)
    funds = (
        tables["fund_variants"]
        .filter("fund_type IS NOT NULL")
        .selectExpr("variant_id", "fund_type")
    )
    trades = join_lookup(get_priced_trades(tables, period), funds, "variant_id")
    openers = get_opening_trades(trades).selectExpr(
        "plan_id", "trade_id AS opening_trade_id"
    )
    plans = openers.join(new_plans(tables["plans"], period), "plan_id")
    return join_skewed_summary(trades.filter(IS_CASH), plans, ["plan_id"]).selectExpr(
        "trade_id",
        "plan_id",
        "branch_id",
        "plan_setup",
        "trade_date",
        "trade_code",
        "gross_amount",
        "trade_id = opening_trade_id AS opens_plan",
    )


def date_basis_comparison(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the trades each branch would gain and lose if the period applied to settlement or entry date."""
    period = Period.year_to_date(as_of)
    inside = {
        basis: f"({period.contains(column)} IS TRUE)"
        for basis, column in _DATE_BASES.items()
    }
    counts = [
        f"""named_struct(
            'date_basis', {literal(basis)},
            'trade_count', count_if({test}),
            'gained', count_if({test} AND NOT {inside["TRADE"]}),
            'lost', count_if({inside["TRADE"]} AND NOT {test}))"""
        for basis, test in inside.items()
    ]
    trades = open_tables(spark, source)["trades"].filter(
        all_not_null("branch_id", "net_amount")
    )
    by_branch = trades.groupBy("branch_id").agg(
        *to_columns(f"array({', '.join(counts)}) AS bases")
    )
    return by_branch.selectExpr("branch_id", "inline(bases)")
