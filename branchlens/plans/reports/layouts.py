"""Column layouts of the trade reports: the full output columns and the summary columns that a job returns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from branchlens.functions.people import BIRTH_DATE_OR_PLACEHOLDER

_GROUP_COLUMNS = "group_code group_name group_status group_manager group_dealer_code"
_BRANCH_COLUMNS = (
    "branch_code branch_name branch_status branch_manager branch_dealer_code"
)
_PERIOD_COLUMNS = "period_from period_to"
_TRADE_COLUMNS = """
    client_id client_name client_status client_setup client_stop
    plan_id plan_type plan_status plan_setup plan_close plan_updated profile_updated rep_name trade_id
    variant_id fund_code fund_name fund_type load_type fund_category risk_code risk_label
    dealer_code rep_code trade_watch channel
    trade_date settlement_date entry_date trade_label gross_amount net_amount
"""
_PROFILE_COLUMNS = """
    income net_worth knowledge risk_low risk_low_medium risk_medium risk_medium_high risk_high
    goal_capital goal_income goal_growth goal_max_growth goal_long_term goal_speculative goal_medium
    horizon jurisdiction birth_date administrator administrator_account
"""
_APPROVAL_COLUMNS = """
    order_source review_id order_id order_trade_date order_amount snapshot_id order_type order_entry_date
    tier1_user_id reviewer_name approver_branch_code approver_user_id approver_name approver_rep_id
    approval_label tier1_action tier1_date tier2_action tier2_date
"""
_CHARGE_COLUMNS = "dealer_commission deferred_charge commission commission_pct"
_SELECTION_COLUMNS = (
    "sample_type rule_id rule_rank rule_subrank selection_rule sample_sequence"
)
_FLAT_SELECTION_COLUMNS = "sample_type rule_id rule_rank selection_rule sample_sequence"
_SAMPLE_DIGEST_COLUMNS = f"""
    {_GROUP_COLUMNS} {_BRANCH_COLUMNS} {_PERIOD_COLUMNS}
    client_id client_name plan_id trade_id fund_category risk_code rep_code channel trade_date gross_amount
"""

# Trade columns derived by the approval check and sampling, which cannot be recovered by a lookup join.
EVIDENCE_COLUMNS = f"{_APPROVAL_COLUMNS} {_SELECTION_COLUMNS}".split()


@dataclass(frozen=True)
class Layout:
    """A report's whitespace-separated column names, with optional SQL expressions that override column values."""

    written: str
    digest: str
    shown_as: dict[str, str] = field(default_factory=dict)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Select the report's output columns in order, applying the ``shown_as`` overrides."""
        return df.selectExpr(
            *(
                f"{self.shown_as.get(name, name)} AS {name}"
                for name in self.written.split()
            )
        )

    def abridge(self, report: DataFrame) -> DataFrame:
        """Select the summary columns from a full report."""
        return report.selectExpr(*self.digest.split())


BLOTTER_LAYOUT = Layout(
    written=f"branch_code {_TRADE_COLUMNS} age {_PROFILE_COLUMNS} plan_code trade_code {_CHARGE_COLUMNS} entry_user",
    digest=f"""
        branch_code client_id client_name plan_id plan_type rep_name trade_id variant_id fund_code fund_name
        fund_type load_type fund_category risk_code risk_label rep_code trade_watch channel trade_date
        settlement_date entry_date trade_label gross_amount net_amount age horizon birth_date trade_code
        {_CHARGE_COLUMNS} entry_user
    """,
    shown_as={"birth_date": BIRTH_DATE_OR_PLACEHOLDER},
)

SAMPLE_LAYOUTS = {
    "current": Layout(
        written=f"{_GROUP_COLUMNS} {_BRANCH_COLUMNS} {_PERIOD_COLUMNS} {_TRADE_COLUMNS} age horizon_code {_PROFILE_COLUMNS} {_APPROVAL_COLUMNS} {_SELECTION_COLUMNS}",
        digest=f"{_SAMPLE_DIGEST_COLUMNS} age horizon_code order_source order_id approver_user_id {_SELECTION_COLUMNS}",
        shown_as={"fund_category": "coalesce(fund_category, '')"},
    ),
    "approved": Layout(
        written=f"{_GROUP_COLUMNS} {_BRANCH_COLUMNS} {_PERIOD_COLUMNS} {_TRADE_COLUMNS} {_APPROVAL_COLUMNS} {_SELECTION_COLUMNS}",
        digest=f"{_SAMPLE_DIGEST_COLUMNS} order_source review_id order_id snapshot_id approver_user_id {_SELECTION_COLUMNS}",
    ),
    "flat": Layout(
        written=f"{_BRANCH_COLUMNS} {_TRADE_COLUMNS} age {_PROFILE_COLUMNS} {_FLAT_SELECTION_COLUMNS}",
        digest=f"""
            {_BRANCH_COLUMNS} client_id client_name plan_id plan_type plan_setup rep_name trade_id variant_id fund_code
            fund_name fund_category risk_code risk_label rep_code trade_watch channel trade_date trade_label
            gross_amount net_amount age horizon birth_date {_FLAT_SELECTION_COLUMNS}
        """,
        shown_as={"birth_date": BIRTH_DATE_OR_PLACEHOLDER},
    ),
}
