"""Build client, plan and fund profiles for reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from branchlens import codes
from branchlens.functions import people
from branchlens.functions.sql import literal
from branchlens.functions.trading import CHANNEL, LATEST_PROFILE
from branchlens.functions.values import normalize_code
from branchlens.operators.joins import join_lookup
from branchlens.operators.skew import join_dimensions
from branchlens.sources.tables import DealerTables

# Maps each code set to its (code column, label column).
_CODE_SETS = {
    "TRADE": ("trade_code", "trade_label"),
    "PLAN": ("plan_code", "plan_type"),
    "RISK": ("risk_code", "risk_label"),
    "ASSET": ("asset_class", "fund_category"),
    "INCOME": ("income_code", "income"),
    "WORTH": ("net_worth_code", "net_worth"),
    "HORIZON": ("horizon_code", "horizon"),
}


def with_label(
    df: DataFrame,
    labels: DataFrame,
    code_set: str,
    *extra_exprs: str,
    how: str = "left",
) -> DataFrame:
    """Join one code set, adding its label and any ``extra_exprs`` evaluated on the lookup row."""
    code_col, label_col = _CODE_SETS[code_set]
    # Cast the lookup's codes to int instead of casting every fact row to string. "07" must not match code 7.
    key_expr = "code" if code_set == "PLAN" else "try_cast(code AS INT)"
    lookup = labels.filter(
        f"code_set = {literal(code_set)} AND CAST({key_expr} AS STRING) = code"
    )
    return join_lookup(
        df,
        lookup.selectExpr(
            f"{key_expr} AS {code_col}", f"label AS {label_col}", *extra_exprs
        ),
        code_col,
        how,
    )


def get_rep_tax_ids(reps: DataFrame) -> DataFrame:
    """Return the reps' non-empty tax ids, which identify advisor-owned accounts."""
    return reps.filter("tax_id <> ''").selectExpr("tax_id")


def get_advisor_owned_clients(investors: DataFrame, reps: DataFrame) -> DataFrame:
    """Return the investors whose tax id matches a rep in any branch."""
    return join_lookup(investors, get_rep_tax_ids(reps), "tax_id", "left_semi")


def exclude_advisor_owned(investors: DataFrame, reps: DataFrame) -> DataFrame:
    """Drop investors whose tax id matches a rep, leaving those whose trades are eligible for sampling."""
    return join_lookup(investors, get_rep_tax_ids(reps), "tax_id", "left_anti")


def with_rep(clients: DataFrame, reps: DataFrame, how: str = "inner") -> DataFrame:
    """Add the rep's id, name and watch flag, joining on ``rep_code``."""
    rep_lookup = reps.selectExpr(
        "rep_code", "rep_id", f"{people.REP_NAME} AS rep_name", "trade_watch"
    )
    return join_lookup(clients, rep_lookup, "rep_code", how)


def get_client_reps(tables: DealerTables, how: str = "inner") -> DataFrame:
    """Join each client on ``rep_code`` to their current rep, who is responsible for their trades."""
    return with_rep(
        tables["investors"].selectExpr("client_id", "rep_code"), tables["reps"], how
    )


def client_profiles(
    investors: DataFrame, labels: DataFrame, as_of: datetime, *extra_exprs: str
) -> DataFrame:
    """Return each client's name, age and KYC answers, plus any ``extra_exprs``. The tax id is deliberately omitted."""
    return _with_band_labels(
        _select_client_details(investors, as_of, *extra_exprs), labels
    )


def _select_client_details(
    investors: DataFrame, as_of: datetime, *extra_exprs: str
) -> DataFrame:
    return investors.selectExpr(
        "client_id",
        f"{people.CLIENT_NAME} AS client_name",
        "client_status",
        "client_setup",
        "client_stop",
        "dealer_code",
        "jurisdiction",
        f"{people.KNOWN_BIRTH_DATE} AS birth_date",
        f"{people.calendar_age_sql(as_of)} AS age",
        "income_code",
        "net_worth_code",
        f"{people.KNOWLEDGE_LABEL} AS knowledge",
        *extra_exprs,
    )


def _with_band_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the income and net worth codes with their labels, preserving column order."""
    label_cols = dict([_CODE_SETS["INCOME"], _CODE_SETS["WORTH"]])
    labelled = with_label(with_label(df, labels, "INCOME"), labels, "WORTH")
    return labelled.selectExpr(
        *(label_cols.get(column, column) for column in df.columns)
    )


def build_mix_columns(mix_col: str, columns_by_code: dict[str, str]) -> list[str]:
    """Build one percentage column expression per code in a plan's mix, taking the maximum for duplicate codes."""
    return [
        f"array_max(filter({mix_col}, share -> {normalize_code('share.code')} = {literal(code)}).percent) AS {alias}"
        for code, alias in columns_by_code.items()
    ]


def plan_profiles(
    plans: DataFrame, labels: DataFrame, known_types_only: bool = False
) -> DataFrame:
    """Return each plan with its type, its latest time horizon, and its risk and goal mixes pivoted into columns."""
    with_profile = plans.selectExpr(
        "*",
        f"{LATEST_PROFILE}.profile_updated AS profile_updated",
        f"{LATEST_PROFILE}.horizon_code AS horizon_code",
    )
    with_plan_type = with_label(
        with_profile, labels, "PLAN", how="inner" if known_types_only else "left"
    )
    *goal_exprs, speculative_expr = build_mix_columns(
        "goal_mix", codes.GOAL_MIX_COLUMNS
    )
    return with_label(with_plan_type, labels, "HORIZON").selectExpr(
        "plan_id",
        "plan_code",
        "plan_type",
        "plan_status",
        "plan_setup",
        "plan_close",
        "plan_updated",
        "administrator",
        "administrator_account",
        "profile_updated",
        "horizon_code",
        "horizon",
        *build_mix_columns("risk_mix", codes.RISK_MIX_COLUMNS),
        *goal_exprs,
        # The report form has two more goals, which the back office does not record.
        "0 AS goal_long_term",
        speculative_expr,
        "0 AS goal_medium",
    )


def with_risk_label(variants: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the risk label. Risk codes missing from the lookup are set to null, so they match no sampling rule."""
    labelled = with_label(variants, labels, "RISK", "TRUE AS rated")
    return labelled.selectExpr(
        "* EXCEPT (risk_code, rated)", "IF(rated, risk_code, NULL) AS risk_code"
    )


def build_fund_profiles(variants: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the risk label and fund category. The category is empty for an unlabelled asset class, null if unknown."""
    filled_labels = labels.selectExpr(
        "code_set", "code", "coalesce(label, '') AS label"
    )
    return with_label(with_risk_label(variants, labels), filled_labels, "ASSET")


def enrich_trades(
    trades: DataFrame, tables: DealerTables, as_of: datetime
) -> DataFrame:
    """Add client, rep, plan, fund and trade-type details, dropping trades for which any of them is unknown.

    Client labels and rep details are added after the two joins that may shuffle, to avoid shuffling those strings.
    """
    labels = tables["code_labels"]
    dimensions = {
        "client_id": _select_client_details(tables["investors"], as_of, "rep_code"),
        "plan_id": plan_profiles(tables["plans"], labels, known_types_only=True),
    }
    enriched = join_dimensions(
        trades.selectExpr("*", f"{CHANNEL} AS channel"), dimensions, "trade_id"
    )
    enriched = with_rep(_with_band_labels(enriched, labels), tables["reps"])
    enriched = join_lookup(
        enriched, build_fund_profiles(tables["fund_variants"], labels), "variant_id"
    )
    return with_label(enriched, labels, "TRADE", how="inner")
