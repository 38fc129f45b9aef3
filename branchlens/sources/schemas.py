"""Declared schemas of the twelve back-office tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from branchlens.functions.values import normalize_code

ID = "bigint"
INT = "int"
AMOUNT = "double"
TEXT = "string"
TIME = "timestamp_ntz"
CODE = "code"  # A case-insensitive string whose trailing spaces are ignored.


class SchemaMismatch(ValueError):
    """Raised when a table or file does not match its declared schema."""


def _array_of_structs(fields: dict[str, str]) -> str:
    return f"array<struct<{','.join(f'{name}:{dtype}' for name, dtype in fields.items())}>>"


# A plan's child records, each stored as an unordered array of structs.
PLAN_ARRAY_SCHEMAS = {
    "profile_versions": {"profile_updated": TIME, "horizon_code": INT},
    "risk_mix": {"code": TEXT, "percent": INT},
    "goal_mix": {"code": TEXT, "percent": INT},
    "loans": {
        "loan_number": TEXT,
        "loan_status": TEXT,
        "lender_code": TEXT,
        "contact": TEXT,
        "collateral_code": TEXT,
        "requested_amount": AMOUNT,
        "loan_amount": AMOUNT,
        "loan_start": TIME,
        "loan_stop": TIME,
        "loan_created": TIME,
        "loan_updated": TIME,
    },
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "trades": {
        "trade_id": ID,
        "order_id": ID,
        "branch_id": ID,
        "client_id": ID,
        "plan_id": ID,
        "variant_id": ID,
        "trade_code": INT,
        "wire_number": TEXT,
        "trade_date": TIME,
        "settlement_date": TIME,
        "entry_date": TIME,
        "gross_amount": AMOUNT,
        "net_amount": AMOUNT,
        "dealer_commission": AMOUNT,
        "deferred_charge": AMOUNT,
        "commission": AMOUNT,
        "commission_pct": AMOUNT,
        "entry_user_id": ID,
    },
    "order_reviews": {
        "order_id": ID,
        "review_id": ID,
        "snapshot_id": ID,
        "archived": "boolean",
        "branch_code": CODE,
        "rep_code": CODE,
        "plan_id": ID,
        "order_type": CODE,
        "order_amount": AMOUNT,
        "order_trade_date": TIME,
        "order_entry_date": TIME,
        "order_direct": INT,
        "plan_leveraged": INT,
        "rep_trade_watch": INT,
        "tier1_user_id": ID,
        "tier1_primary": INT,
        "tier1_action": CODE,
        "tier1_date": TIME,
        "tier2_user_id": ID,
        "tier2_action": CODE,
        "tier2_date": TIME,
    },
    "audit_log": {
        "event_id": ID,
        "changed_at": TIME,
        "client_id": ID,
        "plan_id": ID,
        "account_id": ID,
        "user_id": ID,
        "login_name": TEXT,
        "activity": CODE,
        "table_name": CODE,
        "field_name": CODE,
        "field_type": CODE,
        "old_value": TEXT,
        "new_value": TEXT,
    },
    "plan_balances": {
        "plan_id": ID,
        "balance_date": "date",
        "client_id": ID,
        "rep_id": ID,
        "branch_id": ID,
        "market_value": AMOUNT,
        "book_value": AMOUNT,
    },
    "investors": {
        "client_id": ID,
        "tax_id": CODE,
        "first_name": TEXT,
        "last_name": TEXT,
        "registered_name": TEXT,
        "birth_date": TIME,
        "client_status": CODE,
        "client_setup": TIME,
        "client_stop": TIME,
        "jurisdiction": CODE,
        "ownership": TEXT,
        "dealer_code": CODE,
        "rep_code": CODE,
        "rep_id": ID,
        "branch_id": ID,
        "income_code": INT,
        "net_worth_code": INT,
        "knowledge_code": CODE,
    },
    "plans": {
        "plan_id": ID,
        "plan_code": CODE,
        "plan_status": CODE,
        "plan_setup": TIME,
        "plan_close": TIME,
        "plan_updated": TIME,
        "administrator": CODE,
        "administrator_account": TEXT,
        **{
            name: _array_of_structs(fields)
            for name, fields in PLAN_ARRAY_SCHEMAS.items()
        },
    },
    "branches": {
        "branch_id": ID,
        "branch_code": CODE,
        "branch_type": CODE,
        "branch_name": TEXT,
        "branch_status": CODE,
        "parent_name": TEXT,
        "parent_code": CODE,
        "manager_name": TEXT,
        "manager_code": CODE,
        "dealer_id": ID,
        "dealer_code": CODE,
        "region_id": ID,
        "region_code": CODE,
    },
    "reps": {
        "rep_id": ID,
        "rep_code": CODE,
        "first_name": TEXT,
        "last_name": TEXT,
        "tax_id": CODE,
        "trade_watch": INT,
        "dealer_code": CODE,
    },
    "staff_users": {"user_id": ID, "user_name": TEXT, "branch_id": ID},
    "approver_grants": {
        "branch_id": ID,
        "user_id": ID,
        "rep_id": ID,
        "is_primary": INT,
    },
    "fund_variants": {
        "variant_id": ID,
        "fund_id": ID,
        "fund_code": CODE,
        "load_type": CODE,
        "fund_name": TEXT,
        "fund_type": CODE,
        "risk_code": INT,
        "asset_class": INT,
    },
    "code_labels": {"code_set": CODE, "code": CODE, "label": TEXT, "mnemonic": CODE},
}

# Default date column for filtering each event table.
DATE_COLUMN_BY_TABLE = {
    "trades": "trade_date",
    "order_reviews": "order_entry_date",
    "audit_log": "changed_at",
    "plan_balances": "balance_date",
}


def get_spark_types(table: str) -> dict[str, str]:
    """Return the Spark SQL type of each column of a table."""
    return {
        name: TEXT if dtype == CODE else dtype
        for name, dtype in TABLE_SCHEMAS[table].items()
    }


def to_ddl(table: str) -> str:
    return ", ".join(
        f"{name} {dtype}" for name, dtype in get_spark_types(table).items()
    )


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in order and cast them to their types; raise ``SchemaMismatch`` if any is missing."""
    if missing_columns := sorted(
        TABLE_SCHEMAS[table].keys() - map(str.lower, df.columns)
    ):
        raise SchemaMismatch(
            f"Table {table} does not fit its declared schema: it lacks {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in get_spark_types(table).items()
        )
    )


def normalize_codes(df: DataFrame, table: str) -> DataFrame:
    """Normalize every code column, so that downstream steps can compare codes with plain equality."""
    return df.selectExpr(
        *(
            f"{normalize_code(name)} AS {name}" if dtype == CODE else name
            for name, dtype in TABLE_SCHEMAS[table].items()
        )
    )


def find_schema_errors(
    actual_types: Mapping[str, str], expected_types: Mapping[str, str]
) -> list[str]:
    """Return an error message for each expected column that is missing or mistyped. Extra columns are allowed."""
    mismatches = {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    }
    return [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in mismatches.items()
    ]


def validate_schema(
    df: DataFrame, table: str, expected_types: Mapping[str, str] | None = None
) -> None:
    """Raise ``SchemaMismatch`` if any expected column is missing or has the wrong type."""
    if errors := find_schema_errors(
        {name.lower(): dtype for name, dtype in df.dtypes},
        expected_types or get_spark_types(table),
    ):
        raise SchemaMismatch(
            f"Table {table} does not fit its declared schema: {'; '.join(errors)}"
        )
