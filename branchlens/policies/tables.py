"""Read and write sampling policies as tables, so compliance teams can maintain them with their other reference data.

Every row is keyed by ``policy``. Columns correspond to the settings in ``current.toml``, and a null leaves a setting
or rule criterion unset. ``policy_codes`` holds each rule's codes for the TRADE, RISK and PLAN code sets; its TRADE
rows with a null ``rule_id`` are the trade codes under review.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from branchlens.functions.sql import create_inline_table
from branchlens.policies.model import PolicyError, SamplingPolicy

POLICY_SCHEMAS = {
    "policy_rules": """
        policy string, rule_id int, sample_type string, rank int, subrank int, description string, channel string,
        trade_watch int, horizon_code int, min_amount double, min_age int, opens_plan boolean""",
    "policy_codes": "policy string, rule_id int, code_set string, code string",
    "policy_quotas": "policy string, sample_type string, per_rep int, gate int",
    "policy_settings": """
        policy string, window string, date_basis string, approval string, rep_specific_grants boolean,
        exclude_advisor_owned boolean, admit_cash_in_new_plans boolean, layout string""",
}

_CODE_SETS = {"TRADE": "trade_codes", "RISK": "risk_codes", "PLAN": "plan_codes"}

RecordsByTable = dict[str, list[dict[str, Any]]]


def save_policies(
    spark: SparkSession, policies: Mapping[str, SamplingPolicy], folder: str
) -> None:
    """Write policies, keyed by name, to four Parquet tables in a new folder."""
    records = {name: _policy_to_records(policy) for name, policy in policies.items()}
    for table, ddl in POLICY_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            [name, *map(row.get, schema.names[1:])]
            for name in policies
            for row in records[name][table]
        ]
        # An inline table cannot be empty, so append an all-null placeholder row and filter it out.
        df = create_inline_table(
            spark, [*rows, [None] * len(schema)], *schema.names
        ).filter("policy IS NOT NULL")
        df.to(schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def read_policies(spark: SparkSession, folder: str) -> dict[str, SamplingPolicy]:
    """Read policies from a folder's tables, keyed by name. Raises ``PolicyError`` if none exist or any is invalid."""
    records: dict[str, RecordsByTable] = defaultdict(lambda: defaultdict(list))
    for table, ddl in POLICY_SCHEMAS.items():
        df = spark.read.parquet(f"{folder}/{table}.parquet").select(
            *StructType.fromDDL(ddl).names
        )
        for row in df.collect():
            non_null_fields = {
                column: value
                for column, value in row.asDict().items()
                if value is not None
            }
            records[non_null_fields.pop("policy", "")][table].append(non_null_fields)
    if not records or "" in records:
        raise PolicyError(
            f"The tables in {folder} must hold a policy, and each of their rows must name one."
        )
    return {name: _policy_from_records(name, records[name]) for name in sorted(records)}


def _policy_to_records(policy: SamplingPolicy) -> RecordsByTable:
    rule_codes = [
        (rule.id, code_set, getattr(rule, code_field))
        for rule in policy.rules
        for code_set, code_field in _CODE_SETS.items()
    ]
    return {
        "policy_rules": [asdict(rule) | {"rule_id": rule.id} for rule in policy.rules],
        "policy_codes": [
            {"rule_id": rule_id, "code_set": code_set, "code": str(code)}
            for rule_id, code_set, codes in [
                (None, "TRADE", policy.listed_codes),
                *rule_codes,
            ]
            for code in codes
        ],
        "policy_quotas": [
            asdict(quota) | {"sample_type": name}
            for name, quota in policy.quotas.items()
        ],
        "policy_settings": [asdict(policy)],
    }


def _policy_from_records(name: str, records: RecordsByTable) -> SamplingPolicy:
    rules = [
        {"id": rule.pop("rule_id", None)} | rule for rule in records["policy_rules"]
    ]
    quotas = {
        quota.pop("sample_type", None): quota for quota in records["policy_quotas"]
    }
    if (
        len(quotas) < len(records["policy_quotas"])
        or len(records["policy_settings"]) > 1
    ):
        raise PolicyError(
            f"Policy {name} has two quotas for one sample type, or two rows of settings."
        )
    codes_by_rule = {rule["id"]: defaultdict(list) for rule in rules}
    if None in codes_by_rule:
        raise PolicyError(f"Policy {name} has a rule without an id.")
    codes_by_rule[None] = defaultdict(list)
    for entry in records["policy_codes"]:
        rule_id = entry.get("rule_id")
        code_field = _CODE_SETS.get(entry.get("code_set"))
        code = entry.get("code")
        if rule_id not in codes_by_rule or not code_field or not code:
            raise PolicyError(
                f"Policy {name} lists a code that fits no rule or code set: {entry}"
            )
        codes_by_rule[rule_id][code_field].append(
            int(code) if code.isdecimal() and code_field != "plan_codes" else code
        )
    rule_settings = {
        "rules": [rule | codes_by_rule[rule["id"]] for rule in rules],
        "listed_codes": codes_by_rule[None]["trade_codes"],
    }
    return SamplingPolicy.from_settings(
        name, dict(*records["policy_settings"], quotas=quotas, **rule_settings)
    )
