"""Policy dataclasses, validation and TOML parsing."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime
from importlib import resources
from os import PathLike
from pathlib import Path
from typing import Any

from branchlens import codes
from branchlens.functions.sql import Scalar, all_of, literal, is_in
from branchlens.period import Period

# Code lists that a policy file can reference by name instead of listing each code.
_CODE_LISTS = {
    "trade_codes": {
        "purchase": codes.PURCHASE_CODES,
        "redemption": codes.REDEMPTION,
        "switch": codes.SWITCH_CODES,
        "switch_in": codes.SWITCH_IN_CODES,
    },
    "risk_codes": {
        "medium": codes.MEDIUM_RISK_CODES,
        "higher": codes.HIGHER_RISK_CODES,
    },
    "plan_codes": {"leveraged": codes.LEVERAGED_PLAN_CODES},
}
_WINDOWS = {"year_to_date": Period.year_to_date, "rolling_year": Period.rolling_year}
_CHOICES = {
    "window": tuple(_WINDOWS),
    "date_basis": ("trade_date", "settlement_date", "entry_date"),
    "approval": ("version_in_scope", "standing_version", "none"),
    "layout": ("current", "approved", "flat"),
}


class PolicyError(ValueError):
    """Raised when a policy cannot be read or fails validation."""


@dataclass(frozen=True)
class Rule:
    """Criteria for sampling a trade. An unset criterion matches every trade; a null value fails any that is set."""

    id: int
    sample_type: str
    rank: int
    description: str
    subrank: int | None = None
    trade_codes: tuple[int, ...] = ()
    risk_codes: tuple[int, ...] = ()
    plan_codes: tuple[str, ...] = ()
    channel: str | None = None
    trade_watch: int | None = None
    horizon_code: int | None = None
    min_amount: float | None = None
    min_age: int | None = None
    opens_plan: bool = False

    @property
    def priority(self) -> tuple[float, ...]:
        """Ascending sort key: rank, then subrank (``None`` first), then id."""
        return (
            self.rank,
            float("-inf") if self.subrank is None else self.subrank,
            self.id,
        )

    @property
    def allowed(self) -> dict[str, tuple[Scalar, ...]]:
        """The allowed values for each column that the rule filters by membership."""
        allowed_values = {
            "trade_code": self.trade_codes,
            "risk_code": self.risk_codes,
            "plan_code": self.plan_codes,
        }
        scalar_values = {
            "channel": self.channel,
            "trade_watch": self.trade_watch,
            "horizon_code": self.horizon_code,
        }
        allowed_values |= {
            column: (value,)
            for column, value in scalar_values.items()
            if value is not None
        }
        allowed_values["new_plan"] = (True,) if self.opens_plan else ()
        return {column: values for column, values in allowed_values.items() if values}

    @property
    def minimums(self) -> dict[str, float]:
        """The inclusive lower bound for each column that the rule sets a minimum on."""
        lower_bounds = {"gross_amount": self.min_amount, "age": self.min_age}
        return {
            column: minimum
            for column, minimum in lower_bounds.items()
            if minimum is not None
        }

    @property
    def tests(self) -> list[str]:
        """The SQL predicates that a trade must satisfy to match the rule."""
        return [
            *(is_in(column, values) for column, values in self.allowed.items()),
            *(
                f"{column} >= {literal(minimum)}"
                for column, minimum in self.minimums.items()
            ),
        ]

    @property
    def condition(self) -> str:
        """The rule as a row-level SQL predicate. A new plan's opening trade is identified later, across rows."""
        return all_of(*self.tests)


@dataclass(frozen=True)
class Quota:
    """Sample size per rep, and the minimum candidate count (gate) for a branch group to be sampled."""

    per_rep: int
    gate: int

    def __post_init__(self) -> None:
        _validate_non_negative_ints(per_rep=self.per_rep, gate=self.gate)


@dataclass(frozen=True)
class SamplingPolicy:
    """Defines a review's trade population and how it is sampled. ``current.toml`` documents each setting."""

    rules: tuple[Rule, ...]
    quotas: Mapping[str, Quota]
    listed_codes: tuple[int, ...]
    window: str = "year_to_date"
    date_basis: str = "trade_date"
    approval: str = "version_in_scope"
    rep_specific_grants: bool = True
    exclude_advisor_owned: bool = True
    admit_cash_in_new_plans: bool = False
    layout: str = "current"
    what_if_percents: Sequence[int] = (100,)

    def __post_init__(self) -> None:
        for setting, choices in _CHOICES.items():
            if getattr(self, setting) not in choices:
                raise PolicyError(
                    f"{setting} must be one of {', '.join(choices)}, not {getattr(self, setting)!r}."
                )
        if self.approval == "none" and self.layout != "flat":
            raise PolicyError(
                f"Layout {self.layout} shows each trade's approval, which this policy does not check."
            )
        if not self.rules:
            raise PolicyError("A policy needs at least one rule.")
        id_counts = Counter(rule.id for rule in self.rules)
        for rule in self.rules:
            if id_counts[rule.id] > 1:
                raise PolicyError(f"Rule id {rule.id} is used more than once.")
            if rule.sample_type not in self.quotas:
                raise PolicyError(
                    f"Rule {rule.id} is of type {rule.sample_type}, which has no quota."
                )
            if rule.opens_plan and (
                len(rule.tests) > 1 or len(self.rules_of(rule.sample_type)) > 1
            ):
                raise PolicyError(
                    f"Rule {rule.id} picks opening trades; it takes no tests and a type of its own."
                )

    @classmethod
    def load(
        cls, policy: SamplingPolicy | str | PathLike = "current"
    ) -> SamplingPolicy:
        """Load a policy by built-in name or TOML file path. Raises ``PolicyError`` if it is invalid."""
        if isinstance(policy, cls):
            return policy
        return cls.from_settings(str(policy), _read(policy))

    @classmethod
    def from_settings(cls, policy: str, settings: Mapping[str, Any]) -> SamplingPolicy:
        """Build a policy from a mapping structured like a policy file. ``policy`` names it in error messages."""
        settings = dict(settings)
        try:
            return cls(
                rules=tuple(_parse_rule(entry) for entry in settings.pop("rules")),
                quotas={
                    name: Quota(**entry)
                    for name, entry in settings.pop("quotas").items()
                },
                listed_codes=_code_list("trade_codes", settings.pop("listed_codes")),
                **settings,
            )
        except (KeyError, TypeError) as error:
            raise PolicyError(
                f"Policy {policy} has a missing or unknown setting: {error}"
            ) from error

    def period(self, as_of: datetime) -> Period:
        return _WINDOWS[self.window](as_of)

    @property
    def coverage(self) -> tuple:
        """The settings that determine which trades are reviewed, excluding sampling and layout settings."""
        excluded_fields = ("rules", "quotas", "layout", "what_if_percents")
        return tuple(
            getattr(self, field.name)
            for field in fields(self)
            if field.name not in excluded_fields
        )

    def only(self, sample_type: str) -> SamplingPolicy:
        """Return a copy of this policy restricted to one sample type. Sample types are drawn independently."""
        if not self.rules_of(sample_type):
            raise PolicyError(f"The policy has no rule of type {sample_type}.")
        return replace(
            self,
            rules=tuple(self.rules_of(sample_type)),
            quotas={sample_type: self.quotas[sample_type]},
        )

    def rules_of(self, sample_type: str) -> list[Rule]:
        """Return the rules for a sample type, highest priority first."""
        return sorted(
            (rule for rule in self.rules if rule.sample_type == sample_type),
            key=lambda r: r.priority,
        )


@dataclass(frozen=True)
class KycPolicy:
    """KYC sample size per rep for each age cohort, and the minimum change count (gate) for a branch to be sampled."""

    regular_per_rep: int
    senior_per_rep: int
    gate: int

    def __post_init__(self) -> None:
        _validate_non_negative_ints(
            regular_per_rep=self.regular_per_rep,
            senior_per_rep=self.senior_per_rep,
            gate=self.gate,
        )

    @classmethod
    def load(cls, policy: KycPolicy | str | PathLike = "kyc") -> KycPolicy:
        """Load the built-in policy or one from a TOML file. Raises ``PolicyError`` if it is invalid."""
        if isinstance(policy, cls):
            return policy
        try:
            return cls(**_read(policy))
        except TypeError as error:
            raise PolicyError(
                f"Policy {policy} has a missing or unknown setting: {error}"
            ) from error


def _validate_non_negative_ints(**settings: int) -> None:
    for name, value in settings.items():
        if not isinstance(value, int) or value < 0:
            raise PolicyError(f"{name} must be a whole number from 0, not {value!r}.")


def _read(policy: str | PathLike) -> dict[str, Any]:
    path = (
        Path(policy)
        if str(policy).endswith(".toml")
        else resources.files(__package__) / f"{policy}.toml"
    )
    try:
        return tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise PolicyError(f"Cannot read policy {policy}: {error}") from error


def _parse_rule(entry: dict[str, Any]) -> Rule:
    return Rule(
        **entry
        | {
            code_field: _code_list(code_field, entry[code_field])
            for code_field in _CODE_LISTS
            if code_field in entry
        }
    )


def _code_list(code_field: str, entries: list[str | int]) -> tuple:
    """Expand named lists into sorted, distinct codes. Plan codes are strings; trade and risk codes are integers."""
    if not isinstance(entries, list):
        raise PolicyError(f"{code_field} must be a list, not {entries!r}.")
    values = [
        value
        for entry in entries
        for value in _CODE_LISTS[code_field].get(entry, [entry])
    ]
    if code_field == "plan_codes":
        values = [str(value).rstrip(" ").upper() for value in values]
    elif unknown_names := [value for value in values if not isinstance(value, int)]:
        raise PolicyError(f"{code_field} names no known list: {unknown_names}")
    return tuple(sorted(set(values)))
