"""Match trades against the rules of multiple policies using a bitmap index.

Evaluating rules one by one costs one condition per rule per trade. Instead, each rule is assigned a bit, as in Lakshman
and Stiliadis, "High-Speed Policy-based Packet Forwarding Using Efficient Multi-dimensional Range Matching" (1998). For
each tested column, an index maps a value to a bitmask of the rules it satisfies, and a trade matches the bitwise AND of
its masks. A sample type's rules occupy contiguous bits in priority order, so its best match is the lowest set bit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from branchlens.functions.sql import create_inline_table, literal, is_in
from branchlens.operators.joins import join_lookup
from branchlens.policies import Quota, Rule, SamplingPolicy

# Leave the sign bit of each word unused so that negation cannot overflow.
_WORD_BITS = 63


class RuleIndex:
    """Bitmap index over the rules of named policies that review the same trades.

    ``merged`` is a single policy with one sample type per distinct combination of rules and quota, and with bit
    positions as rule ids. A sample type shared by several policies is therefore matched and sampled only once.
    """

    def __init__(self, policies: Mapping[str, SamplingPolicy]) -> None:
        rules: list[Rule] = []
        quotas: dict[str, Quota] = {}
        bit_offsets: dict[tuple[tuple[Rule, ...], Quota], int] = {}
        self._origins = []
        for policy_name, policy in policies.items():
            for sample_type, quota in policy.quotas.items():
                type_rules = tuple(policy.rules_of(sample_type))
                if type_rules and (type_rules, quota) not in bit_offsets:
                    offset = bit_offsets[type_rules, quota] = len(rules)
                    rules += (
                        replace(rule, id=bit, sample_type=str(offset))
                        for bit, rule in enumerate(type_rules, offset)
                    )
                    quotas[str(offset)] = quota
                for i, rule in enumerate(type_rules):
                    self._origins.append(
                        (
                            bit_offsets[type_rules, quota] + i,
                            policy_name,
                            sample_type,
                            rule.id,
                        )
                    )
        self.merged = replace(
            next(iter(policies.values())), rules=tuple(rules), quotas=quotas
        )

    def contenders(self, trades: DataFrame) -> DataFrame:
        """Keep the trades that match at least one rule, adding the ``rules_met`` bitmask as an array of words."""
        rules = self.merged.rules
        columns = sorted(
            {column for rule in rules for column in (*rule.allowed, *rule.minimums)}
        )
        mask_exprs = {f"_passed_{column}": self._lookup(column) for column in columns}
        word_exprs = (
            " & ".join([f"{full_mask}L", *(f"{name}[{i}]" for name in mask_exprs)])
            for i, full_mask in enumerate(self._words((1 << len(rules)) - 1))
        )
        with_masks = trades.selectExpr(
            "*", *(f"{mask_expr} AS {name}" for name, mask_expr in mask_exprs.items())
        )
        with_rules_met = with_masks.selectExpr(
            *trades.columns, f"array({', '.join(word_exprs)}) AS rules_met"
        )
        return with_rules_met.filter("array_max(rules_met) > 0")

    def best_matches(self, matched_trades: DataFrame) -> DataFrame:
        """Return one row per trade and sample type of the merged policy, with the highest-priority matching rule."""
        masks_by_type = defaultdict(int)
        for rule in self.merged.rules:
            masks_by_type[rule.sample_type] |= 1 << rule.id
        rule_id_expr = f"explode(array({', '.join(map(self._lowest_met, masks_by_type.values()))})) AS rule_id"
        return (
            matched_trades.selectExpr("* EXCEPT (rules_met)", rule_id_expr)
            .filter("rule_id IS NOT NULL")
            .selectExpr(
                "*",
                f"{self._attribute('sample_type')} AS sample_type",
                f"{self._attribute('rank')} AS rule_rank",
                f"CAST({self._attribute('subrank')} AS INT) AS rule_subrank",
            )
        )

    def per_policy(self, sample: DataFrame) -> DataFrame:
        """Expand each sampled row to one row per source ``policy``, restoring that policy's sample type and rule id."""
        origins = create_inline_table(
            sample.sparkSession,
            self._origins,
            "_bit",
            "policy",
            "sample_type",
            "rule_id",
        )
        return join_lookup(
            sample.drop("sample_type").withColumnRenamed("rule_id", "_bit"),
            origins,
            "_bit",
        ).drop("_bit")

    def _lookup(self, column: str) -> str:
        """Return SQL for the bitmask of rules that a column's value satisfies. Null satisfies only rules ignoring it."""
        wildcard_mask, masks_by_code, masks_by_minimum = (
            0,
            defaultdict(int),
            defaultdict(int),
        )
        for rule in self.merged.rules:
            for code in rule.allowed.get(column, ()):
                masks_by_code[code] |= 1 << rule.id
            if column in rule.minimums:
                masks_by_minimum[rule.minimums[column]] |= 1 << rule.id
            elif column not in rule.allowed:
                wildcard_mask |= 1 << rule.id
        cases = {}
        for mask in dict.fromkeys(masks_by_code.values()):
            cases[mask] = is_in(
                column,
                [
                    code
                    for code, code_mask in masks_by_code.items()
                    if code_mask == mask
                ],
            )
        for minimum in sorted(masks_by_minimum, reverse=True):
            mask = sum(
                bits
                for threshold, bits in masks_by_minimum.items()
                if threshold <= minimum
            )
            cases[mask] = f"{column} >= {literal(minimum)}"
        when_clauses = " ".join(
            f"WHEN {cond} THEN {self._array(bits | wildcard_mask)}"
            for bits, cond in cases.items()
        )
        return f"CASE {when_clauses} ELSE {self._array(wildcard_mask)} END"

    def _lowest_met(self, mask: int) -> str:
        """Return SQL for the position of the lowest bit set in both ``mask`` and ``rules_met``, or null if none is."""
        word_exprs = {
            i: f"(rules_met[{i}] & {word}L)"
            for i, word in enumerate(self._words(mask))
            if word
        }
        when_clauses = (
            f"WHEN {w} > 0 THEN {i * _WORD_BITS} + bit_count(({w} & -{w}) - 1)"
            for i, w in word_exprs.items()
        )
        return f"CASE {' '.join(when_clauses)} END"

    def _attribute(self, name: str) -> str:
        return f"array({', '.join(literal(getattr(rule, name)) for rule in self.merged.rules)})[rule_id]"

    def _words(self, mask: int) -> list[int]:
        return [
            mask >> offset & (1 << _WORD_BITS) - 1
            for offset in range(0, len(self.merged.rules), _WORD_BITS)
        ]

    def _array(self, mask: int) -> str:
        return f"array({', '.join(f'{word}L' for word in self._words(mask))})"
