"""Sample sizes derived from the population size and a confidence level, instead of from fixed quotas.

This implements audit *discovery sampling*: if the error rate among the candidates is at least the tolerable rate, a
random sample of the required size contains an error with the stated confidence. Candidates are sampled without
replacement, so the probability of missing every error is hypergeometric.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, perm

from pyspark.sql import DataFrame

from branchlens.functions.sql import to_columns, create_inline_table
from branchlens.operators.joins import join_lookup
from branchlens.operators.ranking import top_n_per_group
from branchlens.operators.sampling import (
    DRAW_ORDER,
    GATE_KEYS,
    QUEUE_KEYS,
    gate_threshold_sql,
    with_random_draw,
)
from branchlens.policies import PolicyError, SamplingPolicy
from branchlens.sources.scratch import stage


@dataclass(frozen=True)
class AssuranceLevel:
    """The confidence that a sample contains an error, given an error rate of at least ``tolerable_rate``.

    Both values are treated as exact decimals and all arithmetic is exact, so a miss probability of exactly 1/20
    satisfies a confidence of 0.95.
    """

    confidence: float = 0.95
    tolerable_rate: float = 0.05

    def __post_init__(self) -> None:
        if not (0 < self.confidence < 1 and 0 < self.tolerable_rate <= 1):
            raise PolicyError(
                "The confidence must lie between 0 and 1, and the tolerable rate above 0 and up to 1."
            )

    def tolerable(self, population: int) -> int:
        """Return the number of errors in the population at the tolerable rate, rounded up."""
        return ceil(Fraction(str(self.tolerable_rate)) * population)

    def required(self, population: int) -> int:
        """Return the smallest sample size whose probability of missing every error is at most ``1 - confidence``."""
        error_count = self.tolerable(population)
        risk = 1 - Fraction(str(self.confidence))

        def is_sufficient(sample_size: int) -> bool:
            # The probability is symmetric in sample size and error count; using the smaller keeps the products short.
            smaller, larger = sorted((error_count, min(sample_size, population)))
            return perm(population - larger, smaller) <= risk * perm(
                population, smaller
            )

        upper_bound = 1
        while upper_bound < population and not is_sufficient(upper_bound):
            upper_bound *= 2
        return bisect_left(range(min(upper_bound, population)), True, key=is_sufficient)


def compute_assurance_quotas(
    candidates: DataFrame, policy: SamplingPolicy, assurance: AssuranceLevel
) -> DataFrame:
    """Compute the quota of each queue whose gate meets the policy's population threshold.

    Each row includes the gate's ``population``, ``tolerable`` and ``required``. The required sample size is allocated
    in proportion to ``rep_candidates`` and rounded up, so every rep gets a quota of at least one.
    """
    queues = candidates.groupBy(*QUEUE_KEYS).agg(
        *to_columns("count(*) AS rep_candidates")
    )
    queues = queues.selectExpr(
        "*",
        f"sum(rep_candidates) OVER (PARTITION BY {', '.join(GATE_KEYS)}) AS population",
    )
    queues = stage(
        queues.filter(f"population >= {gate_threshold_sql(policy)}"), "queues"
    )
    # Compute on the driver, as Spark has no big integers. At most one size is collected per branch group and sample type.
    populations = [
        population for (population,) in queues.select("population").distinct().collect()
    ] or [0]
    rows = [
        (size, assurance.tolerable(size), assurance.required(size))
        for size in populations
    ]
    sample_sizes = create_inline_table(
        queues.sparkSession, rows, "population", "tolerable", "required"
    )
    return join_lookup(queues, sample_sizes, "population").selectExpr(
        *GATE_KEYS,
        "population",
        "bigint(tolerable) AS tolerable",
        "bigint(required) AS required",
        "rep_code",
        "rep_candidates",
        "(required * rep_candidates + population - 1) DIV population AS rep_quota",
    )


def sample_by_quota(candidates: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Randomly sample ``rep_quota`` candidates per queue, numbered by ``sample_sequence``. Stage ``quotas`` first."""
    (max_quota,) = quotas.selectExpr("coalesce(max(rep_quota), 1)").first()
    ranked = top_n_per_group(
        with_random_draw(candidates, seed),
        QUEUE_KEYS,
        DRAW_ORDER,
        max_quota,
        "sample_sequence",
    )
    return join_lookup(ranked, quotas, list(QUEUE_KEYS)).filter(
        "sample_sequence <= rep_quota"
    )
