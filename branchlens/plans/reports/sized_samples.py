"""Random trade sample sized for a given confidence level."""

from __future__ import annotations

from dataclasses import asdict
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.sampling import QUEUE_KEYS
from branchlens.operators.sizing import (
    AssuranceLevel,
    sample_by_quota,
    compute_assurance_quotas,
)
from branchlens.plans.reports.trade_samples import publish_sample
from branchlens.plans.review import Request, TradeReview
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import Source


def confidence_sized_sample(
    spark: SparkSession,
    source: Source,
    *,
    confidence: float = 0.95,
    tolerable_rate: float = 0.05,
    seed: int = 42,
    output: str | None = None,
    **request: Unpack[Request],
) -> DataFrame:
    """Compute the required sample size per group and sample type, and draw a random sample of that size.

    If the candidates' error rate is at least ``tolerable_rate``, the sample contains an error with probability at least
    ``confidence``. Candidates and gate thresholds are the same as for the trade sample. Sample sizes and per-rep quotas
    are saved in a separate table, and both tables store ``confidence``, ``tolerable_rate`` and ``seed`` as metadata.
    """
    assurance = AssuranceLevel(confidence, tolerable_rate)
    review = TradeReview.open(spark, source, **request)
    folder = resolve_output_folder(spark, output)
    settings = asdict(assurance) | {"seed": seed}
    candidates = review.candidates().select(*QUEUE_KEYS, "trade_id", "rule_id")
    quotas = compute_assurance_quotas(candidates, review.policy, assurance)
    quotas = publish_sample(
        quotas,
        "confidence_sized_quotas",
        folder,
        review,
        ("sample_type", "rep_code"),
        **settings,
    )
    sample = sample_by_quota(candidates, quotas, seed).select(
        *quotas.columns, "trade_id", "rule_id", "sample_sequence"
    )
    return publish_sample(sample, "confidence_sized_sample", folder, review, **settings)
