"""Trade samples for policies stored in configuration tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.operators.joins import union_all
from branchlens.operators.rule_index import RuleIndex
from branchlens.operators.sampling import draw_sample, get_top_matches
from branchlens.period import DEFAULT_AS_OF
from branchlens.plans.reports.trade_samples import ORDER
from branchlens.plans.review import TradeReview
from branchlens.policies import SamplingPolicy
from branchlens.policies.tables import read_policies
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder, stage
from branchlens.sources.tables import DealerTables, Source, open_tables

_SAMPLE_COLUMNS = "sample_type trade_id group_code rep_code rule_id rule_rank rule_subrank gross_amount sample_sequence".split()


def sample_for_policies(
    tables: DealerTables, policies: Mapping[str, SamplingPolicy], as_of: datetime
) -> DataFrame:
    """Return every group's sample under each named policy. Policies with the same coverage share one review."""
    policies_by_coverage = defaultdict(dict)
    samples = []
    for name, policy in policies.items():
        policies_by_coverage[policy.coverage][name] = policy
    for rule_index in map(RuleIndex, policies_by_coverage.values()):
        approved = TradeReview.open(
            tables.spark, tables, as_of=as_of, policy=rule_index.merged
        ).approved()
        top_matches = get_top_matches(
            rule_index.best_matches(rule_index.contenders(approved)), rule_index.merged
        )
        samples.append(
            rule_index.per_policy(draw_sample(top_matches, rule_index.merged)).select(
                "policy", *_SAMPLE_COLUMNS
            )
        )
    return union_all(*samples)


def stored_policy_samples(
    spark: SparkSession,
    source: Source,
    *,
    policy_tables: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Draw a trade sample for every policy in the ``policy_tables`` folder, so rule changes need no code changes.

    Policies that cover the same trades share a single scan. An invalid policy fails the job before anything is
    written. Each sample is saved in its own partition, with its policy as metadata.
    """
    tables = open_tables(spark, source)
    policies = read_policies(spark, policy_tables)
    samples = stage(sample_for_policies(tables, policies, as_of), "policy-picks")
    location = f"{resolve_output_folder(spark, output)}/policy_samples"
    table = SavedTable(
        spark, location, Split("drawn_under", "policy"), ["group_code", *ORDER]
    )
    for name, policy in policies.items():
        metadata = {
            "policy": asdict(policy),
            "period_from": policy.period(as_of).start,
            "period_to": as_of,
        }
        table.replace(samples.filter(f"policy = {literal(name)}"), [name], **metadata)
    return table.read(policies)
