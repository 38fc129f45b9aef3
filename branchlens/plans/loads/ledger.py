"""Job that maintains the ledger of quarterly trade samples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.functions.sql import literal
from branchlens.operators.population import build_review_population
from branchlens.operators.rules import matches_any_rule_sql
from branchlens.period import DEFAULT_AS_OF, Period
from branchlens.plans.review import PolicyLike, TradeReview, stage_trades
from branchlens.sources.saved import SavedTable, Split
from branchlens.sources.scratch import resolve_output_folder
from branchlens.sources.tables import Source

_LEDGER_ENTRY_COLUMNS = (
    "sample_type",
    "trade_id",
    "group_code",
    "rep_code",
    "rule_id",
    "sample_sequence",
)


def get_review_dates(as_of: datetime) -> list[datetime]:
    """Return the exclusive end of each of the year's completed quarters, followed by ``as_of``."""
    quarter_ends = (datetime(as_of.year, month, 1) for month in (4, 7, 10))
    return [*(end for end in quarter_ends if end.date() < as_of.date()), as_of]


def quarterly_sample_ledger(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    policy: PolicyLike = "current",
    rerun: Sequence[date] = (),
    output: str | None = None,
) -> DataFrame:
    """Backfill the trade sample of each quarterly review into a ledger that shows when a trade was first selected.

    Each quarter is committed as it completes and skipped on later runs, so a restart resumes from the first incomplete
    quarter. ``rerun`` lists review dates to resample; only their partitions are overwritten.
    """
    latest_review = TradeReview.open(spark, source, as_of=as_of, policy=policy)
    ledger = SavedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/sample_ledger",
        Split("review", "as_of"),
    )
    cutoffs = {cutoff.date(): cutoff for cutoff in get_review_dates(as_of)}
    if unknown_dates := set(rerun) - set(cutoffs):
        raise ValueError(
            f"No review falls on {', '.join(map(str, sorted(unknown_dates)))}."
        )
    finished = set(ledger.notes.get("finished", ()))
    pending = [
        latest_review.policy.period(cutoff)
        for day, cutoff in cutoffs.items()
        if str(day) not in finished or day in rerun
    ]
    for day, sample in _iter_period_samples(latest_review, pending):
        finished.add(str(day))
        ledger.replace(
            sample.selectExpr(f"{literal(day)} AS as_of", *_LEDGER_ENTRY_COLUMNS),
            [day],
            finished=sorted(finished),
        )
    return ledger.read(cutoffs).selectExpr(
        "*", "min(as_of) OVER (PARTITION BY trade_id) AS first_selected"
    )


def _iter_period_samples(
    review: TradeReview, periods: Sequence[Period]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each period's review date and sample.

    The periods overlap, so trades are joined to their clients and plans once and the result is reused.
    """
    if not periods:
        return
    policy = review.policy
    full_period = Period(periods[0].start, periods[-1].end)
    # Prefiltering is safe: a trade that matches a rule in any one period also matches it over the full period.
    candidates = (
        replace(review, period=full_period)
        .population()
        .filter(matches_any_rule_sql(policy.rules))
    )
    candidates = stage_trades(candidates, policy.date_basis, "plan_setup", "cash").drop(
        "new_plan"
    )
    for period in periods:
        quarter_review = replace(review, period=period)
        yield period.end.date(), quarter_review.picks(
            quarter_review.approved(build_review_population(candidates, period, policy))
        )
