"""Deduplicate order versions across the current store and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchlens.operators.joins import filter_by_keys
from branchlens.operators.ranking import first_per_group
from branchlens.operators.scope import Scope
from branchlens.period import Period
from branchlens.sources.tables import DealerTables

# Archived versions take precedence, even over newer current ones. Within a store, the latest version ranks first.
VERSION_KEY = ("archived", "snapshot_id", "order_entry_date", "review_id")
_VERSION_ORDER_DESC = [f"{column} DESC" for column in VERSION_KEY]


def standing_orders(reviews: DataFrame, *per: str) -> DataFrame:
    """Return the top-ranked version per order and any extra ``per`` columns. Rows with a null order id are dropped."""
    return first_per_group(
        reviews.filter("order_id IS NOT NULL"), ["order_id", *per], _VERSION_ORDER_DESC
    )


def filter_by_entry_period(reviews: DataFrame, period: Period) -> DataFrame:
    """Keep the order versions entered during the period."""
    return reviews.filter(period.contains("order_entry_date"))


def standing_orders_in_scope(
    tables: DealerTables, scope: Scope, period: Period
) -> DataFrame:
    """Deduplicate, then filter: exclude orders whose top-ranked version is outside the scope or period.

    Only orders with at least one version in the review can qualify, so a prefilter drops nearly all others before
    ranking. The prefilter is approximate to avoid an extra shuffle; the final filter removes its false positives.
    """
    in_scope_versions = scope.restrict_by_code(tables.during("order_reviews", period))
    candidate_versions = filter_by_keys(
        tables["order_reviews"], in_scope_versions, ["order_id"], exact=False
    )
    return scope.restrict_by_code(
        filter_by_entry_period(standing_orders(candidate_versions), period)
    )


def top_versions_in_scope(
    tables: DealerTables, scope: Scope, period: Period
) -> DataFrame:
    """Filter, then deduplicate: return the top-ranked version per order and group among those entered in the period."""
    return standing_orders(
        scope.restrict_by_code(tables.during("order_reviews", period)), "group_code"
    )
