"""Link clients that share a tax id, address, phone number or bank account."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession

from branchlens import codes
from branchlens.functions.people import IS_PERSON
from branchlens.functions.sql import to_columns, is_in
from branchlens.functions.values import normalize_code
from branchlens.operators.graph import connected_components, compute_hop_distances
from branchlens.operators.joins import join_skewed_summary
from branchlens.operators.profiles import get_advisor_owned_clients
from branchlens.sources.scratch import stage
from branchlens.sources.tables import DealerTables, Source, open_tables


def hash_client_identifiers(tables: DealerTables) -> DataFrame:
    """Return ``(node, link)`` rows pairing each known client with a hash of each current or historical identifier.

    Downstream steps and scratch tables see only the hash. Tax ids and phone numbers can be brute-forced, so the hash
    uses a random salt that is generated per call and never stored in a table.
    """
    investors = tables["investors"]
    tax_ids = investors.filter(IS_PERSON).selectExpr(
        "client_id", "'TAX_ID' AS kind", "tax_id AS detail"
    )
    contacts = (
        tables["audit_log"]
        .filter(is_in("field_name", codes.CONTACT_FIELDS))
        .selectExpr(
            "client_id",
            "field_name AS kind",
            f"{normalize_code('new_value')} AS detail",
        )
        .filter(f"NOT {is_in('detail', ['', codes.PLACEHOLDER_CONTACT])}")
        .distinct()
        .join(investors.selectExpr("client_id"), "client_id")
    )
    salted_hash = f"unhex(sha2(concat('{token_hex(16)}', kind, ':', detail), 256))"
    return tax_ids.unionByName(contacts).selectExpr(
        "client_id AS node", f"{salted_hash} AS link"
    )


def linked_client_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group client records linked by shared identifiers, so that related trades can be reviewed together.

    Each group is a connected component, with no limit on path length, and is identified by its lowest client id.
    """
    tables = open_tables(spark, source)
    components = connected_components(stage(hash_client_identifiers(tables), "details"))
    group_sizes = components.groupBy(*to_columns("component AS link_group_id")).agg(
        *to_columns("count(*) + 1 AS clients")
    )
    client_groups = (
        tables["investors"]
        .join(
            components.selectExpr("node AS client_id", "component"), "client_id", "left"
        )
        .selectExpr("client_id", "coalesce(component, client_id) AS link_group_id")
    )
    with_sizes = join_skewed_summary(
        client_groups, group_sizes, ["link_group_id"], "left"
    )
    return with_sizes.selectExpr(
        "client_id", "link_group_id", "coalesce(clients, 1) AS group_size"
    )


def advisor_link_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Find clients linked to an advisor-owned account through shared identifiers, with their distance in hops."""
    tables = open_tables(spark, source)
    identifiers = hash_client_identifiers(tables)
    # Most identifiers belong to a single client. Filter them out up front to reduce the work in every search iteration.
    shared_links = (
        identifiers.groupBy("link")
        .agg(*to_columns("count(*) AS clients"))
        .filter("clients > 1")
    )
    memberships = stage(
        join_skewed_summary(identifiers, shared_links, ["link"]).drop("clients"),
        "shared-details",
    )
    advisor_accounts = get_advisor_owned_clients(
        tables["investors"], tables["reps"]
    ).selectExpr("client_id AS node")
    return compute_hop_distances(memberships, advisor_accounts).selectExpr(
        "node AS client_id", "hops", "origin AS nearest_client_id"
    )
