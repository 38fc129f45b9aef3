"""Tests for joining tables too large to broadcast: Bloom filters, skew handling and bucketing."""

import re
from pathlib import Path

import pytest

from branchlens import DealerTables, SavedTable, cli
from branchlens.operators.bloom import split_by_bloom_filter
from branchlens.operators.joins import filter_by_keys
from branchlens.operators.kyc import get_client_events
from branchlens.operators.skew import find_hot_keys, salted_join
from branchlens.plans.loads.layouts import bucket_by_order
from branchlens.plans.quality import heavy_trade_keys
from branchlens.plans.reports.blotter import build_blotter
from branchlens.plans.review import SAMPLE_COLUMNS, TradeReview
from branchlens.sources.buckets import BucketedTables
from tests.support import (
    assert_same_rows,
    to_multiset,
    append_source_file,
    get_physical_plan,
    count_shuffled_rows,
    stopped_before_publishing,
)


def make_non_adaptive_session(spark, broadcast_threshold, partitions=8):
    """Create a session with adaptive query execution (AQE) disabled, so the explained plan is the executed plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    return session


@pytest.mark.parametrize(
    ("most_blocks", "strays"),
    [(1000, range(400)), (40, range(10_000, 100_000)), (20, [195_000])],
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, most_blocks, strays
):
    df = spark.range(200_000)
    keys_df = spark.range(5000).selectExpr("int(id * 40) AS id")
    passed, rejected = (
        to_multiset(split_df.selectExpr("id % 40 = 0"))
        for split_df in split_by_bloom_filter(df, keys_df, most_blocks)
    )
    assert passed[True,] == 5000 and passed[False,] in strays
    assert passed.total() + rejected.total() == 200_000


def test_filter_by_keys_is_exact_for_large_key_sets(spark):
    session = make_non_adaptive_session(spark, "-1")
    df = session.range(60_000).selectExpr(
        "nullif(id % 30000, 7) AS one", "string(id % 3) AS other", "id"
    )
    keys_df = session.range(6000).selectExpr(
        "nullif(id % 3000, 7) AS one", "'1' AS other"
    )
    assert_same_rows(
        filter_by_keys(df, keys_df, ["one", "other"]),
        df.filter("one < 3000 AND other = '1'"),
    )
    assert filter_by_keys(df, keys_df.filter("one < 0"), ["one"]).isEmpty()


def test_shuffle_volume_scales_with_branch_size_without_broadcast(spark, data_folder):
    tables = DealerTables(make_non_adaptive_session(spark, "-1"), data_folder / "sf0.1")
    branch_sizes_df = (
        tables["trades"]
        .join(tables["branches"], "branch_id")
        .groupBy("branch_code")
        .count()
        .orderBy("count")
    )
    for branch in branch_sizes_df.tail(40)[::39]:
        scope = TradeReview.open(tables.spark, tables, branch.branch_code, "Y").scope
        clients_df = scope.narrow(
            tables, scope.restrict(tables["trades"]), investors="client_id"
        )["investors"]
        assert (
            0
            < clients_df.count()
            <= count_shuffled_rows(clients_df, "last_name")
            < clients_df.count() + 50
            < 5000
        )


@pytest.mark.parametrize("count", [9000, 900_000])
def test_find_hot_keys_returns_exactly_the_keys_above_threshold(spark, count):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 90 = 1 THEN -2 WHEN id % 150 = 2 THEN -3 WHEN id % 2 = 0 THEN id END"
    hot_keys = find_hot_keys(
        spark.range(0, count, numPartitions=8).selectExpr(f"{key_expr} AS key", "id"),
        ["key", "id"],
        0.01,
    )
    assert hot_keys == {
        "key": pytest.approx({-1: 1 / 3, -2: 1 / 90}, rel=0.1),
        "id": {},
    }


def test_salted_join_matches_plain_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "nullif(IF(id % 2 = 0, id % 4, id % 50), 9) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 40, 11) AS key", "id AS entry")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", {0: 16, 2: 4, 45: 4, 99: 2}, "id"),
        skewed_df.join(lookup_df, "key"),
    )


def test_nominee_trades_are_spread_across_partitions_without_aqe(spark, data_folder):
    tables = DealerTables(
        make_non_adaptive_session(spark, "40k", partitions=32), data_folder / "sf0.1"
    )
    review = TradeReview.open(tables.spark, tables)
    nominee_id = tables["trades"].selectExpr("mode(client_id)").first()[0]
    for trades_df in (
        review.population(),
        build_blotter(tables, review.scope, review.period),
    ):
        partition_counts = to_multiset(
            trades_df.selectExpr("spark_partition_id()", f"client_id = {nominee_id}")
        )
        nominee_counts = [
            count for (_, is_nominee), count in partition_counts.items() if is_nominee
        ]
        assert (
            sum(nominee_counts)
            > 2 * partition_counts.total() / 32
            > 2 * max(nominee_counts)
        )


def max_rows_per_partition(df, condition):
    return max(
        to_multiset(
            df.selectExpr("spark_partition_id()", f"{condition} AS heavy").filter(
                "heavy"
            )
        ).values()
    )


@pytest.mark.parametrize("policy", ["current", "approved"])
def test_bulk_order_legs_are_spread_across_partitions_without_aqe(
    spark, dealer, policy
):
    client = dealer.client(dealer.branch())
    other_branch_client = dealer.client(dealer.branch())
    bulk_order_id, *other_ids = (dealer.trade(client)["trade_id"] for _ in range(800))
    leg_ids = [
        dealer.trade(client, order_id=bulk_order_id, versions=())["trade_id"]
        for _ in range(400)
    ]
    dealer.trade(other_branch_client, order_id=bulk_order_id, versions=())
    dealer.trade(client, order_id=None, versions=())
    reviewed_df = TradeReview.open(
        make_non_adaptive_session(spark, "-1"), dealer.write(), policy=policy
    ).reviewed()
    assert sorted(
        trade_id for (trade_id,) in to_multiset(reviewed_df, "trade_id").elements()
    ) == [bulk_order_id, *other_ids, *leg_ids]
    assert (
        max_rows_per_partition(reviewed_df, f"order_id = {bulk_order_id}")
        < len(leg_ids) / 2
    )


def test_hot_client_events_are_spread_across_partitions_without_aqe(spark, dealer):
    branch = dealer.branch()
    nominee = dealer.client(branch)
    changes = [
        dealer.change(nominee if i % 3 == 0 else dealer.client(branch))
        for i in range(1200)
    ]
    dealer.change({"client_id": None})
    review = TradeReview.open(make_non_adaptive_session(spark, "-1"), dealer.write())
    events_df = get_client_events(review.tables, review.scope, review.period)
    assert sorted(to_multiset(events_df, "event_id", "client_id").elements()) == [
        (r["event_id"], r["client_id"]) for r in changes
    ]
    assert (
        max_rows_per_partition(events_df, f"client_id = {nominee['client_id']}") < 200
    )


def test_heavy_trade_keys_reports_exact_counts(spark, tmp_path):
    append_source_file(
        tmp_path,
        "trades",
        [{"client_id": max(key, 25), "plan_id": max(key, 24)} for key in range(100)],
    )
    assert list(to_multiset(heavy_trade_keys(spark, tmp_path, share=0.25))) == [
        ("client_id", 25, 26, 0.26)
    ]


def get_order_join_subplan(plan):
    """Return the physical plan subtree rooted at the first sort-merge join on order_id."""
    lines = plan.splitlines()
    depths = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]
    join_index = next(
        i for i, line in enumerate(lines) if "SortMergeJoin [order_id" in line
    )
    return "\n".join(
        lines[
            join_index : next(
                i
                for i in range(join_index + 1, len(lines))
                if depths[i] <= depths[join_index]
            )
        ]
    )


def test_bucketed_trades_join_orders_without_shuffle(spark, sample_tables, output):
    source_tables = DealerTables(
        make_non_adaptive_session(spark, "100k"), sample_tables
    )
    bucketed_tables = bucket_by_order(source_tables, output, buckets=4)
    for policy in ("current", "approved"):
        unbucketed_df, bucketed_df = (
            TradeReview.open(source_tables.spark, tables, policy=policy).picks()
            for tables in (source_tables, bucketed_tables)
        )
        join_plan = get_order_join_subplan(get_physical_plan(bucketed_df))
        assert join_plan.count("Bucketed: true") == 2 and not re.search(
            r"\bExchange", join_plan
        )
        assert_same_rows(
            bucketed_df.select(*SAMPLE_COLUMNS, "review_id"),
            unbucketed_df.select(*SAMPLE_COLUMNS, "review_id"),
        )


def test_hot_order_is_excluded_from_buckets_but_included_in_review(
    spark, dealer, tmp_path, output
):
    client = dealer.client(dealer.branch())
    hot_order_id, *other_ids = (dealer.trade(client)["trade_id"] for _ in range(40))
    leg_ids = [
        dealer.trade(client, order_id=hot_order_id, versions=())["trade_id"]
        for _ in range(20)
    ]
    dealer.trade(client, order_id=None, versions=())
    dealer.trade(client, versions=[{"branch_code": dealer.branch()["branch_code"]}])
    source_tables = DealerTables(spark, dealer.write())
    assert_same_rows(
        bucket_by_order(source_tables, output, buckets=4)["trades"],
        source_tables["trades"],
    )

    manifest = SavedTable(spark, f"{output}/contents")
    assert manifest.notes["heavy_orders"] == [hot_order_id]
    expected_counts = {
        ("trades", "bucketed", 40),
        ("trades", "apart", 22),
        ("order_reviews", "bucketed", 40),
    }
    assert set(to_multiset(manifest.read())) == {
        *expected_counts,
        ("order_reviews", "apart", 1),
    }

    # A review can still read the buckets after an interrupted load and with the table dropped from the catalog.
    append_source_file(
        source_tables.location, "trades", [dealer.trade(client, order_id=hot_order_id)]
    )
    with stopped_before_publishing("contents"):
        bucket_by_order(source_tables.reopened(), output, buckets=2)
    spark.sql(f"DROP TABLE trades_by_order_{manifest.notes['load']}")
    options = [
        "--source",
        source_tables.location,
        "--order-buckets",
        output,
        "--as-of",
        "2026-10-01",
    ]
    assert (
        cli.main(
            [
                "approved_trades",
                *options,
                "--export",
                f"{tmp_path}/export",
                "--export-format",
                "parquet",
            ]
        )
        == 0
    )
    approved_rows = (
        spark.read.parquet(f"{tmp_path}/export").select("trade_id").collect()
    )
    assert sorted(trade_id for (trade_id,) in approved_rows) == [
        hot_order_id,
        *other_ids,
        *leg_ids,
    ]


def test_bucketed_tables_raises_without_completed_load(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="No finished load"):
        BucketedTables(DealerTables(spark, tmp_path), output)
    assert not Path(output).exists()
