"""Tests for the as-of join of trades to their latest change, covering results and shuffle volume."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from branchlens import DealerTables
from branchlens.operators.history import join_recent_change, get_latest_per_day
from tests.support import ts, to_multiset, count_shuffled_rows, write_tables


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session that shuffles both sides of every join so that shuffled rows can be counted."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def match_trades_to_changes(spark, source_dir, trades, changes, lookback_days):
    tables = DealerTables(
        spark, write_tables(source_dir, {"trades": trades, "audit_log": changes})
    )
    matched_df = join_recent_change(
        tables["trades"],
        get_latest_per_day(tables["audit_log"], "client_id"),
        "client_id",
        lookback_days,
    )
    return matched_df.select("trade_id", "event_id", "changed_at", "days_before")


@pytest.mark.parametrize("days", [14, 30, 365])
def test_join_shuffles_each_change_at_most_twice_for_any_lookback(
    shuffling, tmp_path, days
):
    timestamps = [ts("2026-01-01") + timedelta(days=offset) for offset in range(100)]
    changes = [
        {"client_id": key, "event_id": key, "changed_at": timestamp}
        for key, timestamp in enumerate(timestamps)
    ]
    trades = [
        {"client_id": key, "trade_id": key, "trade_date": timestamp}
        for key, timestamp in enumerate(timestamps)
    ]
    matched_df = match_trades_to_changes(shuffling, tmp_path, trades, changes, days)
    # Subtract the two pre-join shuffles, which find each day's latest change and the next change after it.
    assert 100 <= count_shuffled_rows(matched_df, "event_id") - 2 * 100 <= 200
    assert matched_df.count() == 100


@pytest.mark.parametrize(
    ("days", "month"),
    [(0, "2026-02"), (1, "2026-02"), (30, "2026-02"), (14, "1969-11")],
)
def test_trade_matches_latest_change_within_lookback_window(
    spark, tmp_path, days, month
):
    rng, start = Random(3), ts(f"{month}-01")
    timestamps = [start + timedelta(hours=hour) for hour in range(0, 120 * 24, 8)]
    changes = [
        {
            "client_id": client_id,
            "event_id": rng.randrange(9),
            "changed_at": rng.choice(timestamps),
        }
        for client_id in [0] * 300 + [1] * 12 + [2, 2, 3, 4, None]
    ] * 2
    trades = [
        {
            "client_id": client_id,
            "trade_id": 1000 * day + i,
            "trade_date": start + timedelta(days=day, hours=4),
        }
        for i, client_id in enumerate([0, 1, 2, 3, 4, 5, None])
        for day in range(-2, 155)
    ]
    expected = Counter()
    for trade in trades:
        candidates = [
            (change["changed_at"], change["event_id"], days_before)
            for change in changes
            if change["client_id"] is not None
            and change["client_id"] == trade["client_id"]
            if 0
            <= (
                days_before := (
                    trade["trade_date"].date() - change["changed_at"].date()
                ).days
            )
            <= days
        ]
        if candidates:
            changed_at, event_id, days_before = max(candidates)
            expected[trade["trade_id"], event_id, changed_at, days_before] += 1
    assert (
        expected
        and to_multiset(match_trades_to_changes(spark, tmp_path, trades, changes, days))
        == expected
    )
