"""Tests that streams match a single batch over all the data, despite incremental, out-of-order input and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from branchlens import SavedTable, streaming
from branchlens.statements import statement
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    ts,
    to_multiset,
    append_source_file,
    connect_duckdb,
    started,
    stopped_before_publishing,
    write_tables,
)

STREAMED_TABLES = ("trades", "order_reviews", "audit_log")


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash after the table writes, so that Spark replays the batch."""
    (commits_dir,) = Path(output).rglob("checkpoint/commits")
    last_commit = max((file.name for file in commits_dir.glob("[0-9]*")), key=int)
    (commits_dir / last_commit).unlink()
    (commits_dir / f".{last_commit}.crc").unlink()


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    tables = generate_messy_tables(seed=11)

    def run_with_restart(name):
        folder = tmp_path_factory.mktemp(name)
        job = getattr(streaming, name)
        source = write_tables(
            folder / "source",
            tables | {table: tables[table][0::3] for table in STREAMED_TABLES},
        )
        job(spark, source, output=folder / "output")
        delete_last_commit(folder / "output")
        for table in STREAMED_TABLES:
            append_source_file(source, table, tables[table][1::3])
            append_source_file(source, table, tables[table][2::3])
        return source, job(spark, source, output=folder / "output", files_per_batch=1)

    with started(run_with_restart, streaming.__all__) as futures:
        yield futures


@pytest.mark.parametrize("name", streaming.__all__)
def test_resumed_stream_processes_rows_exactly_once(resumed, name):
    source, result_df = resumed[name].result()
    assert_same_rows(result_df, connect_duckdb(source).sql(statement(name)))


def test_late_arriving_on_time_review_retracts_overdue_finding(spark, dealer, output):
    overdue_review = {"tier1_date": ts("2026-05-09")}
    trade = dealer.trade(
        dealer.client(dealer.branch()),
        versions=[overdue_review],
        entry_date=ts("2026-05-05"),
    )
    source = dealer.write()
    overdue_df = streaming.stream_overdue_reviews(spark, source, output=output)
    assert list(to_multiset(overdue_df.select("due_at", "first_review"))) == [
        (ts("2026-05-07"), ts("2026-05-09"))
    ]

    append_source_file(
        source,
        "order_reviews",
        [dealer.order(trade["order_id"], tier1_user_id=1, tier1_date=ts("2026-05-07"))],
    )
    with stopped_before_publishing("overdue_trades"):
        streaming.stream_overdue_reviews(spark, source, output=output)
    assert streaming.stream_overdue_reviews(spark, source, output=output).isEmpty()


def test_late_edit_merges_two_sessions(spark, dealer, output):
    client = dealer.client(dealer.branch())
    dealer.change(client, "2026-05-05 09:00")
    dealer.change(client, "2026-05-05 10:00")
    source = dealer.write()
    assert streaming.stream_kyc_edit_sessions(spark, source, output=output).count() == 2

    append_source_file(
        source,
        "audit_log",
        [dealer.change(client, "2026-05-05 09:30", table_name="kyc ")],
    )
    sessions_df = streaming.stream_kyc_edit_sessions(spark, source, output=output)
    assert to_multiset(sessions_df) == {
        (client["client_id"], ts("2026-05-05 09:00"), ts("2026-05-05 10:00"), 3, 1): 1
    }


def test_rows_with_null_order_id_are_quarantined_once(spark, dealer, output):
    dealer.order(None)
    dealer.order(1)
    source = dealer.write()
    with stopped_before_publishing("order_states"):
        streaming.stream_order_state(spark, source, output=output)
    assert streaming.stream_order_state(spark, source, output=output).count() == 1
    assert SavedTable(spark, f"{output}/order_states_quarantine").read().count() == 1


def test_new_file_with_old_modification_time_is_ingested(spark, dealer, output):
    dealer.order(1)
    source = dealer.write()
    streaming.stream_order_state(spark, source, output=output)
    append_source_file(source, "order_reviews", [dealer.order(2)])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        f"{source}/order_reviews.parquet/001.parquet", (one_year_ago, one_year_ago)
    )
    assert streaming.stream_order_state(spark, source, output=output).count() == 2


def test_running_stream_picks_up_new_files(spark, dealer, output):
    def wait_for_states(min_version):
        deadline = time.monotonic() + 120
        while (
            table := SavedTable(spark, f"{output}/order_states")
        ).version < min_version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)
        return set(to_multiset(table.read().select("order_id", "review_status")))

    dealer.order(1)
    source = dealer.write()
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            streaming.stream_order_state,
            spark,
            source,
            output=output,
            every="200 milliseconds",
        )
        try:
            assert wait_for_states(1) == {(1, "PENDING")}
            append_source_file(
                source,
                "order_reviews",
                [dealer.order(1, snapshot_id=2, tier1_user_id=7)],
            )
            assert wait_for_states(2) == {(1, "BRANCH")}
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 1
