"""Tests for change data capture on a source that is appended to, rewritten and updated in place."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from branchlens import DealerTables, SavedTable
from branchlens.operators.changes import (
    AmbiguousKeyError,
    find_changed_months,
    compute_month_digests,
)
from branchlens.plans.loads import capture_trade_changes, trade_month_refresh
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    ts,
    to_multiset,
    append_source_file,
    stopped_before_publishing,
)

MAY, JUNE, JULY = (date(2026, month, 1) for month in (5, 6, 7))


def trade(key, day, gross_amount=10.0, **fields):
    return {
        "trade_id": key,
        "branch_id": 1,
        "trade_date": day and ts(day),
        "gross_amount": gross_amount,
        **fields,
    }


INITIAL_TRADES = [
    trade(1, "2026-05-05"),
    trade(2, "2026-06-06"),
    trade(3, "2026-06-07"),
    trade(4, None),
    trade(5, "2026-07-07"),
]


def overwrite_trades(source_dir, trades):
    pq.write_table(to_arrow_table("trades", trades), source_dir / "trades.parquet")


def open_capture_table(spark, output, name):
    return SavedTable(spark, f"{output}/trade_capture/{name}")


def read_change_log(spark, output):
    log_df = open_capture_table(spark, output, "log").read()
    return sorted(
        to_multiset(
            log_df.select("refresh", "trade_id", "old.gross_amount", "new.gross_amount")
        ).elements()
    )


def test_month_digest_detects_value_changes_and_ignores_row_order(spark):
    def compute_digests(*trades):
        return compute_month_digests(
            spark.createDataFrame(list(trades), "day date, one string, other string"),
            "day",
        )

    rows = [(MAY, "a", None), (MAY, "b", "c"), (None, "", None), (JUNE, "d", "e")]
    assert compute_digests(*rows) == compute_digests(*reversed(rows))
    updated_digests = compute_digests(
        (MAY, None, "a"), rows[1], (None, None, None), rows[3], (JULY, "f", "g")
    )
    assert find_changed_months(compute_digests(*rows), updated_digests) == [
        "",
        str(MAY),
        str(JULY),
    ]
    assert compute_digests(*rows, rows[0], rows[0]) != compute_digests(
        *rows, rows[1], rows[1]
    )


def test_captures_inserts_updates_and_deletes_in_single_file(spark, tmp_path, output):
    tables = DealerTables(spark, tmp_path)
    overwrite_trades(tmp_path, INITIAL_TRADES)
    assert to_multiset(
        capture_trade_changes(spark, tables, output=output).select("change")
    ) == {("INSERTED",): 5}
    may_partition_dirs = [
        open_capture_table(spark, output, name).folders([MAY])
        for name in ("copy", "totals")
    ]

    updated_trades = [
        INITIAL_TRADES[0],
        trade(2, None, -10.0),
        INITIAL_TRADES[2],
        trade(4, None, wire_number=""),
        trade(6, "2026-06-30", None),
    ]
    overwrite_trades(tmp_path, updated_trades[::-1])
    assert sorted(
        to_multiset(capture_trade_changes(spark, tables, output=output)).elements()
    ) == [
        (1, "UNCHANGED", None, MAY, MAY, 10, 10),
        (2, "UPDATED", "gross_amount,trade_date", JUNE, None, 10, -10),
        (3, "UNCHANGED", None, JUNE, JUNE, 10, 10),
        (4, "UPDATED", "wire_number", None, None, 10, 10),
        (5, "DELETED", None, JULY, None, 10, None),
        (6, "INSERTED", None, None, JUNE, None, None),
    ]
    assert read_change_log(spark, output) == [
        (1, 2, 10, -10),
        (1, 4, 10, 10),
        (1, 5, 10, None),
        (1, 6, None, None),
    ]
    assert_same_rows(
        open_capture_table(spark, output, "copy").read(),
        tables.reopened().raw("trades"),
    )
    assert set(to_multiset(open_capture_table(spark, output, "totals").read())) == {
        (MAY, 1, 1, 10),
        (JUNE, 1, 2, 10),
    }
    assert [
        open_capture_table(spark, output, name).folders([MAY])
        for name in ("copy", "totals")
    ] == may_partition_dirs


def test_rewritten_or_redelivered_rows_produce_no_changes(spark, tmp_path, output):
    append_source_file(tmp_path / "one", "trades", [*INITIAL_TRADES, INITIAL_TRADES[0]])
    for trades in (INITIAL_TRADES[3:], INITIAL_TRADES[:3][::-1], INITIAL_TRADES[3:]):
        append_source_file(tmp_path / "other", "trades", trades)
    capture_trade_changes(spark, tmp_path / "one", output=output)
    assert to_multiset(
        capture_trade_changes(spark, tmp_path / "other", output=output).select("change")
    ) == {("UNCHANGED",): 5}
    assert [
        open_capture_table(spark, output, name).version
        for name in ("copy", "log", "totals")
    ] == [1, 0, 1]


@pytest.mark.parametrize("table", ["log", "copy", "totals"])
def test_interrupted_refresh_recovers_without_loss_or_duplicates_after_source_changes(
    spark, tmp_path, output, table
):
    overwrite_trades(tmp_path, INITIAL_TRADES[:2])
    capture_trade_changes(spark, tmp_path, output=output)
    overwrite_trades(tmp_path, [trade(1, "2026-05-05", 20.0)])
    with stopped_before_publishing(table):
        capture_trade_changes(spark, tmp_path, output=output)
    overwrite_trades(tmp_path, [trade(1, "2026-07-05", 30.0)])

    assert set(to_multiset(capture_trade_changes(spark, tmp_path, output=output))) == {
        (1, "UPDATED", "gross_amount,trade_date", MAY, JULY, 10, 30),
        (2, "DELETED", None, JUNE, None, 10, None),
    }
    one_refresh_log = [(1, 1, 10, 30), (1, 2, 10, None)]
    two_refresh_log = [(1, 1, 10, 20), (1, 2, 10, None), (2, 1, 20, 30)]
    assert read_change_log(spark, output) == (
        one_refresh_log if table == "log" else two_refresh_log
    )
    assert to_multiset(open_capture_table(spark, output, "totals").read()) == {
        (JULY, 1, 1, 30): 1
    }


@pytest.mark.parametrize("key", [1, None])
def test_null_or_conflicting_trade_id_fails_refresh(spark, tmp_path, output, key):
    append_source_file(tmp_path, "trades", INITIAL_TRADES)
    capture_trade_changes(spark, tmp_path, output=output)
    append_source_file(tmp_path, "trades", [trade(key, "2026-07-05", 20.0)])
    for output_dir in (output, f"{output}/new"):
        with pytest.raises(
            AmbiguousKeyError, match=f"trade_id of its own, and {key or 'NULL'} is"
        ):
            capture_trade_changes(spark, tmp_path, output=output_dir)
    assert not open_capture_table(spark, output, "log").exists


def test_month_totals_reflect_inserts_updates_and_deletes(spark, tmp_path, output):
    def refresh_totals(trades):
        overwrite_trades(tmp_path, trades)
        return sorted(
            to_multiset(trade_month_refresh(spark, tmp_path, output=output)).elements()
        )

    late_trade = trade(6, "2026-06-01", entry_date=ts("2026-09-09"))
    assert refresh_totals(INITIAL_TRADES) == [
        (MAY, 1, 1, 0, 10),
        (JUNE, 1, 2, 0, 20),
        (JULY, 1, 1, 0, 10),
    ]
    assert refresh_totals([*INITIAL_TRADES, late_trade]) == [
        (MAY, 1, 1, 0, 10),
        (JUNE, 1, 3, 1, 30),
        (JULY, 1, 1, 0, 10),
    ]
    assert refresh_totals(
        [trade(1, "2026-05-05", 0.5), *INITIAL_TRADES[1:4], late_trade]
    ) == [(MAY, 1, 1, 0, 0.5), (JUNE, 1, 3, 1, 30)]
    assert (
        SavedTable(spark, f"{output}/trade_month_totals").notes["entered_until"]
        == "2026-09-09 00:00:00"
    )


def test_month_totals_unchanged_by_rewritten_or_redelivered_files(
    spark, messy, tmp_path, output
):
    expected = to_multiset(trade_month_refresh(spark, messy, output=output))
    trades_df = DealerTables(spark, messy).raw("trades")
    trades_df.repartition(3).write.parquet(f"{tmp_path}/trades.parquet")
    assert to_multiset(trade_month_refresh(spark, tmp_path, output=output)) == expected
    assert SavedTable(spark, f"{output}/trade_month_totals").version == 2
    trades_df.filter("trade_id < 100").write.parquet(
        f"{tmp_path}/trades.parquet", mode="append"
    )
    assert to_multiset(trade_month_refresh(spark, tmp_path, output=output)) == expected
