"""Tests for saved table loads under late-arriving data, replays and interruptions."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from branchlens import DealerTables, SavedTable
from branchlens.plans import loads
from branchlens.sources.extracts import write_extract
from branchlens.sources.schemas import TABLE_SCHEMAS
from branchlens.statements import statement
from tests.support import (
    assert_same_rows,
    ts,
    to_multiset,
    index_by,
    append_source_file,
    connect_duckdb,
    stopped_before_publishing,
)

HEADER = ",".join(TABLE_SCHEMAS["trades"])


def make_extract_line(**values):
    return ",".join(
        str(values.get(column, "\\N")) for column in TABLE_SCHEMAS["trades"]
    )


def test_extract_load_is_lossless_and_idempotent(spark, messy, tmp_path, output):
    trades_df = DealerTables(spark, messy).raw("trades")
    extracts_dir = str(tmp_path / "extracts")
    write_extract(trades_df, "trades", extracts_dir, percent_encoded=True)
    with stopped_before_publishing("quarantine"):
        loads.load_trade_extracts(
            spark, messy, extracts=extracts_dir, percent_encoded=True, output=output
        )
    for resend in (False, False, True):
        if resend:
            write_extract(trades_df, "trades", extracts_dir, percent_encoded=True)
        loaded_df = loads.load_trade_extracts(
            spark, messy, extracts=extracts_dir, percent_encoded=True, output=output
        )
        assert_same_rows(loaded_df.drop("reject_reason"), trades_df)
    march_df = SavedTable(spark, f"{output}/trade_load/trades").read([date(2026, 3, 1)])
    assert set(to_multiset(march_df.selectExpr("month(trade_date)"))) == {(3,)}


def test_invalid_extract_lines_are_quarantined_with_first_reject_reason(
    spark, dealer, tmp_path, output
):
    trade = dealer.trade(dealer.client(dealer.branch()))
    overrides_by_reason = {
        None: {},
        "UNREADABLE": {"gross_amount": "12 dollars"},
        "NO_TRADE_DATE": {"trade_date": "\\N", "net_amount": "\\N"},
        "NO_NET_AMOUNT": {"net_amount": "\\N", "branch_id": -1},
        "NO_BRANCH": {"branch_id": -1, "client_id": -1},
        "NO_CLIENT": {"client_id": "\\N", "plan_id": -1},
        "NO_PLAN": {"plan_id": -1, "variant_id": -1},
        "NO_VARIANT": {"variant_id": -1},
    }
    # These lines are synthetic, and the last one is deliberately truncated.
    lines = [
        make_extract_line(**trade | overrides | {"trade_id": trade_id})
        for trade_id, overrides in enumerate(overrides_by_reason.values())
    ]
    (tmp_path / "extracts").mkdir()
    (tmp_path / "extracts" / "day.csv").write_text("\n".join([HEADER, *lines, "99,1"]))

    loaded_df = loads.load_trade_extracts(
        spark, dealer.write(), extracts=str(tmp_path / "extracts"), output=output
    )
    reject_reasons = {
        trade_id: row["reject_reason"]
        for trade_id, row in index_by("trade_id", loaded_df).items()
    }
    assert reject_reasons == dict(enumerate(overrides_by_reason)) | {99: "UNREADABLE"}
    assert (
        index_by(
            "trade_id", SavedTable(spark, f"{output}/trade_load/quarantine").read()
        )[99]["unreadable_line"]
        == "99,1"
    )


def test_duplicate_files_and_resent_rejects_are_deduplicated_by_trade_id(
    spark, dealer, tmp_path, output
):
    branch = dealer.branch()
    valid_trade = dealer.trade(dealer.client(branch), wire_number="A%25B")
    early_trade, invalid_trade = (
        valid_trade | {"trade_id": trade_id, "client_id": 999}
        for trade_id in (101, 102)
    )
    source = dealer.write()
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()

    def load_duplicate_files(*trades):
        for _ in range(2):
            lines = [HEADER, *(make_extract_line(**trade) for trade in trades)]
            (extracts_dir / f"{len(list(extracts_dir.iterdir()))}.csv").write_text(
                "\n".join(lines)
            )
        rows = index_by(
            "trade_id",
            loads.load_trade_extracts(
                spark, source, extracts=str(extracts_dir), output=output
            ),
        )
        assert {row["wire_number"] for row in rows.values()} == {"A%25B"}
        return {trade_id: row["reject_reason"] for trade_id, row in rows.items()}

    assert load_duplicate_files(valid_trade, early_trade, invalid_trade) == {
        valid_trade["trade_id"]: None,
        101: "NO_CLIENT",
        102: "NO_CLIENT",
    }
    append_source_file(source, "investors", [dealer.client(branch, client_id=999)])
    reasons_after_resend = load_duplicate_files(
        valid_trade | {"trade_date": ts("2026-08-08")},
        early_trade,
        invalid_trade | {"plan_id": -1},
    )
    assert reasons_after_resend == {
        valid_trade["trade_id"]: None,
        101: None,
        102: "NO_PLAN",
    }


def test_header_mismatch_fails_the_load(spark, dealer, tmp_path, output):
    (tmp_path / "extracts").mkdir()
    swapped_header = HEADER.replace(
        "gross_amount,net_amount", "net_amount,gross_amount"
    )
    (tmp_path / "extracts" / "day.csv").write_text(
        f"{swapped_header}\n{make_extract_line(trade_id=1)}"
    )
    with pytest.raises(StreamingQueryException, match="header"):
        loads.load_trade_extracts(
            spark, dealer.write(), extracts=str(tmp_path / "extracts"), output=output
        )
    assert not SavedTable(spark, f"{output}/trade_load/trades").exists


def test_lake_and_quarantine_contain_each_audit_row_exactly_once(spark, messy, output):
    loads.audit_lake_load(spark, messy, output=output)
    period_df = loads.audit_lake_load(
        spark, messy, as_of=ts("2026-02-15"), output=output
    )

    assert {file.split("month=")[1][:7] for file in period_df.inputFiles()} == {
        "2026-01",
        "2026-02",
    }
    lake_df, quarantine_df = (
        SavedTable(spark, f"{output}/audit_lake{suffix}").read()
        for suffix in ("", "_quarantine")
    )
    assert_same_rows(
        lake_df.drop("change_month").union(quarantine_df),
        connect_duckdb(messy).table("audit_log"),
    )


def test_archive_merge_is_restartable_and_idempotent(spark, messy, output):
    with stopped_before_publishing("orders", version=2):
        loads.order_archive_merge(spark, messy, output=output)
    current_order_ids = connect_duckdb(messy).sql(
        "SELECT DISTINCT order_id FROM order_reviews WHERE NOT archived AND order_id IS NOT NULL"
    )
    assert_same_rows(
        SavedTable(spark, f"{output}/orders").read().select("order_id"),
        current_order_ids,
    )

    for _ in range(2):
        merged_df = loads.order_archive_merge(spark, messy, output=output)
        assert_same_rows(
            merged_df, connect_duckdb(messy).sql(statement("order_archive_merge"))
        )
    null_key_reviews = connect_duckdb(messy).sql(
        "SELECT review_id FROM order_reviews WHERE order_id IS NULL"
    )
    assert_same_rows(
        SavedTable(spark, f"{output}/orders_quarantine").read().select("review_id"),
        null_key_reviews,
    )


def test_order_quarantine_accumulates_deliveries_without_duplicates(
    spark, dealer, tmp_path, output
):
    for review_id in (1, 2):
        append_source_file(
            tmp_path / str(review_id),
            "order_reviews",
            [dealer.order(None, review_id=review_id)],
        )
    for delivery in "122":
        loads.order_archive_merge(spark, tmp_path / delivery, output=output)
    assert to_multiset(
        SavedTable(spark, f"{output}/orders_quarantine").read().select("review_id")
    ) == {(1,): 1, (2,): 1}


def test_monthly_totals_include_tied_null_and_earlier_entry_dates(
    spark, tmp_path, output
):
    for entry_dates in (
        ["2026-09-02"],
        ["2026-09-02", None, "2026-09-01", "2026-07-06"],
    ):
        trade = {"branch_id": 1, "gross_amount": 1.0, "trade_date": ts("2026-07-05")}
        append_source_file(
            tmp_path,
            "trades",
            [
                trade | {"entry_date": entry_date and ts(entry_date)}
                for entry_date in entry_dates
            ],
        )
        totals_df = loads.trade_month_refresh(spark, tmp_path, output=output)
    assert to_multiset(totals_df) == {(date(2026, 7, 1), 1, 5, 5, 5.0): 1}


def test_balance_upsert_handles_out_of_order_replays(spark, tmp_path, output):
    def upsert(month, market_values):
        balance_date = date(2026, month, 28)
        rows = [
            {"plan_id": plan_id, "balance_date": balance_date, "market_value": value}
            for plan_id, value in market_values.items()
        ]
        append_source_file(tmp_path / str(month), "plan_balances", rows)
        balances_df = loads.latest_balance_upsert(
            spark, tmp_path / str(month), output=output
        )
        return sorted(
            to_multiset(
                balances_df.select("plan_id", "market_value", "stale")
            ).elements()
        )

    assert upsert(8, {1: 10.0, 9_000_000: 20.0}) == [
        (1, 10, False),
        (9_000_000, 20, False),
    ]
    assert upsert(9, {1: 11.0}) == [(1, 11, False), (9_000_000, 20, True)]
    assert upsert(8, {1: 10.0, 9_000_000: 20.0}) == [
        (1, 11, False),
        (9_000_000, 20, True),
    ]


def test_late_trade_rewrites_only_its_month_partition_and_is_counted_once(
    spark, tmp_path, output
):
    def make_trade(trade_id, trade_date, entry_date):
        dates = {"trade_date": ts(trade_date), "entry_date": ts(entry_date)}
        return {"trade_id": trade_id, "branch_id": 1, "gross_amount": 0.1, **dates}

    def refresh():
        return sorted(
            to_multiset(
                loads.trade_month_refresh(spark, tmp_path, output=output)
            ).elements()
        )

    append_source_file(
        tmp_path,
        "trades",
        [
            make_trade(1, "2026-06-05", "2026-06-05"),
            make_trade(2, "2026-07-05", "2026-09-02"),
        ],
    )
    refresh()
    june_dirs = SavedTable(spark, f"{output}/trade_month_totals").folders(
        ["2026-06-01"]
    )
    append_source_file(
        tmp_path,
        "trades",
        [
            make_trade(3, "2026-07-06", "2026-09-03"),
            make_trade(4, "2026-07-07", "2026-09-04"),
        ],
    )
    with stopped_before_publishing("trade_month_totals"):
        refresh()

    assert (
        refresh()
        == refresh()
        == [(date(2026, 6, 1), 1, 1, 0, 0.1), (date(2026, 7, 1), 1, 3, 3, 0.3)]
    )
    assert (
        SavedTable(spark, f"{output}/trade_month_totals").folders(["2026-06-01"])
        == june_dirs
    )


def test_late_change_splits_validity_interval_and_replay_is_idempotent(
    spark, dealer, tmp_path, output
):
    client = dealer.client(dealer.branch())
    dealer.change(client, "2026-01-01", new_value="first")
    dealer.change(client, "2026-09-09", new_value="last")
    dealer.change(client, "2026-02-02", field_name="OTHER", new_value="apart")
    loads.kyc_field_history(spark, dealer.write(), output=output)
    append_source_file(
        tmp_path / "late",
        "audit_log",
        [dealer.change(client, "2026-05-05", new_value="between")],
    )

    for _ in range(2):
        history_df = loads.kyc_field_history(spark, tmp_path / "late", output=output)
        assert sorted(
            to_multiset(
                history_df.select("valid_from", "valid_to", "field_value")
            ).elements()
        ) == [
            (ts("2026-01-01"), ts("2026-05-05"), "first"),
            (ts("2026-02-02"), None, "apart"),
            (ts("2026-05-05"), ts("2026-09-09"), "between"),
            (ts("2026-09-09"), None, "last"),
        ]


def test_ledger_resumes_and_reruns_individual_quarters(spark, messy, output):
    def get_partition_dirs():
        ledger_table = SavedTable(spark, f"{output}/sample_ledger")
        return [ledger_table.folders([date(2026, month, 1)]) for month in (4, 7, 10)]

    with stopped_before_publishing("sample_ledger", version=2):
        loads.quarterly_sample_ledger(spark, messy, output=output)
    interrupted_dirs = get_partition_dirs()
    loads.quarterly_sample_ledger(spark, messy, output=output)
    resumed_dirs = get_partition_dirs()
    ledger_df = loads.quarterly_sample_ledger(
        spark, messy, rerun=[date(2026, 7, 1)], output=output
    )

    assert interrupted_dirs == [resumed_dirs[0], [], []]
    assert [
        before == after
        for before, after in zip(resumed_dirs, get_partition_dirs(), strict=True)
    ] == [True, False, True]
    assert_same_rows(
        ledger_df, connect_duckdb(messy).sql(statement("quarterly_sample_ledger"))
    )
