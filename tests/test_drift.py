"""Tests for detecting schema drift between source files and their table's declared schema."""

from datetime import date
from pathlib import Path
from time import sleep
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from branchlens import DealerTables, SavedTable
from branchlens.period import Period
from branchlens.plans.quality import audit_deliveries
from branchlens.plans.reports import trade_sample
from branchlens.sources import footers
from branchlens.sources.normalized import NormalizedTables
from branchlens.sources.schemas import SchemaMismatch, to_ddl
from branchlens.sources.tables import CatalogTables
from branchlens.streaming import stream_order_state, stream_supervision_alerts
from tests.support import (
    to_arrow_table,
    ts,
    to_multiset,
    index_by,
    append_source_file,
    started,
)

USERS = pa.table(
    {
        "user_id": [1, 2, 3],
        "user_name": ["Ann", "", None],
        "branch_id": pa.nulls(3, pa.int64()),
    }
)


def write_parquet(path, table=USERS, **options):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, **options)


def cast_column_to_string(table, column):
    return table.drop_columns(column).append_column(
        column, table[column].cast(pa.string())
    )


@pytest.mark.parametrize("files", [2, 30])
@pytest.mark.parametrize(
    ("drift", "complaint"),
    [
        (
            lambda table: table.drop_columns("wire_number"),
            "wire_number is missing, expected string",
        ),
        (
            lambda table: cast_column_to_string(table, "gross_amount"),
            "gross_amount is string, expected double",
        ),
    ],
    ids=["lost", "retyped"],
)
def test_drift_in_last_file_fails_review_before_writing_output(
    spark, dealer, output, files, drift, complaint
):
    dealer.trade(dealer.client(dealer.branch()))
    source = dealer.write()
    for _ in range(files - 2):
        append_source_file(source, "trades", [])
    DealerTables(spark, source).check("trades")
    write_parquet(
        Path(source, "trades.parquet/late.parquet"),
        drift(pq.read_table(f"{source}/trades.parquet/000.parquet")),
    )

    with pytest.raises(SchemaMismatch, match=f"late.parquet: {complaint}$"):
        trade_sample(spark, source, output=output)
    assert not Path(output).exists()


def test_drifted_file_fails_running_stream_before_its_batch_is_written(
    spark, dealer, tmp_path, output
):
    append_source_file(tmp_path, "order_reviews", [dealer.order(1)])
    session = spark.newSession()
    states_path = f"{output}/order_states"
    with started(
        lambda interval: stream_order_state(
            session, tmp_path, output=output, every=interval
        ),
        ["1 second"],
    ) as futures:
        (future,) = futures.values()
        try:
            while not SavedTable(spark, states_path).exists and not future.done():
                sleep(0.2)
            write_parquet(
                tmp_path / "arriving",
                to_arrow_table("order_reviews", [dealer.order(2)]).drop_columns(
                    "tier1_user_id"
                ),
            )
            (tmp_path / "arriving").rename(
                tmp_path / "order_reviews.parquet/late.parquet"
            )
            assert "late.parquet: tier1_user_id is missing" in str(
                future.exception(timeout=120)
            )
        finally:
            for query in session.streams.active:
                query.stop()
    assert list(to_multiset(SavedTable(spark, states_path).read(), "order_id")) == [
        (1,)
    ]


def test_distributed_footer_scan_rereads_only_one_file_per_schema(
    spark, tmp_path, monkeypatch
):
    opened_files = []
    original_read_files = footers.read_files
    monkeypatch.setattr(
        footers,
        "read_files",
        lambda *args: opened_files.extend(args[1]) or original_read_files(*args),
    )
    for i in range(200):
        table = USERS.drop_columns("user_name") if i % 50 == 49 else USERS
        write_parquet(
            tmp_path / f"staff_users.parquet/a [b] {{c}} 5%+{i:03}.parquet", table
        )

    with pytest.raises(
        SchemaMismatch, match=r"5%\+049.parquet and 3 more: user_name is missing"
    ):
        DealerTables(spark, tmp_path)["staff_users"]
    assert len(opened_files) == 2


def test_detects_drift_in_orc_files(spark, tmp_path):
    users_df = spark.range(0, 10, numPartitions=10).selectExpr(
        "id AS user_id", "'Ann' AS user_name", "id AS branch_id"
    )
    users_df.write.orc(f"{tmp_path}/staff_users.orc")
    users_df.drop("user_name").coalesce(1).write.orc(
        f"{tmp_path}/staff_users.orc", mode="append"
    )
    tables = DealerTables(spark, tmp_path, "orc")

    with pytest.raises(SchemaMismatch, match="orc: user_name is missing"):
        tables["staff_users"]
    audit_by_column = index_by(
        "column_name",
        audit_deliveries(spark, tables, table="staff_users").filter("NOT accepted"),
    )
    assert [
        (row["row_count"], row["null_count"])
        for row in map(audit_by_column.get, USERS.column_names)
    ] == [
        (10, 0),
        (10, None),
        (10, 0),
    ]


def test_normalized_table_requires_consistent_file_schemas(spark, tmp_path):
    write_parquet(
        tmp_path / "staff_users.parquet/0.parquet",
        USERS.append_column("unused", USERS["user_id"]),
    )
    write_parquet(tmp_path / "staff_users.parquet/1.parquet")
    assert NormalizedTables(DealerTables(spark, tmp_path))["staff_users"].count() == 6
    write_parquet(
        tmp_path / "staff_users.parquet/2.parquet", USERS.drop_columns("branch_id")
    )
    with pytest.raises(SchemaMismatch, match="2.parquet: branch_id is missing"):
        NormalizedTables(DealerTables(spark, tmp_path))["staff_users"]


def test_audit_deliveries_reports_each_finding_type(spark, tmp_path, output):
    landing_dir = tmp_path / "in box"
    write_parquet(
        landing_dir / "reversed.parquet",
        USERS.select([2, 1, 0]).rename_columns({"user_id": "USER_ID"}),
        row_group_size=2,
    )
    write_parquet(landing_dir / "no statistics+%20/0.parquet", write_statistics=False)
    write_parquet(landing_dir / "empty/0.parquet", USERS.slice(0, 0))
    for delivery, second_table in {
        "lost": USERS.drop_columns("user_name"),
        "2026/retyped": cast_column_to_string(USERS, "user_id"),
        "extra": USERS.append_column("note", pa.array(["x", None, None])),
        "damaged": USERS,
    }.items():
        write_parquet(landing_dir / delivery / "0.parquet")
        write_parquet(landing_dir / delivery / "1.parquet", second_table)
    # Deliberately corrupt this file.
    (landing_dir / "damaged/1.parquet").write_bytes(b"cut short")

    audit_df = audit_deliveries(
        spark, tmp_path, table="staff_users", deliveries=landing_dir, output=output
    )
    one_file_findings = {
        "user_id": ("OK", 0),
        "user_name": ("OK", 1),
        "branch_id": ("OK", 3),
    }
    two_file_findings = {
        column: (finding, 2 * null_count)
        for column, (finding, null_count) in one_file_findings.items()
    }
    expected = {
        ("reversed.parquet", 3, True): one_file_findings,
        ("no statistics+%20", 3, True): one_file_findings,
        ("empty", 0, True): dict.fromkeys(one_file_findings, ("OK", 0)),
        ("lost", 6, False): two_file_findings | {"user_name": ("MISSING", None)},
        ("2026/retyped", 6, False): two_file_findings | {"user_id": ("RETYPED", 0)},
        ("extra", 6, True): two_file_findings | {"note": ("EXTRA", 5)},
        ("damaged", 3, False): dict.fromkeys(one_file_findings, ("UNREADABLE", None)),
    }
    assert to_multiset(audit_df.drop("detail")) == {
        (delivery, column, finding, row_count, null_count, accepted): 1
        for (delivery, row_count, accepted), column_findings in expected.items()
        for column, (finding, null_count) in column_findings.items()
    }
    file_uri = f"file:{landing_dir}/2026/retyped/1.parquet"
    assert (
        audit_df.filter("finding = 'RETYPED'").first().detail
        == f"Declared as bigint, but stored as string in {file_uri}."
    )
    findings_df = SavedTable(spark, f"{output}/file_findings/staff_users").read(
        ["RETYPED"]
    )
    assert list(to_multiset(findings_df)) == [
        ("2026/retyped", file_uri, "user_id", "RETYPED", "bigint", "string", 3, 3)
    ]


def test_audit_distinguishes_null_from_empty_arrays_and_accepts_partition_columns(
    spark, tmp_path
):
    append_source_file(
        tmp_path, "plans", [{"loans": None}, {"loans": []}, {"loans": [None, {}]}]
    )
    loans_audit = index_by(
        "column_name", audit_deliveries(spark, tmp_path, table="plans")
    )["loans"]
    assert (
        loans_audit["finding"],
        loans_audit["null_count"],
        loans_audit["accepted"],
    ) == ("OK", 1, True)

    append_source_file(
        tmp_path / "flat",
        "plan_balances",
        [{"balance_date": date(2026, 9, 30)}, {}, {}],
    )
    balances_df = DealerTables(spark, tmp_path / "flat").raw("plan_balances")
    balances_df.write.parquet(
        f"{tmp_path}/plan_balances.parquet", partitionBy="balance_date"
    )
    audit_df = audit_deliveries(spark, tmp_path, table="plan_balances").filter(
        "column_name = 'balance_date'"
    )
    assert set(to_multiset(audit_df.select("row_count", "null_count", "accepted"))) == {
        (1, 0, True),
        (2, 2, True),
    }


def test_audit_of_empty_directory_returns_no_rows(spark, tmp_path):
    assert audit_deliveries(spark, tmp_path, deliveries=tmp_path).count() == 0


@pytest.fixture
def database(spark):
    name = f"dealer_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.mark.parametrize("files", [0, 2, 30])
def test_catalog_schema_mismatch_names_drifted_file(spark, tmp_path, database, files):
    schema_ddl = (
        "user_id bigint, user_name varchar(40), branch_id bigint, added_later int"
    )
    for i in range(files):
        write_parquet(tmp_path / f"a [b] 5%+{i}.parquet")
    spark.sql(
        f"CREATE TABLE {database}.staff_users ({schema_ddl}) USING parquet LOCATION '{tmp_path}'"
    )
    assert CatalogTables(spark, database)["staff_users"].count() == 3 * files

    write_parquet(tmp_path / "late.parquet", USERS.drop_columns("user_name"))
    spark.catalog.refreshTable(f"{database}.staff_users")
    with pytest.raises(
        SchemaMismatch, match="late.parquet: user_name is missing, expected string$"
    ):
        CatalogTables(spark, database)["staff_users"]


def test_catalog_partitions_in_custom_locations_are_validated_only_when_read(
    spark, tmp_path, database
):
    table_name = f"{database}.trades"
    trades = to_arrow_table("trades", [{"trade_id": 1, "trade_date": ts("2026-05-05")}])
    write_parquet(tmp_path / "recent/000.parquet", trades)
    write_parquet(
        tmp_path / "cold/old.parquet", trades.slice(0, 0).drop_columns("wire_number")
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({to_ddl('trades')}, trade_month string) USING parquet PARTITIONED BY (trade_month)"
    )
    for month, partition_dir in (("2026-05", "recent"), ("2024-05", "cold")):
        spark.sql(
            f"ALTER TABLE {table_name} ADD PARTITION (trade_month = '{month}') LOCATION '{tmp_path / partition_dir}'"
        )

    assert (
        CatalogTables(spark, database)
        .during("trades", Period.year_to_date(ts("2026-10-01")))
        .count()
        == 1
    )
    with pytest.raises(SchemaMismatch, match="old.parquet: wire_number is missing"):
        CatalogTables(spark, database).during(
            "trades", Period.year_to_date(ts("2024-10-01"))
        )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_drifted_file_fails_alert_stream_and_is_processed_once_fixed(
    spark, dealer, output, database, in_catalog
):
    client = dealer.client(dealer.branch())
    first_trade = dealer.trade(client, gross_amount=20_000.0)
    source = dealer.write()
    second_trade = dealer.trade(client, gross_amount=30_000.0)
    late_file = Path(source, "trades.parquet/late.parquet")
    session = spark.newSession()
    alerts_path = f"{output}/supervision_alerts"
    for table in ("trades", "investors", "plans", "reps", "fund_variants"):
        session.catalog.createTable(
            f"{database}.{table}", f"{source}/{table}.parquet", "parquet"
        )

    def run_alert_stream(interval=None):
        tables = CatalogTables(session, database) if in_catalog else source
        return stream_supervision_alerts(session, tables, output=output, every=interval)

    with started(run_alert_stream, ["1 second"]) as futures:
        (future,) = futures.values()
        try:
            while not SavedTable(spark, alerts_path).exists and not future.done():
                sleep(0.2)
            write_parquet(
                Path(source, "arriving"),
                to_arrow_table("trades", [second_trade]).drop_columns("gross_amount"),
            )
            Path(source, "arriving").rename(late_file)
            assert "late.parquet: gross_amount is missing" in str(
                future.exception(timeout=120)
            )
        finally:
            for query in session.streams.active:
                query.stop()
    assert list(to_multiset(SavedTable(spark, alerts_path).read(), "trade_id")) == [
        (first_trade["trade_id"],)
    ]

    write_parquet(late_file, to_arrow_table("trades", [second_trade]))
    assert sorted(to_multiset(run_alert_stream(), "trade_id").elements()) == [
        (first_trade["trade_id"],),
        (second_trade["trade_id"],),
    ]
