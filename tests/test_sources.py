"""Tests for reading source tables in each supported format and layout, and for saving results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from branchlens import DealerTables, SavedTable
from branchlens.plans import reports
from branchlens.plans.quality import source_integrity_audit
from branchlens.sources import scratch
from branchlens.sources.exports import EXPORT_FORMATS, export_result
from branchlens.sources.normalized import NormalizedTables
from branchlens.sources.saved import Split
from branchlens.sources.schemas import PLAN_ARRAY_SCHEMAS, SchemaMismatch
from branchlens.sources.streams import has_batch
from branchlens.sources.tables import CatalogTables
from tests.support import (
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    stopped_before_publishing,
)

KYC_ANSWER_COLUMNS = "income_code, net_worth_code, knowledge_code"
FUND_COLUMNS = "fund_name, fund_type, risk_code, asset_class"
NUMERIC_CODE_TABLES = {
    "trade_types": ("TRADE", "trade_code"),
    "risk_levels": ("RISK", "risk_code"),
    "asset_classes": ("ASSET", "asset_class"),
    "income_bands": ("INCOME", "income_code"),
    "net_worth_bands": ("WORTH", "net_worth_code"),
    "horizons": ("HORIZON", "horizon_code"),
}
OPERATIONAL_LAYOUT = {
    "order_reviews": "SELECT * EXCLUDE (archived) FROM order_reviews WHERE NOT archived",
    "order_reviews_archive": "SELECT * EXCLUDE (archived) FROM order_reviews WHERE archived",
    "clients": f"SELECT * EXCLUDE ({KYC_ANSWER_COLUMNS}) FROM investors",
    "client_profiles": f"SELECT client_id, {KYC_ANSWER_COLUMNS} FROM investors",
    "plans": f"SELECT * EXCLUDE ({', '.join(PLAN_ARRAY_SCHEMAS)}), -plan_id AS profile_id FROM plans",
    "plan_profiles": "SELECT -plan_id AS profile_id, unnest(profile_versions, recursive := TRUE) FROM plans",
    "plan_risks": "SELECT -plan_id AS profile_id, unnest(risk_mix, recursive := TRUE) FROM plans",
    "plan_goals": "SELECT -plan_id AS profile_id, unnest(goal_mix, recursive := TRUE) FROM plans",
    "loans": "SELECT plan_id, unnest(loans, recursive := TRUE) FROM plans",
    "fund_variants": f"SELECT * EXCLUDE ({FUND_COLUMNS}) FROM fund_variants",
    "funds": f"SELECT DISTINCT fund_id, {FUND_COLUMNS} FROM fund_variants",
    "plan_types": "SELECT code AS plan_code, label, mnemonic FROM code_labels WHERE code_set = 'PLAN'",
    **{
        table: f"SELECT code::INT AS {key}, label, mnemonic FROM code_labels WHERE code_set = '{code_set}'"
        for table, (code_set, key) in NUMERIC_CODE_TABLES.items()
    },
}


@pytest.fixture(scope="module")
def operational(spark, sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("operational")
    connection = connect_duckdb(sample_tables)
    for table, query in OPERATIONAL_LAYOUT.items():
        connection.sql(query).write_parquet(f"{folder}/{table}.parquet")
    return NormalizedTables(DealerTables(spark, folder))


@pytest.mark.parametrize(
    "table", ["order_reviews", "investors", "plans", "fund_variants", "code_labels"]
)
def test_operational_layout_matches_default_layout(
    spark, sample_tables, operational, table
):
    def normalize_arrays(df):
        array_exprs = {
            name: f"string(sort_array(coalesce({name}, array()))) AS {name}"
            for name in PLAN_ARRAY_SCHEMAS
        }
        return df.selectExpr(
            *(array_exprs.get(column, column) for column in df.columns)
        )

    assert_same_rows(
        normalize_arrays(operational[table]),
        normalize_arrays(DealerTables(spark, sample_tables)[table]),
    )


def test_reads_orc_files_and_catalog_tables(spark, messy, tmp_path):
    parquet_tables = DealerTables(spark, messy)
    parquet_tables.raw("audit_log").write.orc(f"{tmp_path}/audit_log.orc")
    spark.catalog.createTable(
        "default.audit_log", f"{messy}/audit_log.parquet", "parquet"
    )
    for tables in (
        DealerTables(spark, tmp_path, "orc"),
        CatalogTables(spark, "default"),
    ):
        tables.check("audit_log")
        assert tables.stream("audit_log").isStreaming
        assert_same_rows(tables["audit_log"], parquet_tables["audit_log"])


def test_schema_mismatch_is_reported_per_column(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": ["1"], "branch_id": [1], "extra": [1]}),
        tmp_path / "staff_users.parquet",
    )
    with pytest.raises(
        SchemaMismatch, match="user_id is string, expected bigint; user_name is missing"
    ):
        DealerTables(spark, tmp_path).check("staff_users")


@pytest.mark.parametrize("retyped", [False, True])
@pytest.mark.parametrize(
    ("report", "table", "column"),
    [
        (reports.trade_sample, "trades", "wire_number"),
        (reports.trade_blotter, "investors", "tax_id"),
        (reports.kyc_change_sample, "audit_log", "field_name"),
        (reports.leveraged_plans, "plans", "plan_status"),
        (reports.approver_directory, "staff_users", "user_name"),
    ],
)
def test_schema_mismatch_fails_report_before_writing_output(
    spark, dealer, output, report, table, column, retyped
):
    dealer.trade(dealer.client(dealer.branch()))
    path = f"{dealer.write()}/{table}.parquet/000.parquet"
    arrow_table = pq.read_table(path).drop_columns(column)
    pq.write_table(
        (
            arrow_table.append_column(column, pa.nulls(len(arrow_table), pa.int64()))
            if retyped
            else arrow_table
        ),
        path,
    )
    with pytest.raises(SchemaMismatch, match=column):
        report(spark, dealer.folder, output=output)
    assert not Path(output).exists()


def test_orphaned_foreign_keys_are_saved_with_row_counts(spark, dealer, output):
    client = dealer.client(dealer.branch(), rep_code="gone ")
    for plan_id in (-7, -7, None):
        dealer.trade(client, plan_id=plan_id)
    audit_rows = to_multiset(
        source_integrity_audit(spark, dealer.write(), output=output)
    )

    assert len(audit_rows) == 15
    assert {
        ("trades", "plan_id", 3, 1, 2, 1),
        ("audit_log", "plan_id", 0, 0, 0, 0),
    } <= set(audit_rows)
    orphans_df = SavedTable(spark, f"{output}/orphan_values").read()
    assert set(to_multiset(orphans_df)) == {
        ("trades", "plan_id", "-7", 2),
        ("investors", "rep_code", "GONE", 1),
    }


def test_saved_table_writes_are_atomic_and_versioned(spark, output):
    def make_df(*rows):
        return spark.createDataFrame(rows, "code string, n int")

    def read_values(version=None):
        return sorted(
            n
            for _, n in to_multiset(
                SavedTable(spark, f"{output}/t", version=version).read()
            ).elements()
        )

    table = SavedTable(spark, f"{output}/t", Split("part", "code"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(("a/b=%2F", 1), ("", 2), (None, 3), ("kept", 4)))
    table.append(make_df(("kept", 5)), mark=5)
    with stopped_before_publishing("t"):
        table.replace(make_df(("kept", 6)), mark=6)
    assert (read_values(), SavedTable(spark, f"{output}/t").notes) == (
        [1, 2, 3, 4, 5],
        {"mark": 5},
    )

    table.replace(make_df(("a/b=%2F", 7)), parts=["a/b=%2F", ""])
    assert (read_values(), read_values(version=1)) == ([4, 5, 7], [1, 2, 3, 4])

    table.replace(make_df(("kept", 8)), parts=["kept"])
    assert [folder.rpartition("/")[2][:8] for folder in table.superseded()] == [
        "00000001",
        "00000002",
        "00000003",
    ]
    assert not any(
        active.startswith(stale)
        for stale in table.superseded()
        for active in table.folders()
    )


def test_merge_rejects_different_partition_spec(spark, output):
    SavedTable(spark, output, Split.by_id("id", block=2)).replace(spark.range(6))
    with pytest.raises(ValueError, match="replace it whole"):
        SavedTable(spark, output, Split.by_id("id", block=3)).merge(
            spark.range(1), lambda df: df.distinct()
        )


def test_has_batch_raises_when_table_is_ahead_of_checkpoint(spark, output):
    table = SavedTable(spark, output).replace(spark.range(1), batch_id=3)
    assert has_batch(table, 3) and not has_batch(table, 4)
    with pytest.raises(RuntimeError, match="ahead"):
        has_batch(table, 0)


def test_second_concurrent_writer_fails(spark, output):
    first_writer = SavedTable(spark, output)
    second_writer = SavedTable(spark, output)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert SavedTable(spark, output).read().count() == 1


def test_stage_writes_to_checkpoint_dir(spark):
    files = scratch.stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(yarn_session)


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trips_and_does_not_overwrite(spark, messy, output, file_format):
    audit_log_df = (
        DealerTables(spark, messy)["audit_log"]
        .filter("new_value <> ''")
        .select("event_id", "changed_at", "new_value")
    )
    export_result(audit_log_df, output, file_format)
    options = (
        {"header": True, "escape": '"', "multiLine": True}
        if file_format == "csv"
        else {}
    )
    assert_same_rows(
        spark.read.load(output, file_format, audit_log_df.schema, **options),
        audit_log_df,
    )
    with pytest.raises(Exception, match="already exists"):
        export_result(audit_log_df, output, file_format)
