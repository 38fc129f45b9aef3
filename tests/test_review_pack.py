from datetime import datetime

import pyarrow.parquet as pq

from branchlens import SavedTable
from branchlens.plans.reports import review_pack_export
from branchlens.statements import statement
from tests.support import (
    assert_same_rows,
    index_by,
    append_source_file,
    connect_duckdb,
    to_records,
    stopped_before_publishing,
)


def test_interrupted_export_resumes_on_restart(spark, messy, output):
    with stopped_before_publishing("leveraged_plans"):
        review_pack_export(spark, messy, output=output)
    assert not SavedTable(spark, f"{output}/review_pack/leveraged_plans").exists
    assert not SavedTable(spark, f"{output}/review_pack/manifest").exists

    manifest_df = review_pack_export(spark, messy, output=output)
    assert_same_rows(
        manifest_df.drop("location"),
        connect_duckdb(messy).sql(statement("review_pack_counts")),
    )
    for entry in to_records(manifest_df):
        assert SavedTable(spark, f"{output}/review_pack/{entry['report']}").version == 1
        if entry["row_count"]:
            assert (
                pq.read_table(entry["location"], partitioning=None).num_rows
                == entry["row_count"]
            )
    saved_entry = SavedTable(spark, f"{output}/review_pack/manifest").read().first()
    assert (
        saved_entry.period_to == datetime(2026, 10, 1)
        and '"override": "N"' in saved_entry.parameters
    )


def test_completed_export_is_rebuilt_on_rerun(spark, dealer, output):
    client = dealer.client(dealer.branch())
    trade = dealer.trade(client)
    source = dealer.write()
    review_pack_export(spark, source, output=output)
    append_source_file(source, "trades", [trade | {"trade_id": 999}])
    assert (
        index_by("report", review_pack_export(spark, source, output=output))[
            "trade_blotter"
        ]["row_count"]
        == 2
    )
