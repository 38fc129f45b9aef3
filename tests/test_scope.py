"""Tests for validating review requests and resolving them to branches."""

import pytest

from branchlens import DealerTables, SavedTable
from branchlens.operators.scope import RequestError, resolve_scope
from branchlens.plans import reports
from tests.support import DealerDataBuilder, to_multiset, to_records


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    dealer = DealerDataBuilder(tmp_path_factory.mktemp("source"))
    main_branch = dealer.branch("MAIN")
    dealer.sub_branch(main_branch, "SUB")
    dealer.sub_branch(main_branch, "SHUT", branch_status="I")
    dealer.sub_branch(dealer.branch("OLD", branch_status="I"), "HEIR")
    dealer.sub_branch(dealer.branch("OFFICE", branch_type="O"), "ANNEX")
    dealer.branch("STRAY", branch_type="S", parent_code="  ")
    dealer.branch("DARK", branch_status="I")
    return dealer.write()


@pytest.mark.parametrize(
    ("code", "override", "group", "members"),
    [
        ("MAIN", "N", "MAIN", {"MAIN", "SUB"}),
        ("shut ", "n", "MAIN", {"MAIN", "SUB"}),
        ("SHUT", " y ", "SHUT", {"SHUT"}),
        ("OLD", "N", "OLD", {"HEIR"}),
        ("OFFICE", "N", "OFFICE", {"OFFICE", "ANNEX"}),
    ],
)
def test_request_resolves_to_expected_branches(
    spark, source, code, override, group, members
):
    scope = resolve_scope(DealerTables(spark, source)["branches"], code, override)
    assert (scope.groups, set(scope.branch_codes)) == ((group,), members)


@pytest.mark.parametrize(
    ("job", "options", "error"),
    [
        (reports.trade_sample, {"branches": "NONE'SUCH"}, 50001),
        (reports.leveraged_plans, {"branches": " MAIN"}, 50001),
        (reports.kyc_change_sample, {"branches": "STRAY"}, 50002),
        (reports.trade_sample_approved, {"branches": "ANNEX"}, 50003),
        (reports.review_pack_export, {"branches": ["MAIN", "DARK"]}, 50004),
        (reports.trade_sample, {"branches": "NONESUCH", "override": "Yes"}, 50005),
    ],
)
def test_invalid_request_fails_before_writing_output(
    spark, source, tmp_path, job, options, error
):
    with pytest.raises(RequestError, match=str(error)) as exc_info:
        job(spark, source, output=str(tmp_path), **options)
    assert exc_info.value.code == error
    assert not list(tmp_path.iterdir())


def test_batch_validation_reports_every_request(spark, source, tmp_path, output):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        "branch_code,override_flag\nsub,N\nSTRAY,N\nSTRAY,Y\n,Y\nMAIN,\n"
    )
    results_df = reports.check_review_requests(
        spark, source, requests=str(requests_path), output=output
    )

    assert set(to_multiset(results_df.drop("message"))) == {
        ("SUB", "N", None, "MAIN", 2),
        ("STRAY", "N", 50002, None, None),
        ("STRAY", "Y", None, "STRAY", 1),
        (None, "Y", 50001, None, None),
        ("MAIN", None, 50005, None, None),
    }
    rejected_rows = to_records(
        SavedTable(spark, f"{output}/review_requests").read(["rejected"])
    )
    assert len(rejected_rows) == 3 and all(row["message"] for row in rejected_rows)
