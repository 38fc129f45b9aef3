"""Tests for sizing samples to a given confidence level."""

from fractions import Fraction
from hashlib import md5
from itertools import combinations

import pytest

from branchlens import SavedTable
from branchlens.operators.sizing import AssuranceLevel
from branchlens.plans.reports import confidence_sized_sample
from branchlens.policies import PolicyError
from tests.support import to_multiset, to_records


@pytest.mark.parametrize(
    ("confidence", "rate"),
    [(0.95, 0.05), (0.9, 0.1), (0.5, 0.3), (0.75, 0.25), (0.99, 1)],
)
def test_required_size_matches_brute_force_minimum(confidence, rate):
    assurance = AssuranceLevel(confidence, rate)
    for population in range(1, 15):
        defect_count = next(
            count
            for count in range(1, 15)
            if 100 * count >= round(100 * rate) * population
        )

        def compute_miss_probability(size):
            misses = [
                sample[0] >= defect_count
                for sample in combinations(range(population), size)
            ]
            return Fraction(sum(misses), len(misses))

        min_size = next(
            size
            for size in range(1, 15)
            if 100 * compute_miss_probability(size) <= 100 - round(100 * confidence)
        )
        assert (assurance.tolerable(population), assurance.required(population)) == (
            defect_count,
            min_size,
        )


def test_sizing_handles_exact_ties_and_large_populations():
    assert list(map(AssuranceLevel().required, [0, 20, 100, 1000, 10**13])) == [
        0,
        19,
        45,
        57,
        59,
    ]
    assert AssuranceLevel(tolerable_rate=0.07).tolerable(100) == 7
    assert AssuranceLevel(0.99, 0.001).required(10**12) == 4603


@pytest.mark.parametrize("settings", [(1, 0.05), (0, 0.05), (0.95, 0), (95, 5)])
def test_rejects_out_of_range_settings(settings):
    with pytest.raises(PolicyError, match="confidence"):
        AssuranceLevel(*settings)


def test_confidence_sized_sample_matches_hand_computed_result(spark, dealer, output):
    main_branch = dealer.branch("MAIN")
    trade_ids_by_rep = {}
    for code, branch, count in (
        ("BUSY", main_branch, 15),
        ("CALM", dealer.sub_branch(main_branch), 4),
        ("IDLE", main_branch, 1),
    ):
        client = dealer.client(branch, dealer.rep(rep_code=code))
        trade_ids_by_rep[code] = [
            dealer.trade(client, wire_number=None)["trade_id"] for _ in range(count)
        ]
    # Neither set is sampled: the supervision trades fall below their gate, and the direct trades
    # meet theirs but belong to a branch that is not requested.
    for other_branch_client in [dealer.client(dealer.branch())] * 9:
        dealer.trade(client, gross_amount=10_000.0)
        dealer.trade(other_branch_client, wire_number=None)

    settings = {"confidence": 0.9, "tolerable_rate": 0.25, "seed": 7}
    sample_df = confidence_sized_sample(
        spark, dealer.write(), branches="main", output=output, **settings
    )

    # With 5 defects in 20 trades, the probability of missing all of them is 12.9% for a sample of 6 and 8.3% for 7.
    quotas = {"BUSY": 6, "CALM": 2, "IDLE": 1}
    quotas_table, sample_table = (
        SavedTable(spark, f"{output}/confidence_sized_{name}")
        for name in ("quotas", "sample")
    )
    assert list(map(tuple, quotas_table.read_in_order().collect())) == [
        ("MAIN", "DIRECT", 20, 5, 7, code, len(trade_ids_by_rep[code]), quota)
        for code, quota in quotas.items()
    ]
    ranked_ids = {
        code: sorted(ids, key=lambda key: md5(f"7:{key}".encode()).hexdigest())
        for code, ids in trade_ids_by_rep.items()
    }
    assert [
        (row["rep_code"], row["sample_sequence"], row["trade_id"])
        for row in to_records(sample_table.read_in_order())
    ] == [
        (code, index + 1, ranked_ids[code][index])
        for code, quota in quotas.items()
        for index in range(quota)
    ]
    assert to_multiset(sample_df) == to_multiset(sample_table.read(["MAIN"]))
    assert all(
        settings.items() <= table.notes_of("MAIN").items()
        for table in (quotas_table, sample_table)
    )
