"""Compare sketch estimates with exact results, at a cardinality high enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from branchlens import SavedTable
from branchlens.plans import oversight
from tests.support import ts, to_records, write_tables


@pytest.fixture(scope="module")
def trades():
    rng = Random(3)

    def draw_client_id():
        client_id = rng.choices(
            [None, 1, 2, 3, "other"], weights=[1, 33, 5.4, 3.6, 57]
        )[0]
        return rng.randrange(10, 60_000) if client_id == "other" else client_id

    return [
        {
            "trade_id": trade_id,
            "branch_id": rng.choices([1, 2, None], weights=[995, 1, 4])[0],
            "client_id": draw_client_id(),
            "variant_id": rng.choices([1, 2, 3, 4], weights=[990, 1, 5, 4])[0],
            "trade_code": rng.choices([2111, 7111, None], weights=[90, 9, 1])[0],
            "trade_date": ts("2026-01-01") + timedelta(rng.randrange(273)),
            "gross_amount": rng.choice(
                [None, 500.0, -rng.random(), *[rng.lognormvariate(8, 2)] * 7]
            ),
        }
        for trade_id in range(120_000)
    ]


@pytest.fixture(scope="module")
def source(tmp_path_factory, trades):
    funds = [
        {"variant_id": 1, "risk_code": 10},
        {"variant_id": 2, "risk_code": 30},
        {"variant_id": 3},
    ]
    return write_tables(
        tmp_path_factory.mktemp("source"), {"trades": trades, "fund_variants": funds}
    )


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_clients(spark, source, trades, output):
    clients_by_branch_month = defaultdict(list)
    for trade in trades:
        if trade["branch_id"] and trade["client_id"]:
            clients_by_branch_month[
                trade["branch_id"], trade["trade_date"].month
            ].append(trade["client_id"])

    def count_distinct_clients(branch_id, months):
        return len(
            {
                client_id
                for month in months
                for client_id in clients_by_branch_month.get((branch_id, month), ())
            }
        )

    rows = to_records(oversight.approx_active_clients(spark, source, output=output))
    assert len(rows) == len(clients_by_branch_month)
    for row in rows:
        branch_id, month = row["branch_id"], row["trade_month"].month
        assert row["trade_count"] == len(clients_by_branch_month[branch_id, month])
        assert row["month_clients"] == approx_count(
            count_distinct_clients(branch_id, [month])
        )
        assert row["ytd_clients"] == approx_count(
            count_distinct_clients(branch_id, range(1, month + 1))
        )

    sketches_df = (
        SavedTable(spark, f"{output}/client_sketches")
        .read(["2026-04-01", "2026-05-01"])
        .filter("branch_id = 1")
    )
    assert sketches_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(clients))"
    ).first()[0] == approx_count(count_distinct_clients(1, [4, 5]))


def test_amount_quantiles(spark, source, trades):
    amounts_by_group = defaultdict(list)
    for trade in trades:
        risk_code = {1: 10, 2: 30}.get(trade["variant_id"])
        if risk_code and trade["trade_code"] and trade["gross_amount"] is not None:
            amounts_by_group[trade["trade_code"], risk_code].append(
                trade["gross_amount"]
            )

    rows = to_records(oversight.approx_amount_quantiles(spark, source))
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = sorted(amounts_by_group[row["trade_code"], row["risk_code"]])
        assert row["trade_count"] == len(amounts)
        for column, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            tolerance = 0.002 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_dominant_clients(spark, source, trades):
    exact_counts = Counter(
        (t["branch_id"], t["client_id"])
        for t in trades
        if t["branch_id"] and t["client_id"]
    )
    branch_totals = Counter(branch_id for branch_id, _ in exact_counts.elements())

    rows = to_records(oversight.approx_dominant_clients(spark, source))
    rows_by_key = {(row["branch_id"], row["client_id"]): row for row in rows}
    assert (
        {(1, 1), (1, 2)}
        <= {key for key, n in exact_counts.items() if n > 0.05 * branch_totals[key[0]]}
        <= rows_by_key.keys()
    )
    for key, row in rows_by_key.items():
        assert row["branch_trades"] == branch_totals[key[0]]
        assert exact_counts[key] >= 0.04 * row["branch_trades"]
        assert (
            abs(row["client_trades"] - exact_counts[key]) <= 0.01 * row["branch_trades"]
        )
