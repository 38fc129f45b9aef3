"""Generate random low-cardinality source tables in which ties, duplicates, nulls and boundary values occur together.

Key uniqueness is the only constraint preserved. All names, tax ids and contact details are synthetic.
"""

from datetime import date, timedelta
from random import Random

from tests.support import ts

ONE_MICROSECOND = timedelta(microseconds=1)
BOUNDARY_TIMES = [
    ts(iso_date)
    for iso_date in (
        "2025-10-01",
        "2026-01-01",
        "2026-04-01",
        "2026-07-01",
        "2026-09-01",
        "2026-09-29",
        "2026-10-01",
    )
]
DST_TRANSITIONS = [
    ts("2025-11-02 01:30"),
    ts("2026-03-08 02:30"),
    ts("2026-03-07 02:30"),
]
OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=48),
    timedelta(days=6),
    timedelta(days=30),
]
AMOUNTS = [
    0.0,
    -0.0,
    0.1,
    -20000.0,
    1250.0,
    2499.99,
    2500.0,
    3333.33,
    5000.0,
    9999.99,
    10000.0,
    20000.0,
    25000.0,
]
TRADE_CODES = [
    2111,
    2111,
    2111,
    2211,
    2260,
    4511,
    4611,
    4711,
    4910,
    6611,
    7111,
    7111,
    7315,
    9001,
]
BIRTH_DATES = [
    "1900-01-01",
    "1900-01-01 08:00",
    "1956-02-29",
    "1956-10-01",
    "1956-10-01 05:00",
    "1956-12-31",
    "1990-01-01",
]
TEXTS = [
    "",
    "  ",
    "a",
    "a ",
    "A",
    " a",
    "é",
    "É",
    "～",
    "\U0001f600",
    'say "no",\nthen\\N %0A',
    "Hold at branch",
]
BRANCHES = [
    ("M1", "M", "A", None),
    ("m2 ", "m", "a ", "M2"),
    (" M3", "M", "I", ""),
    ("007", None, "A", "S/%*[4]"),
    ("S1", "S", "A", "m1  "),
    ("S2", "s ", "A", " M3"),
    ("S3", "S", "A", " M1"),
    ("S/%*[4]", "S", "A", "007"),
    ("S5", "S", "I", "M1"),
    ("S6", "S", "A", "S1"),
    ("S7", "S", "A", "  "),
    ("", "O", "A", "S6"),
    ("O'8 ${x}", "O", "A", "NOWHERE"),
]


class _RandomDataGenerator(Random):
    def pick(self, values, null_rate=0.04):
        return None if self.random() < null_rate else self.choice(values)

    def code(self, values, null_rate=0.04):
        """Pick a nullable code, randomly lowercased or padded with trailing spaces."""
        value = self.pick(values, null_rate)
        return value and self.choice([value, value, value.lower(), f"{value}  "])

    def time(self, null_rate=0.04):
        if self.random() < null_rate:
            return None
        base = self.choice(
            [
                *BOUNDARY_TIMES,
                *DST_TRANSITIONS,
                *(ts("2026-01-01") + timedelta(self.randrange(270)),) * 6,
            ]
        )
        return (
            base
            + self.choice(OFFSETS) * self.choice([-1, 0, 1])
            + ONE_MICROSECOND * self.choice([-1, 0, 0, 0, 1])
        )

    def some(self, element_factory):
        """Generate a list that may be null, empty or contain null elements."""
        return self.pick(
            [[self.pick([element_factory()], 0.1) for _ in range(self.randrange(4))]],
            0.1,
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed):
    rng = _RandomDataGenerator(seed)
    branches = [
        {
            "branch_id": branch_id,
            "branch_code": code,
            "branch_type": branch_type,
            "branch_status": status,
            "parent_code": parent_code,
            "branch_name": rng.pick(TEXTS),
            "manager_name": rng.pick(TEXTS),
            "dealer_code": rng.code(["D1", "D2"], 0.2),
            "region_code": rng.code(["EAST", "WEST"], 0.2),
        }
        for branch_id, (code, branch_type, status, parent_code) in enumerate(
            BRANCHES, start=1
        )
    ]
    trades = [_make_trade(rng, trade_id) for trade_id in range(-5, 4000)]
    trades += [
        trade | {"trade_id": 5000 + i}
        for i, trade in enumerate(rng.choices(trades[:200], k=100))
    ]
    reviews = [_make_review(rng, rng.choice(trades)) for _ in range(5000)]
    reviews_by_key = {
        (row["archived"], row["order_id"], row["review_id"], row["snapshot_id"]): row
        for row in reviews
    }
    return {
        "branches": branches,
        "reps": [_make_rep(rng, rep_id) for rep_id in range(12)],
        "staff_users": [
            {"user_id": user_id, "user_name": rng.pick(TEXTS), "branch_id": branch_id}
            for user_id, branch_id in enumerate([1, 1, 2, 5, 99, 0, None])
        ],
        "approver_grants": rng.with_copies([_make_grant(rng) for _ in range(150)]),
        "fund_variants": [_make_fund(rng, variant_id) for variant_id in range(30)],
        "code_labels": _make_labels(rng),
        "investors": [_make_investor(rng, client_id) for client_id in range(-2, 90)],
        "plans": [_make_plan(rng, plan_id) for plan_id in range(120)],
        "trades": trades,
        "order_reviews": rng.with_copies(list(reviews_by_key.values())),
        "audit_log": rng.with_copies(
            [row for _ in range(1200) for row in _make_event_rows(rng)]
        ),
        "plan_balances": rng.with_copies([_make_balance(rng) for _ in range(700)]),
    }


def _make_labels(rng):
    code_sets = {
        "TRADE": [*sorted(set(TRADE_CODES)), "09002"],
        "PLAN": ["1", "18", "41", "G4"],
        "RISK": [10, 30, 35, 100],
        "ASSET": [1, 2, 3],
        "INCOME": [1, 2],
        "WORTH": [1, " 2"],
        "HORIZON": [2, 4],
    }
    return [
        {
            "code_set": rng.code([code_set], 0),
            "code": rng.code([str(code)], 0),
            "label": rng.pick(TEXTS, 0.3),
            "mnemonic": rng.code(["PUR", "REDR", "SWI", ""], 0.2),
        }
        for code_set, codes in code_sets.items()
        for code in codes
    ]


def _make_rep(rng, rep_id):
    return {
        "rep_id": rep_id,
        "rep_code": rng.code([f"R{rep_id}"], 0),
        "first_name": rng.pick(TEXTS, 0.2),
        "last_name": rng.pick(TEXTS, 0.2),
        "tax_id": rng.code(["T1", "T1", "T2", "000", ""], 0.2),
        "trade_watch": rng.pick([0, 0, 0, 1, 2]),
        "dealer_code": rng.code(["D1"]),
    }


def _make_grant(rng):
    return {
        "branch_id": rng.pick(range(1, 13)),
        "user_id": rng.pick(range(8)),
        "rep_id": rng.pick([0, 0, 0, *range(12)], 0.15),
        "is_primary": rng.pick([1, 1, 1, 0]),
    }


def _make_fund(rng, variant_id):
    return {
        "variant_id": variant_id,
        "fund_code": rng.code([f"F{variant_id}"]),
        "fund_name": rng.pick(TEXTS),
        "load_type": rng.code(["FE", "DSC"]),
        "fund_type": rng.code(["MF", "MF", "MF", "", " CMA", "CMA"]),
        "risk_code": rng.pick([10, 30, 35, 45, 100]),
        "asset_class": rng.pick(range(1, 5)),
    }


def _make_investor(rng, client_id):
    return {
        "client_id": client_id,
        "tax_id": rng.code(
            [
                "",
                "0 0",
                "000",
                *(f"T{number}" for number in range(1, 5)),
                *[f"U{client_id}"] * 30,
            ]
        ),
        "first_name": rng.pick(TEXTS),
        "last_name": rng.pick(TEXTS),
        "registered_name": rng.pick(TEXTS),
        "birth_date": rng.pick([ts(birth_date) for birth_date in BIRTH_DATES], 0.1),
        "client_setup": rng.time(),
        "client_status": rng.code(["A", "I"]),
        "jurisdiction": rng.code(["ON", " BC", "PQ", " QC", ""]),
        "rep_code": rng.code([f"R{rep_id}" for rep_id in range(13)]),
        "rep_id": rng.pick(range(13), 0.1),
        "branch_id": rng.pick(range(1, 15)),
        "income_code": rng.pick(range(4)),
        "net_worth_code": rng.pick(range(4)),
        "knowledge_code": rng.code(["N", " M", "H", "E", "X", ""]),
    }


def _make_plan(rng, plan_id):
    def make_allocation_factory(codes):
        return lambda: {
            "code": rng.code(codes, 0.1),
            "percent": rng.pick([-5, 0, 40, 100], 0.1),
        }

    return {
        "plan_id": plan_id,
        "plan_code": rng.code(["1", "1", "1", "1", "G4", "G4", "18", "41", "018"]),
        "plan_status": rng.code(["A", "A", "C"]),
        "plan_setup": rng.choice([rng.time(), ts("2020-01-01")]),
        "profile_versions": rng.some(
            lambda: {
                "profile_updated": rng.pick(BOUNDARY_TIMES[:3], 0.2),
                "horizon_code": rng.pick([2, 3, 4, 4], 0.2),
            }
        ),
        "risk_mix": rng.some(make_allocation_factory(["10", "20", "40", "60", "80"])),
        "goal_mix": rng.some(make_allocation_factory(["L", "I", "G", "M", "S"])),
        "loans": rng.some(
            lambda: {
                "loan_status": rng.code(["A"]),
                "loan_amount": rng.pick(AMOUNTS, 0.1),
                "loan_stop": rng.pick([ts("2026-10-31 23:00"), ts("2026-11-01")], 0.4),
            }
        ),
    }


def _make_trade(rng, trade_id):
    return {
        "trade_id": trade_id,
        "order_id": rng.pick(range(-100, 20_000_000, 6000)),
        "branch_id": rng.pick([1, 1, 1, *range(1, 15)]),
        "client_id": rng.pick([*[3] * 40, *range(-2, 92)]),
        "plan_id": rng.pick([*[3] * 20, *range(122)]),
        "variant_id": rng.pick(range(31)),
        "trade_code": rng.pick([*TRADE_CODES, 9002]),
        "wire_number": rng.pick([*TEXTS, "\\N", "#1", "\r"], 0.4),
        "trade_date": rng.time(),
        "settlement_date": rng.time(),
        "entry_date": rng.time(),
        "gross_amount": rng.pick(AMOUNTS, 0.1),
        "net_amount": rng.pick([1e-9, 1 / 3, 1e15]),
        "deferred_charge": rng.pick([0.0, -1.0, 12.5]),
        "commission": rng.pick([0.1, 0.2], 0.3),
        "entry_user_id": rng.pick(range(8)),
    }


def _make_review(rng, trade):
    branch_codes = [code for code, *_ in BRANCHES] + ["GONE"]
    return {
        "order_id": trade["order_id"],
        "review_id": rng.randrange(3),
        "snapshot_id": rng.randrange(2),
        "archived": rng.random() < 0.4,
        "branch_code": rng.code(
            [branch_codes[(trade["branch_id"] or 1) - 1]] * 40 + branch_codes
        ),
        "order_type": rng.code(["PUR", "RED", "", "UNKNOWN"]),
        "order_amount": rng.pick(
            [trade["gross_amount"], *AMOUNTS[:3], 2500.004, 2500.006]
        ),
        "order_entry_date": rng.time(),
        "order_direct": rng.pick([0, 1, 7]),
        "tier1_user_id": rng.pick([0, 1, 2, 3, 4, *range(8)]),
        "tier1_primary": rng.pick([1] * 9 + [0]),
        "tier1_action": rng.code(["ACCEPT", "REJECT"]),
        "tier1_date": rng.time(0.1),
        "tier2_user_id": rng.pick(range(8), 0.7),
        "tier2_action": rng.code(["ACCEPT", "REJECT", ""], 0.4),
    }


def _make_event_rows(rng):
    event = {
        "event_id": rng.randrange(900),
        "changed_at": rng.time(),
        "client_id": rng.pick([*[3] * 40, *range(-2, 92)]),
        "plan_id": rng.pick([*[3] * 20, *range(122)], 0.6),
        "table_name": rng.code(["KYC_PLN", "CET_EFT", "CET_EFT", "NOTES"]),
    }
    field_names = [
        "BANK_ACCOUNT",
        "BANK_ACCOUNT",
        "PHONE",
        "WIDTH",
        "WIDTH",
        "USER_SYSID",
        "SETUP_DT",
        "MANDATE_CD",
    ]
    # Clients with consecutive ids sometimes share a contact detail, which links them transitively.
    shared_values = [f"né {(event['client_id'] or 0) + offset}" for offset in (0, 1)]
    for _ in range(rng.randint(1, 3)):
        field_name = rng.code(field_names)
        is_contact_field = (field_name or "").strip().upper() in (
            "BANK_ACCOUNT",
            "PHONE",
        )
        yield event | {
            "account_id": rng.pick([1, 2], 0.8),
            "activity": rng.code(["I", "U"]),
            "field_name": field_name,
            "old_value": rng.pick(TEXTS, 0.1),
            "new_value": rng.pick(
                (
                    [*shared_values, shared_values[0].upper(), "", "hold at Branch "]
                    if is_contact_field
                    else TEXTS
                ),
                0.1,
            ),
        }


def _make_balance(rng):
    return {
        "plan_id": rng.randrange(122),
        "balance_date": rng.choice(
            [
                date(2025, 9, 30),
                date(2025, 12, 31),
                date(2026, 1, 1),
                date(2026, 10, 31),
            ]
        ),
        "client_id": rng.pick(range(92)),
        "rep_id": rng.pick(range(13)),
        "branch_id": rng.pick(range(1, 15)),
        "market_value": rng.pick([*AMOUNTS, 40000.0, 100000.0], 0.1),
        "book_value": rng.pick(AMOUNTS[:3], 0.1),
    }
