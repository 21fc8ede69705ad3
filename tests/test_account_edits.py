"""Edits of seller accounts against a plain replay. All accounts and edits are made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

from settlekit.operators.accounts import update_accounts

SCHEMA = (
    "account_id long, platform_name string, account_name string, country string, fixed_shipping_cost decimal(18,4), cost_includes_tax boolean, "
    "payment_commission_rate decimal(9,6), tax_rate decimal(9,6), client_shipping_cost decimal(18,4)"
)
NONE = (None,) * 5


def _apply(spark, accounts, edits):
    old = spark.createDataFrame(accounts, SCHEMA)
    new = spark.createDataFrame(edits, "change_seq long, " + SCHEMA)
    return {r["account_id"]: tuple(r)[1:] for r in update_accounts(old, new).collect()}


def test_edits_in_order(spark):
    accounts = [(1, "Noon", "A", None, *NONE), (2, "Noon", "B", "AE", *NONE), (3, "Noon", "C", "AE", *NONE), (4, "Zid", "D", "", *NONE)]
    edits = [
        (0, 2, " Noon", "C ", "AE", *NONE),  # C still has that name
        (1, 3, "Noon", "E", " ", Decimal(3), True, None, None, None),
        (2, 1, "Noon", "C", "KW", *NONE),  # free by now
        (3, 9, "Noon", "X", "KW", *NONE),
        (4, 2, " ", "B", "KW", *NONE),
    ]
    zeros = (Decimal(0), False, Decimal(0), Decimal(0), Decimal(0))
    assert _apply(spark, accounts, edits) == {
        1: ("Noon", "C", "KW", *zeros, "updated", None),
        2: ("Noon", "B", "AE", *NONE, "rejected", "missing field"),
        3: ("Noon", "E", "SA", Decimal(3), True, *zeros[2:], "updated", None),
        4: ("Zid", "D", "", *NONE, "kept", None),
    }


def test_random_edits_equal_a_plain_replay(spark):
    rng = random.Random(8)
    accounts = [(i, "P", f"n{i}", "SA", *NONE) for i in range(40)]
    edits = [(i, rng.randrange(40), "P", rng.choice([f"n{rng.randrange(60)}", ""]), "SA", *NONE) for i in range(120)]
    names, last = {i: f"n{i}" for i in range(40)}, {}
    for _, account, _, name, *_ in edits:
        taken = any(n == name for a, n in names.items() if a != account)
        last[account] = "missing field" if not name else "duplicate" if taken else None
        if last[account] is None:
            names[account] = name
    got = _apply(spark, accounts, edits)
    assert {a: r[1] for a, r in got.items()} == names
    assert {a: r[-1] for a, r in got.items() if r[-2] != "kept"} == last
