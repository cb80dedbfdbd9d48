"""Misspelt names against a comparison of all names; recurring payments with planted runs."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter

from ledgerflow.operators import merchants

SCHEMA = "account_id string, date date, amount double, type string, description string, merchant struct<name: string, cnpj: string>"


def _one_change(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_misspelt_names_match_a_comparison_of_all_names(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("abé😀") for _ in range(rng.randint(0, 4))) for _ in range(400)] + ["Café", " café ", "CAFE", None, " "]
    rows = [(None, None, None, None, None, None if name is None else (name, rng.choice(["1", "2", "3", None]))) for name in names]
    found = {r.name: r for r in merchants.misspelt_merchants(spark.createDataFrame(rows, SCHEMA)).collect()}
    folded = [(unicodedata.normalize("NFC", name).strip().lower(), row[5][1]) for name, row in zip(names, rows, strict=True) if name and name.strip()]
    uses, cnpjs = Counter(name for name, _ in folded), {}
    for name, cnpj in folded:
        cnpjs.setdefault(name, set()).update({cnpj} - {None})
    expected = {}
    for name in uses:
        close = [(-uses[other], other) for other in uses if uses[other] > uses[name] and _one_change(name, other)]
        if close:
            expected[name] = (uses[name], min(close)[1], -min(close)[0], bool(cnpjs[name] & cnpjs[min(close)[1]]))
    assert {name: (r.uses, r.likely_name, r.likely_uses, r.same_cnpj) for name, r in found.items()} == expected and len(expected) > 50


def test_planted_weekly_and_monthly_payments(spark):
    day = lambda *date: dt.date(*date)
    monthly = [day(2023, 10, 31), day(2023, 11, 30), day(2023, 12, 31), day(2024, 1, 31)]
    weekly = [day(2024, 1, 31) + dt.timedelta(7 * k) for k in range(1, 4)]
    rows = [("a", date, -9.5, "DEBIT", None, ("Gym", None)) for date in monthly + weekly] * 2
    rows += [("a", date, None, "DEBIT", f"rent  12345{k}6", None) for k, date in enumerate(monthly[:3])]
    rows += [("a", date, 1.0, kind, text, None) for date in weekly for kind, text in (("CREDIT", "pay"), ("DEBIT", " "), ("DEBIT", None))]
    rows += [("b", date, 1.0, "DEBIT", "twice", None) for date in weekly[:2]]
    found = merchants.recurring_payments(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.payee, r.period, r.payments, r.first_date, r.last_date, r.next_due, r.last_amount) for r in found) == [
        ("Gym", "monthly", 4, monthly[0], monthly[3], day(2024, 2, 29), 9.5),
        ("Gym", "weekly", 4, monthly[3], weekly[2], day(2024, 2, 28), 9.5),
        ("RENT", "monthly", 3, monthly[0], monthly[2], day(2024, 1, 31), None)]
