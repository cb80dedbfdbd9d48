"""Transfers, cash flow and money trails against plain versions of their definitions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from ledgerflow import jobs
from ledgerflow.operators import transfers

DAY = dt.date(2024, 1, 30)
CURATED = "id string, account_id string, account_name string, date date, amount double, currency string, type string"


def _plain_pairs(rows, days=3):
    """All possible pairs, taken in order."""
    debits, credits = ([row for row in rows if row[6] == kind and row[1] and row[3] and row[4]] for kind in ("DEBIT", "CREDIT"))
    possible = sorted(
        (abs((a[3] - b[3]).days), a[0], b[0]) for a in debits for b in credits
        if a[1] != b[1] and a[5] == b[5] and abs(a[4]) == abs(b[4]) and abs((a[3] - b[3]).days) <= days)
    used, pairs = set(), set()
    for _, debit, credit in possible:
        if not {debit, credit} & used:
            used |= {debit, credit}
            pairs.add((debit, credit))
    return pairs


def _made_up(seed, count=400, accounts=4, amounts=6, span=40):
    rng = random.Random(seed)
    rows = [(f"{rng.randrange(10**6)}-{k}", f"acc{rng.randrange(accounts)}", "n", DAY + dt.timedelta(rng.randrange(span)),
             rng.choice([-1, 1]) * float(rng.randrange(amounts)), rng.choice(["BRL"] * 5 + ["USD"]), rng.choice(["DEBIT", "CREDIT"])) for k in range(count)]
    return rows + [("x1", None, None, DAY, 1.0, "BRL", "DEBIT"), ("x2", "acc0", "n", None, 1.0, "BRL", "DEBIT"),
                   ("x3", "acc0", "n", DAY, None, "BRL", "CREDIT"), ("x4", "acc0", "n", DAY, 1.0, "BRL", "debit")]


@pytest.mark.parametrize("seed,amounts,span", [(1, 6, 40), (2, 2, 3), (3, 2, 60), (4, 200, 5)])
def test_pairs_match_a_plain_choice_from_all_possible_ones(spark, seed, amounts, span):
    rows = _made_up(seed, amounts=amounts, span=span)
    found = transfers.match_transfers(spark.createDataFrame(rows, CURATED).repartition(5)).collect()
    assert {(r.debit_id, r.credit_id) for r in found} == _plain_pairs(rows) and len(found) == len({r.debit_id for r in found})
    by_id = {row[0]: row for row in rows}
    assert all((r.from_account, r.debit_date, r.to_account, r.credit_date, r.amount, r.currency) == (
        by_id[r.debit_id][1], by_id[r.debit_id][3], by_id[r.credit_id][1], by_id[r.credit_id][3], abs(by_id[r.debit_id][4]),
        by_id[r.debit_id][5]) for r in found)


def test_repeated_input_rows_change_nothing(spark, small):
    curated = jobs._curated(spark, small)
    assert sorted(map(tuple, jobs.match_transfers(spark, small).collect())) == sorted(
        map(tuple, transfers.match_transfers(curated.union(curated).distinct()).collect()))


def test_transactions_are_curated_once(spark, small):
    # What is left for the other days comes from the sides written down before, not from the tables again.
    assert "parquet" not in jobs.match_transfers(spark, small)._jdf.queryExecution().executedPlan().toString().lower()


def test_cashflow_leaves_transfers_out(spark):
    day = lambda k: dt.date(2024, 2, k)
    rows = spark.createDataFrame([
        ("d", "a", "A", dt.date(2024, 1, 31), -50.0, "BRL", "DEBIT"), ("c", "b", "B", day(1), 50.0, "BRL", "CREDIT"),
        ("s1", "a", "A", day(2), 0.3, "BRL", "CREDIT"), ("s2", "a", "A", day(2), -0.1, "BRL", "DEBIT"), ("s3", "b", "B", day(9), 0.2, "BRL", "DEBIT"),
        ("u", "b", "B", day(9), -7.0, "USD", "DEBIT"), ("n", "b", "B", None, -7.0, "EUR", "DEBIT")], CURATED)
    found = transfers.household_cashflow(rows, transfers.match_transfers(rows))
    assert sorted(tuple(r) for r in found.collect()) == [
        (dt.date(2024, 1, 1), "BRL", 0.0, 0.0, 0.0, 50.0), (day(1), "BRL", 0.3, 0.3, 0.0, 0.0), (day(1), "USD", 0.0, 7.0, -7.0, 0.0)]


def _plain_trails(rows, start):
    """Every trail, step by step, with all days on which it can arrive."""
    found, trails = {}, {(start, dt.date.min)}
    for step in range(1, len(rows) + 2):
        trails = {(b, arrived) for a, b, left, arrived in rows for place, since in trails if a == place and (left >= since or place == start)}
        for place, arrived in trails:
            day, fewest = found.get(place, (arrived, step))
            found[place] = (min(day, arrived), fewest)
    return {place: value for place, value in found.items() if place != start}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trails_with_forks_and_cycles(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(25):
        a, b = rng.sample("abcdefghij", 2)
        left = DAY + dt.timedelta(rng.randrange(20))
        rows.append((a, b, left, left + dt.timedelta(rng.randrange(-1, 3))))
    table = spark.createDataFrame([(*row[:2], row[1].upper(), *row[2:]) for row in rows],
                                  "from_account string, to_account string, to_name string, debit_date date, credit_date date")
    counts = Counter(row[0] for row in rows)
    start = min(counts, key=lambda name: (-counts[name], name))
    found = {r.account_id: (r.reached_on, r.transfers) for r in transfers.money_trails(table).collect()}
    assert found == _plain_trails(rows, start)
    assert transfers.money_trails(table, "nobody").count() == 0 and transfers.money_trails(table.limit(0)).count() == 0
