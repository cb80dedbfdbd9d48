"""Numbers of merchants from summaries against exact ones; merchant sets against all subsets."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import reach

SCHEMA = "account_id string, category string, date date, merchant struct<name: string>"


def _near(found, exact):
    return abs(found - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_months_and_years_are_near_the_exact_numbers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    names, counts = {}, {}
    for r in jobs.transactions(spark, tables).where("date is not null").select("category", "date", "merchant.name").collect():
        key = (r.category, r.date.year * 12 + r.date.month - 1)
        counts[key] = counts.get(key, 0) + 1
        names.setdefault(key, set()).update({r.name} - {None})
    found = {(r.category, r.month.year * 12 + r.month.month - 1): r for r in jobs.merchant_reach(spark, tables).collect()}
    assert {key: r.transactions for key, r in found.items()} == counts
    for (category, month), row in found.items():
        year = set().union(*(names.get((category, month - k), set()) for k in range(12)))
        assert _near(row.merchants, len(names[category, month])) and _near(row.merchants_year, len(year))


def test_days_are_added_and_renewed(spark, scratch):
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(k)
    rows = [("a", "x", day(k % 50), (f"m{k}",)) for k in range(5000)]
    path = scratch + "/summaries"
    reach.add_new_days(spark.createDataFrame(rows[:4000], SCHEMA).where(F.col("date") < day(30)), path)
    before = spark.read.parquet(path).count()
    late = [("a", "x", day(3), (None,))]
    for _ in range(2):  # the second time there is nothing to add
        reach.add_new_days(spark.createDataFrame(rows[:4000] + late, SCHEMA), path)
    assert (before, spark.read.parquet(path).count()) == (30, 30 + 20 + 1)
    found = reach.merchants_between(reach.stored_summaries(spark, path), "2024-01-03", "2024-02-09").first()
    assert found.transactions == 38 * 80 + 1 and _near(found.merchants, 38 * 80)


def test_sets_match_a_count_of_all_subsets(spark):
    rng = random.Random(8)
    baskets = {f"a{k}": set(rng.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=rng.randint(1, 6))) for k in range(170)}
    rows = [(account, None, None, (name,)) for account, names in baskets.items() for name in names] * 2
    rows += [("none", None, None, None), (None, None, None, ("a",))]
    users = lambda names: sum(set(names) <= basket for basket in baskets.values())
    expected = {names: users(names) for size in range(2, 9) for names in combinations("abcdefgh", size) if users(names) >= 4}  # 170 / 50 is over 3
    found = {tuple(r.merchants): r for r in reach.merchants_used_together(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {names: r.accounts for names, r in found.items()} == expected
    for names, r in found.items():
        assert r.lift == pytest.approx(r.accounts / 170 / math.prod(users(name) / 170 for name in names))
    assert reach.merchants_used_together(spark.createDataFrame([], SCHEMA)).count() == 0
