"""Grouped reports on rows built here, including awkward groups."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.accounts import account_spend_quartiles, global_positions
from ledgerflow.operators.history import largest_debits_per_account, newest_per_account
from ledgerflow.operators.reports import category_type_rollup, exact_median

values = st.one_of(
    st.sampled_from([0.0, -0.0, 1.0, -1.0, 0.01, 1e-9, 1e12, -1e12, 2.5, 2.5]),
    st.floats(min_value=-1e7, max_value=1e7, allow_nan=False).map(lambda v: round(v, 2)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), min_size=1, max_size=60))
def test_exact_median_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, "g", "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        assert abs(got[g] - statistics.median(vs)) <= 1e-9 * max(1.0, abs(statistics.median(vs)))


def test_rollup_levels_add_up(spark):
    rows = [("DEBIT", "Food", -1.0), ("DEBIT", None, -2.0), ("CREDIT", "Food", 5.0), (None, "Food", None)]
    df = spark.createDataFrame(rows, "type string, category string, amount double")
    out = category_type_rollup(df).collect()
    total = [r for r in out if r.level == "all"][0]
    assert total.transactions == 4 and total.total == 2.0
    per_type = {r.type: r.transactions for r in out if r.level == "type"}
    assert per_type == {"DEBIT": 2, "CREDIT": 1, None: 1}
    assert sum(r.transactions for r in out if r.level == "detail") == 4


def test_largest_debits_ties_share_rank(spark):
    amounts = [-10.0, -10.0, -5.0, -1.0, 7.0]
    rows = [("a", f"t{i}", dt.date(2024, 1, 1), amt, "DEBIT") for i, amt in enumerate(amounts)]
    rows += [("b", "x", None, -1.0, "DEBIT"), ("a", "c", None, -99.0, "CREDIT")]
    df = spark.createDataFrame(rows, "account_id string, id string, date date, amount double, type string")
    got = sorted((r.account_id, r.id, r.rank) for r in largest_debits_per_account(df, 3).collect())
    assert got == [("a", "t0", 1), ("a", "t1", 1), ("a", "t4", 3), ("b", "x", 1)]


def test_newest_per_account_prefers_smallest_id(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("a", d2, None, 1.0, "n"), ("a", d2, "t9", 2.0, "x"), ("a", d2, "t3", 3.0, "y"), ("a", d1, "t0", 4.0, "z"),
            ("b", None, "t1", 1.0, "no date")]
    df = spark.createDataFrame(rows, "account_id string, date date, id string, amount double, description string")
    got = [(r.account_id, r.date, r.id) for r in newest_per_account(df).collect()]
    assert got == [("a", d2, "t3")]


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS k").repartition(7)
    out = global_positions(df, [df["k"].desc()]).select("k", "_pos", "_total").collect()
    assert sorted(r._pos for r in out) == list(range(1, 1001))
    assert all(r._total == 1000 for r in out)
    assert all(r._pos == 1000 - r.k for r in out)


def test_quartiles_with_ties(spark):
    rows = [("a", -10.0), ("b", -10.0), ("c", 5.0), ("d", -1.0), ("e", None)]
    df = spark.createDataFrame(rows, "account_id string, amount double")
    got = {r.account_id: (r.spend, r.quartile, r.percent_rank) for r in account_spend_quartiles(df).collect()}
    assert got["a"] == (10.0, 1, 0.0) and got["b"] == (10.0, 1, 0.0)
    assert got["d"] == (1.0, 2, 0.5)
    assert got["c"][1] in (3, 4) and got["c"][2] == 0.75 and got["e"][2] == 0.75


def test_nested_values_become_json_text(spark):
    from ledgerflow.sinks.export import nested_to_json

    df = spark.createDataFrame(
        [(("Loja X", None), [1, 2], "plain"), (None, None, None)],
        "merchant struct<name: string, cnpj: string>, tags array<int>, note string",
    )
    got = [tuple(r) for r in nested_to_json(df).collect()]
    assert got == [('{"name":"Loja X"}', "[1,2]", "plain"), (None, None, None)]


def test_ordered_category_reports(spark):
    from ledgerflow.operators.reports import category_counts, spending_by_category

    rows = [("Food", -5.0), ("Food", -1.0), (None, 2.0), ("Gone", None), ("Gone", None), ("Gone", None),
            ("Pay", 10.0)]
    df = spark.createDataFrame(rows, "category string, amount double")
    totals = [(r.category, r.total) for r in spending_by_category(df).collect()]
    assert totals == [("Food", -6.0), (None, 2.0), ("Pay", 10.0), ("Gone", None)]
    counts = [(r.category, r["count"]) for r in category_counts(df).collect()]
    assert counts[0] == ("Gone", 3) and counts[1] == ("Food", 2) and sum(c for _, c in counts) == len(rows)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=2,
                                                 allow_nan=False, allow_infinity=False)), max_size=40))
def test_money_sum_is_the_exact_decimal_sum(spark, amounts):
    from decimal import Decimal

    from ledgerflow.functions.columns import money_sum

    rows = [(1, None if a is None else float(a)) for a in amounts] + [(2, None)]
    got = {r.g: r.s for r in spark.createDataFrame(rows, "g int, a double").groupBy("g")
           .agg(money_sum("a").alias("s")).collect()}
    present = [Decimal(str(float(a))) for a in amounts if a is not None]
    assert got[2] is None
    assert got.get(1) == (float(sum(present)) if present else None)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=30))
def test_money_avg_matches_the_exact_mean(spark, amounts):
    from decimal import Decimal

    from ledgerflow.functions.columns import money_avg

    df = spark.createDataFrame([(float(a),) for a in amounts], "a double")
    got = df.agg(money_avg("a").alias("m")).first().m
    exact = sum(Decimal(str(float(a))) for a in amounts) / len(amounts)
    assert abs(Decimal(got) - exact) <= Decimal("1e-9")
    for a in amounts:
        if Decimal(str(float(a))) == exact:
            assert float(a) == got
