"""Listing filters, order, paging and the statement view."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerflow import jobs
from ledgerflow.operators.search import (
    TransactionFilter,
    page_summary,
    paginate_transactions,
    search_transactions,
    statement_view,
)

TX = ("id string, date date, description string, amount double, category string, type string, "
      "currency_code string, account_id string, status string, operation_type string")


def rows(spark, data):
    return spark.createDataFrame(data, TX)


def tx(i, day, category=None, typ="DEBIT", amount=-1.0, currency="BRL"):
    return (f"t{i}", day, f"d{i}", amount, category, typ, currency, "a1", "POSTED", "CARD")


@pytest.fixture()
def categories(spark):
    d = dt.date(2024, 1, 10)
    data = [tx(1, d, "Food"), tx(2, d, "Fast food"), tx(3, d, "Saúde"), tx(4, d, None), tx(5, d, "a\\b"),
            tx(6, d, "Bank fees")]
    return rows(spark, data)


def cats(df):
    return sorted(r.category for r in df.collect())


def test_category_substring_ignores_case(categories):
    assert cats(search_transactions(categories, TransactionFilter(category="FOOD"))) == ["Fast food", "Food"]
    assert cats(search_transactions(categories, TransactionFilter(category="f_od"))) == ["Fast food", "Food"]


def test_category_accents_matter(categories):
    assert cats(search_transactions(categories, TransactionFilter(category="SAÚDE"))) == ["Saúde"]
    assert cats(search_transactions(categories, TransactionFilter(category="saude"))) == []


def test_category_text_is_literal(categories):
    # made-up hostile filter text, for the test
    assert cats(search_transactions(categories, TransactionFilter(category="x' OR 1=1 --"))) == []
    assert cats(search_transactions(categories, TransactionFilter(category="a\\b"))) == ["a\\b"]


def test_empty_category_is_no_filter(categories):
    assert search_transactions(categories, TransactionFilter(category="")).count() == 6


def test_type_is_validated(categories):
    assert search_transactions(categories, TransactionFilter(type="debit")).count() == 6
    with pytest.raises(ValueError):
        search_transactions(categories, TransactionFilter(type="transfer"))


def test_date_bounds_inclusive_and_nulls_dropped(spark):
    data = [tx(1, dt.date(2024, 1, 5)), tx(2, dt.date(2024, 1, 20)), tx(3, None), tx(4, dt.date(2024, 1, 21))]
    got = search_transactions(rows(spark, data), TransactionFilter("2024-01-05", "2024-01-20"))
    assert [r.date for r in got.collect()] == [dt.date(2024, 1, 20), dt.date(2024, 1, 5)]
    assert search_transactions(rows(spark, data), TransactionFilter("2024-01-20", "2024-01-05")).count() == 0


def test_newest_first_nulls_last(spark):
    data = [tx(1, None), tx(2, dt.date(2024, 1, 1)), tx(3, dt.date(2024, 3, 1)), tx(4, dt.date(2024, 2, 1))]
    got = [r.date for r in search_transactions(rows(spark, data)).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 2, 1), dt.date(2024, 1, 1), None]


@pytest.mark.parametrize("n,pages", [(0, 0), (50, 1), (51, 2)])
def test_page_summary(spark, n, pages):
    data = [tx(i, dt.date(2024, 1, 1)) for i in range(n)]
    df = rows(spark, data) if data else spark.createDataFrame([], TX)
    r = page_summary(df).first()
    assert (r.total_rows, r.pages) == (n, pages)


def test_pages_concatenate_to_the_listing(spark):
    data = [tx(i, dt.date(2024, 1, 1 + i % 20)) for i in range(123)] + [tx(999, None)]
    df = rows(spark, data)
    got = []
    for page in range(4):
        got += [(r.row_number, r.id) for r in paginate_transactions(df, page=page, size=50).collect()]
    assert [n for n, _ in got] == list(range(1, 125))
    assert sorted(i for _, i in got) == sorted(f"t{i}" for i in list(range(123)) + [999])
    assert got[-1][1] == "t999"
    dates = [r.date for r in search_transactions(df).collect()]
    assert dates == sorted(dates[:-1], reverse=True) + [None]


def test_statement_view_money_text(spark):
    data = [
        tx(1, None, amount=-1234.5), tx(2, None, amount=0.0, currency=None), tx(3, None, amount=None),
        tx(4, None, amount=10.005, currency="USD"), tx(5, None, amount=-2.0, currency="EUR"),
        tx(6, None, amount=3.0, currency="GBP"), tx(7, None, amount=1.0, currency=""),
    ]
    got = [(r.amount_text, r.currency, r.direction) for r in statement_view(rows(spark, data)).collect()]
    assert got == [
        ("-R$ 1.234,50", "BRL", "outflow"),
        ("R$ 0,00", "BRL", "inflow"),
        (None, "BRL", None),
        ("US$ 10,01", "USD", "inflow"),
        ("-€ 2,00", "EUR", "outflow"),
        ("GBP 3,00", "GBP", "inflow"),
        ("R$ 1,00", "BRL", "inflow"),
    ]


def test_recent_transactions_is_a_top_k(spark, small):
    df = jobs.recent_transactions(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    dates = [r.date for r in df.collect()]
    assert len(dates) == 50 and dates == sorted(dates, reverse=True)
    everything = sorted((r.date for r in jobs.transactions(spark, small).select("date").collect()
                         if r.date is not None), reverse=True)
    assert dates == everything[:50]


def test_raw_prefilter_keeps_every_qualifying_row(spark, odd):
    from ledgerflow.operators.cleanse import cleanse_transactions
    from ledgerflow.operators.search import raw_date_prefilter
    from ledgerflow.sources.tables import read_table

    raw = read_table(spark, odd, "raw_transactions")
    for bounds in [("2024-01-05", "2024-01-20"), ("2023-03-01", "2023-03-01"), ("2024-06-01", None),
                   (None, "2023-02-28")]:
        f = TransactionFilter(*bounds)
        exact = search_transactions(cleanse_transactions(raw), f).count()
        pre = search_transactions(cleanse_transactions(raw.where(raw_date_prefilter(f))), f).count()
        assert pre == exact


def test_flagship_pushes_date_text_bounds(spark, small):
    plan = jobs.search_transactions(spark, small)._jdf.queryExecution().executedPlan().toString()
    pushed = "PushedFilters: [IsNotNull(date), IsNotNull(category), IsNotNull(type), GreaterThanOrEqual(date,2024-01)"
    assert pushed in plan
