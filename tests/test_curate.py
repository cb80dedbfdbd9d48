"""Completed merchants, curated transactions and published tables, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from ledgerflow import jobs
from ledgerflow.operators.curate import complete_merchants, curate_transactions

TX = (
    "id string, account_id string, date date, amount double, currency_code string, category string, "
    "description string, type string, status string, operation_type string, merchant struct<name:string,cnpj:string>"
)
DAY = dt.date(2024, 1, 5)


def _tx(id, description="d", merchant=None, account="a", amount=-1.0, currency="BRL", category="Food", status="POSTED"):
    return (id, account, DAY, amount, currency, category, description, "DEBIT", status, "CARD", merchant)


def test_merchants_come_from_equal_descriptions_only(spark):
    rows = spark.createDataFrame([
        _tx("1", "Corner  Shop 123456", ("Corner", "11")), _tx("2", "corner shop", ("Corner", None)),
        _tx("3", " CORNER SHOP 999999"), _tx("4", "CORNER SHOP", (None, "77")),
        _tx("5", "two names", ("A", "1")), _tx("6", "two names", ("B", "1")), _tx("7", "two names"),
        _tx("8", "One Tax Number", ("C", "5")), _tx("9", "one tax number"), _tx("9", "one tax number"),
        _tx("10", None), _tx("11", None, ("D", "6")), _tx("12", " "), _tx("13", " ", ("E", "7")),
    ], TX)
    found = sorted((r["id"], r["merchant_name"], r["cnpj"]) for r in complete_merchants(rows).collect())
    assert found == [("3", "Corner", None), ("4", "Corner", None), ("9", "C", "5"), ("9", "C", "5")]


def test_curated_rows_are_unique_and_agree_with_their_account(spark):
    rows = spark.createDataFrame([
        _tx("1", status="PENDING", amount=9.0), _tx("1", amount=2.0, category=" FOOD "), _tx("1", amount=1.0),
        _tx("2", account="b", currency="", category="Cafe\u0301"), _tx("3", account="c", currency=None, category=None),
        _tx(None),
    ], TX)
    accounts = spark.createDataFrame(
        [("a", "Main", "BANK", None, "Ana"), ("a", "Main", "BANK", None, "Bea"),
         ("b", "Card", "CREDIT", "GOLD", None), ("b", "Card", "CREDIT", None, None), (None, "x", "x", "x", "x")],
        "id string, name string, type string, subtype string, owner string")
    found = {r["id"]: r for r in curate_transactions(rows.union(rows), accounts.union(accounts)).collect()}
    short = {k: (r["amount"], r["currency"], r["category"], r["account_name"], r["account_type"], r["subtype"], r["owner"])
             for k, r in found.items()}
    assert short == {
        "1": (2.0, "BRL", "food", "Main", "BANK", None, None),
        "2": (-1.0, "BRL", "caf\u00e9", "Card", "CREDIT", None, None),
        "3": (-1.0, "BRL", None, None, None, None, None),
    }
    assert curate_transactions(rows, accounts).exceptAll(curate_transactions(rows.union(rows), accounts)).isEmpty()


def test_a_new_session_answers_from_the_published_tables(spark, small):
    answer = jobs.query_published_tables(spark, small)
    assert answer.columns == ["category", "total"]
    published = jobs.warehouse(spark, small).read("cleansed_transactions")
    assert answer.count() == published.select("category").distinct().count()
    assert all("warehouse" in name for name in answer.inputFiles())
    count = jobs.query_published_tables(spark, small, "SELECT count(*) AS n FROM {transactions}").first()["n"]
    assert count == published.count()


def test_curated_table_is_written(spark, odd):
    curated = jobs.curate_transactions(spark, odd)
    assert curated.count() == jobs.transactions(spark, odd).where("id is not null").select("id").distinct().count()
